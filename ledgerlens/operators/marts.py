"""Dimensions and aggregate marts of the warehouse, and audit views.

Dimension tables are small relative to the fact (days in the covered span,
distinct merchants, at most the rule categories); joins to the date and
category dimensions broadcast them after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.keys import name_key
from ledgerlens.operators.warehouse import dedupe_loads
from ledgerlens.functions.categories import EXPENSE_FALLBACK, INCOME_FALLBACK, matching_rules
from ledgerlens.session import broadcast_if_small

# Categories reported as income; every other category is an expense.
INCOME_CATEGORIES = ["Salary / Income", "Other Income"]
# The date dimension is broadcast to the fact when it covers at most this
# many days (about 270 years).
DATE_DIM_BROADCAST_MAX_DAYS = 100_000
MONEY = "decimal(18,2)"


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last staged date."""
    bounds = staged.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_key"))
    dow = F.dayofweek("date_key")
    return days.select(
        "date_key",
        F.year("date_key").alias("year"), F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"), F.date_format("date_key", "MMMM").alias("month_name"),
        F.trunc("date_key", "month").alias("month_start"),
        F.dayofmonth("date_key").alias("day_of_month"), F.date_format("date_key", "EEEE").alias("day_name"),
        dow.alias("day_of_week"), dow.isin(1, 7).alias("is_weekend"))


def merchant_totals(categorised: DataFrame, *more: str) -> DataFrame:
    """Rows (n) and first and last date per merchant, category and ``more``; NULL merchants count as one."""
    return categorised.groupBy("merchant", "category", *more).agg(
        F.count(F.lit(1)).alias("n"), F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"))


def dim_merchant(staged: DataFrame) -> DataFrame:
    """One row per distinct merchant (NULL merchants form one row)."""
    return merchants_of_totals(merchant_totals(staged.withColumn("category", F.lit(""))))


def merchants_of_totals(totals: DataFrame) -> DataFrame:
    """The merchant dimension from :func:`merchant_totals`."""
    return (totals.groupBy("merchant")
            .agg(F.sum("n").alias("txn_count"), F.min("first_date").alias("first_seen_date"),
                 F.max("last_date").alias("last_seen_date"))
            .select(name_key(F.col("merchant")).alias("merchant_key"), F.col("merchant").alias("merchant_name"),
                    "txn_count", "first_seen_date", "last_seen_date"))


def category_group(category) -> F.Column:
    return F.when(category.isin(*INCOME_CATEGORIES), F.lit("Income")).otherwise(F.lit("Expense"))


def dim_category(categorised: DataFrame) -> DataFrame:
    """Observed categories with key and income/expense group."""
    cats = categorised.select("category").distinct()
    return cats.select(name_key(F.col("category")).alias("category_key"),
                       F.col("category").alias("category_name"),
                       category_group(F.col("category")).alias("category_group"))


def month_totals(fact: DataFrame, *more: str) -> DataFrame:
    """Income, expense and count per account, calendar month and ``more``."""
    return fact.groupBy("account_id", F.trunc("txn_date", "month").alias("month"), *more).agg(
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(MONEY).alias("income"),
        F.coalesce(F.sum("debit_amount"), F.lit(0)).cast(MONEY).alias("expense"),
        F.count(F.lit(1)).alias("txn_count"))


def category_totals(fact: DataFrame, *more: str) -> DataFrame:
    """Money and count per account, category and ``more``; a row counts its debit, or its credit without one."""
    amount = F.when(F.col("debit_amount") > 0, F.col("debit_amount")).otherwise(F.col("credit_amount"))
    return fact.groupBy("account_id", "category", *more).agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("txn_count"))


def agg_monthly_summary(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """:func:`month_totals` with net and calendar labels."""
    months = broadcast_if_small(dates.select(F.col("month_start").alias("month"), "month_name", "quarter", "year").distinct(),
                                DATE_DIM_BROADCAST_MAX_DAYS)
    return totals.join(months, "month").select(
        "account_id", "month", "month_name", "quarter", "year", "income", "expense",
        (F.col("income") - F.col("expense")).cast(MONEY).alias("net"), "txn_count")


def agg_category_spend(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """:func:`category_totals` with the category group."""
    groups = broadcast_if_small(categories.select(F.col("category_name").alias("category"), "category_group"))
    return totals.join(groups, "category").select("account_id", "category", "category_group", "total_amount", "txn_count")


def dominant_category(categorised: DataFrame) -> DataFrame:
    """Each merchant's most frequent category; ties to the smaller name.

    Two aggregations and no window: counts per (merchant, category), then
    the minimum of (-count, category) per merchant.
    """
    counts = (categorised.filter(F.col("merchant").isNotNull())
              .groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("merchant").agg(F.min(F.struct((-F.col("n")).alias("neg"), "category")).alias("b"))
    return best.select("merchant", F.col("b.category").alias("category"), (-F.col("b.neg")).alias("txn_count"))


def top_merchants_by_account(fact: DataFrame, k: int = 10) -> DataFrame:
    """Each account's k merchants with the largest total debits; ties by name."""
    spend = (fact.filter(F.col("merchant").isNotNull() & (F.col("debit_amount") > 0))
             .groupBy("account_id", "merchant")
             .agg(F.sum("debit_amount").cast(MONEY).alias("total_spend"), F.count(F.lit(1)).alias("txn_count")))
    w = Window.partitionBy("account_id").orderBy(F.col("total_spend").desc(), F.col("merchant").asc())
    return (spend.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int"), "merchant", "total_spend", "txn_count"))


def category_by_month(fact: DataFrame, category: str = "Food & Dining") -> DataFrame:
    """Monthly debit spend on one category per account."""
    return (fact.filter((F.col("category") == F.lit(category)) & (F.col("debit_amount") > 0))
            .groupBy("account_id", F.trunc("txn_date", "month").alias("month"))
            .agg(F.sum("debit_amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("txn_count")))


def reload_audit(raw: DataFrame) -> DataFrame:
    """Per statement: loads, raw rows, rows kept by load de-duplication."""
    kept = dedupe_loads(raw).groupBy("statement_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    per = raw.groupBy("statement_id").agg(
        F.count_distinct("_loaded_at").alias("loads"), F.count(F.lit(1)).alias("raw_rows"),
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"))
    return (per.join(kept, "statement_id", "left")
            .select("statement_id", "loads", "raw_rows",
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                    (F.col("raw_rows") - F.coalesce("kept_rows", F.lit(0))).alias("dropped_rows"),
                    "first_loaded_at", "last_loaded_at"))


def rule_coverage(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: staged rows it matches and rows it decides; plus the two
    fallback categories with the rows that fall back to them."""
    fallback = F.when(F.col("credit_amount") > 0, F.lit(INCOME_FALLBACK)).otherwise(F.lit(EXPENSE_FALLBACK))
    found = (staged.select("credit_amount", F.posexplode_outer(matching_rules(rules, "narration", "credit_amount")).alias("pos", "rule"))
             .groupBy(F.col("rule.line_no").alias("_line"), F.when(F.col("rule").isNull(), fallback).alias("_fallback"))
             .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("decided")))
    listed = rules.select("line_no", "priority", "category", "keyword", F.lit(None).cast("string").alias("fallback"))
    spare = staged.sparkSession.createDataFrame(
        [(None, None, c, None, c) for c in (INCOME_FALLBACK, EXPENSE_FALLBACK)],
        "line_no long, priority long, category string, keyword string, fallback string")
    return (listed.unionByName(spare)
            .join(found, F.col("line_no").eqNullSafe(F.col("_line")) & F.col("fallback").eqNullSafe(F.col("_fallback")), "left")
            .select("line_no", "priority", "category", "keyword", F.coalesce("matched", F.lit(0)).alias("matched"),
                    F.coalesce("decided", F.lit(0)).alias("decided")))
