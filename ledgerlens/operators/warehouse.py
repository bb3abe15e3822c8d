"""Warehouse staging, categorisation and the transaction fact.

The raw table is append-only: re-loads repeat whole statements. Staging
keeps each transaction's earliest load, gives it a stable id, typed
amounts and the warehouse merchant name; the fact adds the rule category,
dimension keys and an unusual-debit flag scored per account.

Skew: de-duplication is a grouped ``min`` over a struct led by the tie-break
columns, so a hot group of copies is combined map-side. Account statistics
are an aggregation joined back on ``account_id``; adaptive execution
broadcasts them when small and splits a skewed account otherwise.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.categories import categorise, keyword_matches, matching_rules
from ledgerlens.functions.keys import name_key, transaction_id
from ledgerlens.functions.outliers import debit_sums, is_unusual
from ledgerlens.functions.parsing import strip_ws, to_money
from ledgerlens.functions.text import merchant_warehouse

FACT_Z = 2.0
ROW_KEY = ["statement_id", "seq", "_loaded_at"]
# Columns that make raw rows copies of one transaction across loads.
LOAD_DEDUPE_KEY = ["account_id", "txn_date", "narration", "debit", "credit", "balance"]

STAGED_COLUMNS = ["transaction_id", "account_id", "statement_id", "seq", "txn_date", "value_date",
                  "narration", "ref_no", "debit_amount", "credit_amount", "balance", "merchant",
                  "bank_name", "statement_period_start", "statement_period_end", "_loaded_at"]
FACT_COLUMNS = ["statement_id", "seq", "_loaded_at", "transaction_id", "account_id", "txn_date",
                "value_date", "merchant", "narration", "ref_no", "debit_amount", "credit_amount",
                "balance", "category", "bank_name", "statement_period_start", "statement_period_end",
                "merchant_key", "category_key", "is_anomaly"]


def dedupe_loads(raw: DataFrame, key: list[str] = LOAD_DEDUPE_KEY) -> DataFrame:
    """Raw rows kept after removing re-load repeats.

    Rows equal in (account_id, txn_date, narration, debit, credit, balance),
    NULLs equal, keep the one with the smallest (_loaded_at, statement_id,
    seq). Returns full raw rows. ``key`` may name a column with the :func:`load_key` instead.
    """
    rest = [c for c in raw.columns if c not in key and c not in ("_loaded_at", "statement_id", "seq")]
    kept = raw.groupBy(*key).agg(F.min(F.struct("_loaded_at", "statement_id", "seq", *rest)).alias("_r"))
    return kept.select(*key, *[F.col(f"_r.{c}").alias(c) for c in
                                          ["_loaded_at", "statement_id", "seq", *rest]])


def load_key() -> Column:
    """A digest of the columns that make raw rows copies of one transaction, NULLs apart from empty texts."""
    amounts = ["debit", "credit", "balance"]
    fields = [(F.col(c) + 0.0).alias(c) if c in amounts else F.col(c) for c in LOAD_DEDUPE_KEY]  # -0.0 is 0.0
    return F.md5(F.to_json(F.struct(*fields)))


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """Every distinct id field set of the raw table with its transaction id."""
    fields = ["account_id", "txn_date", "narration", "debit", "credit"]
    return raw.select(*fields).distinct().withColumn(
        "transaction_id", transaction_id(*[F.col(c) for c in fields]))


def stage_transactions(raw: DataFrame, *more: str, key: list[str] = LOAD_DEDUPE_KEY) -> DataFrame:
    """Staged warehouse rows: one per kept raw row, with ``more`` of its columns."""
    kept = dedupe_loads(raw, key)
    ref = strip_ws("ref_no")
    return kept.select(
        transaction_id(F.col("account_id"), F.col("txn_date"), F.col("narration"),
                       F.col("debit"), F.col("credit")).alias("transaction_id"),
        "account_id", "statement_id", "seq", "txn_date", "value_date",
        strip_ws("narration").alias("narration"),
        F.when(ref != "", ref).alias("ref_no"),
        to_money(F.coalesce("debit", F.lit(0.0))).alias("debit_amount"),
        to_money(F.coalesce("credit", F.lit(0.0))).alias("credit_amount"),
        to_money("balance").alias("balance"),
        merchant_warehouse("narration").alias("merchant"),
        F.coalesce("bank_name", F.lit("UNKNOWN")).alias("bank_name"),
        "statement_period_start", "statement_period_end", "_loaded_at", *more)


def staged_keyword_matches(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (staged row, rule) match, for auditing the categorisation."""
    m = keyword_matches(staged.select(*ROW_KEY, "transaction_id", "narration", "credit_amount"),
                        rules, "narration", "credit_amount")
    return m.select(*ROW_KEY, "transaction_id", "line_no", "priority",
                    F.col("_rule_category").alias("category"), "_rule_rank")


def categorised_transactions(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged rows with the category of their best rule match (first in rule
    order), else 'Other Income' for credits and 'Other Expense' otherwise."""
    return categorise(staged, rules, "narration", "credit_amount")


def fact_transactions(categorised: DataFrame, z: float = FACT_Z) -> DataFrame:
    """The transaction fact: staged columns, category, dimension keys, flag
    scored against each account's whole history (no minimum count)."""
    stats = categorised.groupBy("account_id").agg(*debit_sums("debit_amount"))
    scored = categorised.join(stats, "account_id", "left").withColumn("is_anomaly", is_unusual("debit_amount", z))
    return scored.select(
        *[c for c in FACT_COLUMNS if c not in ("merchant_key", "category_key", "is_anomaly")],
        name_key(F.col("merchant")).alias("merchant_key"),
        name_key(F.col("category")).alias("category_key"),
        "is_anomaly")


def anomaly_context(fact: DataFrame) -> DataFrame:
    """Flagged facts with the account's mean positive debit."""
    means = (fact.filter(F.col("debit_amount") > 0).groupBy("account_id")
             .agg(F.avg(F.col("debit_amount").cast("double")).alias("mean_debit")))
    return (fact.filter(F.col("is_anomaly")).join(means, "account_id", "left")
            .select(*ROW_KEY, "transaction_id", "account_id", "txn_date", "merchant", "category",
                    "debit_amount", "mean_debit"))


def warehouse_facts(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw table to fact in one plan: stage, categorise, score."""
    return fact_transactions(categorised_transactions(stage_transactions(raw), rules))


def changed_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rules of two normalised rule files that only one of them has.

    Where the rules that both have stand in another order, all rules count as changed. Rule
    files are configuration that people write, so they are compared on the driver.
    """
    names = ["priority", "category", "keyword", "requires_credit"]
    old, new = ([tuple(r) for r in rules.orderBy("rule_rank").select(*names).collect()] for rules in (before, after))
    common = Counter(old) & Counter(new)

    def split(rules: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        left, kept, changed = Counter(common), [], []
        for rule in rules:
            (kept if left[rule] > 0 else changed).append(rule)
            left[rule] -= 1
        return kept, changed

    (kept_old, changed_old), (kept_new, changed_new) = split(old), split(new)
    changed = changed_old + changed_new if kept_old == kept_new else old + new
    return before.sparkSession.createDataFrame(
        [(k, k, *rule) for k, rule in enumerate(changed)],
        "rule_rank long, line_no long, priority long, category string, keyword string, requires_credit boolean")


def rule_change_impact(staged: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What an edited rule file would change: rows and money per account, old and new category.

    Only rows that a changed rule matches are decided again, by both files; nothing is written.
    """
    hit = F.size(matching_rules(changed_rules(before, after), "narration", "credit_amount")) > 0
    rows = categorise(staged.where(hit), before, "narration", "credit_amount", "old_category")
    rows = categorise(rows, after, "narration", "credit_amount", "new_category")
    return (rows.where(~F.col("old_category").eqNullSafe(F.col("new_category")))
            .groupBy("account_id", "old_category", "new_category")
            .agg(F.count(F.lit(1)).alias("txn_count"), *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("debit_amount", "credit_amount")]))
