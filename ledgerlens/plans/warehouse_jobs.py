"""Warehouse jobs: landing, full rebuilds, explanations and questions to the marts.

What daily runs keep on disk is in :mod:`~ledgerlens.plans.kept_warehouse`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import marts
from ledgerlens.operators.extract import extract_transactions
from ledgerlens.operators.report import dedupe_statement, reason_text
from ledgerlens.operators.warehouse import (anomaly_context, categorised_transactions, fact_transactions,
                                            stage_transactions)
from ledgerlens.session import broadcast_if_small, checkpoint

MART_VIEWS = ["fct_transactions", "dim_date", "dim_merchant", "dim_category", "agg_monthly_summary",
              "agg_category_spend"]
MART_SQL_MAX_ROWS = 100
# The per-load-day running totals are broadcast when they cover at most this
# many days.
LOAD_DAYS_BROADCAST_MAX = 100_000


class DataQualityError(RuntimeError):
    """Raised after a run wrote its report when a declared test failed."""


def raw_landing(words: DataFrame, cells: DataFrame, page_text: DataFrame, layouts: DataFrame, loaded_at) -> DataFrame:
    """Extracted transactions shaped as raw rows of one load, stamped ``loaded_at``."""
    return landed(extract_transactions(words, cells, page_text, layouts)).withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def landed(tx: DataFrame) -> DataFrame:
    """Extracted transactions as raw rows, without account and load time.

    Repeats within a statement (date, first 30 narration characters, debit,
    credit) keep the smallest seq; the statement period is the min and max
    date of the kept rows; an empty reference becomes NULL; amounts become
    doubles.
    """
    kept = dedupe_statement(tx.select("statement_id", "seq", F.col("date").alias("txn_date"), "narration",
                                      F.col("debit"), F.col("credit"), "ref_no", "value_date", "balance",
                                      F.col("bank").alias("bank_name")))
    period = kept.groupBy("statement_id").agg(F.min("txn_date").alias("statement_period_start"),
                                              F.max("txn_date").alias("statement_period_end"))
    return kept.join(period, "statement_id").select(
        "statement_id", "seq", "txn_date", "narration",
        F.when(F.col("ref_no") != "", F.col("ref_no")).alias("ref_no"), "value_date",
        F.col("debit").cast("double").alias("debit"), F.col("credit").cast("double").alias("credit"),
        F.col("balance").cast("double").alias("balance"), "bank_name",
        "statement_period_start", "statement_period_end")


def raw_append_report(loads: DataFrame) -> DataFrame:
    """Loads (statement_id, _loaded_at, loaded_rows) with the running table size, in
    (_loaded_at, statement_id) order.

    The running total is a two-level prefix sum: per-day totals (one row per
    load day) are accumulated in one small window, loads within a day in a
    window partitioned by day.
    """
    loads = loads.withColumn("_day", F.to_date("_loaded_at"))
    days = loads.groupBy("_day").agg(F.sum("loaded_rows").alias("_day_rows"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_day_rows").over(before), F.lit(0))).drop("_day_rows")
    within = Window.partitionBy("_day").orderBy("_loaded_at", "statement_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (loads.join(broadcast_if_small(days, LOAD_DAYS_BROADCAST_MAX), "_day")
            .select("statement_id", "_loaded_at", "loaded_rows",
                    (F.col("_before") + F.sum("loaded_rows").over(within)).cast("long").alias("total_rows")))


def explanations(fact: DataFrame) -> DataFrame:
    """One plain-language reason per flagged fact transaction id."""
    ctx = anomaly_context(fact)
    text = reason_text(F.col("merchant"), F.col("debit_amount"), F.col("txn_date"), F.col("mean_debit"),
                       F.col("category"))
    return ctx.groupBy("transaction_id").agg(F.min(text).alias("explanation"))


def write_explanations(fact: DataFrame, path: str) -> None:
    """Replace the explanations table with the current reasons."""
    explanations(fact).write.mode("overwrite").parquet(path)


def model_explanations(context: DataFrame, writer=None) -> DataFrame:
    """Explanations written by a caller-supplied language model.

    ``writer(pandas.DataFrame) -> pandas.Series`` receives Arrow batches of
    anomaly context rows (merchant, debit_amount, txn_date, mean_debit,
    category) and returns one sentence per row; it runs in a Pandas UDF so
    the model is called per batch on the executors. Without a writer, the
    template reason is used.
    """
    if writer is None:
        text = reason_text(F.col("merchant"), F.col("debit_amount"), F.col("txn_date"), F.col("mean_debit"),
                           F.col("category"))
    else:
        from pyspark.sql.functions import pandas_udf

        @pandas_udf("string")
        def write(merchant, debit, date, mean, category):
            import pandas as pd
            frame = pd.DataFrame({"merchant": merchant, "debit_amount": debit, "txn_date": date,
                                  "mean_debit": mean, "category": category})
            return pd.Series(writer(frame)).astype("string")

        text = write("merchant", "debit_amount", "txn_date", "mean_debit", "category")
    return context.groupBy("transaction_id").agg(F.min(text).alias("explanation"))


@dataclass
class WarehouseTables:
    fact: DataFrame
    dim_date: DataFrame
    dim_merchant: DataFrame
    dim_category: DataFrame
    agg_monthly_summary: DataFrame
    agg_category_spend: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"fact": self.fact, "dim_date": self.dim_date, "dim_merchant": self.dim_merchant,
                "dim_category": self.dim_category, "agg_monthly_summary": self.agg_monthly_summary,
                "agg_category_spend": self.agg_category_spend}

    def views(self) -> dict[str, DataFrame]:
        d = self.as_dict()
        d["fct_transactions"] = d.pop("fact")
        return d


def build_marts(staged: DataFrame, categorised: DataFrame, fact: DataFrame) -> WarehouseTables:
    """Dimensions and aggregates from the current staged rows and fact."""
    dates = marts.dim_date(staged)
    cats = marts.dim_category(categorised)
    return WarehouseTables(fact=fact, dim_date=dates, dim_merchant=marts.dim_merchant(staged), dim_category=cats,
                           agg_monthly_summary=marts.agg_monthly_summary(marts.month_totals(fact), dates),
                           agg_category_spend=marts.agg_category_spend(marts.category_totals(fact), cats))


def full_refresh_tables(raw: DataFrame, rules: DataFrame, materialise: bool = False) -> WarehouseTables:
    """Every warehouse table rebuilt from the whole raw table.

    With ``materialise`` the categorised rows and the fact are checkpointed
    (shared checkpoint folder) once, so the dimensions, aggregates and the
    checks that scan them repeatedly never recompute staging.
    """
    categorised = categorised_transactions(stage_transactions(raw), rules)
    if materialise:
        categorised = checkpoint(categorised)
    fact = fact_transactions(categorised)
    if materialise:
        fact = checkpoint(fact)
    return build_marts(categorised, categorised, fact)


def overwrite_fact(raw: DataFrame, rules: DataFrame, fact_path: str) -> DataFrame:
    """Full refresh: replace the fact table with a rebuild over all raw rows."""
    fact = fact_transactions(checkpoint(categorised_transactions(stage_transactions(raw), rules)))
    fact.write.mode("overwrite").parquet(fact_path)
    return fact.sparkSession.read.parquet(fact_path)


# Functions that call code of any kind.
OPEN_FUNCTIONS = re.compile(r"'(reflect|try_reflect|java_method)\(", re.IGNORECASE)
# What may stand before the first word of a query: white space, parentheses and comments.
QUERY = re.compile(r"(?:\s|\(|--[^\n]*\n|/\*.*?\*/)*(?:select|with)\b", re.IGNORECASE | re.DOTALL)


def _scala(items) -> list:
    return [items.apply(k) for k in range(items.size())]


def foreign_names(plan, own: frozenset[str]) -> set[str]:
    """Names that a parsed query reads which are not in ``own``.

    A WITH name counts only where it is in scope: in the definitions after its own (in its own
    too if the clause is recursive) and in the query that the clause belongs to.
    """
    kind, found = plan.getClass().getSimpleName(), set()
    if kind == "UnresolvedWith":
        for entry in _scala(plan.cteRelations()):
            name = entry._1().lower()
            found |= foreign_names(entry._2().child(), own | {name} if plan.allowRecursion() else own)
            own = own | {name}
    elif kind == "UnresolvedRelation":
        name = ".".join(part.lower() for part in _scala(plan.multipartIdentifier()))
        return set() if name in own else {name}
    elif kind == "UnresolvedTableValuedFunction":
        return {f"{'.'.join(_scala(plan.name()))}()"}
    for part in _scala(plan.children()) + _scala(plan.subqueries()):
        found |= foreign_names(part, own)
    return found


def checked_question(spark: SparkSession, sql: str) -> str:
    """The question as a subquery, or ValueError unless it is one query that reads the marts only.

    As a subquery, a statement that writes doesn't parse.
    """
    text = sql.strip().rstrip(";")
    question = f"SELECT * FROM (\n{text}\n)"
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parsePlan(text)
        plan = parser.parsePlan(question)
    except ParseException as error:
        raise ValueError("only one SELECT or WITH query can be asked") from error
    if not QUERY.match(text) or OPEN_FUNCTIONS.search(plan.toString()):
        raise ValueError("only one SELECT or WITH query can be asked")
    others = foreign_names(plan, frozenset(MART_VIEWS))
    if others:
        raise ValueError(f"can't read {', '.join(sorted(others))}; there are {', '.join(MART_VIEWS)}")
    return question


def mart_sql(tables: WarehouseTables, sql: str, max_rows: int = MART_SQL_MAX_ROWS) -> DataFrame:
    """Answer a read-only question over the six marts, at most ``max_rows`` rows.

    The marts are temporary views (fct_transactions, dim_date, dim_merchant,
    dim_category, agg_monthly_summary, agg_category_spend). A text that is no single
    query, or reads any other table, view, function that returns a table, or file,
    raises ValueError before anything runs.
    """
    spark = tables.fact.sparkSession
    question = checked_question(spark, sql)
    for name, df in tables.views().items():
        df.createOrReplaceTempView(name)
    return spark.sql(question).limit(max_rows)


def mart_questions(tables: WarehouseTables, questions: list[tuple[int, str]], answers: str,
                   max_rows: int = MART_SQL_MAX_ROWS) -> DataFrame:
    """Answer a list of saved questions (question_id, SQL), each checked before it runs.

    Returns question_id, status and row_count: 'rejected' where :func:`mart_sql` refuses the
    text, 'error' where it fails, else 'answered'. The rows of each answered question are
    written to its own folder below ``answers``, as one JSON text each (column row).
    """
    spark, found = tables.fact.sparkSession, []
    for number, sql in questions:
        path = f"{answers}/question_id={number}"
        try:
            rows = mart_sql(tables, sql, max_rows)
            rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")).write.mode("overwrite").parquet(path)
            found.append((number, "answered", spark.read.schema("row string").parquet(path).count()))
        except ValueError:
            found.append((number, "rejected", None))
        except PySparkException:
            found.append((number, "error", None))
    return spark.createDataFrame(found, "question_id long, status string, row_count long")
