"""Declared data tests of the warehouse tables.

Each check returns its violations (zero rows, or zero failures, is a
pass). ``quality_report`` evaluates all 36 declared tests and returns one
failure count per test. Checks take a dict of table name to DataFrame so
they run on freshly built or on stored tables alike; callers should pass
materialised tables, since every check scans them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "fact": ["transaction_id", "txn_date", "category", "is_anomaly", "merchant", "debit_amount",
             "credit_amount", "balance", "merchant_key", "category_key"],
    "agg_monthly_summary": ["month", "income", "expense", "net", "txn_count"],
    "agg_category_spend": ["category", "total_amount", "txn_count"],
    "dim_date": ["date_key"],
    "dim_merchant": ["merchant_key", "merchant_name"],
    "dim_category": ["category_key", "category_name", "category_group"],
}
UNIQUE = [
    ("fact", ["transaction_id"]),
    ("agg_monthly_summary", ["account_id", "month"]),
    ("agg_category_spend", ["account_id", "category"]),
    ("dim_date", ["date_key"]),
    ("dim_merchant", ["merchant_key"]),
    ("dim_category", ["category_key"]),
    ("dim_category", ["category_name"]),
]
# Accepted values of the fact category and of the category group.
FACT_CATEGORIES = ["Food & Dining", "Transport", "Shopping", "Bills & Utilities", "Health", "Insurance",
                   "Entertainment", "Finance & EMI", "Salary / Income", "Other Income", "Other Expense"]
CATEGORY_GROUPS = ["Income", "Expense"]
ACCEPTED = [("fact", "category", FACT_CATEGORIES), ("dim_category", "category_group", CATEGORY_GROUPS)]
RELATIONSHIPS = [("merchant_key", "dim_merchant", "merchant_key"),
                 ("category_key", "dim_category", "category_key")]
FRESHNESS_WARN_AFTER = "2 days"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared not-null column (one scan per table)."""
    frames = []
    for table, cols in NOT_NULL.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(counts.select(F.lit(table).alias("table_name"),
                                    F.expr(f"stack({len(cols)}, {stack}) as (column_name, failures)")))
    return _union(frames)


def _value_text(c: str, df: DataFrame) -> F.Column:
    dtype = dict(df.dtypes)[c]
    col = F.col(c)
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of declared unique columns that occur more than once."""
    frames = []
    for table, cols in UNIQUE:
        df = tables[table]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
               .filter(F.col("occurrences") > 1))
        frames.append(dup.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_name"),
                                 F.concat_ws("|", *[_value_text(c, df) for c in cols]).alias("value"),
                                 "occurrences"))
    return _union(frames)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values outside the declared domains, with occurrences."""
    frames = []
    for table, col, values in ACCEPTED:
        bad = (tables[table].filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
               .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
        frames.append(bad.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 "value", "occurrences"))
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact dimension keys without a dimension row, with occurrences."""
    frames = []
    for col, parent, field in RELATIONSHIPS:
        keys = tables[parent].select(F.col(field).alias(col)).filter(F.col(col).isNotNull())
        orphans = (tables["fact"].select(col).filter(F.col(col).isNotNull())
                   .join(keys, col, "left_anti")
                   .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
        frames.append(orphans.select(F.lit(col).alias("column_name"), "value", "occurrences"))
    return _union(frames)


def check_debit_xor_credit(fact: DataFrame) -> DataFrame:
    """Facts with both a debit and a credit."""
    return (fact.filter((F.col("debit_amount") > 0) & (F.col("credit_amount") > 0))
            .select("statement_id", "seq", "_loaded_at", "transaction_id", "debit_amount", "credit_amount"))


def check_freshness(raw: DataFrame, now) -> DataFrame:
    """'warn' when the raw table's latest load is more than two days old."""
    latest = raw.agg(F.max("_loaded_at").alias("latest_loaded_at"))
    stale = F.col("latest_loaded_at") < F.lit(now).cast("timestamp") - F.expr(f"interval {FRESHNESS_WARN_AFTER}")
    return latest.select("latest_loaded_at", F.when(stale, "warn").otherwise("pass").alias("status"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count of every declared test: table, column, check, failures."""
    not_null = check_not_null(tables).select("table_name", "column_name", F.lit("not_null").alias("check"),
                                             F.col("failures").cast("long"))
    unique = []
    for table, cols in UNIQUE:
        df = tables[table]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        n = (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("o"))
             .agg(F.count_if(F.col("o") > 1).alias("failures")))
        unique.append(n.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_name"),
                               F.lit("unique").alias("check"), F.coalesce("failures", F.lit(0)).cast("long")
                               .alias("failures")))
    accepted = []
    for table, col, values in ACCEPTED:
        n = tables[table].agg(F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values)).alias("failures"))
        accepted.append(n.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.lit("accepted_values").alias("check"), F.col("failures").cast("long")))
    relations = []
    for col, parent, field in RELATIONSHIPS:
        keys = tables[parent].select(F.col(field).alias(col)).filter(F.col(col).isNotNull())
        n = (tables["fact"].select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
             .agg(F.count(F.lit(1)).alias("failures")))
        relations.append(n.select(F.lit("fact").alias("table_name"), F.lit(col).alias("column_name"),
                                  F.lit("relationships").alias("check"), F.col("failures").cast("long")))
    xor = tables["fact"].agg(F.count_if((F.col("debit_amount") > 0) & (F.col("credit_amount") > 0))
                             .alias("failures"))
    xor = xor.select(F.lit("fact").alias("table_name"), F.lit("debit_amount,credit_amount").alias("column_name"),
                     F.lit("debit_xor_credit").alias("check"), F.col("failures").cast("long"))
    return _union([not_null, *unique, *accepted, *relations, xor])
