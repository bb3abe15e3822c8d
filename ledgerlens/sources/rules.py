"""Category keyword rules: loading and normalising the rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import strip_ws
from ledgerlens.sources.tables import CATEGORY_RULES


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule file written as CSV with a header.

    Columns are matched by name, in any order: category, keyword, priority,
    requires_credit and, if the file numbers its lines, line_no; otherwise rules are
    numbered in file order. White space inside keywords is kept.
    """
    lines = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(path))
    named = {c.strip().lower(): F.col(f"`{c}`") for c in lines.columns}
    missing = {f.name for f in CATEGORY_RULES} - {"line_no"} - named.keys()
    if missing:
        raise ValueError(f"the rule file {path} has no column {', '.join(sorted(missing))}")
    named.setdefault("line_no", F.monotonically_increasing_id() + 1)
    return lines.select(*[(F.trim(named[f.name]) if f.name == "priority" else named[f.name]).cast(f.dataType).alias(f.name)
                          for f in CATEGORY_RULES])


def load_category_rules(rules: DataFrame) -> DataFrame:
    """Normalise raw rule rows into the order they are applied.

    keyword is lower-cased (leading and trailing spaces are significant and
    kept); requires_credit is true exactly when the flag text, trimmed and
    lower-cased, is 'true'. rule_rank numbers the rules by (priority, line_no),
    NULL priorities last, so among equal priorities the earlier line wins.
    The rule table is fixed-size configuration, so ranking it in one window
    partition is cheap.
    """
    flag = F.lower(strip_ws("requires_credit"))
    order = Window.orderBy(F.col("priority").asc_nulls_last(), F.col("line_no").asc())
    return rules.select(
        F.row_number().over(order).cast("long").alias("rule_rank"),
        F.col("line_no"),
        F.col("priority"),
        F.col("category"),
        F.lower(F.col("keyword")).alias("keyword"),
        F.coalesce(flag == F.lit("true"), F.lit(False)).alias("requires_credit"),
    )
