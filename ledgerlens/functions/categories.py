"""Keyword-rule categorisation.

The first rule, in rule_rank order, whose keyword occurs in the lower-cased
narration decides the category; credit-gated rules apply only to credits.
Without a match, credits are 'Other Income' and everything else
'Other Expense'.

The rule table is configuration that people write by hand. At any length it is
one constant array in the plan, so categorising is a projection without a join or
shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


INCOME_FALLBACK = "Other Income"
EXPENSE_FALLBACK = "Other Expense"


def matching_rules(rules: DataFrame, text: str, credit: str) -> Column:
    """Array of all rules that match a row, in the order they are applied."""
    names = ["rule_rank", "line_no", "priority", "category", "keyword", "requires_credit"]
    rows = [r.asDict() for r in rules.select(*names).where("keyword is not null").orderBy("rule_rank").collect()]
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<rule_rank:bigint,line_no:bigint,priority:bigint,"
                                                 "category:string,keyword:string,requires_credit:boolean>>")
    income = F.coalesce(F.col(credit), F.lit(0)) > 0
    # The text is lower-cased once, as the only element of an outer array.
    return F.transform(F.array(F.lower(F.coalesce(F.col(text), F.lit("")))), lambda t: F.filter(
        table, lambda r: t.contains(r["keyword"]) & (~r["requires_credit"] | income)))[0]


def keyword_matches(df: DataFrame, rules: DataFrame, text: str, credit: str) -> DataFrame:
    """Every (row, rule) pair where the rule matches the row."""
    return df.withColumn("_rule", F.explode(matching_rules(rules, text, credit))).select(
        *df.columns, F.col("_rule.rule_rank").alias("_rule_rank"), "_rule.line_no", "_rule.priority",
        F.col("_rule.category").alias("_rule_category"))


def categorise(df: DataFrame, rules: DataFrame, text: str, credit: str, out: str = "category") -> DataFrame:
    """Add the rule category of each row as column ``out``."""
    categories = F.transform(matching_rules(rules, text, credit), lambda r: r["category"])
    fallback = F.when(F.coalesce(F.col(credit), F.lit(0)) > 0, F.lit(INCOME_FALLBACK)).otherwise(F.lit(EXPENSE_FALLBACK))
    return df.withColumn(out, F.concat(categories, F.array(fallback))[0])
