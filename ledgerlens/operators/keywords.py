"""Suggestions for the category rule file, from spending that no rule matches yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.categories import matching_rules
from ledgerlens.session import stored

WORD = r"[\p{L}\p{M}]+"  # letters with their combining marks


def word_groups(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged rows by the set of words in their narration: id, words, open (no rule matches), txn_count, debit_amount.

    Which keywords hit a row depends on its words alone, so rows that differ in reference numbers are one group.
    """
    rows = staged.where("narration is not null").select(
        F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("narration"), F.lit(WORD), F.lit(0)))).alias("words"),
        (F.size(matching_rules(rules, "narration", "credit_amount")) == 0).alias("open"), "debit_amount")
    groups = rows.groupBy("words", "open").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("debit_amount").alias("debit_amount"))
    return groups.where(F.size("words") > 0).withColumn("id", F.monotonically_increasing_id())


def keywords_inside(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs (word, keyword) where the keyword is a part of the word or all of it.

    Every part of each distinct word is looked up, so no word is compared with all keywords.
    """
    parts = F.expr("""array_distinct(flatten(transform(sequence(1, length(word)), a ->
        transform(sequence(1, length(word) - a + 1), n -> substring(word, a, n)))))""")
    return words.select("word", F.explode(parts).alias("keyword")).join(keywords, "keyword")


def keyword_suggestions(staged: DataFrame, rules: DataFrame, limit: int = 20, min_open_percent: int = 90) -> DataFrame:
    """The keywords that would cover the most spending that no rule matches yet, best first.

    A keyword is a word of an open row, and hits every narration that contains it, as rule
    keywords do. At least ``min_open_percent`` % of the rows that it hits must be open. Each
    pick is the keyword with the largest debits over open rows that no earlier pick hits (the
    first in code-point order among equals); picking ends when no debits are left.
    Columns: rank, keyword, txn_count and debit_amount of the rows newly hit.
    """
    groups = stored(word_groups(staged, rules), "word-groups")
    found = groups.select("id", "open", "txn_count", "debit_amount", F.explode("words").alias("word"))
    inside = keywords_inside(found.select("word").distinct(), found.where("open").select(F.col("word").alias("keyword")).distinct())
    hits = stored(found.join(inside, "word").select("id", "open", "txn_count", "debit_amount", "keyword").distinct(), "keyword-hits")
    fit = (hits.groupBy("keyword").agg(F.sum("txn_count").alias("hit"), F.sum(F.when(F.col("open"), F.col("txn_count"))).alias("new"))
           .where(F.col("new") * 100 >= F.col("hit") * min_open_percent).select("keyword"))
    left = stored(hits.where("open").join(fit, "keyword").groupBy("id", "txn_count", "debit_amount")
                  .agg(F.collect_list("keyword").alias("keywords")), "open-groups")
    picks = []
    while len(picks) < limit:
        best = (left.select("txn_count", "debit_amount", F.explode("keywords").alias("keyword")).groupBy("keyword")
                .agg(F.sum("txn_count").alias("txn_count"), F.sum("debit_amount").cast("decimal(18,2)").alias("debit_amount"))
                .where("debit_amount > 0").orderBy(F.desc("debit_amount"), "keyword").first())
        if best is None:
            break
        picks.append((len(picks) + 1, *best))
        left = left.where(~F.array_contains("keywords", best["keyword"]))
    return staged.sparkSession.createDataFrame(picks, "rank int, keyword string, txn_count long, debit_amount decimal(18,2)")
