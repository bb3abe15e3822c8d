"""Keyword suggestions against a plain version that tries every word on every row."""

from __future__ import annotations

import pytest
import regex

import brute_ledger
from conftest import spark_rows, rows_of
from ledgerlens import jobs
from ledgerlens.operators import keywords
from ledgerlens.sources.tables import read_table


def plain_suggestions(rows, limit=20, percent=90):
    """``rows``: (lower-cased narration, whether no rule matches it, debit)."""
    words = {w for text, is_open, _ in rows if is_open for w in regex.findall(r"[\p{L}\p{M}]+", text)}
    hits = {w: {k for k, r in enumerate(rows) if w in r[0]} for w in words}
    fresh = {k for k, r in enumerate(rows) if r[1]}
    hits = {w: h & fresh for w, h in hits.items() if 100 * len(h & fresh) >= percent * len(h)}
    picks = []
    while hits and len(picks) < limit:
        total, word = min((-sum(rows[k][2] for k in h), w) for w, h in hits.items())
        if not total:
            break
        picks.append({"rank": len(picks) + 1, "keyword": word, "txn_count": len(hits[word]), "debit_amount": -total})
        done = hits[word]
        hits = {w: h - done for w, h in hits.items()}
    return picks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_on_whole_tables(spark, data_dir, folder):
    root = str(data_dir / folder)
    rules = brute_ledger.load_rules([r.asDict() for r in read_table(spark, root, "category_rules").collect()])
    staged = brute_ledger.staged([r.asDict() for r in read_table(spark, root, "raw_transactions").collect()], rules)
    rows = [(r["narration"].lower(), not brute_ledger.matching(rules, r["narration"], r["credit_amount"]), r["debit_amount"])
            for r in staged if r["narration"] is not None]
    want = plain_suggestions(rows)
    assert want and spark_rows(jobs.keyword_suggestions(spark, root)) == rows_of(want, ["rank", "keyword", "txn_count", "debit_amount"])


def test_suggestions_hit_inside_words_and_stop_without_debits(spark):
    rules = spark.createDataFrame([(1, 1, 1, "Food", "cafe", False)],
                                  "rule_rank long, line_no long, priority long, category string, keyword string, requires_credit boolean")
    staged = spark.createDataFrame([("Gym 12", 50, 0), ("GYMNASTICS", 30, 0), ("gym cafe", 9, 0), ("book", 40, 0), ("age book", 40, 0),
                                    ("salary", 0, 90), (None, 500, 0), ("1234", 70, 0)], "narration string, debit_amount int, credit_amount int")
    staged = staged.selectExpr("narration", "cast(debit_amount as decimal(18,2)) debit_amount", "credit_amount")
    found = lambda *args: [(r["keyword"], r["txn_count"], int(r["debit_amount"])) for r in keywords.keyword_suggestions(staged, rules, *args).collect()]
    assert found() == [("book", 2, 80), ("gymnastics", 1, 30)]  # a third of the rows with gym have a rule already
    assert found(20, 60) == [("book", 2, 80), ("gym", 2, 80)]
    assert found(1, 60) == [("book", 2, 80)]
    assert keywords.keyword_suggestions(staged.limit(0), rules).count() == 0
