"""The scheduled and the streamed warehouse runs against the replayed state, and
what they must not do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from conftest import spark_rows
from ledgerlens.functions import categories
from ledgerlens.operators import incremental, quality
from ledgerlens.operators.warehouse import categorised_transactions, rule_change_impact, stage_transactions
from ledgerlens.plans.kept_warehouse import KeptWarehouse
from ledgerlens.plans.warehouse_jobs import DataQualityError, WarehouseTables, build_marts, explanations, mart_questions, mart_sql
from ledgerlens.session import read_if_written
from ledgerlens.sources.rules import load_category_rules
from ledgerlens.sources.tables import RAW_TRANSACTIONS, read_table
from ledgerlens.streaming.warehouse import start_warehouse_stream


FACT = ["statement_id", "seq", "_loaded_at", "transaction_id", "category", "is_anomaly", "inserted_at"]


def replayed(raw, rules):
    return incremental.replay_fact_increments(raw, rules), incremental.replay_history(raw, rules)


def same_tables(kept, raw, rules):
    """Facts and history equal a replay, and the marts and tests those of a rebuild on the same facts."""
    facts, history = replayed(raw, rules)
    assert spark_rows(kept.fact(), FACT) == spark_rows(facts, FACT)
    assert spark_rows(kept.history()) == spark_rows(history)
    rows = categorised_transactions(stage_transactions(raw), rules)
    rebuilt = build_marts(rows, rows, facts.drop("inserted_at")).as_dict()
    for name, df in kept.tables().as_dict().items():
        assert name == "fact" or spark_rows(df, rebuilt[name].columns) == spark_rows(rebuilt[name]), name
    assert spark_rows(kept.quality_report()) == spark_rows(quality.quality_report(rebuilt))
    assert spark_rows(kept.explanations()) == spark_rows(explanations(facts))


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return read_table(spark, sf001, "raw_transactions"), load_category_rules(read_table(spark, sf001, "category_rules"))


def test_daily_runs_match_replay(spark, ledger, tmp_path):
    raw, rules = ledger
    days = sorted(r[0] for r in raw.select(F.to_date("_loaded_at")).distinct().collect())[:3]
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    for day in days:
        kept.append(raw.filter(F.to_date("_loaded_at") == F.lit(day)), name=str(day))
        try:
            kept.refresh(rules, fail_on_test_failure=True)
        except DataQualityError:
            assert not kept.quality_report().where("failures > 0").isEmpty()
    same_tables(kept, raw.filter(F.to_date("_loaded_at") <= F.lit(days[-1])), rules)


def test_kept_tables_are_stored_with_zstd(spark, ledger, tmp_path):
    raw, rules = ledger
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    kept.append(raw.limit(50))
    kept.refresh(rules)
    for name in ("raw", "staged", "seen", "fact"):
        files = [p.name for p in (tmp_path / "warehouse" / name).rglob("*.parquet")]
        assert files and all(f.endswith(".zstd.parquet") for f in files), name


def test_parts_in_any_order_and_repeats_match_replay(spark, ledger, tmp_path):
    """Years in three parts that cut through days, the oldest last, and everything once more."""
    raw, rules = ledger
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    part = F.when(F.col("_loaded_at") < "2024-06-01", 3).when(F.pmod(F.xxhash64("statement_id"), F.lit(2)) == 0, 1).otherwise(2)
    for k in (1, 2, 3):
        assert kept.append(raw.where(part == k), name=str(k)) and not kept.append(raw, name=str(k))
        assert kept.refresh(rules) and not kept.refresh(rules)
    same_tables(kept, raw, rules)
    before = kept.fact().count()
    kept.append(raw.withColumn("_loaded_at", F.col("_loaded_at") + F.expr("interval 900 days")))
    assert kept.refresh(rules, with_marts=False) and kept.fact().count() == before
    assert kept.raw().count() == 2 * raw.count()


def test_a_run_reads_what_its_loads_need(spark, ledger, tmp_path):
    """The rows that a run stages are those of its own loads and of the run before."""
    raw, rules = ledger
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    last = raw.agg(F.max(F.to_date("_loaded_at"))).first()[0]
    kept.append(raw.where(F.to_date("_loaded_at") < F.lit(last)))
    kept.refresh(rules, with_marts=False)
    kept.append(raw.where(F.to_date("_loaded_at") == F.lit(last)))
    kept.refresh(rules, with_marts=False)
    staged = spark.read.parquet(f"{kept.path}/staged").groupBy("version").count().orderBy("count").collect()
    days = sorted((r[0] for r in raw.select(F.to_date("_loaded_at")).distinct().collect()))[-2:]
    assert staged[0]["count"] <= raw.where(F.to_date("_loaded_at").isin(days)).count() < staged[1]["count"] / 2


def test_an_append_or_a_run_that_fails_leaves_nothing(spark, ledger, tmp_path, monkeypatch):
    raw, rules = ledger
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    kept.append(raw.limit(100))
    kept.refresh(rules)
    facts = spark_rows(kept.fact())
    broken = raw.withColumn("narration", F.when(F.col("seq") == 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("narration")))
    with pytest.raises(Exception):
        kept.append(broken.repartition(8))
    assert kept.raw().count() == 100 and kept.loads().agg(F.sum("loaded_rows")).first()[0] == 100
    kept.append(raw)
    monkeypatch.setattr("ledgerlens.plans.kept_warehouse.explanations", lambda fact: fact.select(F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception):
        kept.refresh(rules)
    assert spark_rows(kept.fact()) == facts
    monkeypatch.undo()
    assert kept.refresh(rules)
    same_tables(kept, raw.unionByName(raw.limit(100)), rules)


def test_categories_do_not_depend_on_the_number_of_rules(spark):
    """A rule without a category decides too, with one rule and with many made-up ones."""
    rows = spark.createDataFrame([(1, "Big SHOP", 0.0), (2, "salary", 5.0), (3, "x", 5.0), (4, None, None)],
                                 "k int, narration string, credit double")
    few = [(1, 1, 1, None, "shop", False), (2, 2, 1, "Pay", "salary", True)]
    many = few + [(k, k, 9, "Other", f"word{k}", False) for k in range(3, 10_003)]
    schema = "rule_rank long, line_no long, priority long, category string, keyword string, requires_credit boolean"
    want = {1: None, 2: "Pay", 3: "Other Income", 4: "Other Expense"}
    for rules in (few, many):
        table = spark.createDataFrame(rules, schema)
        assert dict(categories.categorise(rows, table, "narration", "credit").select("k", "category").collect()) == want
        pairs = categories.keyword_matches(rows, table, "narration", "credit").select("k", "line_no").collect()
        assert sorted(map(tuple, pairs)) == [(1, 1), (2, 2)]


def test_stream_of_partial_days_equals_the_replay(spark, tmp_path):
    """Loads of one day that arrive in two batches, with rows that differ in their balance only."""
    at = dt.datetime(2025, 3, 1, 9)
    fields = [f.name for f in RAW_TRANSACTIONS]
    row = lambda seq, balance, hours: tuple({
        "account_id": "a", "statement_id": f"s{hours}", "seq": seq, "txn_date": at.date(), "narration": "fee", "ref_no": "",
        "value_date": at.date(), "debit": 10.0, "credit": 0.0, "balance": balance, "bank_name": "SBI",
        "statement_period_start": at.date(), "statement_period_end": at.date(), "_loaded_at": at + dt.timedelta(hours=hours)}[f] for f in fields)
    rules = spark.createDataFrame([(1, 1, 1, "Fees", "fee", False)],
                                  "rule_rank long, line_no long, priority long, category string, keyword string, requires_credit boolean")
    inbox = str(tmp_path / "inbox")
    for k, rows in enumerate(([row(1, 90.0, 0)], [row(2, 80.0, 1)], [row(3, 70.0, 30)])):
        spark.createDataFrame(rows, RAW_TRANSACTIONS).write.parquet(f"{inbox}/part-{k}")
        stream = spark.readStream.schema(RAW_TRANSACTIONS).parquet(f"{inbox}/*/*.parquet")
        start_warehouse_stream(stream, rules, str(tmp_path / "w"), str(tmp_path / "c"), available_now=True).awaitTermination()
    columns = ["statement_id", "seq", "transaction_id", "is_anomaly", "inserted_at"]
    want = incremental.replay_fact_increments(spark.read.parquet(f"{inbox}/*"), rules)
    assert want.count() == 2 and spark_rows(KeptWarehouse(spark, str(tmp_path / "w")).fact(), columns) == spark_rows(want, columns)


def test_history_keeps_a_merchant_without_category(spark, ledger, tmp_path):
    raw, _ = ledger
    rules = spark.createDataFrame([(1, 1, 1, None, "", False)],
                                  "rule_rank long, line_no long, priority long, category string, keyword string, requires_credit boolean")
    kept = KeptWarehouse(spark, str(tmp_path / "warehouse"))
    row = raw.where("narration is not null").limit(1)
    for day in range(3):
        kept.append(row.withColumn("_loaded_at", F.expr(f"timestamp'2025-03-0{day + 1} 00:00:00'")).withColumn("balance", F.lit(float(day))))
        kept.refresh(rules, with_marts=False)
    assert [tuple(r)[1:] for r in kept.history().collect()] == [(None, dt.datetime(2025, 3, 2), None)]


def test_read_errors_are_not_empty_tables(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken")).count()


def test_mart_questions_only_read_marts(spark, tmp_path):
    one = spark.range(150).selectExpr("cast(id as string) transaction_id")
    tables = WarehouseTables(*[one] * 6)
    one.write.parquet(str(tmp_path / "secret"))
    one.createOrReplaceTempView("elsewhere")
    assert mart_sql(tables, "WITH f AS (SELECT * FROM fct_transactions) SELECT * FROM f;").count() == 100
    for text in (f"WITH f AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM f",
                 f"SELECT * FROM parquet.`{tmp_path}/secret`", "SELECT * FROM elsewhere", "DROP VIEW elsewhere",
                 "SELECT (SELECT max(transaction_id) FROM elsewhere) FROM dim_date"):
        with pytest.raises((ValueError, ParseException)):
            mart_sql(tables, text)
    assert not (tmp_path / "out").exists()


def test_with_names_count_only_in_their_scope(spark, tmp_path):
    one = spark.range(3).selectExpr("cast(id as string) transaction_id")
    tables = WarehouseTables(*[one] * 6)
    one.createOrReplaceTempView("hidden")
    answered = ["WITH a AS (SELECT * FROM dim_date), b AS (SELECT * FROM a) SELECT * FROM B",
                "with hidden as (select 1 as x) select * from hidden",
                "(SELECT * FROM FCT_Transactions) -- all of them", "/* both */ SELECT * FROM dim_date WHERE EXISTS (SELECT 1 FROM dim_merchant)",
                "WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r WHERE n < 3) SELECT * FROM r",
                "SELECT 1 AS a, 2 AS a"]
    rejected = ["WITH hidden AS (SELECT * FROM hidden) SELECT * FROM hidden",
                "WITH a AS (SELECT * FROM b), b AS (SELECT 1) SELECT * FROM a",
                "SELECT * FROM (WITH hidden AS (SELECT 1) SELECT * FROM hidden) JOIN hidden",
                "SELECT (WITH a AS (SELECT 1 AS x) SELECT x FROM a) FROM a", "SELECT * FROM dim_date WHERE 1 IN (SELECT 1 FROM hidden)",
                "SELECT * FROM default.dim_date", "SELECT 1) UNION ALL (SELECT 1 FROM hidden", "TABLE dim_date", "SELECT 1; DROP VIEW hidden",
                "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "", "SET x = 1", "CACHE TABLE c AS SELECT 1"]
    found = mart_questions(tables, [(k, q) for k, q in enumerate(answered + rejected + ["SELECT 1 / 0", answered[0]])], str(tmp_path)).collect()
    statuses = {r["question_id"]: r["status"] for r in found}
    wrong = [(q, statuses[k]) for k, q in enumerate(answered + rejected) if statuses[k] != ("answered" if q in answered else "rejected")]
    assert not wrong and [r["status"] for r in found[-2:]] == ["error", "answered"] and found[0]["row_count"] == 3
    rows = spark.read.parquet(str(tmp_path)).where("question_id = 0").collect()
    assert sorted(r["row"] for r in rows) == [f'{{"transaction_id":"{k}"}}' for k in range(3)]


def test_rule_changes_equal_two_categorisations(spark, ledger):
    """Rules added, removed, edited and put in another order; the narrations are real, the edits made up."""
    raw, rules = ledger
    staged = stage_transactions(raw)
    rows = rules.orderBy("rule_rank").collect()
    lists = {"same": rows, "removed": rows[5:], "moved": rows[::-1], "edited": [r if k % 7 else type(r)(**{**r.asDict(), "category": None}) for k, r in enumerate(rows)]}
    for name, edited in lists.items():
        after = spark.createDataFrame([(k, *tuple(r)[1:]) for k, r in enumerate(edited)], rules.schema)
        both = categories.categorise(categories.categorise(staged, rules, "narration", "credit_amount", "a"), after, "narration", "credit_amount", "b")
        want = (both.where("not a <=> b").groupBy("account_id", F.col("a").alias("old_category"), F.col("b").alias("new_category"))
                .agg(F.count("*").alias("txn_count"), F.sum("debit_amount").alias("debit_amount"), F.sum("credit_amount").alias("credit_amount")))
        got = spark_rows(rule_change_impact(staged, rules, after))
        assert got == spark_rows(want) and bool(got) == (name != "same")
