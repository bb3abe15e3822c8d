"""Plan shape: no Python in the hot path, no single-partition exchange, and
results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from conftest import spark_rows
from ledgerlens import jobs
from ledgerlens.operators import incremental, warehouse

MAIN_JOBS = ["extract_transactions", "clean_and_enrich", "statement_summary", "stage_transactions",
             "fact_transactions", "fact_incremental", "merchant_category_history", "agg_monthly_summary",
             "top_merchants_warehouse", "dominant_category", "reload_audit", "statement_digest"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only global aggregates may gather, and only their partial results.
            assert "HashAggregate(keys=[]" in lines[i + 1], line


@pytest.mark.parametrize("name", ["extract_transactions", "fact_incremental", "top_merchants"])
def test_partition_count_does_not_change_results(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, sf001)
        a_rows = spark_rows(a)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b_rows = spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a_rows == b_rows


@pytest.mark.parametrize("name", ["fact_incremental", "merchant_category_history", "statement_rejects",
                                  "check_freshness"])
def test_session_time_zone_does_not_change_results(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc_rows = spark_rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other_rows = spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc_rows == other_rows


def test_facts_are_not_shuffled_by_transaction_id(spark, sf001):
    raw, rules = jobs._raw(spark, sf001), jobs._rules(spark, sf001)
    assert "hashpartitioning(transaction_id" not in _plan(incremental.replay_fact_increments(raw, rules))


def test_staged_rows_are_shuffled_once_to_look_up_seen_ones(spark, sf001):
    """One shuffle for the raw rows, whose copies are removed, and one for the keys seen."""
    seen = spark.createDataFrame([("k",)], "load_key string")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = jobs._raw(spark, sf001).withColumn("load_key", warehouse.load_key())
        plan = _plan(warehouse.stage_transactions(raw, "load_key", key=["load_key"]).join(seen, "load_key", "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert plan.count("Exchange hashpartitioning") == 2
