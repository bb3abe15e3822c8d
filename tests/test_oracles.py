"""Queries with a stated SQL result, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs

from conftest import duck, duck_rows, spark_rows, sql_text

ORACLE_QUERIES = ["statement_scan", "statement_admission", "statement_rejects", "category_rules_load",
                  "dedupe_loads", "reload_audit", "check_freshness", "lines_by_grid", "detect_bank",
                  "surrogate_key", "dim_date", "normalise_amounts",
                  "account_cash_flow", "statement_coverage", "balance_breaks"]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    root = str(data_dir / scale)
    df = getattr(jobs, name)(spark, root)
    columns = df.columns
    assert spark_rows(df, columns) == duck_rows(duck(root), sql_text(name), columns)
