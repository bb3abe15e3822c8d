"""Shared fixtures: one local Spark session, the input folders, DuckDB views."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1] / "ledgerlens"
TABLES = ["statement_files", "page_text", "statement_words", "statement_cells", "raw_transactions",
          "category_rules", "bank_layouts"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (SparkSession.builder.master("local[*]").appName("ledgerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return str(data_dir / "sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def sql_text(name: str) -> str:
    return next(PACKAGE.rglob(f"{name}.sql")).read_text()


class Approx(float):
    """A float that equals another within a relative 1e-9 (absolute 1e-9)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def normal(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, (float, Decimal)) and not isinstance(v, bool):
        return Approx(float(v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(normal(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in t))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    return rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
