"""A warehouse on disk that every run adds to.

Loads are appended to the raw table; :meth:`KeptWarehouse.refresh` then applies the
daily runs that they belong to. It reads the new loads, the loads of the last run before
them, and what earlier runs left behind: sums per account, counts per merchant and
category, and an index of the rows seen, for the months that occur again. So the work of
a run follows its loads, not the history; only the declared tests and the explanations
read the whole fact table.

Every append and every refresh writes to folders of its own and becomes visible with its
record in ``log``, written last. One that stops halfway leaves nothing that a reader sees,
and can simply be repeated. The last run is always applied again from the state before
it, so that loads of one day may arrive in several parts. One refresh at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.outliers import debit_sums
from ledgerlens.operators import marts, quality
from ledgerlens.operators.incremental import SECONDS_PER_DAY, category_openings, fact_after_runs, validity
from ledgerlens.operators.warehouse import categorised_transactions, load_key, stage_transactions
from ledgerlens.plans.warehouse_jobs import DataQualityError, WarehouseTables, explanations
from ledgerlens.session import read_if_written
from ledgerlens.sources.tables import RAW_TRANSACTIONS, conform

NO_END = (1 << 31) - 1
# State that is summed up over runs: its keys, and how two of its rows become one.
STATES: dict[str, tuple[list[str], dict[str, Callable]]] = {
    "accounts": (["account_id"], {"debit_n": F.sum, "debit_s": F.sum, "debit_q": F.sum}),
    "merchants": (["merchant", "category"], {"n": F.sum, "first_date": F.min, "last_date": F.max}),
    "months": (["account_id", "month"], {"income": F.sum, "expense": F.sum, "txn_count": F.sum}),
    "spend": (["account_id", "category"], {"total_amount": F.sum, "txn_count": F.sum}),
}


def run_number(loaded_at: str) -> Column:
    """The run that first sees a load, as the number of its day since 1970."""
    return (F.floor(F.unix_seconds(F.col(loaded_at)) / SECONDS_PER_DAY) + 1).cast("int")


def new_version() -> str:
    return f"v{uuid.uuid4().hex}"  # never read as a number


class KeptWarehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    # ---- what is committed

    def _log(self, kind: str) -> list[Row]:
        """Records of committed appends ('raw') or refreshes ('runs'), in order."""
        found = read_if_written(self.spark, f"{self.path}/log/{kind}")
        return [] if found is None else sorted(found.collect(), key=lambda r: r["number"])

    def _commit(self, kind: str, number: int, record: str, *values) -> None:
        self.spark.createDataFrame([values], record).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/log/{kind}/number={number}")

    def _written(self, df: DataFrame, name: str, version: str, *partitions: str) -> DataFrame:
        """Write a table's rows of one version. Ids and digests are hexadecimal, which zstd halves and snappy keeps whole."""
        path = f"{self.path}/{name}/version={version}"
        df.write.mode("overwrite").option("compression", "zstd").partitionBy(*partitions).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _rows(self, name: str, before: int = NO_END) -> DataFrame | None:
        """Rows of a table with a ``run``, of runs up to ``before``. A later refresh replaces
        the rows of all runs from its first one on."""
        log, until, valid = self._log("runs"), before, []
        for record in reversed(log):
            if record["first"] < until:
                valid.append((record["version"], until))
                until = record["first"]
        if not valid:
            return None
        folder = f"{self.path}/{name}"
        rows = self.spark.read.option("basePath", folder).parquet(*[f"{folder}/version={v}" for v, _ in valid])
        ends = F.broadcast(self.spark.createDataFrame(valid, "version string, until int"))  # a row for each refresh
        return rows.join(ends, "version").where("run < until").drop("version", "until")

    def _latest(self, name: str) -> DataFrame:
        """A table that each refresh writes whole."""
        return self.spark.read.parquet(f"{self.path}/{name}/version={self._log('runs')[-1]['version']}")

    # ---- loads

    def append(self, rows: DataFrame, name: str | None = None) -> bool:
        """Append loads to the raw table, all or none. ``name`` makes a repeated call harmless:
        loads under a name that is there already are not appended again."""
        log = self._log("raw")
        if name is not None and any(r["name"] == name for r in log):
            return False
        version = new_version()
        written = self._written(conform(rows, RAW_TRANSACTIONS), "raw", version)
        self._written(written.groupBy("statement_id", "_loaded_at").agg(F.count(F.lit(1)).alias("loaded_rows")), "loads", version)
        runs = written.agg(F.min(run_number("_loaded_at")), F.max(run_number("_loaded_at"))).first()
        self._commit("raw", len(log), "version string, name string, first int, last int", version, name, *runs)
        return True

    def raw(self, first: int = 0) -> DataFrame:
        """All appended rows that run ``first`` or a later one sees first."""
        paths = [f"{self.path}/raw/version={r['version']}" for r in self._log("raw") if r["last"] is not None and r["last"] >= first]
        reader = self.spark.read.schema(RAW_TRANSACTIONS)
        rows = reader.parquet(*paths) if paths else self.spark.createDataFrame([], RAW_TRANSACTIONS)
        return rows.where(run_number("_loaded_at") >= first) if first else rows

    def loads(self) -> DataFrame:
        """statement_id, _loaded_at and loaded_rows of every load that was appended."""
        paths = [f"{self.path}/loads/version={r['version']}" for r in self._log("raw")]
        kinds = "statement_id string, _loaded_at timestamp, loaded_rows long"
        return self.spark.read.schema(kinds).parquet(*paths) if paths else self.spark.createDataFrame([], kinds)

    # ---- runs

    def refresh(self, rules: DataFrame, with_marts: bool = True, fail_on_test_failure: bool = False) -> bool:
        """Apply all loads that were appended since the last refresh; False if there are none.

        Inserts unseen facts, opens and closes category history and, ``with_marts``, rebuilds
        dimensions, aggregates and explanations and evaluates the declared tests. With
        ``fail_on_test_failure``, a failed test raises :class:`DataQualityError` once all is
        written. Rows keep the category that the rules gave them when they were loaded.
        """
        loads, runs = self._log("raw"), self._log("runs")
        new = [r for r in loads[runs[-1]["loads"] if runs else 0:] if r["first"] is not None]
        if not new:
            return False
        # The state before a run holds as long as no later refresh went further back.
        first, usable, base = min(r["first"] for r in new), NO_END, None
        for record in reversed(runs):
            if record["last"] <= min(first, usable):
                base = record
                break
            usable = min(usable, record["first"])
        start, last = base["last"] if base else 0, max(r["last"] for r in loads if r["last"] is not None)
        version = new_version()

        # Copies are removed by the key that seen rows are looked up by, so rows are shuffled once for both.
        raw = self.raw(start).withColumn("load_key", load_key())
        staged = stage_transactions(raw, "load_key", key=["load_key"])
        seen = self._rows("seen", start) if base else None
        if seen is not None:
            months = [r[0] for r in raw.select(F.trunc("txn_date", "month")).distinct().collect()]
            seen = seen.where(F.col("month").isin(months) | F.col("month").isNull())
            staged = staged.join(seen.select("load_key"), "load_key", "left_anti")
        rows = self._written(categorised_transactions(staged, rules)
                             .withColumn("run", run_number("_loaded_at")), "staged", version)
        self._written(rows.select("load_key", "transaction_id", "run", F.trunc("txn_date", "month").alias("month")), "seen", version, "month")

        def state(name: str, sums: DataFrame) -> DataFrame:
            """Add ``sums``, those before the last run and over it apart, to earlier ones; returns those of all runs."""
            keys, merge = STATES[name]
            kinds = dict(sums.dtypes)
            summed = lambda df, *by: df.groupBy(*by).agg(*[f(c).cast(kinds[c]).alias(c) for c, f in merge.items()])
            if base:
                sums = summed(sums.unionByName(earlier(name)), *keys, "last_run")
            return summed(self._written(sums, f"state/{name}", version), *keys)

        def earlier(name: str) -> DataFrame | None:
            if base:
                return self.spark.read.parquet(f"{self.path}/state/{name}/version={base['version']}").where("not last_run")

        facts = fact_after_runs(rows, earlier_ids=None if seen is None else seen.select("transaction_id"), earlier_sums=earlier("accounts"))
        facts = self._written(facts.withColumn("run", (F.unix_seconds("inserted_at") / SECONDS_PER_DAY).cast("int")), "fact", version)
        of_last = lambda df: df.withColumn("last_run", F.col("run") == last)
        state("accounts", of_last(rows).groupBy("account_id", "last_run").agg(*debit_sums("debit_amount")))
        openings = category_openings(rows, earlier("merchants"))
        self._written(openings.withColumn("run", (F.unix_seconds("valid_from") / SECONDS_PER_DAY).cast("int")), "history", version)
        merchants = state("merchants", marts.merchant_totals(of_last(rows), "last_run"))
        months = state("months", marts.month_totals(of_last(facts), "last_run"))
        spend = state("spend", marts.category_totals(of_last(facts), "last_run"))
        commit = lambda: self._commit("runs", len(runs), "version string, first int, last int, loads int", version, start, last, len(loads))
        if not with_marts:
            commit()
            return True
        dates = marts.dim_date(merchants.select(F.explode(F.array("first_date", "last_date")).alias("txn_date")))
        categories = marts.dim_category(merchants)
        tables = {"dim_date": dates, "dim_merchant": marts.merchants_of_totals(merchants), "dim_category": categories}
        tables = {name: self._written(df, f"marts/{name}", version) for name, df in tables.items()}
        tables["agg_monthly_summary"] = self._written(marts.agg_monthly_summary(months, tables["dim_date"]), "marts/agg_monthly_summary", version)
        tables["agg_category_spend"] = self._written(marts.agg_category_spend(spend, tables["dim_category"]), "marts/agg_category_spend", version)
        older = self._rows("fact", start)
        fact = facts if older is None else older.unionByName(facts)
        self._written(explanations(fact), "explanations", version)
        report = self._written(quality.quality_report({"fact": fact, **tables}), "quality_report", version)
        commit()
        if fail_on_test_failure and not report.where("failures > 0").isEmpty():
            raise DataQualityError("declared tests failed; see quality_report")
        return True

    # ---- tables

    def fact(self) -> DataFrame:
        """The fact table: a row keeps the flag and category that it was inserted with."""
        return self._rows("fact").drop("run")

    def history(self) -> DataFrame:
        """Each merchant's dominant category over time. Rows on disk never change: valid_to
        follows from the merchant's next row."""
        return validity(self._rows("history"))

    def tables(self) -> WarehouseTables:
        """The fact, the dimensions and the aggregates after the last refresh with marts."""
        names = ["dim_date", "dim_merchant", "dim_category", "agg_monthly_summary", "agg_category_spend"]
        return WarehouseTables(self.fact(), *[self._latest(f"marts/{name}") for name in names])

    def explanations(self) -> DataFrame:
        return self._latest("explanations")

    def quality_report(self) -> DataFrame:
        return self._latest("quality_report")
