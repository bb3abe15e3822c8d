"""The fact table and the merchant category history as daily runs leave them.

A run happens at 00:00 UTC after each UTC day that holds a load, and sees the rows
loaded before that instant. Any number of runs is computed in one distributed plan:
because the staged row of a transaction is its earliest load, it first becomes visible
at ``day(_loaded_at) + 1 day`` and never changes after, so:

- a staged row is inserted iff its run is the earliest among the staged rows that share
  its transaction_id, with ``inserted_at`` that run;
- its flag uses the account's debit statistics over the staged rows of runs up to its
  own, from running sums per (account, run);
- a merchant's dominant category at a run is the best (count, name) over running
  counts per category; history rows open where it changes.

Each function takes all rows, or only those of later runs together with what earlier
runs left behind (ids, sums, counts). Windows run over one row per account, or per
merchant and category, and run, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.warehouse import FACT_COLUMNS, FACT_Z, categorised_transactions, stage_transactions
from ledgerlens.functions.keys import name_key
from ledgerlens.functions.outliers import debit_sums, is_unusual
from ledgerlens.session import broadcast_if_small, stored

INCREMENTAL_COLUMNS = ["statement_id", "seq", "_loaded_at", "transaction_id", "account_id", "txn_date",
                       "merchant", "debit_amount", "credit_amount", "category", "is_anomaly", "inserted_at"]


SECONDS_PER_DAY = 86_400
LATE_BROADCAST_MAX = 500_000  # transaction ids that occur in several runs; with more, rows are shuffled by id


def run_instant(loaded_at) -> F.Column:
    """The daily run that first sees a load: 00:00 UTC of the next day.

    Computed on epoch seconds, so it does not depend on the session time zone.
    """
    day = F.floor(F.unix_seconds(loaded_at) / F.lit(SECONDS_PER_DAY))
    return F.timestamp_seconds((day + 1) * F.lit(SECONDS_PER_DAY))


def replay_fact_increments(raw: DataFrame, rules: DataFrame, z: float = FACT_Z) -> DataFrame:
    """The fact table after every daily run, with inserted_at."""
    return fact_after_runs(stored(categorised_transactions(stage_transactions(raw), rules), "categorised"), z)


def fact_after_runs(categorised: DataFrame, z: float = FACT_Z, earlier_ids: DataFrame | None = None,
                    earlier_sums: DataFrame | None = None) -> DataFrame:
    """The facts that the runs of these stored rows insert (the rows are read several times).

    ``earlier_ids`` holds the transaction_id of earlier runs' facts, ``earlier_sums`` each
    account's debit sums over earlier runs' rows.
    """
    cat = categorised.withColumn("run_at", run_instant(F.col("_loaded_at")))
    upto = Window.partitionBy("account_id").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["debit_n", "debit_s", "debit_q"]
    per_run = cat.groupBy("account_id", "run_at").agg(*debit_sums("debit_amount"))
    if earlier_sums is not None:  # without a run, they come first
        touched = per_run.select("account_id").distinct()
        per_run = per_run.unionByName(earlier_sums.select("account_id", *sums).join(touched, "account_id", "left_semi"),
                                      allowMissingColumns=True)
    stats = per_run.select("account_id", "run_at", *[F.sum(c).over(upto).alias(c) for c in sums])
    # Few ids occur in several runs, so those are looked up and not every row is shuffled by its id.
    runs = cat.where("run_at is not null").groupBy("transaction_id").agg(F.min("run_at").alias("_until"), F.max("run_at").alias("_last"))
    if earlier_ids is not None:
        known = earlier_ids.select("transaction_id").distinct().withColumn("_known", F.lit(True))
        runs = runs.join(known, "transaction_id", "left").withColumn("_until", F.when(F.col("_known").isNull(), F.col("_until")))
    late = stored(runs.where("_until is null or _until < _last").select("transaction_id", "_until", F.lit(True).alias("_late")), "late-copies")
    inserted = (cat.where("transaction_id is not null and run_at is not null")
                .join(broadcast_if_small(late, LATE_BROADCAST_MAX), "transaction_id", "left")
                .where(F.col("_late").isNull() | (F.col("run_at") == F.col("_until")))
                .join(stats, ["account_id", "run_at"], "left"))
    return inserted.select(
        *[c for c in FACT_COLUMNS if c not in ("merchant_key", "category_key", "is_anomaly")],
        name_key(F.col("merchant")).alias("merchant_key"), name_key(F.col("category")).alias("category_key"),
        is_unusual("debit_amount", z).alias("is_anomaly"), F.col("run_at").alias("inserted_at"))


def replay_history(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """The merchant category history after every daily run."""
    return validity(category_openings(categorised_transactions(stage_transactions(raw), rules)))


def category_openings(categorised: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """merchant, category and valid_from of every history row that the runs of these rows open.

    ``earlier`` holds how many rows (n) earlier runs had for each merchant and category; only
    merchants that occur again are decided again.
    """
    cat = (categorised.filter(F.col("merchant").isNotNull())
           .withColumn("run_at", run_instant(F.col("_loaded_at"))))
    counts = cat.groupBy("merchant", "category", "run_at").agg(F.count(F.lit(1)).alias("n"))
    if earlier is not None:  # without a run, they come first
        touched = counts.select("merchant").distinct()
        counts = counts.unionByName(earlier.select("merchant", "category", "n").join(touched, "merchant", "left_semi"),
                                    allowMissingColumns=True)
    per_cat = Window.partitionBy("merchant", "category").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("cum", F.sum("n").over(per_cat))
    upto = Window.partitionBy("merchant").orderBy("run_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = counts.withColumn("_b", F.min(F.struct((-F.col("cum")).alias("neg"), "category")).over(upto))
    per_run = best.groupBy("merchant", "run_at").agg(F.first(F.col("_b.category")).alias("dominant"))
    order = Window.partitionBy("merchant").orderBy("run_at")
    return (per_run.withColumn("_prev", F.lag(F.struct("dominant")).over(order))
            .filter(F.col("run_at").isNotNull() & (F.col("_prev").isNull() | ~F.col("_prev.dominant").eqNullSafe(F.col("dominant"))))
            .select("merchant", F.col("dominant").alias("category"), F.col("run_at").alias("valid_from")))


def validity(openings: DataFrame) -> DataFrame:
    """History rows: each is valid until the merchant's next one opens (valid_to, NULL for the open row)."""
    order = Window.partitionBy("merchant").orderBy("valid_from")
    return openings.select("merchant", "category", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def sync_fact_schema(existing: DataFrame, new_rows: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Existing fact rows plus new rows, both in the current fact columns:
    columns the old table lacks read as NULL, columns no longer defined are
    dropped."""
    current_types = dict(new_rows.dtypes)
    aligned = []
    for df in (existing, new_rows):
        have = set(df.columns)
        aligned.append(df.select(*[
            (F.col(c) if c in have else F.lit(None)).cast(current_types.get(c, "string")).alias(c)
            for c in columns]))
    return aligned[0].unionByName(aligned[1])
