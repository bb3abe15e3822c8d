"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.session import new_path, stored

__all__ = ["components", "id_hash", "map_texts", "new_path", "numbered", "stored"]


def map_texts(df: DataFrame, function, schema: str, rows: int = 1_000) -> DataFrame:
    """``df.mapInArrow`` with at most ``rows`` rows in a batch, as whole texts take much memory.

    Spark reads the batch size when the job runs, so it stays lowered in the session.
    """
    conf, size = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(size)) <= rows:
        conf.set(size, rows)
    return df.mapInArrow(function, schema)


def id_hash(*ids: str) -> Column:
    return F.xxhash64(*[F.col(c) for c in ids])


def numbered(df: DataFrame, group: str, ids: list[str], rows: int, name: str,
             rows_per_bucket: int = 2_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    A group may hold most of the table, so no task sorts a whole group: rows are
    dealt into hash buckets, numbered there, and shifted by the sizes of the
    group's earlier buckets. ``rows`` is the table's row count.
    """
    buckets = rows // rows_per_bucket + 1
    dealt = df.withColumn("__bucket", F.pmod(id_hash(*ids), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
              .select(group, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift")))
    within = Window.partitionBy(group, "__bucket").orderBy(*ids)
    return (dealt.withColumn("__place", F.row_number().over(within) - 1)
            .join(shifts, [group, "__bucket"])
            .withColumn(name, F.col("__shift") + F.col("__place"))
            .drop("__bucket", "__place", "__shift"))
