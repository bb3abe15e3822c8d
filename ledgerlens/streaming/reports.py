"""Report every statement file as it lands, polled each minute.

A Structured Streaming query over the landing folder's listing (for a real
folder: ``readStream.format("binaryFile")``) runs a report job, such as
:func:`~ledgerlens.plans.report_batch.folder_reports`, on each micro-batch of new files. Progress lives in the checkpoint;
reported paths live in the report table, and each batch skips paths that
an earlier batch already reported, so a file is reported once even when it
reappears or a batch is retried after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.session import read_if_written

POLL_INTERVAL = "1 minute"


def _reported_before(spark: SparkSession, rows_dir: str, epoch: int) -> DataFrame | None:
    done = read_if_written(spark, rows_dir)
    return None if done is None else done.filter(F.col("epoch") < F.lit(epoch)).select("path")


def start_report_stream(files_stream: DataFrame, report: Callable[[DataFrame, str], DataFrame], out_dir: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the report stream.

    ``files_stream`` is a streaming listing (path, modification_time, length,
    content); ``report(new_files, folder)`` writes the reports of new files below
    ``folder`` and returns one row per file, with its path. Report rows go to
    ``out_dir/rows/epoch=N`` and report datasets to ``out_dir/reports/epoch=N``;
    a retried epoch overwrites its own folders.
    """
    spark = files_stream.sparkSession

    def report_batch(batch: DataFrame, epoch: int) -> None:
        new = batch.dropDuplicates(["path"])
        before = _reported_before(spark, f"{out_dir}/rows", epoch)
        if before is not None:
            new = new.join(before, "path", "left_anti")
        report(new, f"{out_dir}/reports/epoch={epoch}").write.mode("overwrite").parquet(f"{out_dir}/rows/epoch={epoch}")

    writer = files_stream.writeStream.foreachBatch(report_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()


def reported(spark: SparkSession, out_dir: str) -> DataFrame:
    """All report rows written so far."""
    return spark.read.parquet(f"{out_dir}/rows").drop("epoch")
