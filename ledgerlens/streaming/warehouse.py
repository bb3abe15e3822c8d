"""Feed arriving statement loads into the kept warehouse as a restartable stream.

Each micro-batch is appended under its own name and then applied as a change to the kept
tables (see :class:`~ledgerlens.plans.kept_warehouse.KeptWarehouse`). A batch that is
repeated after a failure is not appended twice, and loads of one day may arrive in
several batches: facts equal those of a single daily run however they are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.kept_warehouse import KeptWarehouse

POLL_INTERVAL = "1 minute"


def start_warehouse_stream(raw_stream: DataFrame, rules: DataFrame, warehouse: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Start the stream that keeps the warehouse in the folder ``warehouse`` up to date."""
    kept = KeptWarehouse(raw_stream.sparkSession, warehouse)

    def load_batch(batch: DataFrame, epoch: int) -> None:
        kept.append(batch, name=f"{checkpoint} {epoch}")
        kept.refresh(rules)

    writer = raw_stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()
