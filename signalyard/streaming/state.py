"""Per-device state kept up to date by a streaming aggregation.

The aggregation state (count, first and last time, last signal) lives in
Spark's checkpointed state store, so it survives restarts. Each micro-batch
emits only the devices it changed (update mode), and only these are written:
the device table is a log of changes, folded together now and then
(:class:`signalyard.streaming.batches.ChangeLog`). A replayed batch is exact.
Partial aggregation runs before the shuffle, so a hot device costs one row
per task, not all its records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.streaming.batches import ChangeLog
from signalyard.streaming.outputs import stream_writer

DEVICE_KEY = ["devType", "devID"]
DEVICE_STATE_SCHEMA = (
    "devType string, devID string, n_rows bigint, first_ts bigint, last_ts bigint, last_signal string"
)


def device_summary(decoded: DataFrame) -> DataFrame:
    """Per device: rows, first and last device time, and the signal of the last row.

    Ties on the last time go to the greatest (topic, partition, offset);
    strings compare by code point.
    """
    last = F.max(F.struct("timestamp", "topic", "partition", "offset", "signal"))
    agg = decoded.groupBy(*DEVICE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        last.alias("last"),
    )
    return agg.select(*DEVICE_KEY, "n_rows", "first_ts", "last_ts", F.col("last.signal").alias("last_signal"))


def device_table(spark: SparkSession, root: str) -> ChangeLog:
    """The stored device table under ``root``."""
    return ChangeLog(spark, root, DEVICE_KEY, DEVICE_STATE_SCHEMA)


def start_device_last_seen(
    decoded: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start the per-device upsert job over a stream decoded with header time and position."""
    summary = device_summary(decoded)
    return store_changes(summary, partial(device_table, root=root), checkpoint, trigger, name or f"device-last-seen-{root}")


def store_changes(
    changes: DataFrame, table: Callable[[SparkSession], ChangeLog], checkpoint: str, trigger: dict | None, name: str
) -> StreamingQuery:
    """Write what each batch of a stream in update mode changed to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The changed rows are used twice (emptiness, writing); keep them
        # rather than update the state again.
        changed = batch.persist()
        try:
            if not changed.isEmpty():
                table(batch.sparkSession).add(batch_id, changed)
        finally:
            changed.unpersist()

    return stream_writer(changes, name, checkpoint, trigger).outputMode("update").foreachBatch(write).start()
