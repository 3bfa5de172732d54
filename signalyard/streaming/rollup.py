"""An hourly summary of the record stream: records and active devices per device type and signal.

The state counts records per device and hour, so distinct devices are exact and a late record
corrects its own hour. Each batch stores the counts it changed; the summary adds them up.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.streaming.batches import ChangeLog
from signalyard.streaming.state import store_changes

HOUR_MS = 3_600_000
HOURLY = ["hour_start_ms", "devType", "signal"]


def _counts(spark: SparkSession, root: str) -> ChangeLog:
    key = [*HOURLY, "devID"]
    return ChangeLog(spark, root, key, "hour_start_ms bigint, devType string, signal string, devID string, n_records bigint")


def start_hourly_rollup(
    decoded: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Keep the counts behind :func:`hourly_summary` up to date. Negative times belong to no hour."""
    hour = F.expr(f"timestamp div {HOUR_MS} * {HOUR_MS}").alias("hour_start_ms")
    counts = decoded.where("timestamp >= 0").groupBy(hour, "devType", "signal", "devID").agg(F.count("*").alias("n_records"))
    return store_changes(counts, partial(_counts, root=root), checkpoint, trigger, name or f"hourly-{root}")


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, device type and signal: records and distinct devices so far."""
    return _counts(spark, root).read().groupBy(*HOURLY).agg(F.sum("n_records").alias("n_records"), F.count("*").alias("n_devices"))
