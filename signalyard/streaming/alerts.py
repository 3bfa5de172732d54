"""Alerts for devices that send one signal too often in a day.

Of each device and day the state holds the number of signals and the smallest few times, as many as
the threshold asks for; that stays small whatever a device sends. Tasks combine their rows first,
so a hot device costs a row per Arrow batch in the shuffle. Late records change their own day's
alert, however late they come, so days are never dropped from the state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signalyard.operators.filter import filter_signal
from signalyard.streaming.batches import ChangeLog
from signalyard.streaming.state import store_changes

DAY_MS = 86_400_000
ALERT_KEY = ["devType", "devID", "day_start_ms"]
ALERT_SCHEMA = "devType string, devID string, day_start_ms bigint, n_rows bigint, reached_ts bigint"
COMBINED = "devType string, devID string, day_start_ms bigint, n_rows bigint, earliest array<bigint>"
# Devices share a state by day and hash, as each state costs a call in Python. A batch writes the states it touches.
DEVICE_GROUPS = 256
STATE = "types array<string>, ids array<string>, counts array<bigint>, times array<bigint>"


def _combine(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """One row per device and day of each batch: the number of signals, and the earliest ``threshold`` times."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by("timestamp").group_by(ALERT_KEY, use_threads=False)
        found = rows.aggregate([("timestamp", "list")])
        times = found["timestamp_list"].to_pylist()
        columns = [*(found[c].combine_chunks() for c in ALERT_KEY), pa.array(map(len, times), pa.int64())]
        earliest = pa.array([t[:threshold] for t in times], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*columns, earliest], [*ALERT_KEY, "n_rows", "earliest"])


def _count(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState, threshold: int) -> Iterator[pd.DataFrame]:
    """Adds new signals to the state of a day's group of devices; returns the alerts of those that have enough."""
    types, ids, counts, times = state.get if state.exists else ([], [], [], [])
    known, at = {}, 0
    for *device, count in zip(types, ids, counts, strict=True):
        held = min(count, threshold)
        known[tuple(device)] = count, times[at : at + held]
        at += held
    changed = set()
    for part in parts:
        for *device, n, earliest in zip(*(part[c].tolist() for c in ("devType", "devID", "n_rows", "earliest")), strict=True):
            count, before = known.get(device := tuple(device), (0, []))
            known[device] = count + n, sorted([*before, *earliest.tolist()])[:threshold]
            changed.add(device)
    counts, times = [n for n, _ in known.values()], [t for _, earliest in known.values() for t in earliest]
    state.update(([d[0] for d in known], [d[1] for d in known], counts, times))
    alerts = [(*d, key[0], known[d][0], known[d][1][-1]) for d in changed if known[d][0] >= threshold]
    if alerts:
        yield pd.DataFrame(alerts, columns=[*ALERT_KEY, "n_rows", "reached_ts"])


def signal_alerts(decoded: DataFrame, signal: str, threshold: int) -> DataFrame:
    """A stream, in update mode, of alerts that are new or changed. See :func:`start_signal_alerts`."""
    if threshold < 1:
        raise ValueError("the threshold is one signal or more")
    day = F.expr(f"timestamp div {DAY_MS} * {DAY_MS}").alias("day_start_ms")
    rows = filter_signal(decoded, signal).where("timestamp >= 0").select("devType", "devID", day, "timestamp")
    return (
        rows.mapInArrow(partial(_combine, threshold=threshold), COMBINED)
        .withColumn("devices", F.pmod(F.xxhash64("devType", "devID"), F.lit(DEVICE_GROUPS)))
        .groupBy("day_start_ms", "devices")
        .applyInPandasWithState(partial(_count, threshold=threshold), ALERT_SCHEMA, STATE, "update", GroupStateTimeout.NoTimeout)
    )


def alert_table(spark: SparkSession, root: str) -> ChangeLog:
    """The stored alerts under ``root``."""
    return ChangeLog(spark, root, ALERT_KEY, ALERT_SCHEMA)


def start_signal_alerts(
    decoded: DataFrame, root: str, checkpoint: str, signal: str, threshold: int,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Raise an alert for each device and UTC day with ``threshold`` rows of exactly ``signal`` or more.

    An alert is stored by the batch that reaches the threshold and updated as
    more records arrive: ``n_rows`` is their number so far, ``reached_ts`` the
    time of the one that reached it, in order of time. Negative times count for
    no day.
    """
    alerts = signal_alerts(decoded, signal, threshold)
    return store_changes(alerts, partial(alert_table, root=root), checkpoint, trigger, name or f"alerts-{root}")
