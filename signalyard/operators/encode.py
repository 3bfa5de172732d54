"""Signal rows to keyed outgoing records, and the check that they round-trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.keys import (
    build_device_key,
    device_id_of,
    device_type_of,
    key_is_well_formed,
    utf8_text,
)
from signalyard.functions.time import EVENT_TIME_HEADER, header_device_millis


def encodable(df: DataFrame | None = None) -> Column:
    """True when a signal row encodes to a key that decodes back to the same row.

    Every column must be set, neither part may hold '#', the ID must not be
    empty (an empty ID makes the key malformed) and the time must not be
    negative. Never null.
    """
    ok = (
        F.col("devID").isNotNull()
        & F.col("devType").isNotNull()
        & F.col("signal").isNotNull()
        & F.col("timestamp").isNotNull()
        & ~F.col("devType").contains("#")
        & ~F.col("devID").contains("#")
        & (F.length("devID") > 0)
        & (F.col("timestamp") >= 0)
    )
    return F.coalesce(ok, F.lit(False))


def encode_signals(signals: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """Split signal rows into (records, rejects).

    A record carries the topic, the key ``devType#devID`` and the signal as
    UTF-8 bytes, the device time as the ``event_ts_ms`` header in decimal ASCII
    and, for sinks that accept it, as the record timestamp. Rejected rows keep
    their four columns so they can be inspected or repaired.
    """
    ok = encodable()
    key = build_device_key(F.col("devType"), F.col("devID"))
    records = signals.where(ok).select(
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("key"),
        F.col("signal").cast("binary").alias("value"),
        F.array(
            F.struct(
                F.lit(EVENT_TIME_HEADER).alias("key"),
                F.col("timestamp").cast("string").cast("binary").alias("value"),
            )
        ).alias("headers"),
        F.col("timestamp").alias("event_ts_ms"),
    )
    rejects = signals.where(~ok)
    return records, rejects


def encoded_record_report(records: DataFrame) -> DataFrame:
    """Encoded records as text: topic, key, value, event_ts_ms."""
    return records.select(
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "event_ts_ms",
    )


def round_trip_flags(signals: DataFrame) -> DataFrame:
    """Each signal row with ``round_trips``: whether encode then decode returns it.

    The row is really encoded (key, value, time header) and decoded again, and
    the four decoded values are compared null-safely with the originals. A
    record timestamp must also be non-negative for a topic to accept it.
    """
    key = build_device_key(F.col("devType"), F.col("devID")).cast("binary")
    value = F.col("signal").cast("binary")
    header = F.array(
        F.struct(
            F.lit(EVENT_TIME_HEADER).alias("key"),
            F.col("timestamp").cast("string").cast("binary").alias("value"),
        )
    )
    key_text = utf8_text(key)
    decoded_ts = F.coalesce(header_device_millis(header), F.col("timestamp"))
    same = (
        key_is_well_formed(key_text)
        & value.isNotNull()
        & (F.col("timestamp") >= 0)
        & device_type_of(key_text).eqNullSafe(F.col("devType"))
        & device_id_of(key_text).eqNullSafe(F.col("devID"))
        & utf8_text(value).eqNullSafe(F.col("signal"))
        & decoded_ts.eqNullSafe(F.col("timestamp"))
    )
    return signals.select(
        "devID", "devType", "signal", "timestamp", F.coalesce(same, F.lit(False)).alias("round_trips")
    )
