"""Records to signal rows.

A record decodes when its value is not null and its key (read as UTF-8) is
well formed; see :mod:`signalyard.functions.keys`. Three policies cover what
happens to the rest:

* ``fail``: the first malformed record raises, however the result is used
  (counted, filtered or written). The guard sits both in a ``where`` and in
  every output column, so the optimizer cannot prune it away.
* ``drop``: malformed records are left out.
* :func:`quarantine_records` returns exactly the malformed records instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.keys import (
    device_id_of,
    device_type_of,
    key_is_well_formed,
    malformed_reason,
    utf8_text,
)
from signalyard.functions.time import epoch_millis, header_device_millis

POLICIES = ("fail", "drop")
POSITION_COLUMNS = ["topic", "partition", "offset"]


def is_decodable(key_raw: Column = None, value_raw: Column = None) -> Column:
    """Null-safe validity of a record: well-formed key and non-null value."""
    key_raw = F.col("key") if key_raw is None else key_raw
    value_raw = F.col("value") if value_raw is None else value_raw
    return key_is_well_formed(utf8_text(key_raw)) & value_raw.isNotNull()


def _malformed_error() -> Column:
    return F.raise_error(
        F.concat(
            F.lit("malformed record at "),
            F.coalesce(F.col("topic"), F.lit("?")),
            F.lit("/"),
            F.coalesce(F.col("partition").cast("string"), F.lit("?")),
            F.lit("/"),
            F.coalesce(F.col("offset").cast("string"), F.lit("?")),
            F.lit(": "),
            F.coalesce(malformed_reason(F.col("key"), F.col("value")), F.lit("?")),
        )
    )


def decode_signals(
    records: DataFrame,
    on_malformed: str = "fail",
    with_position: bool = False,
    header_time: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Decode Kafka-shaped records into ``devID, devType, signal, timestamp``.

    ``timestamp`` is the record time in epoch ms (-1 stays -1). With
    ``header_time`` it is taken from the ``event_ts_ms`` header when that holds
    a valid number, and a ``time_source`` column says which was used. With
    ``with_position`` the record's topic, partition and offset lead the row;
    ``carry`` names further input columns kept at the end. Works on batch and
    streaming frames alike.
    """
    if on_malformed not in POLICIES:
        raise ValueError(f"on_malformed must be one of {POLICIES}, got {on_malformed!r}")
    key_text = utf8_text(F.col("key"))
    valid = is_decodable()
    record_ms = epoch_millis(F.col("timestamp"))
    if header_time:
        header_ms = header_device_millis(F.col("headers"))
        ts = F.coalesce(header_ms, record_ms)
        source = F.when(header_ms.isNotNull(), F.lit("header")).otherwise(F.lit("record"))
    outputs = [
        ("devID", device_id_of(key_text)),
        ("devType", device_type_of(key_text)),
        ("signal", utf8_text(F.col("value"))),
        ("timestamp", ts if header_time else record_ms),
    ]
    if header_time:
        outputs.append(("time_source", source))
    if on_malformed == "drop":
        kept = records.where(valid)
        cols = [c.alias(n) for n, c in outputs]
    else:
        guard = F.when(valid, F.lit(True)).otherwise(_malformed_error())
        kept = records.where(guard)
        cols = [F.when(valid, c).otherwise(_malformed_error()).alias(n) for n, c in outputs]
    position = [F.col(c) for c in POSITION_COLUMNS] if with_position else []
    return kept.select(*position, *cols, *carry)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Malformed records with their position, raw bytes and reason.

    Reasons by precedence: ``null_key``, ``bad_key`` (no '#' followed by a
    non-'#'), ``null_value``.
    """
    reason = malformed_reason(F.col("key"), F.col("value"))
    return records.where(reason.isNotNull()).select(
        *POSITION_COLUMNS, "key", "value", reason.alias("reason")
    )


def split_device_keys(records: DataFrame) -> DataFrame:
    """Per record: position, devType and devID (null unless well formed), well_formed."""
    key_text = utf8_text(F.col("key"))
    ok = key_is_well_formed(key_text)
    return records.select(
        *POSITION_COLUMNS,
        F.when(ok, device_type_of(key_text)).alias("devType"),
        F.when(ok, device_id_of(key_text)).alias("devID"),
        ok.alias("well_formed"),
    )


def deserialize_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as text, ill-formed UTF-8 replaced, nulls kept."""
    return records.select(
        *POSITION_COLUMNS,
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def record_epoch_millis(records: DataFrame) -> DataFrame:
    """Record time as epoch milliseconds per record."""
    return records.select(*POSITION_COLUMNS, epoch_millis(F.col("timestamp")).alias("ts_ms"))
