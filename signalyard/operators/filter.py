"""The signal predicate: exact, case-sensitive, untrimmed equality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_signal(signals: DataFrame, signal: str | None) -> DataFrame:
    """Rows whose ``signal`` equals ``signal`` exactly; a null argument matches nothing.

    A plain equality lets Catalyst push the predicate into Parquet scans and,
    on a dataset partitioned by signal, turn it into a partition filter.
    """
    if signal is None:
        return signals.where(F.lit(False))
    return signals.where(F.col("signal") == F.lit(signal))


def prefilter_records(records: DataFrame, signal: str | None) -> DataFrame:
    """Records whose value bytes are exactly the UTF-8 bytes of ``signal``.

    A decoded signal equals ``signal`` exactly when the raw value equals its
    UTF-8 bytes, unless ``signal`` itself holds U+FFFD (which ill-formed bytes
    also decode to); then the records pass unfiltered. Comparing raw bytes
    lets Parquet row-group statistics and dictionaries skip data before any
    decoding. Only use it where malformed records are dropped: a strict decode
    must see every record.
    """
    if signal is None:
        return records.where(F.lit(False))
    if "�" in signal:
        return records
    return records.where(F.col("value") == F.lit(bytearray(signal.encode("utf-8"))))


def decoded_signal_rows(records: DataFrame, signal: str | None, **decode_options) -> DataFrame:
    """Decode (dropping malformed records) and keep one signal, filtering raw bytes first."""
    from signalyard.operators.decode import decode_signals

    decoded = decode_signals(prefilter_records(records, signal), on_malformed="drop", **decode_options)
    return filter_signal(decoded, signal)
