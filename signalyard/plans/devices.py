"""Jobs over signal rows as a publisher gets them (``device_signals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.keys import build_device_key as device_key
from signalyard.functions.text import render_signal_text as signal_text
from signalyard.operators import devices as dev
from signalyard.operators import encode as enc
from signalyard.operators import reports as rep
from signalyard.operators.filter import filter_signal as keep_signal
from signalyard.session import fresh_dir, load_table
from signalyard.sinks.files import write_rejects

SIGNALS = "device_signals"
OUT_TOPIC = "signals-out"
SILENT_AFTER_MS = 3 * 86_400_000
AS_OF_MS = 1_774_483_200_000


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SIGNALS)


def filter_signal(spark: SparkSession, data_dir: str, signal: str | None = "SIGNAL3") -> DataFrame:
    """Rows of exactly one signal."""
    return keep_signal(signals(spark, data_dir), signal)


def build_device_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its wire key."""
    df = signals(spark, data_dir)
    return df.select("devID", "devType", "signal", "timestamp", device_key(F.col("devType"), F.col("devID")).alias("key"))


def render_signal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its archive text line."""
    df = signals(spark, data_dir)
    line = signal_text(F.col("devType"), F.col("devID"), F.col("timestamp"), F.col("signal"))
    return df.select("devID", "devType", "signal", "timestamp", line.alias("line"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows in a fixed order."""
    return rep.preview_rows(signals(spark, data_dir))


def encode_signals(
    spark: SparkSession, data_dir: str, topic: str = OUT_TOPIC, rejects_path: str | None = None
) -> DataFrame:
    """Outgoing records of every row that can round-trip; the others are written to ``rejects_path``."""
    records, rejects = enc.encode_signals(signals(spark, data_dir), topic)
    write_rejects(rejects, rejects_path or fresh_dir(spark, f"encode-{topic}-rejects"))
    return enc.encoded_record_report(records)


def encode_decode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with whether encoding then decoding gives it back."""
    return enc.round_trip_flags(signals(spark, data_dir))


def device_silences(spark: SparkSession, data_dir: str, limit_ms: int = SILENT_AFTER_MS, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Devices that sent nothing for over three days, whether they came back or not."""
    return dev.device_silences(signals(spark, data_dir), limit_ms, as_of_ms)


def device_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each device, the periods during which it kept sending the same signal."""
    return dev.signal_periods(signals(spark, data_dir)).select(
        "devType", "devID", "signal", "from_ts", "last_ts", "until_ts", "n_signals"
    )


DEVICE_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT devType, devID, "timestamp" AS last_ts FROM device_signals
           WHERE devType IS NOT NULL AND devID IS NOT NULL AND "timestamp" >= 0),
n AS (SELECT *, lead(last_ts) OVER (PARTITION BY devType, devID ORDER BY last_ts) AS next_ts FROM t)
SELECT *, coalesce(next_ts, 1774483200000) - last_ts AS silent_ms FROM n
WHERE coalesce(next_ts, 1774483200000) - last_ts > 259200000
"""

DEVICE_SIGNAL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT devType, devID, signal, "timestamp" AS ts FROM device_signals
           WHERE devType IS NOT NULL AND devID IS NOT NULL AND signal IS NOT NULL AND "timestamp" >= 0),
f AS (SELECT *, signal IS DISTINCT FROM lag(signal) OVER w AS starts FROM r
      WINDOW w AS (PARTITION BY devType, devID ORDER BY ts, signal)),
p AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY devType, devID ORDER BY ts, signal
                                                     ROWS UNBOUNDED PRECEDING) AS period FROM f),
g AS (SELECT devType, devID, signal, period, min(ts) AS from_ts, max(ts) AS last_ts, count(*) AS n_signals FROM p GROUP BY ALL)
SELECT devType, devID, signal, from_ts, last_ts,
       lead(from_ts) OVER (PARTITION BY devType, devID ORDER BY period) AS until_ts, n_signals FROM g
"""

FILTER_SIGNAL_SQL = "SELECT * FROM device_signals WHERE signal = 'SIGNAL3'"

BUILD_DEVICE_KEY_SQL = """
SELECT devID, devType, signal, "timestamp", devType || '#' || devID AS "key" FROM device_signals
"""

RENDER_SIGNAL_TEXT_SQL = """
SELECT devID, devType, signal, "timestamp",
       'DeviceSignal{devType=''' || coalesce(devType, 'null') || ''', devID=''' || coalesce(devID, 'null')
       || ''', timestamp=' || coalesce(CAST("timestamp" AS VARCHAR), 'null')
       || ', signal=''' || coalesce(signal, 'null') || '''}' AS line
FROM device_signals
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY devID ASC NULLS FIRST, devType ASC NULLS FIRST,
            signal ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS INTEGER) AS rn, *
FROM (SELECT * FROM device_signals
      ORDER BY devID ASC NULLS FIRST, devType ASC NULLS FIRST, signal ASC NULLS FIRST,
               "timestamp" ASC NULLS FIRST LIMIT 20)
"""

_ENCODABLE = """devID IS NOT NULL AND devType IS NOT NULL AND signal IS NOT NULL AND "timestamp" IS NOT NULL
  AND NOT contains(devType, '#') AND NOT contains(devID, '#') AND length(devID) > 0 AND "timestamp" >= 0"""

ENCODE_SIGNALS_SQL = f"""
SELECT 'signals-out' AS topic, devType || '#' || devID AS "key", signal AS "value", "timestamp" AS event_ts_ms
FROM device_signals WHERE {_ENCODABLE}
"""

ENCODE_DECODE_ROUND_TRIP_SQL = f"""
SELECT devID, devType, signal, "timestamp", coalesce({_ENCODABLE}, false) AS round_trips FROM device_signals
"""
