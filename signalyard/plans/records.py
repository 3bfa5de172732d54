"""Jobs over topic records (the ``signal_records`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import decode as dec
from signalyard.operators import devices as dev
from signalyard.operators import reports as rep
from signalyard.operators.filter import decoded_signal_rows
from signalyard.plans.sql_fragments import DECODED_CTE
from signalyard.session import load_table

RECORDS = "signal_records"
DOCUMENTED_SIGNAL = "SIGNAL3"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, RECORDS)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded signals with malformed records left out."""
    return dec.decode_signals(records(spark, data_dir), on_malformed="drop")


def deserialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every record as text."""
    return dec.deserialize_records(records(spark, data_dir))


def split_device_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device type and ID of every record key, with its validity."""
    return dec.split_device_keys(records(spark, data_dir))


def record_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record time of every record in epoch milliseconds."""
    return dec.record_epoch_millis(records(spark, data_dir))


def decode_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decode: any malformed record fails the job."""
    return dec.decode_signals(records(spark, data_dir), on_malformed="fail")


def decode_signals_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode with position, malformed records left out."""
    return dec.decode_signals(records(spark, data_dir), on_malformed="drop", with_position=True)


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed record with its raw bytes and reason."""
    return dec.quarantine_records(records(spark, data_dir))


def decode_header_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode preferring the device time carried in the event-time header."""
    return dec.decode_signals(records(spark, data_dir), on_malformed="drop", with_position=True, header_time=True)


def documented_signal_query(spark: SparkSession, data_dir: str, signal: str = DOCUMENTED_SIGNAL) -> DataFrame:
    """Every event of one signal among the decoded records of all topics."""
    return decoded_signal_rows(records(spark, data_dir), signal)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records, repeats included."""
    return rep.count_rows(records(spark, data_dir))


def key_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: decodable records and the reasons the rest fail."""
    return rep.key_validity_report(records(spark, data_dir))


def topic_partition_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets, gaps and time range."""
    return rep.topic_partition_extents(records(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a producer stored more than once."""
    return rep.producer_retry_duplicates(records(spark, data_dir))


def replayed_record_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions stored more than once, with their copy counts."""
    return rep.replayed_record_copies(records(spark, data_dir))


def signal_counts_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records per device and signal."""
    return dev.signal_counts_per_device(decoded(spark, data_dir))


def approx_distinct_devices_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per signal."""
    return dev.approx_distinct_devices_per_signal(decoded(spark, data_dir))


def top_devices_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with the most decoded records."""
    return dev.top_devices_by_records(decoded(spark, data_dir))


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: median and tail of record time minus header device time."""
    timed = dev.with_record_millis(records(spark, data_dir))
    rows = dec.decode_signals(timed, on_malformed="drop", with_position=True, header_time=True, carry=("record_ms",))
    return dev.ingest_delay_quantiles(rows)


# DuckDB statements of the same results, over the tables as views.
COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM signal_records"

TOPIC_PARTITION_EXTENTS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS n_records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       min((epoch_us("timestamp") // 1000)) AS min_ts_ms, max((epoch_us("timestamp") // 1000)) AS max_ts_ms
FROM signal_records GROUP BY topic, "partition"
"""

RECORD_EPOCH_MILLIS_SQL = """
SELECT topic, "partition", "offset", (epoch_us("timestamp") // 1000) AS ts_ms FROM signal_records
"""

REPLAYED_RECORD_COPIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies FROM signal_records
GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT topic, "partition", "key", "value", (epoch_us("timestamp") // 1000) AS ts_ms,
       count(DISTINCT "offset") AS n_copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM signal_records
GROUP BY topic, "partition", "key", "value", (epoch_us("timestamp") // 1000)
HAVING count(DISTINCT "offset") >= 2
"""

DESERIALIZE_RECORDS_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", key_text, value_text FROM k
"""

SPLIT_DEVICE_KEY_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset",
       CASE WHEN reason IS NULL OR reason = 'null_value' THEN split_part(key_text, '#', 1) END AS devType,
       CASE WHEN reason IS NULL OR reason = 'null_value' THEN split_part(key_text, '#', 2) END AS devID,
       coalesce(reason IS NULL OR reason = 'null_value', false) AS well_formed
FROM k
"""

DECODE_SIGNALS_LENIENT_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", devID, devType, signal, "timestamp" FROM decoded
"""

QUARANTINE_MALFORMED_RECORDS_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", "key", "value", reason FROM k WHERE reason IS NOT NULL
"""

DECODE_HEADER_DEVICE_TIME_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", devID, devType, signal, coalesce(header_ms, "timestamp") AS "timestamp",
       CASE WHEN header_ms IS NOT NULL THEN 'header' ELSE 'record' END AS time_source
FROM decoded
"""

DOCUMENTED_SIGNAL_QUERY_SQL = DECODED_CTE + """
SELECT devID, devType, signal, "timestamp" FROM decoded WHERE signal = 'SIGNAL3'
"""

SIGNAL_COUNTS_PER_DEVICE_SQL = DECODED_CTE + """
SELECT devType, devID, signal, count(*) AS n_rows FROM decoded GROUP BY devType, devID, signal
"""

TOP_DEVICES_BY_RECORDS_SQL = DECODED_CTE + """,
per AS (SELECT devType, devID, count(*) AS n_records FROM decoded GROUP BY devType, devID)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, devType, devID) AS INTEGER) AS rank, devType, devID, n_records
FROM per ORDER BY n_records DESC, devType, devID LIMIT 10
"""

KEY_VALIDITY_REPORT_SQL = DECODED_CTE + """
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NULL) AS n_well_formed,
       count(*) FILTER (WHERE reason = 'null_key') AS n_null_key,
       count(*) FILTER (WHERE reason = 'bad_key') AS n_bad_key,
       count(*) FILTER (WHERE reason = 'null_value') AS n_null_value,
       count(*) FILTER (WHERE encode(key_text) <> "key" OR encode(value_text) <> "value") AS n_replacement,
       count(*) FILTER (WHERE reason IS NULL AND length(key_text) - length(replace(key_text, '#', '')) > 1) AS n_extra_tokens,
       count(*) FILTER (WHERE reason IS NULL AND (
           starts_with(split_part(key_text, '#', 1), ' ') OR suffix(split_part(key_text, '#', 1), ' ')
           OR starts_with(split_part(key_text, '#', 2), ' ') OR suffix(split_part(key_text, '#', 2), ' ')
           OR starts_with(value_text, ' ') OR suffix(value_text, ' '))) AS n_padded
FROM k GROUP BY topic
"""
