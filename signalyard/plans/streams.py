"""Streaming jobs over topic records.

The records come from a landing folder holding ``signal_records.parquet``
(the same building blocks run on Kafka through
:mod:`signalyard.sources.topics`). Each job here runs its queries over all
available input (``availableNow``), waits for them, and returns a read of
what they wrote. Run continuously, the building blocks in
:mod:`signalyard.streaming` default to 10-second processing-time
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import commits as com
from signalyard.operators.decode import decode_signals
from signalyard.operators.filter import decoded_signal_rows
from signalyard.plans.commits import commits
from signalyard.plans.sql_fragments import DECODED_CTE, storable_sql
from signalyard.schema import ENVELOPE_COLUMNS, SAVED_SIGNAL_SCHEMA, SIGNAL_COLUMNS, SIGNAL_SCHEMA
from signalyard.session import fresh_dir, fresh_name
from signalyard.operators.archive import parse_archive_path
from signalyard.sources.files import read_saved, read_text_archive
from signalyard.sources.topics import from_start_offsets, read_landing, stored_start_offsets, stream_from_offsets
from signalyard.streaming import outputs as out
from signalyard.streaming.ingest import OUTPUT_KINDS, IngestRun, start_deduplicated_ingest, start_ingest
from signalyard.streaming.rollup import hourly_summary, start_hourly_rollup
from signalyard.streaming.alerts import alert_table, start_signal_alerts
from signalyard.streaming.batches import BatchFolders
from signalyard.streaming.state import device_table, start_device_last_seen

# A pattern, as a stream reads one file only through a pattern; the table may also be a folder.
RECORDS_TABLE = "signal_records.parque[t]"
SIGNAL = "SIGNAL3"
TOPICS = "signals,signals-v2,signals-eu"
ALERT_THRESHOLD = 3
POSITIONED = "topic string, partition int, offset bigint, devID string, devType string, signal string, timestamp bigint"
BOUNDED = out.BOUNDED_TRIGGER


def _landing(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{RECORDS_TABLE}"


def record_stream(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Records of ``topics``, or of all, streamed from the record table of a data folder."""
    return read_landing(spark, _landing(data_dir), topics, stream=True)


def _sink_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_dir(spark, purpose)
    q = (
        df.writeStream.format("parquet").option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(**BOUNDED).start()
    )
    out.drain([q])
    return spark.read.schema(df.schema).parquet(f"{folder}/out")


def source_topics(spark: SparkSession, data_dir: str, topics: str = "signals-v2,signals-eu,signals-v2, signals") -> DataFrame:
    """Every record of the listed topics, read as one stream."""
    stream = record_stream(spark, data_dir, topics)
    return _sink_and_read(spark, stream, "source-topics").select(*ENVELOPE_COLUMNS)


def source_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of signals from offset 500 on; signals-eu starts at its end (policy latest)."""
    folder = fresh_dir(spark, "start-offsets")
    stream = stream_from_offsets(spark, _landing(data_dir), folder, "signals,signals-eu", {"signals": 500}, "latest")
    return _sink_and_read(spark, stream, "source-start-offsets").select(*ENVELOPE_COLUMNS)


def replay_ingest_from_commits(spark: SparkSession, data_dir: str, group: str = "audit-replay", policy: str = "earliest") -> DataFrame:
    """Decoded records from a consumer group's last committed positions on."""
    folder = fresh_dir(spark, "replay")

    def resolve() -> DataFrame:
        present = read_landing(spark, _landing(data_dir))
        return com.resolve_start_offsets(present, com.commit_start_offsets(commits(spark, data_dir), group), policy)

    starts = stored_start_offsets(spark, folder, resolve)
    stream = from_start_offsets(record_stream(spark, data_dir), starts)
    decoded = decode_signals(stream, on_malformed="drop", with_position=True)
    return _sink_and_read(spark, decoded, "replay-out")


def stream_micro_batch(spark: SparkSession, data_dir: str, signal: str = SIGNAL) -> DataFrame:
    """Decode and filter as a stream; same rows as the batch query."""
    rows = decoded_signal_rows(record_stream(spark, data_dir), signal)
    return _sink_and_read(spark, rows, "micro-batch").select(*SIGNAL_COLUMNS)


def _tables(spark: SparkSession, run: IngestRun, names: dict[str, str], columns: list[str]) -> DataFrame:
    parts = [
        out.read_table(spark, run.tables[root], POSITIONED).select(F.lit(label).alias("table_name"), *columns)
        for root, label in names.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _run_ingest(spark: SparkSession, data_dir: str, purpose: str, topics: str | None = None, **kwargs) -> IngestRun:
    run = start_ingest(record_stream(spark, data_dir, topics), fresh_dir(spark, purpose), trigger=BOUNDED, **kwargs)
    run.drain()
    return run


def ingest_signals_to_tables(
    spark: SparkSession, data_dir: str, on_malformed: str = "drop", topics: str | None = TOPICS
) -> DataFrame:
    """The table ingest: every decoded signal of ``topics`` to one table, SIGNAL3 rows also to a second."""
    run = _run_ingest(spark, data_dir, "ingest-tables", topics, signal=SIGNAL, kinds=("table",), on_malformed=on_malformed)
    return _tables(spark, run, {"all": "all", "filtered": "filtered"}, SIGNAL_COLUMNS)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded stream of all topics to two tables, each output with its own checkpoint."""
    return ingest_signals_to_tables(spark, data_dir, topics=None)


def ingest_signals_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job with malformed records diverted to a quarantine table."""
    run = _run_ingest(spark, data_dir, "ingest-quarantine", signal=SIGNAL, kinds=("table",), quarantine=True)
    cols = ["topic", "partition", "offset"]
    signals = _tables(spark, run, {"all": "all", "filtered": "filtered"}, cols + SIGNAL_COLUMNS).withColumn(
        "reason", F.lit(None).cast("string")
    )
    bad = out.read_table(spark, run.tables["quarantine"], "topic string, partition int, offset bigint, reason string").select(
        F.lit("quarantine").alias("table_name"), *cols,
        *[F.lit(None).cast(t).alias(c) for c, t in zip(SIGNAL_COLUMNS, ["string", "string", "string", "bigint"])],
        "reason",
    )
    return signals.unionByName(bad)


def _read_partitioned(spark: SparkSession, run: IngestRun, fmt: str) -> DataFrame:
    parts = [
        read_saved(spark, run.paths[f"{fmt}:{root}"], fmt, SAVED_SIGNAL_SCHEMA).select(
            F.lit(root).alias("root"), "devID", "devType", "signal", "timestamp"
        )
        for root in ("all", "filtered")
    ]
    return parts[0].unionByName(parts[1])


def ingest_signals_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest to partitioned JSON Lines datasets, read back."""
    run = _run_ingest(spark, data_dir, "ingest-json", signal=SIGNAL, kinds=("json",), on_malformed="drop")
    return _read_partitioned(spark, run, "json")


def ingest_signals_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest to partitioned Parquet datasets, read back."""
    run = _run_ingest(spark, data_dir, "ingest-parquet", signal=SIGNAL, kinds=("parquet",), on_malformed="drop")
    return _read_partitioned(spark, run, "parquet")


def _read_archive(spark: SparkSession, root_path: str, root: str) -> DataFrame:
    lines = read_text_archive(spark, root_path)
    p = parse_archive_path(F.col("file_path"))
    return lines.select(F.lit(root).alias("root"), p["year"].alias("year"), p["month"].alias("month"),
                        p["batch_ms"].alias("batch_ms"), "line")


def ingest_signals_to_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest to the dated text archive, read back line by line."""
    run = _run_ingest(spark, data_dir, "ingest-text", signal=SIGNAL, kinds=("text",), on_malformed="drop")
    parts = [_read_archive(spark, run.paths[f"text:{root}"], root) for root in ("all", "filtered")]
    return parts[0].unionByName(parts[1])


def ingest_signals_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every output of the ingest job from one decoded stream; rows held per output."""
    run = _run_ingest(spark, data_dir, "ingest-all", signal=SIGNAL, kinds=OUTPUT_KINDS, on_malformed="drop", land=True)
    parts = []
    for root in ("all", "filtered"):
        parts.append(out.read_table(spark, run.tables[root]).select(F.lit("table").alias("output"), F.lit(root).alias("root"), F.lit(0).alias("rejected")))
        for fmt in ("json", "parquet"):
            stored = read_saved(spark, run.paths[f"{fmt}:{root}"], fmt, SAVED_SIGNAL_SCHEMA)
            parts.append(stored.select(F.lit(fmt).alias("output"), F.lit(root).alias("root"), F.lit(0).alias("rejected")))
            rejected = BatchFolders(spark, run.paths[f"{fmt}-rejects:{root}"]).read(SIGNAL_SCHEMA)
            parts.append(rejected.select(F.lit(fmt).alias("output"), F.lit(root).alias("root"), F.lit(1).alias("rejected")))
        parts.append(_read_archive(spark, run.paths[f"text:{root}"], root).select(
            F.lit("text").alias("output"), F.lit(root).alias("root"), F.lit(0).alias("rejected")))
    # One empty marker per output, so that those without rows are reported too.
    pairs = [(output, root, -1) for output in OUTPUT_KINDS for root in ("all", "filtered")]
    rows = spark.createDataFrame(pairs, "output string, root string, rejected int")
    for p in parts:
        rows = rows.unionByName(p)
    return rows.groupBy("output", "root").agg(
        F.count_if(F.col("rejected") == 0).alias("n_rows"), F.count_if(F.col("rejected") == 1).alias("n_rejected")
    )


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: rows, first and last time and latest signal, kept by a stateful stream."""
    folder = fresh_dir(spark, "device-last-seen")
    decoded = decode_signals(record_stream(spark, data_dir), on_malformed="drop", with_position=True, header_time=True)
    q = start_device_last_seen(decoded, f"{folder}/table", f"{folder}/checkpoint", trigger=BOUNDED)
    out.drain([q])
    return device_table(spark, f"{folder}/table").read()


def alert_on_signal_threshold(
    spark: SparkSession, data_dir: str, signal: str = SIGNAL, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Devices that sent ``signal`` at least ``threshold`` times in a UTC day, and when they reached that number."""
    folder = fresh_dir(spark, "alerts")
    decoded = decode_signals(record_stream(spark, data_dir), on_malformed="drop", header_time=True)
    q = start_signal_alerts(decoded, f"{folder}/table", f"{folder}/checkpoint", signal, threshold, trigger=BOUNDED)
    out.drain([q])
    return alert_table(spark, f"{folder}/table").read()



def ingest_signals_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest into a table that holds each signal once, although producers resend records."""
    folder, table = fresh_dir(spark, "ingest-once"), f"default.{fresh_name('signals_once')}"
    q = start_deduplicated_ingest(record_stream(spark, data_dir), table, f"{folder}/table", f"{folder}/checkpoint", trigger=BOUNDED)
    out.drain([q])
    return out.read_table(spark, table)


def hourly_signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and active devices per hour, device type and signal, kept by a stateful stream."""
    folder = fresh_dir(spark, "hourly")
    decoded = decode_signals(record_stream(spark, data_dir), on_malformed="drop", header_time=True)
    out.drain([start_hourly_rollup(decoded, f"{folder}/table", f"{folder}/checkpoint", trigger=BOUNDED)])
    return hourly_summary(spark, f"{folder}/table")


_INGESTED = DECODED_CTE + """,
ingested AS (SELECT * FROM decoded WHERE topic IN ('signals', 'signals-v2', 'signals-eu'))
"""

SOURCE_TOPICS_SQL = """
SELECT * FROM signal_records WHERE topic IN ('signals-v2', 'signals-eu', ' signals')
"""

SOURCE_START_OFFSETS_SQL = """
SELECT * FROM signal_records WHERE topic = 'signals' AND "offset" >= 500
"""

STREAM_MICRO_BATCH_SQL = _INGESTED + """
SELECT devID, devType, signal, "timestamp" FROM ingested WHERE signal = 'SIGNAL3'
"""

INGEST_SIGNALS_TO_TABLES_SQL = _INGESTED + """
SELECT 'all' AS table_name, devID, devType, signal, "timestamp" FROM ingested
UNION ALL
SELECT 'filtered', devID, devType, signal, "timestamp" FROM ingested WHERE signal = 'SIGNAL3'
"""

INGEST_SIGNALS_WITH_QUARANTINE_SQL = _INGESTED + """
SELECT 'all' AS table_name, topic, "partition", "offset", devID, devType, signal, "timestamp",
       CAST(NULL AS VARCHAR) AS reason FROM ingested
UNION ALL
SELECT 'filtered', topic, "partition", "offset", devID, devType, signal, "timestamp", NULL FROM ingested
WHERE signal = 'SIGNAL3'
UNION ALL
SELECT 'quarantine', topic, "partition", "offset", NULL, NULL, NULL, NULL, reason FROM k
WHERE reason IS NOT NULL AND topic IN ('signals', 'signals-v2', 'signals-eu')
"""

_STORED = _INGESTED + f""",
rooted AS (SELECT 'all' AS root, * FROM ingested
           UNION ALL SELECT 'filtered', * FROM ingested WHERE signal = 'SIGNAL3'),
stored AS (SELECT *, {storable_sql('devType')} AND {storable_sql('signal')} AS ok FROM rooted)
"""

INGEST_SIGNALS_TO_PARQUET_SQL = _STORED + """
SELECT root, devID, nullif(devType, '') AS devType, nullif(signal, '') AS signal, "timestamp" FROM stored WHERE ok
"""

INGEST_SIGNALS_TO_JSON_SQL = INGEST_SIGNALS_TO_PARQUET_SQL

INGEST_SIGNALS_ALL_OUTPUTS_SQL = _STORED + """
SELECT o.output, s.root,
       count(*) FILTER (WHERE o.output IN ('table', 'text') OR s.ok) AS n_rows,
       count(*) FILTER (WHERE o.output IN ('json', 'parquet') AND NOT s.ok) AS n_rejected
FROM stored s, (VALUES ('table'), ('json'), ('parquet'), ('text')) AS o(output)
GROUP BY o.output, s.root
"""

REPLAY_INGEST_FROM_COMMITS_SQL = DECODED_CTE + """,
c AS (SELECT DISTINCT * FROM offset_commits WHERE consumer_group = 'audit-replay'),
latest AS (SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
           FROM c GROUP BY topic, "partition"),
firsts AS (SELECT topic, "partition", min("offset") AS first_offset FROM signal_records GROUP BY topic, "partition"),
starts AS (SELECT f.topic, f."partition", coalesce(l.start, f.first_offset) AS start
           FROM firsts f LEFT JOIN latest l ON l.topic = f.topic AND l."partition" = f."partition")
SELECT d.topic, d."partition", d."offset", d.devID, d.devType, d.signal, d."timestamp"
FROM decoded d JOIN starts s ON s.topic = d.topic AND s."partition" = d."partition"
WHERE d."offset" >= s.start
"""

DEVICE_LAST_SEEN_SQL = _INGESTED + """,
t AS (SELECT devType, devID, signal, coalesce(header_ms, "timestamp") AS ts, topic, "partition", "offset" FROM ingested),
ranked AS (SELECT *, row_number() OVER (PARTITION BY devType, devID
                                         ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn,
                  count(*) OVER (PARTITION BY devType, devID) AS n_rows,
                  min(ts) OVER (PARTITION BY devType, devID) AS first_ts
           FROM t)
SELECT devType, devID, n_rows, first_ts, ts AS last_ts, signal AS last_signal FROM ranked WHERE rn = 1
"""

ALERT_ON_SIGNAL_THRESHOLD_SQL = DECODED_CTE + """,
t AS (SELECT devType, devID, coalesce(header_ms, "timestamp") AS ts FROM decoded WHERE signal = 'SIGNAL3'),
d AS (SELECT *, ts // 86400000 * 86400000 AS day_start_ms,
             row_number() OVER (PARTITION BY devType, devID, ts // 86400000 ORDER BY ts) AS rn FROM t WHERE ts >= 0)
SELECT devType, devID, day_start_ms, count(*) AS n_rows, max(ts) FILTER (WHERE rn = 3) AS reached_ts
FROM d GROUP BY devType, devID, day_start_ms HAVING count(*) >= 3
"""

INGEST_SIGNALS_DEDUPLICATED_SQL = DECODED_CTE + """,
t AS (SELECT *, coalesce(header_ms, "timestamp") AS ts FROM decoded)
SELECT devID, devType, signal, ts AS "timestamp" FROM t
GROUP BY devID, devType, signal, ts, CASE WHEN ts < 0 THEN (topic, "partition", "offset") END
"""

HOURLY_SIGNAL_ROLLUP_SQL = DECODED_CTE + """,
t AS (SELECT devType, devID, signal, coalesce(header_ms, "timestamp") AS ts FROM decoded)
SELECT ts // 3600000 * 3600000 AS hour_start_ms, devType, signal, count(*) AS n_records, count(DISTINCT devID) AS n_devices
FROM t WHERE ts >= 0 GROUP BY ALL
"""
