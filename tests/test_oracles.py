"""Queries compared with their DuckDB statements over the sf0.01 tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.plans import archive, commits, devices, records, saved, streams

TABLES = ["signal_records", "device_signals", "archive_lines", "json_signal_lines", "offset_commits", "ingested_signals"]

CASES = [
    ("count_rows", records.count_rows, records.COUNT_ROWS_SQL),
    ("topic_partition_extents", records.topic_partition_extents, records.TOPIC_PARTITION_EXTENTS_SQL),
    ("record_epoch_millis", records.record_epoch_millis, records.RECORD_EPOCH_MILLIS_SQL),
    ("producer_retry_duplicates", records.producer_retry_duplicates, records.PRODUCER_RETRY_DUPLICATES_SQL),
    ("replayed_record_copies", records.replayed_record_copies, records.REPLAYED_RECORD_COPIES_SQL),
    ("latest_commit_positions", commits.latest_commit_positions, commits.LATEST_COMMIT_POSITIONS_SQL),
    ("consumer_lag", commits.consumer_lag, commits.CONSUMER_LAG_SQL),
    ("filter_signal", devices.filter_signal, devices.FILTER_SIGNAL_SQL),
    ("build_device_key", devices.build_device_key, devices.BUILD_DEVICE_KEY_SQL),
    ("render_signal_text", devices.render_signal_text, devices.RENDER_SIGNAL_TEXT_SQL),
    ("preview_rows", devices.preview_rows, devices.PREVIEW_ROWS_SQL),
    ("encode_signals", devices.encode_signals, devices.ENCODE_SIGNALS_SQL),
    ("encode_decode_round_trip", devices.encode_decode_round_trip, devices.ENCODE_DECODE_ROUND_TRIP_SQL),
    ("archive_batch_inventory", archive.archive_batch_inventory, archive.ARCHIVE_BATCH_INVENTORY_SQL),
    ("batch_calendar_path", archive.batch_calendar_path, archive.BATCH_CALENDAR_PATH_SQL),
    ("count_rows_per_partition_dir", saved.count_rows_per_partition_dir, saved.COUNT_ROWS_PER_PARTITION_DIR_SQL),
    ("reingest_text_archive", archive.reingest_text_archive, archive.REINGEST_TEXT_ARCHIVE_SQL),
    ("archive_late_lines", archive.archive_late_lines, archive.ARCHIVE_LATE_LINES_SQL),
    ("sink_parquet_partitioned", saved.sink_parquet_partitioned, saved.SINK_PARQUET_PARTITIONED_SQL),
    ("scan_parquet", saved.scan_parquet, saved.SCAN_PARQUET_SQL),
    ("conform_signals", saved.conform_signals, saved.CONFORM_SIGNALS_SQL),
    ("read_back_parquet_dataset", saved.read_back_parquet_dataset, saved.READ_BACK_PARQUET_DATASET_SQL),
    ("sink_json_partitioned", saved.sink_json_partitioned, saved.SINK_JSON_PARTITIONED_SQL),
    ("sink_table_append", saved.sink_table_append, saved.SINK_TABLE_APPEND_SQL),
    ("scan_schema", saved.scan_schema, saved.SCAN_SCHEMA_SQL),
    ("sink_text_dated", saved.sink_text_dated, saved.SINK_TEXT_DATED_SQL),
    ("deserialize_records", records.deserialize_records, records.DESERIALIZE_RECORDS_SQL),
    ("split_device_key", records.split_device_key, records.SPLIT_DEVICE_KEY_SQL),
    ("decode_signals_lenient", records.decode_signals_lenient, records.DECODE_SIGNALS_LENIENT_SQL),
    ("quarantine_malformed_records", records.quarantine_malformed_records, records.QUARANTINE_MALFORMED_RECORDS_SQL),
    ("decode_header_device_time", records.decode_header_device_time, records.DECODE_HEADER_DEVICE_TIME_SQL),
    ("documented_signal_query", records.documented_signal_query, records.DOCUMENTED_SIGNAL_QUERY_SQL),
    ("signal_counts_per_device", records.signal_counts_per_device, records.SIGNAL_COUNTS_PER_DEVICE_SQL),
    ("top_devices_by_records", records.top_devices_by_records, records.TOP_DEVICES_BY_RECORDS_SQL),
    ("key_validity_report", records.key_validity_report, records.KEY_VALIDITY_REPORT_SQL),
    ("source_topics", streams.source_topics, streams.SOURCE_TOPICS_SQL),
    ("source_start_offsets", streams.source_start_offsets, streams.SOURCE_START_OFFSETS_SQL),
    ("stream_micro_batch", streams.stream_micro_batch, streams.STREAM_MICRO_BATCH_SQL),
    ("ingest_signals_to_tables", streams.ingest_signals_to_tables, streams.INGEST_SIGNALS_TO_TABLES_SQL),
    ("ingest_signals_with_quarantine", streams.ingest_signals_with_quarantine, streams.INGEST_SIGNALS_WITH_QUARANTINE_SQL),
    ("ingest_signals_to_parquet", streams.ingest_signals_to_parquet, streams.INGEST_SIGNALS_TO_PARQUET_SQL),
    ("ingest_signals_all_outputs", streams.ingest_signals_all_outputs, streams.INGEST_SIGNALS_ALL_OUTPUTS_SQL),
    ("replay_ingest_from_commits", streams.replay_ingest_from_commits, streams.REPLAY_INGEST_FROM_COMMITS_SQL),
    ("device_last_seen", streams.device_last_seen, streams.DEVICE_LAST_SEEN_SQL),
    ("alert_on_signal_threshold", streams.alert_on_signal_threshold, streams.ALERT_ON_SIGNAL_THRESHOLD_SQL),
    ("ingest_signals_deduplicated", streams.ingest_signals_deduplicated, streams.INGEST_SIGNALS_DEDUPLICATED_SQL),
    ("hourly_signal_rollup", streams.hourly_signal_rollup, streams.HOURLY_SIGNAL_ROLLUP_SQL),
    ("device_silences", devices.device_silences, devices.DEVICE_SILENCES_SQL),
    ("device_signal_history", devices.device_signal_history, devices.DEVICE_SIGNAL_HISTORY_SQL),
    ("archive_vs_table_reconciliation", archive.archive_vs_table_reconciliation, archive.ARCHIVE_VS_TABLE_RECONCILIATION_SQL),
]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, con, name, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = query(spark, tables)
    cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType) else F.col(c.name)
            for c in df.schema.fields]
    got = Counter(_norm(tuple(r)) for r in df.select(*cols).collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = Counter(_norm(tuple(r)) for r in res.fetchall())
    assert names == df.columns
    assert sum(got.values()) == sum(want.values())
    assert got == want
