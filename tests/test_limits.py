"""Odd times, unknown topics, many groups and empty outputs must not stop a job or drop rows."""

from pyspark.sql import functions as F

from signalyard.operators.archive import archive_late_lines
from signalyard.operators.commits import consumer_lag
from signalyard.operators.devices import ingest_delay_quantiles
from signalyard.plans import streams
from signalyard.schema import ENVELOPE_SCHEMA
from signalyard.sinks.topics import record_time

LEAST, MOST = -(1 << 63), (1 << 63) - 1


def test_extreme_device_times_are_published(spark):
    df = spark.createDataFrame([(LEAST,), (-1,), (1772323199999,), (MOST,), (None,)], "ms long")
    rows = df.select("ms", F.unix_millis(record_time(F.col("ms"))).alias("at"), F.unix_millis(F.current_timestamp()).alias("now")).collect()
    assert all(r.at == r.ms for r in rows if r.ms in (-1, 1772323199999, None))
    assert all(abs(r.at - r.now) < 60_000 for r in rows if r.ms in (LEAST, MOST))


def test_extreme_times_keep_their_rank_among_delays(spark):
    rows = [("a", "header", 1000, t) for t in (LEAST, 999, 990, MOST, 900)]
    found = ingest_delay_quantiles(spark.createDataFrame(rows, "topic string, time_source string, record_ms long, timestamp long")).first()
    assert (found.n, found.p50, found.p99) == (5, 10, MOST)


def test_extreme_times_in_the_archive_are_reported(spark):
    rows = [("all", 10**12, "t", "i", "s", t) for t in (LEAST, MOST, 10**12)]
    df = spark.createDataFrame(rows, "root string, batch_ms long, devType string, devID string, signal string, timestamp long")
    assert sorted((r.kind, r.lag_ms) for r in archive_late_lines(df).collect()) == [("ahead", 10**12 - MOST), ("late", None)]


def test_lag_of_many_groups(spark):
    records = spark.createDataFrame([("t", 0, 5), ("t", 1, 7)], "topic string, partition int, offset long")
    commits = spark.range(300).select(
        F.concat(F.lit("g"), "id").alias("consumer_group"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(2).cast("long").alias("committed_offset"), F.current_timestamp().alias("committed_at"),
    )
    found = consumer_lag(records, commits).collect()
    assert len(found) == 600 and {(r.partition, r.end_offset, r.lag) for r in found} == {(0, 6, 4), (1, 8, None)}


def test_a_new_topic_and_a_missing_signal(spark, scratch):
    rows = [(bytearray(b"DT1#DID1"), bytearray(b"SIGNAL1"), "signals-new", 0, 3, None, 0, None)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_millis(F.lit(1772323199999)))
    df.write.parquet(f"{scratch}/signal_records.parquet")
    spark.createDataFrame([], "consumer_group string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string").write.parquet(f"{scratch}/offset_commits.parquet")
    assert streams.stream_micro_batch(spark, scratch, "SIGNAL1").count() == 1
    assert streams.replay_ingest_from_commits(spark, scratch).count() == 1
    assert streams.device_last_seen(spark, scratch).count() == 1
    assert [r.root for r in streams.ingest_signals_to_text_archive(spark, scratch).collect()] == ["all"]
    found = {(r.output, r.root): r.n_rows for r in streams.ingest_signals_all_outputs(spark, scratch).collect()}
    assert found == {(o, r): int(r == "all") for o in ("table", "json", "parquet", "text") for r in ("all", "filtered")}
