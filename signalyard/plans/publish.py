"""The publishing job: signal rows encoded, published to a topic and reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.time import header_device_millis
from signalyard.operators.encode import encode_signals
from signalyard.plans.devices import OUT_TOPIC, signals
from signalyard.schema import ENVELOPE_SCHEMA
from signalyard.session import fresh_dir, load_table, or_empty
from signalyard.sinks import topics as pub
from signalyard.sinks.files import write_rejects
from signalyard.sources.topics import read_landing


def _published(spark: SparkSession, data_dir: str, topic: str = OUT_TOPIC) -> DataFrame:
    """The stored records of every encodable row; the other rows are in ``<topic folder>-rejects``."""
    records, rejects = encode_signals(signals(spark, data_dir), topic)
    path = fresh_dir(spark, f"topic-{topic}")
    pub.publish_to_landing(records, path, pub.DEFAULT_PARTITIONS)
    write_rejects(rejects, f"{path}-rejects")
    return read_landing(spark, path, topics=[topic])


def records_as_text(stored: DataFrame, with_offset: bool = True) -> DataFrame:
    """Stored records with key and value as text, and the device time of their header."""
    cols = ["topic", "partition"] + (["offset"] if with_offset else [])
    return stored.select(
        *cols,
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        header_device_millis(F.col("headers")).alias("event_ts_ms"),
    )


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded signals published to a 12-partition topic, read back."""
    stored = _published(spark, data_dir)
    return records_as_text(stored, with_offset=False)


def publish_device_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publishing job: encode, publish, and report each record's place."""
    stored = _published(spark, data_dir)
    return records_as_text(stored, with_offset=True)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, partition, offset and record time of every published record."""
    stored = _published(spark, data_dir)
    return pub.delivery_report(stored)


def migrate_legacy_topic(spark: SparkSession, data_dir: str, source: str = "signals", target: str = "signals-v3") -> DataFrame:
    """The legacy topic copied to one whose records carry device time in a header, read back."""
    path = fresh_dir(spark, f"topic-{target}")
    records = load_table(spark, data_dir, "signal_records").where(F.col("topic") == source)
    pub.copy_topic(records, path, target)
    stored = or_empty(spark, lambda: read_landing(spark, path, topics=[target]), ENVELOPE_SCHEMA)
    return stored.select("topic", "partition", "offset", "key", "value", "headers")
