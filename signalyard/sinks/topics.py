"""Publishing encoded records to a topic.

Kafka: Spark's ``kafka`` sink sends each task's records asynchronously and
waits for every acknowledgement before the task ends, so a failed send fails
the task (and, after retries, the job). Records carry no explicit partition,
so Kafka's key partitioner keeps each device on one partition. The record
timestamp is the send time; device time travels in the ``event_ts_ms``
header.

Landing folder: the same records appended as Parquet rows of the record
schema, for replays and tests. Each record gets a partition chosen from its
key and an offset unique within the topic, without any shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.time import EVENT_TIME_HEADER
from signalyard.schema import ENVELOPE_COLUMNS
from signalyard.sources.topics import kafka_options

DEFAULT_PARTITIONS = 12
CREATE_TIME = 0
HEADER_LIST = "array<struct<key:string,value:binary>>"


def key_partition(key: F.Column, n_partitions: int) -> F.Column:
    """Topic partition of a record key: a hash of the key bytes modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


# Epoch milliseconds beyond which a timestamp's microseconds no longer fit a bigint.
MAX_TIMESTAMP_MS = (1 << 63) // 1000 - 1


def record_time(event_ms: F.Column) -> F.Column:
    """The device time as record time where a timestamp can hold it, else the time of sending."""
    fits = event_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    return F.when(event_ms.isNull() | fits, F.timestamp_millis(F.when(fits, event_ms))).otherwise(F.current_timestamp())


def stored_records(records: DataFrame, offset: F.Column, n_partitions: int) -> DataFrame:
    """Encoded records as a landing folder holds them, each on its key's partition."""
    return records.select(
        "key",
        "value",
        "topic",
        key_partition(F.col("key"), n_partitions).alias("partition"),
        offset.alias("offset"),
        record_time(F.col("event_ts_ms")).alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
        "headers",
    ).select(*ENVELOPE_COLUMNS)


def publish_to_landing(records: DataFrame, path: str, n_partitions: int = DEFAULT_PARTITIONS) -> None:
    """Append encoded records (topic, key, value, headers, event_ts_ms) to a landing folder.

    Offsets continue after the highest offset already stored; within one
    append they are unique and increase with each task's output, leaving gaps
    between tasks, as a topic's offsets may.
    """
    spark = records.sparkSession
    try:
        stored = spark.read.parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    base = -1 if stored is None else stored
    offset = F.lit(base + 1) + F.monotonically_increasing_id()
    stored_records(records, offset, n_partitions).write.mode("append").parquet(path)


def copy_topic(records: DataFrame, path: str, target: str, n_partitions: int = DEFAULT_PARTITIONS) -> None:
    """Copy a topic whose record time is the device time to a new topic in the empty landing folder ``path``.

    Records with equal partition and offset are one. Key and value stay as they
    are; a record without an ``event_ts_ms`` header gets one with its record
    time, unless that is negative. Keys keep to one partition; records without
    a key are dealt to all. A new offset is the old one times the number of old
    partitions, plus the old partition: unique, and in the old order, so
    records are never sorted.
    """
    once = records.dropDuplicates(["partition", "offset"])
    width = (records.agg(F.max("partition")).first()[0] or 0) + 1
    time = F.unix_millis("timestamp")
    entries = F.coalesce("headers", F.array().cast(HEADER_LIST))
    added = F.array(F.struct(F.lit(EVENT_TIME_HEADER).alias("key"), time.cast("string").cast("binary").alias("value")))
    named = F.exists(entries, lambda h: F.coalesce(h["key"] == EVENT_TIME_HEADER, F.lit(False)))
    headers = F.when(named | (time < 0), entries).otherwise(F.concat(entries, added.cast(HEADER_LIST)))
    any_partition = F.pmod(F.xxhash64("partition", "offset"), F.lit(n_partitions)).cast("int")
    copied = once.select(
        "key",
        "value",
        F.lit(target).alias("topic"),
        F.when(F.col("key").isNull(), any_partition).otherwise(key_partition(F.col("key"), n_partitions)).alias("partition"),
        (F.col("offset") * width + F.col("partition")).alias("offset"),
        "timestamp",
        F.lit(CREATE_TIME).alias("timestampType"),
        F.when(F.size(headers) > 0, headers).alias("headers"),
    )
    copied.select(*ENVELOPE_COLUMNS).write.parquet(path)


# Producer settings the publisher uses unless overridden: leader acknowledgement,
# three retries, 16 KiB batches and a 5 ms linger.
PRODUCER_DEFAULTS = {"acks": "1", "retries": "3", "batch.size": "16384", "linger.ms": "5"}


def kafka_sink_options(bootstrap_servers: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink: the producer defaults plus ``extra``,
    producer settings prefixed with ``kafka.`` as the sink expects."""
    if not bootstrap_servers:
        raise ValueError("bootstrap servers are required")
    settings = {**PRODUCER_DEFAULTS, **(extra or {})}
    opts = {k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in settings.items()}
    opts["kafka.bootstrap.servers"] = bootstrap_servers
    return opts


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, extra: dict[str, str] | None = None) -> None:
    """Send encoded records with Spark's Kafka sink (needs the Kafka connector package)."""
    opts = kafka_sink_options(bootstrap_servers, extra)
    records.select("topic", "key", "value", "headers").write.format("kafka").options(**opts).save()


def delivery_report(stored: DataFrame) -> DataFrame:
    """Where each stored record landed: topic, partition, offset, record time (ms), key and value text."""
    return stored.select(
        "topic",
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


__all__ = [
    "delivery_report", "kafka_options", "kafka_sink_options", "key_partition", "publish_to_kafka", "publish_to_landing",
]
