"""Idempotent merge of record batches into a table keyed by topic, partition and offset.

A new key is inserted; a known key is left as it is, so replayed or re-run
batches add nothing. The target is a Parquet dataset partitioned by topic
and partition: the anti-join against stored keys reads only the key columns
of the topics and partitions the batch touches, not the whole table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from signalyard.session import dealt, or_empty

RECORD_KEY = ["topic", "partition", "offset"]


def read_merged(spark, path: str) -> DataFrame:
    """The merged table with every record column, in record-schema order."""
    stored = or_empty(spark, lambda: spark.read.schema(ENVELOPE_SCHEMA).parquet(path), ENVELOPE_SCHEMA)
    return stored.select(*ENVELOPE_COLUMNS)


def merge_new_records(batch: DataFrame, path: str) -> int:
    """Merge one batch into the table at ``path``; returns the number of rows inserted.

    Keys already stored are dropped by an anti-join first, then copies inside
    the batch collapse to one row per key (rows with one key are identical), so
    replayed records are never gathered only to be dropped. Records are dealt
    out by key before either, so the rows that a task sorts don't grow with the
    batch. Stored keys are dealt out alike; otherwise the join would choose the
    number of tasks.
    """
    spark = batch.sparkSession
    records = batch.select(*ENVELOPE_COLUMNS)
    # One row per topic partition, whatever the size of the batch.
    lowest = records.groupBy("topic", "partition").agg(F.min("offset").alias("lowest"), F.count("*").alias("n")).collect()
    if not lowest:
        return 0
    n_records = sum(r.n for r in lowest)
    new = dealt(records, n_records, *RECORD_KEY)
    try:
        stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        # Stored records below the batch's smallest offset in their partition cannot
        # collide. The join prunes the stored partitions; the overall bound reaches the
        # Parquet reader, whose statistics skip older files.
        bounds = spark.createDataFrame([r[:3] for r in lowest], "topic string, partition int, lowest bigint")
        stored_keys = (
            stored.select(*RECORD_KEY)
            .where(F.col("offset") >= min(r.lowest for r in lowest))
            .join(F.broadcast(bounds), ["topic", "partition"])
            .where("offset >= lowest")
            .select(*RECORD_KEY)
        )
        new = new.join(dealt(stored_keys, n_records, *RECORD_KEY), RECORD_KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new = new.dropDuplicates(RECORD_KEY).persist()
    try:
        n = new.count()
        if n:
            new.hint("rebalance", "topic", "partition").write.mode("append").partitionBy("topic", "partition").parquet(path)
    finally:
        new.unpersist()
    return n
