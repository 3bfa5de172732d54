"""Inspection reports over records and datasets: counts, previews, schemas,
key validity, partition extents and producer retries.

All are aggregations that Spark plans as partial (map-side) then final
aggregates, so a hot key or hot partition is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.functions.keys import (
    device_id_of,
    device_type_of,
    has_extra_tokens,
    key_is_well_formed,
    utf8_text,
)
from signalyard.functions.time import epoch_millis
from signalyard.schema import SIGNAL_COLUMNS

PREVIEW_ROWS = 20


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row counted, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def preview_rows(df: DataFrame, n: int = PREVIEW_ROWS, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls first), numbered ``rn``.

    Planned as a single TakeOrderedAndProject: each task keeps its own top n
    and only those reach the final merge.
    """
    order_by = order_by or SIGNAL_COLUMNS
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    ranked = top.withColumn(
        "rn", F.row_number().over(_single_window(order_by)).cast("int")
    )
    return ranked.select("rn", *df.columns)


def _single_window(order_by: list[str]):
    from pyspark.sql import Window

    # Only the n rows left after the limit reach this window.
    return Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows of 1-based position, column name and SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def key_validity_report(records: DataFrame) -> DataFrame:
    """Per topic: how many records decode and why the others do not.

    Reasons follow precedence (null key, bad key, null value). ``n_replacement``
    counts records whose key or value bytes are not valid UTF-8;
    ``n_extra_tokens`` and ``n_padded`` are counted among well-formed records.
    """
    key_text = utf8_text(F.col("key"))
    null_key = F.col("key").isNull()
    bad_key = ~null_key & ~key_is_well_formed(key_text)
    null_value = ~null_key & ~bad_key & F.col("value").isNull()
    well_formed = ~null_key & ~bad_key & ~null_value
    invalid_bytes = F.coalesce(~F.is_valid_utf8(F.col("key").cast("string")), F.lit(False)) | F.coalesce(
        ~F.is_valid_utf8(F.col("value").cast("string")), F.lit(False)
    )

    def padded(c):
        return c.startswith(" ") | c.endswith(" ")

    value_text = utf8_text(F.col("value"))
    is_padded = (
        padded(device_type_of(key_text)) | padded(device_id_of(key_text)) | padded(value_text)
    )
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(well_formed).alias("n_well_formed"),
        F.count_if(null_key).alias("n_null_key"),
        F.count_if(bad_key).alias("n_bad_key"),
        F.count_if(null_value).alias("n_null_value"),
        F.count_if(invalid_bytes).alias("n_replacement"),
        F.count_if(well_formed & has_extra_tokens(key_text)).alias("n_extra_tokens"),
        F.count_if(well_formed & F.coalesce(is_padded, F.lit(False))).alias("n_padded"),
    )


def topic_partition_extents(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, time range.

    Exact copies (same topic, partition and offset) count once: a bitmap per
    run of 32,768 offsets has each offset's bit, so what is shuffled follows
    the offset ranges and not the records.
    """
    ts_ms = epoch_millis(F.col("timestamp"))
    runs = records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("run")).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
        F.min(ts_ms).alias("min_ts_ms"),
        F.max(ts_ms).alias("max_ts_ms"),
    )
    out = runs.groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.bitmap_count("offsets")).alias("n_records"),
        F.min("min_ts_ms").alias("min_ts_ms"),
        F.max("max_ts_ms").alias("max_ts_ms"),
    )
    return out.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "n_records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "min_ts_ms",
        "max_ts_ms",
    )


def partition_end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: the next offset after the last record."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def replayed_record_copies(records: DataFrame) -> DataFrame:
    """Positions stored more than once (replayed input): topic, partition,
    offset and the number of stored copies. The group key is the position
    itself, so groups are tiny and spread evenly however hot a device is."""
    counted = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") >= 2)


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Records stored more than once: equal topic, partition, key, value and time
    at two or more distinct offsets. Exact copies of one offset count once.

    The group key includes the record time, so even a hot device splits into
    many small groups.
    """
    ts_ms = epoch_millis(F.col("timestamp"))
    grouped = records.groupBy("topic", "partition", "key", "value", ts_ms.alias("ts_ms")).agg(
        F.count_distinct("offset").alias("n_copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.where(F.col("n_copies") >= 2)
