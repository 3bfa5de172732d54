"""Compaction of a partitioned signal table that streaming appends filled with small files.

The table's rows are rewritten to a new location with the same partition
layout, then the catalog entry is pointed at it in one metadata change
(``ALTER TABLE ... SET LOCATION``), so readers see either all old files or
all new ones. The old files stay where they were for readers still scanning
them; removing them is left to the owner's retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.schema import PARTITION_COLUMNS
from signalyard.session import few_listing_tasks, setting, table_location

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_table(spark: SparkSession, table: str, new_location: str, fmt: str = "parquet",
                  partition_by: list[str] = PARTITION_COLUMNS) -> None:
    """Rewrite ``table`` into ``new_location`` with at most about one 128 MB file per directory.

    ``table`` must be one made by :func:`create_partitioned_table` (partitions
    found under its location).

    The bytes of each directory decide its number of files. Its rows are dealt to that many
    tasks by a hash of their values, so a hot directory isn't written by one task alone, and a
    task that is run again gets the same rows.

    Rows appended to the old location meanwhile are carried over, before the
    swap and once more after it, for appends that were under way.
    """
    with few_listing_tasks(spark):
        _compact(spark, table, new_location, fmt, partition_by)


def _compact(spark: SparkSession, table: str, new_location: str, fmt: str, partition_by: list[str]) -> None:
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    old_location, done = table_location(spark, table), set(df.inputFiles())
    files = df.select(*partition_by, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(*[F.col(c).alias(f"_dir_{c}") for c in partition_by]).agg(
        F.ceil(F.sum("file_size") / TARGET_FILE_BYTES).alias("_files")
    )
    # Directories of one file need no entry, so few rows are broadcast and none of the table's are shuffled to join them.
    shares = sizes.where(F.col("_files") > 1)
    same_dir = [df[c].eqNullSafe(shares[f"_dir_{c}"]) for c in partition_by]
    share = F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.coalesce("_files", F.lit(1)))
    dealt = df.join(F.broadcast(shares), same_dir, "left").withColumn("_share", share).repartition(*partition_by, "_share").select(df.columns)
    dealt.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(new_location)
    _carry_over(df, old_location, done, new_location, fmt, partition_by)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    _carry_over(df, old_location, done, new_location, fmt, partition_by)
    spark.catalog.refreshTable(table)


def _carry_over(df: DataFrame, old: str, done: set[str], new: str, fmt: str, partition_by: list[str]) -> None:
    """Append the rows of files under ``old`` that aren't in ``done`` to ``new``, and add these files to ``done``."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema).format(fmt)
    late = sorted(set(reader.load(old).inputFiles()) - done)
    if late:
        # The listed names are URIs, in which the escapes of directory names are escaped again.
        paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString() for uri in late]
        reader.option("basePath", old).load(paths).select(df.columns).write.mode("append").format(fmt).partitionBy(*partition_by).save(new)
        done.update(late)


PARTITION_TRACKING = "spark.sql.hive.manageFilesourcePartitions"


def create_partitioned_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Register a partitioned signal dataset at ``location`` as an external table.

    The catalog does not track its partitions: they are discovered under the
    table location, so moving the location moves every partition at once,
    which is what makes :func:`compact_table`'s swap atomic.
    """
    with setting(spark, PARTITION_TRACKING, "false"), few_listing_tasks(spark):
        spark.sql(
            f"CREATE TABLE {table} (devID STRING, timestamp BIGINT, devType STRING, signal STRING) "
            f"USING {fmt} PARTITIONED BY (devType, signal) LOCATION '{location}'"
        )
