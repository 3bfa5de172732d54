"""Batch writers for signal rows.

Appends never overwrite existing files and write nothing for empty input.
Partitioned writes reject rows whose escaped directory name would exceed the
file-system limit and return them, so callers can keep a reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import render_signal_text
from signalyard.functions.time import local_wall_time
from signalyard.operators.partitions import storable
from signalyard.schema import PARTITION_COLUMNS, SIGNAL_COLUMNS, conform_signals
from signalyard.sources.files import saved_format


def split_storable(signals: DataFrame, partition_by: list[str] = PARTITION_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(storable rows, rejected rows) for a dataset partitioned by ``partition_by``."""
    ok = F.coalesce(storable(partition_by), F.lit(False))
    return signals.where(ok), signals.where(~ok)


def write_partitioned(
    signals: DataFrame,
    path: str,
    fmt: str,
    partition_by: list[str] = PARTITION_COLUMNS,
    rebalance: bool = True,
) -> DataFrame:
    """Append signal rows under ``devType=<v>/signal=<v>/`` directories.

    Files hold devID and timestamp only. With ``rebalance`` the rows are
    shuffled by the partition columns first, and adaptive execution splits a
    hot directory across tasks and merges small ones, so each directory gets
    few, well-sized files instead of one file per task. Returns the rejected
    rows (directory name too long); empty input writes nothing.
    """
    fmt = saved_format(fmt)
    good, rejects = split_storable(conform_signals(signals), partition_by)
    if not good.isEmpty():
        out = good.select(*[c for c in SIGNAL_COLUMNS if c not in partition_by], *partition_by)
        if rebalance:
            out = out.hint("rebalance", *partition_by)
        out.write.mode("append").partitionBy(*partition_by).format(fmt).save(path)
    return rejects


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append the rows that an output could not take to a Parquet dataset; none write nothing."""
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(path)


def append_table(signals: DataFrame, table: str, path: str | None = None) -> None:
    """Append to an unpartitioned catalog table, created on first write.

    The table's database must already exist. With ``path`` the table is an
    external Parquet table stored there. Empty input writes nothing.
    """
    spark = signals.sparkSession
    db = table.split(".")[0] if "." in table else None
    if db is not None and not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist")
    rows = conform_signals(signals)
    if rows.isEmpty():
        return
    writer = rows.write.mode("append").format("parquet")
    if path is not None and not spark.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def archive_dir(root: str, spark: SparkSession, batch_ms: int, zone: str) -> str:
    """``root/year/month/batch_ms`` for a batch time in ``zone`` (month unpadded)."""
    wall = local_wall_time(F.lit(batch_ms).cast("bigint"), zone)
    row = spark.range(1).select(F.year(wall).alias("y"), F.month(wall).alias("m")).first()
    return f"{root.rstrip('/')}/{row['y']}/{row['m']}/{batch_ms}"


def write_text_batch(signals: DataFrame, root: str, batch_ms: int, zone: str = "UTC") -> str | None:
    """Write one batch as archive lines under ``root/year/month/batch_ms``.

    A rerun of the same batch overwrites its own directory, so replays are
    idempotent. An empty batch creates nothing and returns None.
    """
    if signals.isEmpty():
        return None
    target = archive_dir(root, signals.sparkSession, batch_ms, zone)
    lines = signals.select(
        render_signal_text(F.col("devType"), F.col("devID"), F.col("timestamp"), F.col("signal")).alias("value")
    )
    lines.write.mode("overwrite").text(target)
    return target
