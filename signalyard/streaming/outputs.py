"""Streaming outputs of decoded signals.

Each output is its own streaming query with its own checkpoint, so one
failing or restarting output never repeats or rolls back another. The native
file sinks are exactly-once: a batch replayed after a crash is recognised by
the sink's log and not written twice. Tables and rejects hold a folder per
batch (:mod:`signalyard.streaming.batches`), which a replay finds and leaves.
The text archive and the guarded file output write each batch to a directory
named by the batch, with overwrite, so a replay rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.text import render_signal_text
from signalyard.functions.time import local_wall_time
from signalyard.schema import PARTITION_COLUMNS, SIGNAL_COLUMNS, SIGNAL_SCHEMA, conform_signals
from signalyard.sinks.files import split_storable
from signalyard.sources.files import saved_format
from signalyard.streaming.batches import BatchFolders

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
BOUNDED_TRIGGER = {"availableNow": True}


def stream_writer(df: DataFrame, name: str, checkpoint: str, trigger: dict | None):
    """A named, checkpointed append writer with the given (or the 10-second) trigger."""
    return (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )


def to_table(
    signals: DataFrame, table: str, checkpoint: str, path: str,
    trigger: dict | None = None, name: str | None = None, conform: bool = True,
) -> StreamingQuery:
    """Append a stream to an unpartitioned Parquet catalog table, each batch exactly once.

    The table is created by the first batch with rows; empty batches write
    nothing. Its data stands in ``path``, one folder per batch.
    """
    rows = conform_signals(signals) if conform else signals
    append = partial(append_batch, table=table, path=path)
    return stream_writer(rows, name or f"table-{table}", checkpoint, trigger).foreachBatch(guarded(append)).start()


def append_batch(batch: DataFrame, batch_id: int, table: str, path: str) -> None:
    """Add one batch to a table whose data stand in ``path``; a batch that it holds already changes nothing."""
    BatchFolders(batch.sparkSession, path).add(batch_id, batch)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
    batch.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
    )


def read_table(spark: SparkSession, table: str, schema: T.StructType | str = SIGNAL_SCHEMA) -> DataFrame:
    """What :func:`to_table` wrote so far; no rows of ``schema`` before its first write."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def to_partitioned_files(
    signals: DataFrame, path: str, fmt: str, checkpoint: str, trigger: dict | None = None,
    reject_path: str | None = None, name: str | None = None, reject_checkpoint: str | None = None,
) -> list[StreamingQuery]:
    """Append a stream as JSON or Parquet under devType/signal directories.

    Rows whose directory name would be too long go to ``reject_path`` (one
    folder per batch that has any, with its own checkpoint) when given, and
    are never written to the dataset.
    """
    fmt = saved_format(fmt)
    good, rejects = split_storable(conform_signals(signals))
    files = good.select(*[c for c in SIGNAL_COLUMNS if c not in PARTITION_COLUMNS], *PARTITION_COLUMNS)
    name = name or f"{fmt}-{path}"
    queries = [
        stream_writer(files, name, checkpoint, trigger).format(fmt).partitionBy(*PARTITION_COLUMNS).option("path", path).start()
    ]
    if reject_path:
        queries.append(
            stream_writer(rejects, f"{name}-rejects", reject_checkpoint or checkpoint.rstrip("/") + "-rejects", trigger)
            .foreachBatch(guarded(lambda batch, batch_id: BatchFolders(batch.sparkSession, reject_path).add(batch_id, batch))).start()
        )
    return queries


def guarded(write_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so that empty batches reach no sink at all."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(batch, batch_id)

    return run


def to_guarded_files(
    df: DataFrame, root: str, fmt: str, checkpoint: str, trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Write each non-empty batch to ``root/batch=<id>``; empty batches leave nothing.

    A replayed batch overwrites its own directory, so recovery adds no copies.
    """
    fmt = saved_format(fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch={batch_id}")

    return stream_writer(df, name or f"guarded-{root}", checkpoint, trigger).foreachBatch(guarded(write)).start()


def with_batch_time(df: DataFrame) -> DataFrame:
    """Adds ``batch_ms``: the micro-batch's time, fixed per batch and kept on replay."""
    return df.withColumn("batch_ms", F.unix_millis(F.current_timestamp()))


def to_text_archive(
    signals: DataFrame, root: str, checkpoint: str, zone: str = "UTC",
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Archive each non-empty batch as text lines in ``root/year/month/batch_ms``.

    The batch time comes from the query itself (``current_timestamp`` is
    fixed per micro-batch and recorded with its offsets), so a replayed batch
    goes to the same directory and overwrites it.
    """
    timed = with_batch_time(signals)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One small probe gives both the emptiness test and the directory.
        wall = local_wall_time(F.col("batch_ms"), zone)
        first = batch.select("batch_ms", F.year(wall), F.month(wall)).limit(1).collect()
        if not first:
            return
        batch_ms, year, month = first[0]
        target = f"{root.rstrip('/')}/{year}/{month}/{batch_ms}"
        lines = batch.select(
            render_signal_text(F.col("devType"), F.col("devID"), F.col("timestamp"), F.col("signal")).alias("value")
        )
        lines.write.mode("overwrite").text(target)

    return stream_writer(timed, name or f"archive-{root}", checkpoint, trigger).foreachBatch(write).start()


def drain(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for bounded (availableNow) queries to finish; re-raise the first failure.

    With ``timeout_s``, a query that runs longer is stopped and raises ``TimeoutError``.
    """
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.name} did not finish in {timeout_s}s")
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
