"""Topic records as DataFrames.

Two interchangeable back ends give the same record schema
(:data:`signalyard.schema.ENVELOPE_SCHEMA`):

* Kafka, through Spark's ``kafka`` source. This needs the
  ``spark-sql-kafka-0-10`` package on the classpath and a reachable broker.
* A landing folder of Parquet files holding records, for replays, backfills
  and tests. Its rows are read as they are; topic selection is pushed into the
  Parquet scan, and start offsets are a join with one row per topic partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.schema import ENVELOPE_SCHEMA


def parse_topic_list(topics: str | list[str]) -> list[str]:
    """Comma-separated topic names, untrimmed; a repeated name counts once."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(names))


def read_landing(
    spark: SparkSession,
    path: str,
    topics: str | list[str] | None = None,
    stream: bool = False,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records from a landing folder, as a batch or a stream, limited to ``topics``."""
    reader = (spark.readStream if stream else spark.read).schema(ENVELOPE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(parse_topic_list(topics)))
    return df


def kafka_options(
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str | dict | None = None,
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Offsets are tracked in the query checkpoint, not committed to Kafka, so
    ``starting_offsets`` only applies to a query's first run. ``none`` has no
    Kafka-source equivalent: it is refused, and explicit positions are needed.
    """
    if starting_offsets == "none":
        raise ValueError("reset policy none needs explicit starting offsets per topic partition")
    if not bootstrap_servers:
        raise ValueError("bootstrap servers are required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(parse_topic_list(topics)),
        "includeHeaders": "true",
    }
    if starting_offsets is not None:
        opts["startingOffsets"] = (
            starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
        )
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, stream: bool = True, **options) -> DataFrame:
    """Records from Kafka with the options of :func:`kafka_options`."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**kafka_options(**options)).load()


# Most topic partitions a start-offset table may hold and still be broadcast.
BROADCAST_PARTITION_LIMIT = 200_000


def from_start_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after the start offset of their topic partition.

    ``starts`` holds one row per topic partition, a size set by the topic
    layout. Its row count is checked, and under the limit it is broadcast to
    every task instead of shuffling the records. A partition that appeared
    after the starts were resolved has no row and is read from its first
    record, as Kafka does for newly discovered partitions.
    """
    bounds = starts.select("topic", "partition", F.col("start_offset").alias("_start"))
    if bounds.count() <= BROADCAST_PARTITION_LIMIT:
        bounds = F.broadcast(bounds)
    joined = records.join(bounds, ["topic", "partition"], "left")
    keep = F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))
    return joined.where(keep).select(*records.columns)


def stored_start_offsets(spark: SparkSession, folder: str, resolve: Callable[[], DataFrame]) -> DataFrame:
    """Start offsets resolved on a stream's first start and kept in ``folder``.

    ``resolve`` returns (topic, partition, start_offset) rows; a null start
    means the reset policy ``none`` found no position, which fails the start.
    Later starts read the stored rows back, so a restart resumes from the
    stream's checkpoint with the same starts rather than resolving new ones.
    """
    path = f"{folder.rstrip('/')}/start-offsets"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A first start that died while writing leaves a folder without data files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        starts = resolve()
        missing = starts.where(F.col("start_offset").isNull()).limit(1).collect()
        if missing:
            m = missing[0]
            raise ValueError(f"no start position for {m['topic']}/{m['partition']} under reset policy none")
        starts.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def stream_from_offsets(
    spark: SparkSession,
    landing: str,
    folder: str,
    topics: str | list[str],
    explicit: dict[str, int | dict[int, int]] | None = None,
    policy: str = "latest",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landing-folder record stream starting at explicit offsets, elsewhere
    by the reset policy (``earliest``, ``latest`` or ``none``).

    ``explicit`` has, by topic, one offset for all its partitions or a dict of
    offsets by partition, which may name partitions that have no records yet.
    Positions are resolved once, from the records present at the first
    start, and stored in ``folder`` beside the stream's checkpoint.
    """
    from signalyard.operators.commits import resolve_start_offsets

    names = parse_topic_list(topics)

    def resolve() -> DataFrame:
        present = read_landing(spark, landing, names, glob=glob)
        if not explicit:
            return resolve_start_offsets(present, None, policy)
        rows = [
            (topic, partition, offset)
            for topic, offsets in explicit.items()
            for partition, offset in (offsets.items() if isinstance(offsets, dict) else [(None, offsets)])
        ]
        asked = spark.createDataFrame(rows, "topic string, asked int, start_offset bigint")
        here = present.select("topic", "partition").distinct()
        given = here.join(asked, "topic").where("asked is null or asked = partition").select("topic", "partition", "start_offset")
        later = asked.where("asked is not null").select("topic", F.col("asked").alias("partition"), "start_offset")
        return resolve_start_offsets(present, given, policy).unionByName(later.join(here, ["topic", "partition"], "left_anti"))

    starts = stored_start_offsets(spark, folder, resolve)
    stream = read_landing(spark, landing, names, stream=True, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return from_start_offsets(stream, starts)
