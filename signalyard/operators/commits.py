"""Consumer-group positions from a commit log, lag, and start positions.

The latest commit of a (consumer_group, topic, partition) is the one with the
greatest commit time, then the greatest offset; identical rows count once. A
later commit wins even when it rewinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.reports import partition_end_offsets

GROUP_KEY = ["consumer_group", "topic", "partition"]
# Parts that the consumer groups are split into when each meets every topic partition.
GROUP_BUCKETS = 16
RESET_POLICIES = ("earliest", "latest", "none")


def latest_commit_positions(commits: DataFrame) -> DataFrame:
    """Per group and topic partition: latest committed offset and time, and distinct commits."""
    distinct = commits.dropDuplicates()
    latest = F.max(F.struct("committed_at", "committed_offset"))
    out = distinct.groupBy(*GROUP_KEY).agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_commits")
    )
    return out.select(
        *GROUP_KEY,
        F.col("latest.committed_offset").alias("committed_offset"),
        F.col("latest.committed_at").alias("committed_at"),
        "n_commits",
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's committed position trails each partition's end.

    Every group in the commit log gets a row for every topic partition that
    holds records. Groups fall into buckets by a hash of their names, and the
    per-partition ends are repeated once per bucket, so an equi-join pairs
    them, whatever the number of groups.
    """
    buckets = F.explode(F.sequence(F.lit(0), F.lit(GROUP_BUCKETS - 1)))
    ends = partition_end_offsets(records).select("topic", "partition", "end_offset", buckets.alias("bucket"))
    groups = commits.where(F.col("consumer_group").isNotNull()).select("consumer_group").distinct()
    grid = ends.join(groups.withColumn("bucket", F.pmod(F.hash("consumer_group"), F.lit(GROUP_BUCKETS))), "bucket").drop("bucket")
    latest = latest_commit_positions(commits).select(*GROUP_KEY, "committed_offset")
    joined = grid.join(latest, GROUP_KEY, "left")
    lag = F.when(
        F.col("committed_offset").isNotNull(),
        F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)),
    )
    return joined.select(*GROUP_KEY, "end_offset", "committed_offset", lag.alias("lag"))


def resolve_start_offsets(
    records: DataFrame,
    explicit: DataFrame | None = None,
    policy: str = "earliest",
) -> DataFrame:
    """Start offset of every topic partition that holds records.

    ``explicit`` (topic, partition, start_offset) wins where given. Elsewhere
    the reset policy applies: ``earliest`` starts at the first record,
    ``latest`` after the last, and ``none`` marks the partition as missing
    (``start_offset`` null) so the caller can fail. The result has one row per
    topic partition, a size bounded by the topic layout, not by the data.
    """
    if policy not in RESET_POLICIES:
        raise ValueError(f"policy must be one of {RESET_POLICIES}, got {policy!r}")
    extents = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    fallback = {"earliest": F.col("first_offset"), "latest": F.col("end_offset"), "none": F.lit(None)}[policy]
    if explicit is not None:
        extents = extents.join(explicit.select("topic", "partition", "start_offset"), ["topic", "partition"], "left")
        start = F.coalesce(F.col("start_offset"), fallback)
    else:
        start = fallback
    return extents.select("topic", "partition", start.cast("bigint").alias("start_offset"))


def commit_start_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Start offsets a consumer group resumes from: its latest commit per partition."""
    latest = latest_commit_positions(commits.where(F.col("consumer_group") == F.lit(group)))
    return latest.select("topic", "partition", F.col("committed_offset").alias("start_offset"))
