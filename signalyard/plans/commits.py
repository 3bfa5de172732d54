"""Jobs over the consumer-group commit log (``offset_commits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import commits as com
from signalyard.plans.records import records
from signalyard.session import load_table

COMMITS = "offset_commits"


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, COMMITS)


def latest_commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current position per topic partition."""
    return com.latest_commit_positions(commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group trails the end of each topic partition."""
    return com.consumer_lag(records(spark, data_dir), commits(spark, data_dir))


_LATEST_COMMITS_CTE = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn,
             count(*) OVER (PARTITION BY consumer_group, topic, "partition") AS n_commits
      FROM d)
"""

LATEST_COMMIT_POSITIONS_SQL = _LATEST_COMMITS_CTE + """
SELECT consumer_group, topic, "partition", committed_offset, committed_at, n_commits FROM r WHERE rn = 1
"""

CONSUMER_LAG_SQL = _LATEST_COMMITS_CTE + """,
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM signal_records GROUP BY 1, 2),
g AS (SELECT DISTINCT consumer_group FROM offset_commits)
SELECT g.consumer_group, e.topic, e."partition", e.end_offset, r.committed_offset,
       CASE WHEN r.committed_offset IS NULL THEN NULL
            ELSE greatest(e.end_offset - r.committed_offset, 0) END AS lag
FROM g CROSS JOIN e
LEFT JOIN r ON r.rn = 1 AND r.consumer_group = g.consumer_group AND r.topic = e.topic
           AND r."partition" = e."partition"
"""
