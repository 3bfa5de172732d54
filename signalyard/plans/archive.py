"""Jobs over the dated text archive (``archive_lines``: file path and line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.time import batch_calendar_path as calendar_path
from signalyard.operators import archive as arc
from signalyard.operators.reconcile import archive_vs_table
from signalyard.session import fresh_dir, load_table
from signalyard.sinks.files import write_rejects

LINES = "archive_lines"
STORED = "ingested_signals"
PATH_ZONES = ("UTC", "Asia/Shanghai")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, LINES)


def archive_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch directories with their files and lines, and whether the month matches UTC."""
    return arc.archive_batch_inventory(lines(spark, data_dir))


def reingest_text_archive(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Archive lines back as typed signals with their batch directory's time.

    Lines that don't parse are written to ``quarantine_path`` with the path of their file.
    """
    signals, quarantine = arc.parse_archive(lines(spark, data_dir))
    write_rejects(quarantine, quarantine_path or fresh_dir(spark, "archive-quarantine"))
    return signals


def archive_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived signals far older than, or later than, their batch."""
    signals, _quarantine = arc.parse_archive(lines(spark, data_dir))
    return arc.archive_late_lines(signals)


def batch_calendar_path(spark: SparkSession, data_dir: str, zones: tuple[str, ...] = PATH_ZONES) -> DataFrame:
    """The archive subdirectory of every batch time in the archive, per zone."""
    batch_ms = arc.parse_archive_path(F.col("file_path"))["batch_ms"]
    batches = lines(spark, data_dir).select(batch_ms.alias("batch_ms")).distinct()
    per_zone = batches.select("batch_ms", F.explode(F.array(*[F.lit(z) for z in zones])).alias("zone"))
    return per_zone.select("batch_ms", "zone", calendar_path(F.col("batch_ms"), F.col("zone")).alias("path"))


def archive_vs_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch directories that the all-signals table lost, holds in part or holds twice."""
    return archive_vs_table(lines(spark, data_dir), load_table(spark, data_dir, STORED)).select(
        "year", "month", "batch_ms", "n_lines", "n_shared", "n_missing", "n_surplus", "state"
    )


ARCHIVE_BATCH_INVENTORY_SQL = """
WITH p AS (SELECT string_split(file_path, '/') AS s, file_path, line FROM archive_lines),
k AS (SELECT s[-5] AS root, CAST(s[-4] AS INTEGER) AS year, CAST(s[-3] AS INTEGER) AS month,
             CAST(s[-2] AS BIGINT) AS batch_ms, file_path, line FROM p)
SELECT root, year, month, batch_ms, count(DISTINCT file_path) AS n_files,
       count(*) FILTER (WHERE line <> '') AS n_lines,
       year = year(make_timestamp(batch_ms * 1000)) AND month = month(make_timestamp(batch_ms * 1000)) AS utc_match
FROM k GROUP BY root, year, month, batch_ms
"""

BATCH_CALENDAR_PATH_SQL = """
WITH b AS (SELECT DISTINCT CAST(string_split(file_path, '/')[-2] AS BIGINT) AS batch_ms FROM archive_lines),
z AS (SELECT unnest(['UTC', 'Asia/Shanghai']) AS zone),
w AS (SELECT batch_ms, zone, timezone(zone, timezone('UTC', make_timestamp(batch_ms * 1000))) AS t FROM b, z)
SELECT batch_ms, zone, year(t) || '/' || month(t) || '/' || batch_ms AS path FROM w
"""

# DuckDB: archive lines split by position. Each field runs to the first
# occurrence of the text after it; the signal runs to the closing "'}".
_ARCHIVE_PARSED_CTE = """
WITH a AS (
  SELECT string_split(file_path, '/') AS s,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM archive_lines WHERE line <> ''),
b AS (SELECT s, l, starts_with(l, 'DeviceSignal{devType=''') AS shaped, substr(l, 23) AS r0 FROM a),
c AS (SELECT *, instr(r0, ''', devID=''') AS i1 FROM b),
d AS (SELECT *, left(r0, i1 - 1) AS f_type, substr(r0, i1 + 10) AS r1 FROM c),
e AS (SELECT *, instr(r1, ''', timestamp=') AS i2 FROM d),
f AS (SELECT *, left(r1, i2 - 1) AS f_id, substr(r1, i2 + 13) AS r2 FROM e),
g AS (SELECT *, instr(r2, ', signal=''') AS i3 FROM f),
h AS (SELECT *, left(r2, i3 - 1) AS f_ts, substr(r2, i3 + 10) AS r3 FROM g),
parsed AS (
  SELECT s[-5] AS root, TRY_CAST(s[-4] AS INTEGER) AS year, TRY_CAST(s[-3] AS INTEGER) AS month,
         TRY_CAST(s[-2] AS BIGINT) AS batch_ms,
         nullif(f_id, 'null') AS devID, nullif(f_type, 'null') AS devType,
         nullif(left(r3, length(r3) - 2), 'null') AS signal,
         CASE WHEN f_ts = 'null' THEN NULL ELSE TRY_CAST(f_ts AS BIGINT) END AS "timestamp"
  FROM h
  WHERE shaped AND i1 > 0 AND i2 > 0 AND i3 > 0 AND suffix(r3, '''}') AND length(r3) >= 2
    AND (f_ts = 'null' OR (regexp_full_match(f_ts, '-?[0-9]+') AND TRY_CAST(f_ts AS BIGINT) IS NOT NULL)))
"""

REINGEST_TEXT_ARCHIVE_SQL = _ARCHIVE_PARSED_CTE + """
SELECT root, year, month, batch_ms, devID, devType, signal, "timestamp" FROM parsed
"""

ARCHIVE_LATE_LINES_SQL = _ARCHIVE_PARSED_CTE + """
SELECT root, batch_ms, devType, devID, signal, "timestamp",
       CASE WHEN "timestamp" < batch_ms - 3600000 THEN 'late' ELSE 'ahead' END AS kind,
       batch_ms - "timestamp" AS lag_ms
FROM parsed
WHERE "timestamp" IS NOT NULL AND ("timestamp" < batch_ms - 3600000 OR "timestamp" > batch_ms)
"""

_BOTH_CTE = _ARCHIVE_PARSED_CTE + """,
archived AS (SELECT devID, devType, signal, "timestamp", year, month, batch_ms FROM parsed WHERE root = 'all'),
stored AS (SELECT nullif(devID, 'null') AS devID, nullif(devType, 'null') AS devType, nullif(signal, 'null') AS signal,
                  "timestamp" FROM ingested_signals)
"""

REPAIR_TABLE_FROM_ARCHIVE_SQL = _BOTH_CTE + """
SELECT devID, devType, signal, "timestamp" FROM archived
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM archived a WHERE a.devID IS NOT DISTINCT FROM s.devID AND a.devType IS NOT DISTINCT FROM s.devType
    AND a.signal IS NOT DISTINCT FROM s.signal AND a."timestamp" IS NOT DISTINCT FROM s."timestamp")
"""

ARCHIVE_VS_TABLE_RECONCILIATION_SQL = _BOTH_CTE + """,
folders AS (SELECT DISTINCT TRY_CAST(s[-4] AS INTEGER) AS year, TRY_CAST(s[-3] AS INTEGER) AS month, TRY_CAST(s[-2] AS BIGINT) AS batch_ms
            FROM (SELECT string_split(file_path, '/') AS s FROM archive_lines) WHERE s[-5] = 'all'),
in_folder AS (SELECT *, count(*) AS n FROM archived GROUP BY ALL),
in_table AS (SELECT *, count(*) AS m FROM stored GROUP BY ALL),
spread AS (SELECT *, count(*) OVER (PARTITION BY devID, devType, signal, "timestamp") AS dirs FROM in_folder),
joined AS (SELECT spread.*, coalesce(m, 0) AS m FROM spread LEFT JOIN in_table b ON spread.devID IS NOT DISTINCT FROM b.devID
        AND spread.devType IS NOT DISTINCT FROM b.devType AND spread.signal IS NOT DISTINCT FROM b.signal
        AND spread."timestamp" IS NOT DISTINCT FROM b."timestamp"),
report AS (SELECT f.year, f.month, f.batch_ms, coalesce(sum(n), 0) AS n_lines,
             coalesce(sum(n) FILTER (WHERE dirs > 1), 0) AS n_shared,
             coalesce(sum(greatest(n - m, 0)) FILTER (WHERE dirs = 1), 0) AS n_missing,
             coalesce(sum(greatest(m - n, 0)) FILTER (WHERE dirs = 1), 0) AS n_surplus
      FROM folders f LEFT JOIN joined USING (year, month, batch_ms) GROUP BY ALL)
SELECT year, month, batch_ms, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_shared AS BIGINT) AS n_shared,
       CAST(n_missing AS BIGINT) AS n_missing, CAST(n_surplus AS BIGINT) AS n_surplus,
       CASE WHEN n_lines = n_shared THEN NULL WHEN n_missing = n_lines - n_shared THEN 'lost'
            WHEN n_missing > 0 THEN 'partial' WHEN n_surplus > 0 THEN 'duplicated' ELSE 'complete' END AS state FROM report
UNION ALL
SELECT NULL, NULL, NULL, 0, 0, 0, count(*), 'unarchived' FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM archived a WHERE a.devID IS NOT DISTINCT FROM s.devID AND a.devType IS NOT DISTINCT FROM s.devType
    AND a.signal IS NOT DISTINCT FROM s.signal AND a."timestamp" IS NOT DISTINCT FROM s."timestamp")
"""
