"""Jobs that write signals to partitioned datasets, tables and the archive,
and read saved data back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import partitions as part
from signalyard.operators import reports as rep
from signalyard.plans.devices import signals
from signalyard.plans.sql_fragments import storable_sql
from signalyard.schema import PARTITION_COLUMNS
from signalyard.schema import conform_signals as conform
from signalyard.session import fresh_dir, fresh_name, load_table, or_empty
from signalyard.sinks import files as sink
from signalyard.sources import files as src
from signalyard.sources.lines import read_lines
from signalyard.streaming.outputs import read_table

JSON_LINES = "json_signal_lines"
ARCHIVE_BATCH_MS = 1772323199999
ARCHIVE_ZONES = ("UTC", "Asia/Shanghai")


def count_rows_per_partition_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and non-empty lines per partition directory of the saved JSON datasets."""
    return part.count_rows_per_partition_dir(load_table(spark, data_dir, JSON_LINES), PARTITION_COLUMNS)


def _saved_device_signals(spark: SparkSession, data_dir: str, fmt: str) -> str:
    """The folder of the saved signals; those it can't hold are in ``<folder>-rejects``."""
    path = fresh_dir(spark, f"saved-{fmt}")
    sink.write_rejects(sink.write_partitioned(signals(spark, data_dir), path, fmt), f"{path}-rejects")
    return path


def sink_json_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals appended as partitioned JSON Lines, read back line by line with the
    names of the fields each line holds."""
    path = _saved_device_signals(spark, data_dir, "json")
    fields = src.json_signal_fields(F.col("value"))
    names = F.array_sort(F.json_object_keys(F.col("value")))
    uri = F.col("_metadata.file_path")

    def read() -> DataFrame:
        text = spark.read.schema(src.TEXT_WITH_PARTITIONS).option("lineSep", "\n").text(path)
        return text.where(F.col("value") != F.lit("")).select(
            part.file_partition_value(uri, "devType").alias("devType"),
            part.file_partition_value(uri, "signal").alias("signal"),
            fields["devID"].alias("devID"),
            fields["timestamp"].alias("timestamp"),
            names.alias("fields"),
        )

    return or_empty(spark, read, "devType string, signal string, devID string, timestamp bigint, fields array<string>")


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals appended as partitioned Parquet, read back with the signal schema."""
    path = _saved_device_signals(spark, data_dir, "parquet")
    return src.scan_parquet_signals(spark, path).select("devType", "signal", "devID", "timestamp")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved Parquet signal dataset read with partition discovery."""
    return src.scan_parquet_signals(spark, _saved_device_signals(spark, data_dir, "parquet"))


def scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred schema of a saved Parquet signal dataset, as rows."""
    df = src.read_saved(spark, _saved_device_signals(spark, data_dir, "parquet"), "Parquet")
    return rep.schema_rows(spark, df.schema)


class ReadBack:
    """The read-back job: inferred schema, row count and a 20-row preview of a saved dataset.

    For JSON Lines the count is the number of non-empty lines, one record
    per line: Spark's JSON reader would skip whitespace-only lines and split
    a top-level array into several rows, while a malformed line still counts
    as a (corrupt) record.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str):
        fmt = src.saved_format(fmt)
        if fmt == "json":
            lines = src.saved_lines(read_lines(spark, path))
            self.data = src.infer_json(lines)
            self.count = rep.count_rows(lines)
        else:
            self.data = src.read_saved(spark, path, fmt)
            self.count = rep.count_rows(self.data)
        self.schema = rep.schema_rows(spark, self.data.schema)
        self.preview = self.data.limit(rep.PREVIEW_ROWS)


def dataset_report(spark: SparkSession, path: str) -> DataFrame:
    """What a look at a saved JSON dataset shows, as one row per column.

    The columns are the fields of all lines that are JSON objects, and those
    of the directories. ``type`` is ``bigint`` if all values are integers,
    ``string`` if any is text or all are null, else the first other type found.
    ``n_rows`` counts the dataset's non-empty lines; ``preview`` has the
    column's values in 20 of them, the same ones for every column.
    """
    lines = src.saved_lines(read_lines(spark, path)).withColumnRenamed("value", "line")
    fields = lines.select(F.explode(F.from_json("line", "map<string,variant>")).alias("name", "value")).where(~F.col("name").isin(PARTITION_COLUMNS))
    kind = F.schema_of_variant("value")
    whole = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    inferred = fields.groupBy("name").agg(
        F.max(kind == "STRING").alias("text"),
        F.max(whole).alias("whole"),
        F.min(F.when(~whole & ~kind.isin("VOID", "STRING"), F.lower(kind))).alias("other"),
    )
    named = F.when(F.col("text"), "string").when(F.col("other").isNotNull(), F.col("other")).when(F.col("whole"), "bigint").otherwise("string")
    directories = spark.createDataFrame([(c, "string") for c in PARTITION_COLUMNS], "name string, type string")
    columns = inferred.select("name", named.alias("type")).unionByName(directories)

    as_text = F.transform_values(F.from_json("line", "map<string,variant>"), lambda _, value: F.try_variant_get(value, "$", "string"))
    shown = lines.limit(rep.PREVIEW_ROWS).select(as_text.alias("fields"), *PARTITION_COLUMNS)
    sample = shown.agg(F.collect_list(F.struct("fields", *PARTITION_COLUMNS)).alias("sample"))
    value = lambda row: F.when(F.col("name") == "devType", row["devType"]).when(F.col("name") == "signal", row["signal"]).otherwise(row["fields"][F.col("name")])
    looked = columns.select("*", rep.count_rows(lines).scalar().alias("n_rows"), sample.scalar().alias("sample"))
    return looked.select("name", "type", "n_rows", F.transform("sample", value).alias("preview"))


def read_back_parquet_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of a saved Parquet dataset read with inference."""
    return ReadBack(spark, _saved_device_signals(spark, data_dir, "parquet"), "parquet").count


def conform_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved JSON read back with inference, then given the canonical signal schema."""
    df = src.read_saved(spark, _saved_device_signals(spark, data_dir, "json"), "json")
    return conform(df)


def sink_table_append(spark: SparkSession, data_dir: str, database: str = "default") -> DataFrame:
    """Signals appended twice to a new unpartitioned table."""
    table = f"{database}.{fresh_name('device_signals')}"
    location = fresh_dir(spark, "table")
    df = signals(spark, data_dir)
    sink.append_table(df, table, path=location)
    sink.append_table(df, table, path=location)
    return read_table(spark, table).select("devID", "devType", "signal", "timestamp")


def sink_text_dated(spark: SparkSession, data_dir: str, batch_ms: int = ARCHIVE_BATCH_MS) -> DataFrame:
    """One batch of signals archived as text lines, once per zone."""
    base = fresh_dir(spark, "text")
    df = signals(spark, data_dir)
    parts = []
    for i, zone in enumerate(ARCHIVE_ZONES):
        zone_root = f"{base}/{i}"
        sink.write_text_batch(df, f"{zone_root}/archive", batch_ms, zone)
        read = src.read_text_archive(spark, zone_root)
        segs = F.split(F.col("file_path"), "/")
        directory = F.concat_ws(
            "/", *[F.try_element_at(segs, F.lit(-k)) for k in (5, 4, 3, 2)]
        )
        parts.append(read.select(F.lit(zone).alias("zone"), directory.alias("dir"), "line"))
    return parts[0].unionByName(parts[1])


COUNT_ROWS_PER_PARTITION_DIR_SQL = """
WITH p AS (
  SELECT split_part(file_path, '/devType=', 1) AS dataset,
         regexp_extract(file_path, '/devType=([^/]*)/', 1) AS t,
         regexp_extract(file_path, '/signal=([^/]*)/', 1) AS s, file_path, line
  FROM json_signal_lines)
SELECT dataset,
       CASE WHEN t = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE url_decode(replace(t, '+', '%2B')) END AS devType,
       CASE WHEN s = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE url_decode(replace(s, '+', '%2B')) END AS signal,
       count(DISTINCT file_path) AS n_files, count(*) FILTER (WHERE line <> '') AS n_rows
FROM p GROUP BY ALL
"""


_KEPT_CTE = f"""
WITH kept AS (SELECT * FROM device_signals WHERE {storable_sql('devType')} AND {storable_sql('signal')})
"""

SINK_PARQUET_PARTITIONED_SQL = _KEPT_CTE + """
SELECT nullif(devType, '') AS devType, nullif(signal, '') AS signal, devID, "timestamp" FROM kept
"""

SCAN_PARQUET_SQL = _KEPT_CTE + """
SELECT devID, "timestamp", nullif(devType, '') AS devType, nullif(signal, '') AS signal FROM kept
"""

CONFORM_SIGNALS_SQL = _KEPT_CTE + """
SELECT devID, nullif(devType, '') AS devType, nullif(signal, '') AS signal, "timestamp" FROM kept
"""

READ_BACK_PARQUET_DATASET_SQL = _KEPT_CTE + "SELECT count(*) AS n_rows FROM kept"

SINK_JSON_PARTITIONED_SQL = _KEPT_CTE + """
SELECT nullif(devType, '') AS devType, nullif(signal, '') AS signal, devID, "timestamp",
       CASE WHEN devID IS NOT NULL AND "timestamp" IS NOT NULL THEN ['devID', 'timestamp']
            WHEN devID IS NOT NULL THEN ['devID']
            WHEN "timestamp" IS NOT NULL THEN ['timestamp']
            ELSE CAST([] AS VARCHAR[]) END AS fields
FROM kept
"""

SINK_TABLE_APPEND_SQL = """
SELECT devID, devType, signal, "timestamp" FROM device_signals
UNION ALL
SELECT devID, devType, signal, "timestamp" FROM device_signals
"""

SCAN_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'devID', 'string'), (2, 'timestamp', 'bigint'),
                      (3, 'devType', 'string'), (4, 'signal', 'string')) AS t(position, name, type)
"""

SINK_TEXT_DATED_SQL = f"""
WITH z AS (SELECT zone, timezone(zone, timezone('UTC', make_timestamp({ARCHIVE_BATCH_MS} * 1000))) AS t
           FROM (VALUES ('UTC'), ('Asia/Shanghai')) AS v(zone))
SELECT z.zone, 'archive/' || year(z.t) || '/' || month(z.t) || '/' || {ARCHIVE_BATCH_MS} AS dir,
       'DeviceSignal{{devType=''' || coalesce(devType, 'null') || ''', devID=''' || coalesce(devID, 'null')
       || ''', timestamp=' || coalesce(CAST("timestamp" AS VARCHAR), 'null')
       || ', signal=''' || coalesce(signal, 'null') || '''}}' AS line
FROM device_signals, z
"""
