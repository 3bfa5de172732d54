"""The dated text archive: ``<root>/<year>/<month>/<batch_ms>/<file>`` of
``DeviceSignal{...}`` lines. Paths and lines are parsed with Column
expressions, so archives of any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.time import local_wall_time

# The fixed text around the four fields of an archive line.
LINE_PREFIX = "DeviceSignal{devType='"
AFTER_TYPE = "', devID='"
AFTER_ID = "', timestamp="
AFTER_TIMESTAMP = ", signal='"
LINE_SUFFIX = "'}"
LATE_AFTER_MS = 3_600_000


def _path_part(path: Column, from_end: int) -> Column:
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def parse_archive_path(path: Column) -> dict[str, Column]:
    """root, year, month and batch_ms from the last five path segments."""
    return {
        "root": _path_part(path, 5),
        "year": _path_part(path, 4).try_cast("int"),
        "month": _path_part(path, 3).try_cast("int"),
        "batch_ms": _path_part(path, 2).try_cast("bigint"),
    }


def _null_word(c: Column) -> Column:
    return F.when(c != F.lit("null"), c)


def parse_archive_line(line: Column) -> dict[str, Column]:
    """Fields of an archive line plus ``parsed``.

    One trailing carriage return is dropped first. The line must start with
    the fixed prefix; each field then runs to the first occurrence of the
    text that follows it, and the signal to the "'}" that ends the line. The
    timestamp must be ``null`` or an optional '-' and ASCII digits within
    bigint range; a field holding the word null becomes null. Every
    delimiter is located by its absolute position in the line, so the
    expression stays small and inside generated code; no regular expression
    walks the line.
    """
    # Positions are taken in the raw line: no delimiter holds a carriage
    # return, so only the end moves when a trailing one is dropped.
    end = F.length(line) - F.when(line.endswith("\r"), F.lit(1)).otherwise(F.lit(0))
    first = F.lit(len(LINE_PREFIX) + 1)
    at_type = F.position(F.lit(AFTER_TYPE), line, first)
    id_start = at_type + len(AFTER_TYPE)
    at_id = F.position(F.lit(AFTER_ID), line, id_start)
    ts_start = at_id + len(AFTER_ID)
    at_ts = F.position(F.lit(AFTER_TIMESTAMP), line, ts_start)
    signal_start = at_ts + len(AFTER_TIMESTAMP)
    signal_length = end - signal_start + 1 - len(LINE_SUFFIX)
    shaped = (
        line.startswith(LINE_PREFIX)
        & (at_type > 0)
        & (at_id > 0)
        & (at_ts > 0)
        & (signal_length >= 0)
        & (line.substr(end - len(LINE_SUFFIX) + 1, F.lit(len(LINE_SUFFIX))) == F.lit(LINE_SUFFIX))
    )
    ts_text = line.substr(ts_start, at_ts - ts_start)
    ts_value = F.when(ts_text.rlike(r"^-?[0-9]+\z"), ts_text.try_cast("bigint"))
    ts_ok = (ts_text == F.lit("null")) | ts_value.isNotNull()
    return {
        "parsed": F.coalesce(shaped & ts_ok, F.lit(False)),
        "devType": _null_word(line.substr(first, at_type - first)),
        "devID": _null_word(line.substr(id_start, at_id - id_start)),
        "timestamp": ts_value,
        "signal": _null_word(line.substr(signal_start, signal_length)),
    }


def parse_archive(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(signals, quarantine) from ``file_path, line`` rows.

    Signals carry root, year, month, batch_ms and the four signal columns;
    empty lines are skipped; other lines that do not parse are quarantined
    with their path.
    """
    path = parse_archive_path(F.col("file_path"))
    fields = parse_archive_line(F.col("line"))
    non_empty = lines.where(F.col("line") != F.lit(""))
    staged = non_empty.select(
        "file_path",
        "line",
        *[c.alias(n) for n, c in path.items()],
        *[c.alias(n) for n, c in fields.items()],
    )
    signals = staged.where("parsed").select(
        "root", "year", "month", "batch_ms", "devID", "devType", "signal", "timestamp"
    )
    quarantine = staged.where(~F.col("parsed")).select("file_path", "line")
    return signals, quarantine


def archive_batch_inventory(lines: DataFrame) -> DataFrame:
    """Per batch directory: distinct files, non-empty lines, and whether the
    directory's year and month are those of the batch time in UTC."""
    path = parse_archive_path(F.col("file_path"))
    keyed = lines.select(*[c.alias(n) for n, c in path.items()], "file_path", "line")
    out = keyed.groupBy("root", "year", "month", "batch_ms").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("line") != F.lit("")).alias("n_lines"),
    )
    utc = local_wall_time(F.col("batch_ms"), "UTC")
    match = (F.col("year") == F.year(utc)) & (F.col("month") == F.month(utc))
    return out.select(
        "root", "year", "month", "batch_ms", "n_files", "n_lines", F.coalesce(match, F.lit(False)).alias("utc_match")
    )


def archive_late_lines(signals: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Archived signals over ``late_after_ms`` older than their batch ('late') or
    later than it ('ahead'), with ``lag_ms = batch_ms - timestamp`` (null beyond the bigint range)."""
    lag = F.try_subtract("batch_ms", "timestamp")
    kind = F.when(F.col("timestamp") < F.col("batch_ms") - F.lit(late_after_ms), F.lit("late")).when(
        F.col("timestamp") > F.col("batch_ms"), F.lit("ahead")
    )
    out = signals.where(F.col("timestamp").isNotNull()).select(
        "root", "batch_ms", "devType", "devID", "signal", "timestamp", kind.alias("kind"), lag.alias("lag_ms")
    )
    return out.where(F.col("kind").isNotNull())
