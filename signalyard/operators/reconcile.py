"""The text archive and the all-signals table held against each other.

Signals are compared as a multiset of rows equal in all four columns; null equals null, and as the
archive prints null as ``null``, a stored string ``null`` counts as null. Both sides are counted in
one aggregation, so no join is skewed by a signal that stands in either very often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.archive import parse_archive_line, parse_archive_path
from signalyard.schema import SIGNAL_COLUMNS, conform_signals

DIRECTORY = ["year", "month", "batch_ms"]
#: Rows that one task repeats at a time.
COPIES_AT_ONCE = 10_000


def _archived(lines: DataFrame, root: str) -> DataFrame:
    """Every line under ``root`` with its directory, and its signal if it parses."""
    path, fields = parse_archive_path(F.col("file_path")), parse_archive_line(F.col("line"))
    named = [c.alias(n) for n, c in (path | fields).items()]
    return lines.select(*named).where(F.col("root") == root)


def _as_archived(signals: DataFrame) -> DataFrame:
    """Stored signals with the string ``null`` as null, as they come back from the archive."""
    text = lambda c: F.when(F.col(c) != "null", F.col(c)).alias(c)
    return conform_signals(signals).select(*[c if c == "timestamp" else text(c) for c in SIGNAL_COLUMNS])


def _counted(archived: DataFrame, stored: DataFrame, by: list[str]) -> DataFrame:
    """Per signal, and ``by``: its parsed lines and its stored rows."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    lines = archived.where("parsed").select(*SIGNAL_COLUMNS, *by, one.alias("lines"), none.alias("rows"))
    nowhere = [F.lit(None).cast(archived.schema[c].dataType).alias(c) for c in by]
    rows = _as_archived(stored).select("*", *nowhere, none.alias("lines"), one.alias("rows"))
    return lines.unionByName(rows).groupBy(*SIGNAL_COLUMNS, *by).agg(F.sum("lines").alias("lines"), F.sum("rows").alias("rows"))


def repaired_signals(stored: DataFrame, lines: DataFrame, root: str = "all") -> DataFrame:
    """``stored`` signals as often as the archive ``lines(file_path, line)`` under ``root`` hold them.

    Signals without a parsed line keep their number of rows. Repairing the result again changes nothing.
    """
    counts = _counted(_archived(lines, root), stored, [])
    wanted = counts.select(*SIGNAL_COLUMNS, F.expr("if(lines > 0, lines, rows) - 1").alias("last"))
    # In two steps, so that no task builds a long array for a signal that stands very often.
    some = wanted.withColumn("from", F.explode(F.expr(f"sequence(0L, last, {COPIES_AT_ONCE}L)")))
    copies = F.explode(F.expr(f"sequence(from, least(last, from + {COPIES_AT_ONCE - 1}L))"))
    return some.select(*SIGNAL_COLUMNS, copies.alias("copy")).select(*SIGNAL_COLUMNS)


def _state() -> Column:
    own = F.col("n_lines") - F.col("n_shared")
    return (
        F.when(own == 0, F.lit(None))
        .when(F.col("n_missing") == own, "lost")
        .when(F.col("n_missing") > 0, "partial")
        .when(F.col("n_surplus") > 0, "duplicated")
        .otherwise("complete")
    )


def archive_vs_table(lines: DataFrame, stored: DataFrame, root: str = "all") -> DataFrame:
    """Per batch directory of the archive under ``root``, how much of it the table of ``stored`` signals holds.

    ``n_lines`` counts parsed lines. Signals of several directories are shared and tell nothing about
    any of them. Of the others, ``n_missing`` counts those that the table holds too few of, ``n_surplus``
    those it holds too many of. ``state`` is ``lost``, ``partial``, ``duplicated`` or ``complete``; null
    if all lines are shared. One more row, of state ``unarchived`` and without a directory, has as
    ``n_surplus`` the stored rows without any line.
    """
    archived = _archived(lines, root)
    by_signal = (
        _counted(archived, stored, DIRECTORY)
        .groupBy(*SIGNAL_COLUMNS)
        .agg(
            F.count_if(F.col("lines") > 0).alias("directories"),
            *[F.min(c).alias(c) for c in DIRECTORY],  # that of its only directory, where there is one
            F.sum("lines").alias("lines"),
            F.sum("rows").alias("rows"),
        )
    )
    own = by_signal.where("directories = 1").select(
        *DIRECTORY,
        F.lit(0).cast("long").alias("n_lines"),
        F.col("lines").alias("own"),
        F.greatest(F.col("lines") - F.col("rows"), F.lit(0)).alias("n_missing"),
        F.greatest(F.col("rows") - F.col("lines"), F.lit(0)).alias("n_surplus"),
    )
    nothing = [F.lit(0).cast("long").alias(c) for c in ("own", "n_missing", "n_surplus")]
    every = archived.select(*DIRECTORY, F.col("parsed").cast("long").alias("n_lines"), *nothing)
    sums = [F.sum(c).alias(c) for c in ("n_lines", "own", "n_missing", "n_surplus")]
    directories = every.unionByName(own).groupBy(*DIRECTORY).agg(*sums)
    report = directories.withColumn("n_shared", F.col("n_lines") - F.col("own")).withColumn("state", _state())
    rest = by_signal.where("directories = 0").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n_surplus"))
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_lines", "n_shared", "n_missing")]
    unarchived = rest.select(*[F.lit(None).cast(archived.schema[c].dataType).alias(c) for c in DIRECTORY], *zeros, "n_surplus", F.lit("unarchived").alias("state"))
    return report.select(unarchived.columns).unionByName(unarchived)


