"""Repairing the all-signals table from the text archive, with one swap of its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.archive import parse_archive
from signalyard.operators.reconcile import repaired_signals
from signalyard.session import table_location
from signalyard.sinks.files import write_rejects
from signalyard.streaming.batches import BatchFolders


def repair_table(spark: SparkSession, table: str, lines: DataFrame, location: str, unparsed_path: str, root: str = "all") -> None:
    """Give ``table`` each signal as often as the archive ``lines(file_path, line)`` under ``root`` hold it.

    The repaired rows are written to the new folder ``location``, and then the
    catalog entry is pointed at it, so readers see the old rows or the new
    ones. The old data stay where they are. Archive lines that don't parse are
    written to ``unparsed_path`` with the path of their file.

    Stop an ingest into the table before, and start it again with ``location``
    as the table's path: the repaired rows count as its last batch.
    """
    _, unparsed = parse_archive(lines)
    write_rejects(unparsed, unparsed_path)
    spark.catalog.refreshTable(table)
    rows = repaired_signals(spark.table(table), lines, root)
    batches = BatchFolders(spark, table_location(spark, table)).committed()
    if batches:
        BatchFolders(spark, location).add(max(batches), rows)
    else:
        rows.write.parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
