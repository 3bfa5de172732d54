"""Rows that an output can't take are stored beside it, so that none is missing."""

import glob

from signalyard.plans import archive, devices, publish, saved
from signalyard.session import load_table, shared_root


def stored_beside(spark, pattern, job):
    """The rows that ``job`` returns and those that it stores in a new folder of that pattern."""
    before = set(glob.glob(f"{shared_root(spark)}/{pattern}"))
    rows = job().count()
    (folder,) = set(glob.glob(f"{shared_root(spark)}/{pattern}")) - before
    return rows + spark.read.parquet(folder).count()


def test_signals_that_cannot_be_encoded(spark, sf001, scratch):
    every = load_table(spark, sf001, "device_signals").count()
    records = devices.encode_signals(spark, sf001, rejects_path=f"{scratch}/rejects").count()
    assert records + spark.read.parquet(f"{scratch}/rejects").count() == every
    assert stored_beside(spark, "topic-*-rejects", lambda: publish.sink_topic(spark, sf001)) == every


def test_signals_whose_directory_name_is_too_long(spark, sf001):
    every = load_table(spark, sf001, "device_signals").count()
    assert stored_beside(spark, "saved-parquet-*-rejects", lambda: saved.sink_parquet_partitioned(spark, sf001)) == every


def test_archive_lines_that_do_not_parse(spark, sf001, scratch):
    parsed = archive.reingest_text_archive(spark, sf001, f"{scratch}/quarantine").count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert "file_path" in quarantine.columns
    assert 0 < quarantine.count() <= load_table(spark, sf001, "archive_lines").count() - parsed
