"""Compaction gives each directory as many files as its size asks for, whatever the session settings."""

import glob
import os
from collections import Counter

from signalyard.session import fresh_name, load_table
from signalyard.sinks import compact
from signalyard.sinks.files import write_partitioned


def test_files_follow_the_size_of_each_directory(spark, sf001, scratch, monkeypatch):
    table = f"default.{fresh_name('compaction')}"
    write_partitioned(load_table(spark, sf001, "device_signals").repartition(3), f"{scratch}/old", "parquet", rebalance=False)
    sizes = {d: sum(map(os.path.getsize, glob.glob(f"{glob.escape(d)}/*.parquet"))) for d in glob.glob(f"{scratch}/old/*/*")}
    target = max(sizes.values()) // 3
    monkeypatch.setattr(compact, "TARGET_FILE_BYTES", target)
    compact.create_partitioned_table(spark, table, f"{scratch}/old")
    before = Counter(map(tuple, spark.table(table).collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        compact.compact_table(spark, table, f"{scratch}/new")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter(map(tuple, spark.table(table).collect())) == before
    counts = Counter()
    for folder, size in sizes.items():
        files = len(glob.glob(f"{glob.escape(folder.replace('/old/', '/new/'))}/*.parquet"))
        assert 1 <= files <= -(-size // target)
        counts[files > 1] += 1
    assert counts[True] and counts[False]


def test_rows_appended_during_a_compaction_stay(spark, scratch, monkeypatch):
    from signalyard.schema import SIGNAL_SCHEMA
    from signalyard.sinks import compact
    from signalyard.sinks.files import write_partitioned

    rows = lambda day: spark.createDataFrame([("a", "T/1", "S", day), ("b", "Dé", "S", day)], SIGNAL_SCHEMA)
    for day in range(3):
        write_partitioned(rows(day), scratch + "/old", "parquet")
    compact.create_partitioned_table(spark, "default.compacted_late", scratch + "/old")
    late, carry_over = iter([10, 11]), compact._carry_over

    def after_an_append(*args):
        write_partitioned(rows(next(late)), scratch + "/old", "parquet")
        carry_over(*args)

    monkeypatch.setattr(compact, "_carry_over", after_an_append)
    compact.compact_table(spark, "default.compacted_late", scratch + "/new")
    found = sorted((r.devType, r.timestamp) for r in spark.table("default.compacted_late").collect())
    assert found == sorted((t, day) for t in ("T/1", "Dé") for day in (0, 1, 2, 10, 11))


def test_few_tasks_list_the_directories(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    directories = 4 * cores + 40
    rows = spark.range(directories).selectExpr("'a' devID", "'T' devType", "concat('S', id) signal", "id timestamp")
    write_partitioned(rows, f"{scratch}/old", "parquet")
    table = f"default.{fresh_name('listed')}"
    group = fresh_name("compaction")
    spark.sparkContext.setJobGroup(group, "")
    try:
        compact.create_partitioned_table(spark, table, f"{scratch}/old")
        compact.compact_table(spark, table, f"{scratch}/new")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) <= 3 * cores
    assert spark.table(table).count() == directories
