"""Silences, signal periods and table repair against plain Python, with one very busy device."""

import random
from collections import Counter
from itertools import groupby

from signalyard.operators.devices import device_silences, signal_periods
from signalyard.operators.partitions import partition_dir_names
from signalyard.operators.reconcile import repaired_signals
from signalyard.schema import SIGNAL_SCHEMA
from signalyard.session import ROWS_PER_TASK, dealt
from signalyard.sinks.repair import repair_table
from signalyard.streaming.outputs import append_batch, read_table


def made_up_signals(n=3000):
    rng = random.Random(7)
    rows = []
    for _ in range(n):
        device = ("D0", "T") if rng.random() < 0.5 else (rng.choice(["D1", "D2", "d1", None]), rng.choice(["T", "U"]))
        burst = rng.choice([0, 0, 1, 5, 40]) * 1000
        rows.append((*device, rng.choice(["A", "A", "B", None, "a"]), rng.choice([None, -1, *[burst + rng.randint(0, 300)] * 20])))
    return rows + rows[:50]


def by_device(rows):
    rows = sorted({r for r in rows if None not in (r[0], r[1], r[3]) and r[3] >= 0}, key=lambda r: (r[1], r[0], r[3], r[2] or ""))
    return [(k, list(v)) for k, v in groupby(rows, key=lambda r: (r[1], r[0]))]


def test_silences(spark):
    rows = made_up_signals()
    want = []
    for device, sent in by_device(rows):
        times = sorted({r[3] for r in sent})
        for a, b in zip(times, [*times[1:], None], strict=True):
            if (b if b is not None else 41_000) - a > 90:
                want.append((*device, a, b, (b if b is not None else 41_000) - a))
    found = device_silences(spark.createDataFrame(rows, SIGNAL_SCHEMA), 90, 41_000)
    assert len(want) > 20 and sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_periods_for_any_slot_length(spark):
    rows = made_up_signals()
    want = []
    for device, sent in by_device([r for r in rows if r[2] is not None]):
        runs = [list(g) for _, g in groupby(sent, key=lambda r: r[2])]
        for run, after in zip(runs, [*runs[1:], None], strict=True):
            want.append((*device, run[0][2], run[0][3], run[-1][3], after[0][3] if after else None, len(run)))
    for slot in (1, 3, 50, 10**6):
        found = signal_periods(spark.createDataFrame(rows, SIGNAL_SCHEMA), slot).collect()
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str), slot


def test_repair_is_a_swap_and_changes_nothing_twice(spark, scratch):
    # Made-up archive: one signal lost, one stored twice, one never archived, one line damaged.
    line = "DeviceSignal{{devType='{}', devID='{}', timestamp={}, signal='{}'}}".format
    lines = [line("T", "a", 1, "S"), line("T", "a", 1, "S"), line("T", "b", 2, "S"), line("null", "c", "null", "S"), line("T", "d", 4, "S")[:-3], ""]
    archive = spark.createDataFrame([(f"archive/all/2026/3/10000/part-{i}", text) for i, text in enumerate(lines)], "file_path string, line string")
    stored = [("b", "T", "S", 2), ("b", "T", "S", 2), ("x", "T", "S", 9), ("x", "T", "S", 9), ("c", "null", "S", None)]
    want = Counter([("a", "T", "S", 1)] * 2 + [("b", "T", "S", 2)] + [("x", "T", "S", 9)] * 2 + [("c", None, "S", None)])
    append_batch(spark.createDataFrame(stored, SIGNAL_SCHEMA), 4, "default.repaired_t", scratch + "/old")
    for i in range(2):
        repair_table(spark, "default.repaired_t", archive, f"{scratch}/new-{i}", f"{scratch}/unparsed-{i}")
        assert Counter(map(tuple, read_table(spark, "default.repaired_t").collect())) == want
    assert [r.file_path for r in spark.read.parquet(scratch + "/unparsed-0").collect()] == ["archive/all/2026/3/10000/part-4"]
    append_batch(spark.createDataFrame(stored[:1], SIGNAL_SCHEMA), 4, "default.repaired_t", scratch + "/new-1")
    assert read_table(spark, "default.repaired_t").count() == 6  # the ingest's last batch isn't stored again
    many = repaired_signals(spark.createDataFrame([stored[0]] * 25_000, SIGNAL_SCHEMA), archive.limit(0))
    assert many.count() == 25_000


def test_directory_names():
    assert partition_dir_names("devType", None) == ["devType=__HIVE_DEFAULT_PARTITION__"]
    assert partition_dir_names("devType", "a/b=c") == ["devType=a%2Fb%3Dc"]
    assert partition_dir_names("devType", "DÎ") == ["devType=DÎ", "devType=D%C3%8E"]


def test_tasks_sort_few_rows_however_many_there_are(spark):
    rows = spark.createDataFrame(made_up_signals(200), SIGNAL_SCHEMA)
    plan = signal_periods(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert dealt(rows, 20 * ROWS_PER_TASK, "devID").rdd.getNumPartitions() == 20
