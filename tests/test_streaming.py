import glob
import os
import shutil
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st


from signalyard.operators.decode import decode_signals
from signalyard.operators.filter import filter_signal
from signalyard.sources.topics import read_landing
from signalyard.streaming import outputs as out
from signalyard.streaming.ingest import start_ingest
from signalyard.streaming.state import device_table, start_device_last_seen
from tests.helpers import record, records_df

BOUNDED = out.BOUNDED_TRIGGER


def _slices(spark):
    # Made-up topic records: a malformed key, repeats, one slice without SIGNAL3.
    a = [record("DT1#DID1", "SIGNAL3", 0, 100), record("DT1#", "SIGNAL3", 1, 101), record("DT2#DID2", "SIGNAL0", 2, 102)]
    b = [record("DT1#DID1", "SIGNAL1", 3, 103), record("DT1#DID1", "SIGNAL1", 3, 103)]
    c = [record("DT1#DID1", "SIGNAL3", 4, 104), record("DT3#DID7", "SIGNAL3", 5, 90)]
    return [records_df(spark, s) for s in (a, b, c)]


def _append(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("land", [False, True])
def test_stream_equals_batch_and_restarts_add_nothing(spark, scratch, land):
    landing = scratch + "/landing"
    slices = _slices(spark)
    for s in slices[:2]:
        _append(s, landing)
    folder = scratch + "/run"

    def run():
        stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
        r = start_ingest(stream, folder, signal="SIGNAL3", kinds=("table", "text"), on_malformed="drop", trigger=BOUNDED, tag="st", land=land)
        r.drain()
        return r

    r = run()
    run()
    _append(slices[2], landing)
    r = run()
    batch = decode_signals(slices[0].unionByName(slices[1]).unionByName(slices[2]), on_malformed="drop")
    assert Counter(tuple(x) for x in spark.table(r.tables["all"]).collect()) == Counter(tuple(x) for x in batch.collect())
    filtered = filter_signal(batch, "SIGNAL3")
    assert Counter(tuple(x) for x in spark.table(r.tables["filtered"]).collect()) == Counter(tuple(x) for x in filtered.collect())
    # The second slice holds no SIGNAL3 row: its batch leaves no archive directory.
    dirs = [d for d, _, files in os.walk(r.paths["text:filtered"]) if any(f.startswith("part-") for f in files)]
    assert len(dirs) == 2
    dirs_all = [d for d, _, files in os.walk(r.paths["text:all"]) if any(f.startswith("part-") for f in files)]
    assert len(dirs_all) == (2 if land else 3)  # two landed slices reach the outputs as one batch


def test_landed_filtered_outputs_read_only_their_rows(spark, scratch):
    rows = [record("A#B", "SIGNAL3" if i % 10 == 0 else "S", offset=i) for i in range(100)]
    rows += [record("A#B", "SIGNAL3", offset=0), record(None, "SIGNAL3", offset=100), record("A#B", None, offset=101)]
    _append(records_df(spark, rows), scratch + "/landing")
    stream = read_landing(spark, scratch + "/landing", "t", stream=True)
    run = start_ingest(stream, scratch + "/run", kinds=("json", "parquet"), on_malformed="drop", trigger=BOUNDED, tag="few", land=True)
    run.drain()
    read = {q.name: sum(p.numInputRows for p in q.recentProgress) for q in run.queries if q.name.startswith(("few-json", "few-parquet")) and "rejects" not in q.name}
    assert sorted(read.values()) == [11, 11, 101, 101]
    assert [spark.read.json(run.paths[f"json:{root}"]).count() for root in ("all", "filtered")] == [101, 11]


def test_strict_stream_fails_on_malformed(spark, scratch):
    landing = scratch + "/landing"
    _append(_slices(spark)[0], landing)
    stream = read_landing(spark, landing, "t", stream=True)
    run = start_ingest(stream, scratch + "/run", kinds=("table",), trigger=BOUNDED, tag="strict")
    try:
        run.drain()
        failed = False
    except Exception as e:
        failed = "malformed record" in str(e)
    assert failed


def test_device_last_seen_matches_batch(spark, scratch):
    landing = scratch + "/landing"
    for s in _slices(spark):
        _append(s, landing)
    # A tie on last time broken by the greater offset.
    _append(records_df(spark, [record("DT2#DID2", "SIGNAL4", 9, 102), record("DT2#DID2", "SIGNAL2", 8, 102)]), landing)
    stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
    decoded = decode_signals(stream, on_malformed="drop", with_position=True, header_time=True)
    q = start_device_last_seen(decoded, scratch + "/table", scratch + "/ck", trigger=BOUNDED)
    out.drain([q])
    got = {(r.devType, r.devID): (r.n_rows, r.first_ts, r.last_ts, r.last_signal) for r in device_table(spark, scratch + "/table").read().collect()}
    assert got == {
        ("DT1", "DID1"): (4, 100, 104, "SIGNAL3"),
        ("DT2", "DID2"): (3, 102, 102, "SIGNAL4"),
        ("DT3", "DID7"): (1, 90, 90, "SIGNAL3"),
    }
    # Each batch stores only the devices that it changed.
    stored = [spark.read.parquet(f"{scratch}/table/changes/batch-{i}").count() for i in range(4)]
    assert stored == [2, 1, 2, 1]


def test_guarded_output_skips_empty_batches(spark, scratch):
    landing = scratch + "/landing"
    for s in _slices(spark):
        _append(s, landing)
    stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
    rows = filter_signal(decode_signals(stream, on_malformed="drop"), "SIGNAL1")
    q = out.to_guarded_files(rows, scratch + "/out", "parquet", scratch + "/ck", trigger=BOUNDED)
    out.drain([q])
    assert sorted(os.listdir(scratch + "/out")) == ["batch=1"]
    assert spark.read.parquet(scratch + "/out").count() == 2


def test_device_state_survives_restart(spark, scratch):
    landing = scratch + "/landing"
    slices = _slices(spark)

    def run():
        stream = read_landing(spark, landing, "t", stream=True)
        decoded = decode_signals(stream, on_malformed="drop", with_position=True, header_time=True)
        q = start_device_last_seen(decoded, scratch + "/table", scratch + "/ck", trigger=BOUNDED)
        out.drain([q])

    _append(slices[0], landing)
    run()
    for s in slices[1:]:
        _append(s, landing)
    run()
    run()
    got = {(r.devType, r.devID): (r.n_rows, r.first_ts, r.last_ts, r.last_signal) for r in device_table(spark, scratch + "/table").read().collect()}
    assert got == {
        ("DT1", "DID1"): (4, 100, 104, "SIGNAL3"),
        ("DT2", "DID2"): (1, 102, 102, "SIGNAL0"),
        ("DT3", "DID7"): (1, 90, 90, "SIGNAL3"),
    }


def _drop_newest_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    newest = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(newest), f".{newest}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return newest


def test_start_offsets_resolved_once_and_policy_none(spark, scratch):
    import pytest

    from signalyard.sources.topics import stream_from_offsets

    landing = scratch + "/landing"
    first = [record("A#B", "S", o, topic="x") for o in range(5)] + [record("A#B", "S", o, topic="y") for o in range(3)]
    _append(records_df(spark, first), landing)
    with pytest.raises(ValueError, match="reset policy none"):
        stream_from_offsets(spark, landing, scratch + "/none", "x,y", {"x": 2}, "none", glob=None)

    folder = scratch + "/latest"

    def run():
        stream = stream_from_offsets(spark, landing, folder, "x,y", {"x": 2}, "latest", glob=None)
        q = (stream.writeStream.format("parquet").option("path", scratch + "/out")
             .option("checkpointLocation", folder + "/ck").trigger(**BOUNDED).start())
        out.drain([q])

    run()
    got = sorted((r.topic, r.offset) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == [("x", 2), ("x", 3), ("x", 4)]
    # New records after the first start: y resumes from where 'latest' stood then, not from its new end.
    # A partition that did not exist at the first start is read from its first record.
    _append(records_df(spark, [record("A#B", "S", 3, topic="y"), record("A#B", "S", 5, topic="x"),
                               record("A#B", "S", 0, topic="x", partition=1)]), landing)
    run()
    got = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == [("x", 0, 2), ("x", 0, 3), ("x", 0, 4), ("x", 0, 5), ("x", 1, 0), ("y", 0, 3)]


def test_start_offsets_by_partition(spark, scratch):
    from signalyard.sources.topics import stream_from_offsets

    def run(given):
        stream = stream_from_offsets(spark, scratch + "/landing", scratch + "/run", "x,y", given, "earliest")
        q = (stream.writeStream.format("parquet").option("path", scratch + "/out")
             .option("checkpointLocation", scratch + "/run/ck").trigger(**BOUNDED).start())
        out.drain([q])
        return sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(scratch + "/out").collect())

    rows = [record("A#B", "S", o, topic="x", partition=p) for o in range(3) for p in (0, 1)] + [record("A#B", "S", 1, topic="y")]
    _append(records_df(spark, rows), scratch + "/landing")
    first = [("x", 0, 0), ("x", 0, 1), ("x", 0, 2), ("x", 1, 2)]
    assert run({"x": {1: 2, 2: 5}, "y": 2}) == first
    # Partition 2 had no records at the start, but has a start offset; a later start can't change any.
    _append(records_df(spark, [record("A#B", "S", o, topic="x", partition=2) for o in (4, 5)]), scratch + "/landing")
    assert run({"x": 0, "y": 0}) == [*first, ("x", 2, 5)]


def test_device_last_seen_on_input_without_signals(spark, scratch):
    from signalyard.plans.streams import device_last_seen

    # Made-up records that are all malformed: no device is ever seen.
    _append(records_df(spark, [record("DT1#", "S", 0, topic="signals"), record(None, "S", 1, topic="signals")]),
            scratch + "/data")
    written = glob.glob(scratch + "/data/part-*.parquet")[0]
    shutil.copy(written, scratch + "/data/signal_records.parquet")
    df = device_last_seen(spark, scratch + "/data")
    assert df.count() == 0
    assert df.columns == ["devType", "devID", "n_rows", "first_ts", "last_ts", "last_signal"]


def test_partitioned_stream_writes_nothing_for_empty_batches(spark, scratch):
    landing = scratch + "/landing"
    for s in _slices(spark):
        _append(s, landing)
    stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
    rows = filter_signal(decode_signals(stream, on_malformed="drop"), "SIGNAL1")
    queries = out.to_partitioned_files(rows, scratch + "/json", "json", scratch + "/ck", trigger=BOUNDED)
    out.drain(queries)
    data_files = [f for _, _, files in os.walk(scratch + "/json") for f in files if f.startswith("part-")]
    # Three batches ran; only the second held SIGNAL1 rows (one device, one directory).
    assert len(data_files) == 1
    assert sorted(os.listdir(scratch + "/json")) == ["_spark_metadata", "devType=DT1"]


def test_table_output_holds_each_batch_once(spark, scratch):
    landing, table = scratch + "/landing", "default.batches_t"
    slices = _slices(spark)

    def run():
        stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
        rows = filter_signal(decode_signals(stream, on_malformed="drop"), "SIGNAL1")
        out.drain([out.to_table(rows, table, scratch + "/ck", path=scratch + "/t", trigger=BOUNDED)])

    _append(slices[0], landing)
    run()
    # The first batch held no SIGNAL1 row.
    assert not spark.catalog.tableExists(table) and not os.path.exists(scratch + "/t")
    assert out.read_table(spark, table).count() == 0
    _append(slices[1], landing)
    run()
    assert out.read_table(spark, table).count() == 2
    _drop_newest_commit(scratch + "/ck")  # the batch was written, but never recorded
    run()
    _append(slices[2], landing)
    run()
    assert os.listdir(scratch + "/t") == ["batch-1"]
    assert out.read_table(spark, table).count() == 2


def test_half_written_batch_is_never_read(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from signalyard.streaming.batches import BatchFolders

    folders = BatchFolders(spark, scratch + "/out")
    rows = spark.range(100, numPartitions=4)
    with pytest.raises(PySparkException):
        folders.add(0, rows.select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id")))
    assert folders.read(rows.schema).count() == 0
    assert folders.add(0, rows) and not folders.add(0, rows)
    assert folders.read(rows.schema).count() == 100
    folders.add(5, rows)
    with pytest.raises(ValueError, match="another checkpoint"):
        folders.add(3, rows)


def test_change_log_folds_and_keeps_the_newest_row(spark, scratch):
    from signalyard.streaming.batches import ChangeLog

    log = ChangeLog(spark, scratch, ["k"], "k string, v int")
    want = {}
    for batch in range(12):
        changed = {f"k{i}": batch for i in range(batch % 3, 30, batch + 1)}
        want |= changed
        log.add(batch, spark.createDataFrame(list(changed.items()), "k string, v int"))
        assert {r.k: r.v for r in log.read().collect()} == want
    assert 1 < len(log.folded.committed()) < 12


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=6), min_size=1, max_size=4))
def test_stream_equals_batch_for_any_split(spark, tmp_path_factory, cuts):
    # Made-up records: keys cycle through well-formed and malformed shapes.
    keys = ["DT1#DID1", "DT2#DID2#fw", "DT1#", "#DID3", None, "DT3#DID7"]
    rows = [record(keys[i % len(keys)], f"SIGNAL{i % 4}", i, 100 + i) for i in range(18)]
    scratch = str(tmp_path_factory.mktemp("split"))
    landing = scratch + "/landing"
    start = 0
    for size in cuts + [len(rows)]:
        part = rows[start:start + size]
        if part:
            _append(records_df(spark, part), landing)
        start += size
        if start >= len(rows):
            break
    stream = read_landing(spark, landing, "t", stream=True, max_files_per_trigger=1)
    streamed = filter_signal(decode_signals(stream, on_malformed="drop"), "SIGNAL3")
    q = (streamed.writeStream.format("parquet").option("path", scratch + "/out")
         .option("checkpointLocation", scratch + "/ck").trigger(**BOUNDED).start())
    out.drain([q])
    batch = filter_signal(decode_signals(records_df(spark, rows), on_malformed="drop"), "SIGNAL3")
    got = Counter(tuple(r) for r in spark.read.schema(batch.schema).parquet(scratch + "/out").collect())
    assert got == Counter(tuple(r) for r in batch.collect())


def test_one_output_restarts_alone(spark, scratch):
    landing, folder = scratch + "/landing", scratch + "/run"
    slices = _slices(spark)

    def run(*kinds):
        stream = read_landing(spark, landing, "t", stream=True)
        started = start_ingest(stream, folder, kinds=kinds, on_malformed="drop", trigger=BOUNDED, tag="alone")
        started.drain()
        return started

    def lines(r):
        return spark.read.option("recursiveFileLookup", "true").text(r.paths["text:all"]).count()

    _append(slices[0], landing)
    both = run("table", "text")
    _append(slices[1], landing)
    run("text")
    assert (spark.table(both.tables["all"]).count(), lines(both)) == (2, 4)
    run("table", "text")
    assert (out.read_table(spark, both.tables["all"]).count(), lines(both)) == (4, 4)
