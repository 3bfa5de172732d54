import glob
import os
from collections import Counter

import pytest
from hypothesis import strategies as st

from signalyard.sinks import compact, files, merge

SCHEMA = "devID string, devType string, signal string, timestamp bigint"
# Made-up signal rows with the odd values a sink must survive.
ROWS = [
    ("DID2", "DT1", "SIGNAL3", 5),
    ("DID2", "DT1", "SIGNAL3", 5),
    (None, "DT1", "SIGNAL0", None),
    ("DID3", "", "SIGNAL1", 7),
    ("DID4", None, None, 8),
    ("DID5", "a/b=c", "SIGNAL3", 9),
    ("DID6", "003", "sig#nal", 10),
    ("DID7", "DT2", "S" * 300, 11),
    ("DÎD8", "ＤＴ１", "SIGNAL2", -1),
]


def _stored(df):
    return Counter((r.devID, r.devType or None, r.signal or None, r.timestamp) for r in df.collect())


def test_empty_input_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    files.write_partitioned(empty, scratch + "/p", "parquet")
    assert not os.path.exists(scratch + "/p")
    assert files.write_text_batch(empty, scratch + "/a", 1772323199999) is None
    assert not os.path.exists(scratch + "/a")


def test_table_append(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.append_table(df, "default.sink_test_t", path=scratch + "/t")
    files.append_table(df, "default.sink_test_t")
    assert Counter(tuple(r) for r in spark.table("default.sink_test_t").collect()) == Counter({r: 2 * c for r, c in Counter(ROWS).items()})
    assert spark.sql("DESCRIBE TABLE EXTENDED default.sink_test_t").where("col_name = '# Partition Information'").count() == 0
    with pytest.raises(ValueError):
        files.append_table(df, "no_such_db.t")


def test_compaction_one_file_per_directory(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    src = scratch + "/small"
    for _ in range(5):
        files.write_partitioned(df.repartition(4), src, "parquet", rebalance=False)
    compact.create_partitioned_table(spark, "default.compact_test", src)
    before = Counter(tuple(r) for r in spark.table("default.compact_test").collect())
    compact.compact_table(spark, "default.compact_test", scratch + "/big")
    after = Counter(tuple(r) for r in spark.table("default.compact_test").collect())
    assert after == before
    dirs = {os.path.dirname(p) for p in glob.glob(scratch + "/big/*/*/*.parquet")}
    for d in dirs:
        assert len(glob.glob(d + "/*.parquet")) == 1


def test_merge_is_idempotent(spark, scratch):
    from tests.helpers import record, records_df

    rows = [record("A#B", "S", offset=i, partition=i % 2) for i in range(6)]
    batch = records_df(spark, rows + rows[:2])
    target = scratch + "/merged"
    assert merge.merge_new_records(batch, target) == 6
    assert merge.merge_new_records(batch, target) == 0
    assert merge.read_merged(spark, target).count() == 6


def test_json_read_back_counts_non_empty_lines(spark, scratch):
    from signalyard.plans.saved import ReadBack

    os.makedirs(scratch + "/ds/devType=A/signal=B")
    # Made-up saved lines, blank, whitespace-only and broken ones included.
    with open(scratch + "/ds/devType=A/signal=B/part-0.json", "w") as fh:
        fh.write('{"devID":"x"}\n\n \n\t\ngarbage\n[{"devID":"a"},{"devID":"b"}]\n{"devID":"z"}\r\n\r\n')
    with open(scratch + "/ds/devType=A/signal=B/_ignored.json", "w") as fh:
        fh.write('{"devID":"q"}\n')
    rb = ReadBack(spark, scratch + "/ds", "Json")
    assert rb.count.first()[0] == 7
    assert {r.name for r in rb.schema.collect()} >= {"devID", "devType", "signal"}
    assert rb.preview.count() <= 20


_ESCAPED = "/=%#:?*'\"\\{[]^\t\n"
_PART = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("DTab é" + _ESCAPED)), max_size=8),
    st.text(alphabet=st.sampled_from(list("xé%/")), min_size=80, max_size=130),
)


def test_merge_deals_records_out_before_seeking_copies(spark, scratch, monkeypatch):
    from tests.helpers import record, records_df

    dealt = []
    monkeypatch.setattr(merge, "dealt", lambda df, rows, *keys: dealt.append((rows, keys)) or df.repartition(*keys))
    batch = records_df(spark, [record("A#B", "S", offset=i % 4, partition=i % 2) for i in range(8)])
    assert merge.merge_new_records(batch, scratch + "/merged") == 4
    assert dealt == [(8, ("topic", "partition", "offset"))]


def test_merge_drops_known_records_before_seeking_copies(spark, scratch, monkeypatch):
    from tests.helpers import record, records_df

    rows = [record(None, None, offset=i, partition=i % 2) for i in range(6)]
    first, again = records_df(spark, rows[:4] * 2), records_df(spark, rows * 2)
    assert merge.merge_new_records(first, scratch + "/merged") == 4
    sought = []
    drop = type(again).dropDuplicates
    monkeypatch.setattr(type(again), "dropDuplicates", lambda df, keys: sought.append(df._jdf.queryExecution().analyzed().toString()) or drop(df, keys))
    assert merge.merge_new_records(again, scratch + "/merged") == 2
    assert ["LeftAnti" in plan for plan in sought] == [True]
    assert Counter(map(tuple, merge.read_merged(spark, scratch + "/merged").collect())) == Counter(map(tuple, records_df(spark, rows).collect()))


def test_merge_keeps_adding_records_without_a_topic(spark, scratch):
    from tests.helpers import record, records_df

    batch = records_df(spark, [record("A#B", "S", topic=None), record("A#B", "S", topic=None), record("A#B", "S")])
    assert [merge.merge_new_records(batch, scratch + "/merged") for _ in range(2)] == [2, 1]
