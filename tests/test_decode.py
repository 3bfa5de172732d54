import pytest
from pyspark.sql import functions as F

from signalyard.operators.decode import (
    decode_signals,
    deserialize_records,
    quarantine_records,
    split_device_keys,
)
from tests.helpers import record, records_df

# Made-up record keys and values, well formed and malformed.
WELL_FORMED = [
    ("DT1#DID2", "SIGNAL3", ("DT1", "DID2", "SIGNAL3")),
    ("DT1#DID2#x", "SIGNAL3", ("DT1", "DID2", "SIGNAL3")),
    ("DT1#DID2#", "SIGNAL3", ("DT1", "DID2", "SIGNAL3")),
    ("#DID2", "SIGNAL3", ("", "DID2", "SIGNAL3")),
    ("DT1##x", "SIGNAL3", ("DT1", "", "SIGNAL3")),
    (" DT1 # DID2 ", "SIGNAL3", (" DT1 ", " DID2 ", "SIGNAL3")),
    ("DT1#DID2", "", ("DT1", "DID2", "")),
    ("DT1#DID2", "a#b", ("DT1", "DID2", "a#b")),
    ("ＤＴ１#DÎD2", "ＳＩＧＮＡＬ３", ("ＤＴ１", "DÎD2", "ＳＩＧＮＡＬ３")),
]
MALFORMED = [
    ("DT1#", "SIGNAL3", "bad_key"),
    ("DT1##", "SIGNAL3", "bad_key"),
    ("#", "SIGNAL3", "bad_key"),
    ("DT1", "SIGNAL3", "bad_key"),
    ("", "SIGNAL3", "bad_key"),
    (None, "SIGNAL3", "null_key"),
    ("DT1#DID2", None, "null_value"),
    ("DT1", None, "bad_key"),
]


@pytest.mark.parametrize("key,value,expected", WELL_FORMED)
def test_well_formed_records_decode(spark, key, value, expected):
    df = decode_signals(records_df(spark, [record(key, value, ts_ms=5)]))
    row = df.collect()[0]
    assert (row.devType, row.devID, row.signal, row.timestamp) == (*expected, 5)


@pytest.mark.parametrize("key,value,reason", MALFORMED)
def test_malformed_records(spark, key, value, reason):
    recs = records_df(spark, [record(key, value), record("DT1#DID2", "SIGNAL3", offset=1)])
    with pytest.raises(Exception, match="malformed record"):
        decode_signals(recs).collect()
    assert decode_signals(recs, on_malformed="drop").count() == 1
    q = quarantine_records(recs).collect()
    assert [r.reason for r in q] == [reason]


def test_strict_decode_fails_however_used(spark, scratch):
    recs = records_df(spark, [record("DT1#", "SIGNAL0"), record("DT1#DID2", "SIGNAL3", offset=1)])
    strict = decode_signals(recs)
    for action in (
        lambda: strict.count(),
        lambda: strict.where(F.col("signal") == "SIGNAL3").collect(),
        lambda: strict.where(F.col("signal") == "SIGNAL3").count(),
        lambda: strict.select("timestamp").collect(),
        lambda: strict.write.parquet(scratch + "/out"),
    ):
        with pytest.raises(Exception, match="malformed record"):
            action()


def test_invalid_utf8_becomes_replacement(spark):
    recs = records_df(spark, [record(b"D\xff#x", b"\xc3(")])
    row = deserialize_records(recs).collect()[0]
    assert row.key_text == "D�#x"
    assert row.value_text == "�("
    decoded = decode_signals(recs).collect()[0]
    assert (decoded.devType, decoded.devID, decoded.signal) == ("D�", "x", "�(")


def test_no_timestamp_marker_passes(spark):
    row = decode_signals(records_df(spark, [record("DT1#DID2", "S", ts_ms=-1)])).collect()[0]
    assert row.timestamp == -1


def test_split_device_keys(spark):
    recs = records_df(spark, [record("DT1#DID2#fw", "S"), record("DT1#", "S", offset=1), record(None, "S", offset=2)])
    rows = {r.offset: r for r in split_device_keys(recs).collect()}
    assert (rows[0].devType, rows[0].devID, rows[0].well_formed) == ("DT1", "DID2", True)
    assert (rows[1].devType, rows[1].devID, rows[1].well_formed) == (None, None, False)
    assert rows[2].well_formed is False


def test_header_device_time(spark):
    def h(*kv):
        return [(k, None if v is None else v.encode()) for k, v in kv]

    recs = records_df(
        spark,
        [
            record("A#B", "S", 0, ts_ms=10, headers=h(("fw", "3"), ("event_ts_ms", "7"))),
            record("A#B", "S", 1, ts_ms=10, headers=h(("event_ts_ms", "n/a"), ("event_ts_ms", "8"))),
            record("A#B", "S", 2, ts_ms=10, headers=h(("event_ts_ms", None))),
            record("A#B", "S", 3, ts_ms=10, headers=h(("event_ts_ms", "-5"))),
            record("A#B", "S", 4, ts_ms=10, headers=h(("event_ts_ms", "99999999999999999999"))),
            record("A#B", "S", 5, ts_ms=10, headers=h(("event_ts_ms", "12\n"))),
            record("A#B", "S", 6, ts_ms=10, headers=None),
        ],
    )
    rows = {r.offset: (r.timestamp, r.time_source) for r in decode_signals(recs, with_position=True, header_time=True).collect()}
    assert rows == {
        0: (7, "header"),
        1: (10, "record"),
        2: (10, "record"),
        3: (-5, "header"),
        4: (10, "record"),
        5: (10, "record"),
        6: (10, "record"),
    }


def test_decode_plan_stays_in_the_jvm(spark, sf001):
    from signalyard.plans.records import documented_signal_query

    plan = documented_signal_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
