from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalyard.operators.decode import decode_signals
from signalyard.operators.encode import encode_signals, encodable, round_trip_flags

# Made-up signal rows, including the odd shapes a publisher must reject.
ODD_ROWS = [
    ("DID2", "DT1", "SIGNAL3", 5),
    ("DID2", "DT1", "SIGNAL3", 5),
    (None, "DT1", "SIGNAL3", 5),
    ("DID2", None, "SIGNAL3", 5),
    ("DID2", "DT1", None, 5),
    ("DID2", "DT1", "SIGNAL3", None),
    ("", "DT1", "SIGNAL3", 5),
    ("DID2", "", "SIGNAL3", 5),
    ("D#2", "DT1", "SIGNAL3", 5),
    ("DID2", "D#1", "SIGNAL3", 5),
    ("DID2", "DT1", "SIGNAL3", -1),
    (" DÎD2 ", "ＤＴ１", "sig|nal ", 0),
]
SCHEMA = "devID string, devType string, signal string, timestamp bigint"


def _decoded_back(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    records, rejects = encode_signals(df, "out")
    envelopes = records.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.timestamp_millis("event_ts_ms").alias("timestamp"), F.lit(0).alias("timestampType"), "headers",
    )
    back = decode_signals(envelopes, header_time=True).select("devID", "devType", "signal", "timestamp")
    return df, back, rejects


def test_encode_then_decode_is_identity_for_encodable_rows(spark):
    df, back, rejects = _decoded_back(spark, ODD_ROWS)
    kept = sorted(tuple(r) for r in df.where(encodable()).collect())
    assert sorted(tuple(r) for r in back.collect()) == kept
    assert rejects.count() == len(ODD_ROWS) - len(kept)


def test_round_trip_flags_agree_with_guard(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    flags = round_trip_flags(df).collect()
    guard = df.select(encodable()).collect()
    assert [r.round_trips for r in flags] == [g[0] for g in guard]
    assert sum(r.round_trips for r in flags) == 4


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=6)),
            st.one_of(st.none(), st.text(max_size=6)),
            st.one_of(st.none(), st.text(max_size=6)),
            st.one_of(st.none(), st.integers(min_value=-5, max_value=2**62)),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_round_trip_property(spark, rows):
    df, back, _ = _decoded_back(spark, rows)
    expected = sorted(tuple(r) for r in df.where(encodable()).collect())
    assert sorted(tuple(r) for r in back.collect()) == expected
