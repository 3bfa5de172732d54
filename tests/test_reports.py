"""Hand-built checks of report ordering rules."""

from signalyard.operators.devices import top_devices_by_records


def test_top_devices_tie_order(spark):
    # Made-up devices with equal counts: order falls to devType, then devID, by code point.
    devices = [("DT1", "DID2"), ("DT1", "DID10"), ("DT10", "A"), ("ＤＴ1", "A"), ("DÉ", "A"), ("DT1", "DID1")]
    rows = [(i, t, "S", 1) for t, i in devices for _ in range(2)] + [("big", "DT9", "S", 1)] * 3
    rows += [(f"D{n}", "Z", "S", 1) for n in range(6)]
    df = spark.createDataFrame(rows, "devID string, devType string, signal string, timestamp bigint")
    got = [(r.rank, r.devType, r.devID, r.n_records) for r in top_devices_by_records(df).orderBy("rank").collect()]
    assert got[:7] == [
        (1, "DT9", "big", 3),
        (2, "DT1", "DID1", 2),
        (3, "DT1", "DID10", 2),
        (4, "DT1", "DID2", 2),
        (5, "DT10", "A", 2),
        (6, "DÉ", "A", 2),
        (7, "ＤＴ1", "A", 2),
    ]
    assert [r[0] for r in got] == list(range(1, 11))


def test_preview_rows_order_and_short_input(spark):
    from signalyard.operators.reports import preview_rows

    # Made-up signal rows: nulls, accents and repeats.
    rows = [("b", "DT1", "S", 2), (None, "DT1", "S", 1), ("B", None, "S", 1), ("é", "DT0", "S", 0), ("b", "DT1", "S", 1)]
    df = spark.createDataFrame(rows, "devID string, devType string, signal string, timestamp bigint")
    got = [tuple(r) for r in preview_rows(df).orderBy("rn").collect()]
    assert got == [
        (1, None, "DT1", "S", 1),
        (2, "B", None, "S", 1),
        (3, "b", "DT1", "S", 1),
        (4, "b", "DT1", "S", 2),
        (5, "é", "DT0", "S", 0),
    ]
    many = spark.range(50).selectExpr("cast(id as string) as devID", "'T' as devType", "'S' as signal", "id as timestamp")
    assert preview_rows(many).count() == 20


def test_key_validity_precedence(spark):
    from signalyard.operators.reports import key_validity_report
    from tests.helpers import record, records_df

    # Made-up records covering each reason and the suspicious-text counters.
    recs = records_df(spark, [
        record(None, None, 0),
        record(b"DT1\xff", None, 1),
        record("DT1#DID2", None, 2),
        record("DT1#DID2#fw", "S", 3),
        record(" DT1#DID2", "S", 4),
        record("DT1#DID2", b"S\xfe", 5),
        record("DT1#DID2#", "S ", 6),
    ])
    r = key_validity_report(recs).first()
    assert (r.n_records, r.n_well_formed, r.n_null_key, r.n_bad_key, r.n_null_value) == (7, 4, 1, 1, 1)
    assert (r.n_replacement, r.n_extra_tokens, r.n_padded) == (2, 2, 2)
