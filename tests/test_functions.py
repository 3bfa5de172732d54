import pytest
from pyspark.sql import functions as F

from signalyard.functions import batch_calendar_path, build_device_key, render_signal_text
from signalyard.operators.filter import filter_signal
from signalyard.operators.partitions import decode_dir_value, escaped_name_bytes


def test_render_signal_text(spark):
    df = spark.createDataFrame(
        [("DT1", "DID2", 1522540800000, "SIGNAL3"), (None, None, None, None), ("a'b", "x, devID='y", 1, "c#d")],
        "devType string, devID string, timestamp bigint, signal string",
    )
    lines = [r[0] for r in df.select(render_signal_text(F.col("devType"), F.col("devID"), F.col("timestamp"), F.col("signal"))).collect()]
    assert lines == [
        "DeviceSignal{devType='DT1', devID='DID2', timestamp=1522540800000, signal='SIGNAL3'}",
        "DeviceSignal{devType='null', devID='null', timestamp=null, signal='null'}",
        "DeviceSignal{devType='a'b', devID='x, devID='y', timestamp=1, signal='c#d'}",
    ]


@pytest.mark.parametrize(
    "ms,zone,path",
    [
        (1522540800000, "UTC", "2018/4/1522540800000"),
        (1522540799999, "UTC", "2018/3/1522540799999"),
        (1522540799999, "Asia/Shanghai", "2018/4/1522540799999"),
        (1546300800000, "UTC", "2019/1/1546300800000"),
        (1772323199999, "UTC", "2026/2/1772323199999"),
        (1772323199999, "Asia/Shanghai", "2026/3/1772323199999"),
    ],
)
def test_batch_calendar_path(spark, ms, zone, path):
    for session_zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        got = spark.range(1).select(batch_calendar_path(F.lit(ms).cast("bigint"), zone)).first()[0]
        assert got == path
    spark.conf.unset("spark.sql.session.timeZone")


def test_build_device_key(spark):
    df = spark.createDataFrame([("DT1", "DID2"), (None, "x"), ("", ""), ("a#b", "c")], "t string, i string")
    assert [r[0] for r in df.select(build_device_key(F.col("t"), F.col("i"))).collect()] == ["DT1#DID2", None, "#", "a#b#c"]


def test_filter_signal_exact(spark):
    df = spark.createDataFrame(
        [("SIGNAL3",), ("SIGNAL3",), ("signal3",), ("SIGNAL3 ",), ("SIGNAL30",), (None,), ("ＳＩＧＮＡＬ３",)], "signal string"
    )
    assert filter_signal(df, "SIGNAL3").count() == 2
    assert filter_signal(df, None).count() == 0


def test_escaped_name_length_matches_spark(spark, scratch):
    values = ["DT1", "a/b=c", "DT#1", "é" * 3, "x\ty", "%", "q?*:[]{}^'\"\\"]
    df = spark.createDataFrame([(v, 1) for v in values], "devType string, n int")
    df.write.partitionBy("devType").parquet(scratch + "/p")
    import os

    on_disk = sorted(len(n.encode("utf-8")) for n in os.listdir(scratch + "/p") if n.startswith("devType="))
    ours = sorted(r[0] for r in df.select(escaped_name_bytes("devType")).collect())
    assert ours == on_disk


def test_decode_dir_value(spark):
    df = spark.createDataFrame([("a%2Fb%3Dc",), ("DT%231",), ("__HIVE_DEFAULT_PARTITION__",), ("a+b",), ("%C3%A9",), ("003",)], "v string")
    got = [r[0] for r in df.select(decode_dir_value(F.col("v"))).collect()]
    assert got == ["a/b=c", "DT#1", None, "a+b", "é", "003"]


def test_conform_signals(spark):
    from signalyard.schema import conform_signals

    df = spark.createDataFrame([(5, "S", "DT1", "DID2", "x")], "timestamp int, signal string, devType string, devID string, fw string")
    out = conform_signals(df)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("devID", "string"), ("devType", "string"), ("signal", "string"), ("timestamp", "bigint")]
    assert tuple(out.first()) == ("DID2", "DT1", "S", 5)
    with pytest.raises(ValueError, match="missing"):
        conform_signals(df.drop("signal"))
