import pytest

from signalyard.sources.topics import kafka_options, parse_topic_list
from signalyard.sinks.topics import key_partition

def test_topic_list_parsing():
    assert parse_topic_list("signals-v2,signals-eu,signals-v2, signals") == ["signals-v2", "signals-eu", " signals"]


def test_kafka_options():
    opts = kafka_options("b:9092", "a,b,a", starting_offsets={"a": {"0": 500}}, group_id_prefix="ingest",
                         max_offsets_per_trigger=1000, extra={"kafka.acks": "1"})
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "a,b",
        "includeHeaders": "true",
        "startingOffsets": '{"a": {"0": 500}}',
        "groupIdPrefix": "ingest",
        "maxOffsetsPerTrigger": "1000",
        "kafka.acks": "1",
    }
    with pytest.raises(ValueError):
        kafka_options("", "a")
    with pytest.raises(ValueError, match="explicit"):
        kafka_options("b:9092", "a", starting_offsets="none")


def test_key_partition_is_stable(spark):
    df = spark.createDataFrame([(b"DT1#DID2",), (b"DT1#DID2",), (b"DT3#DID7",)], "key binary")
    parts = [r[0] for r in df.select(key_partition(df.key, 12)).collect()]
    assert parts[0] == parts[1] and all(0 <= p < 12 for p in parts)


def test_kafka_sink_options():
    from signalyard.sinks.topics import kafka_sink_options

    assert kafka_sink_options("b:9092", {"acks": "all", "client.id": "publisher-1"}) == {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "5",
        "kafka.client.id": "publisher-1",
        "kafka.bootstrap.servers": "b:9092",
    }
    with pytest.raises(ValueError):
        kafka_sink_options("")
