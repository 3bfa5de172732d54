"""Publishing signals as they arrive, until stopped.

On Kafka this is Spark's own sink. A landing folder gets one folder of records per micro-batch,
whose name also carries the next free offset. So offsets are committed together with the records,
and grow by the number of records, whatever the number of tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.encode import encode_signals
from signalyard.schema import ENVELOPE_SCHEMA
from signalyard.sinks.topics import DEFAULT_PARTITIONS, kafka_sink_options, stored_records
from signalyard.streaming.batches import BatchFolders
from signalyard.streaming.outputs import stream_writer

#: Bits in which ``monotonically_increasing_id`` numbers the rows of one task.
_ROW_BITS = (1 << 33) - 1


def _numbered(records: DataFrame, start: int) -> tuple[DataFrame, int]:
    """``records`` with offsets from ``start`` on, without gaps, and the next free one.

    Needs rows that stand in the same tasks whenever they are read, as those of a micro-batch do.
    """
    counts = dict(records.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect())
    before = list(accumulate((counts.get(task, 0) for task in range(max(counts, default=-1) + 1)), initial=start))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    first = F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.spark_partition_id())
    return records.withColumn("offset", first + within), before[-1]


def publish_continuously(
    signals: DataFrame, path: str, checkpoint: str, topic: str, rejects_path: str,
    n_partitions: int = DEFAULT_PARTITIONS, trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Send each signal of a stream to a topic kept in the landing folder ``path``.

    All records of a key go to one partition, and later batches get greater
    offsets. Rows that can't be encoded go to ``rejects_path``. A restart from
    ``checkpoint`` loses no row and sends none twice; a failed batch fails the query.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        records, rejects = encode_signals(batch, topic)
        sent = BatchFolders(batch.sparkSession, path)
        earlier = [name for i, name in sent.committed().items() if i < batch_id]
        start = int(earlier[-1].split("-")[2]) if earlier else 0
        numbered, end = _numbered(records, start)
        if end > start:
            sent.add(batch_id, stored_records(numbered, F.col("offset"), n_partitions), note=end)
        if not rejects.isEmpty():
            BatchFolders(batch.sparkSession, rejects_path).add(batch_id, rejects)

    return stream_writer(signals, name or f"publish-{topic}-{path}", checkpoint, trigger).foreachBatch(publish).start()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """All records that :func:`publish_continuously` sent so far."""
    return BatchFolders(spark, path).read(ENVELOPE_SCHEMA)


def publish_continuously_to_kafka(
    signals: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str,
    trigger: dict | None = None, extra: dict[str, str] | None = None,
) -> StreamingQuery:
    """Send each encodable signal of a stream to Kafka, at least once (needs the Kafka connector package)."""
    records, _ = encode_signals(signals, topic)
    writer = stream_writer(records.select("topic", "key", "value", "headers"), f"publish-{topic}", checkpoint, trigger)
    return writer.format("kafka").options(**kafka_sink_options(bootstrap_servers, extra)).start()
