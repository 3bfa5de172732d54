"""Mixing document sources to target weights by systematic sampling.

Documents are range-partitioned by source, size and id, so that a hot source spreads over many
tasks, and stand in that order in each partition. A small table of (source, partition) counts
turns the position in a partition into the rank within the source. Each document's expected
copies sum up along the ranks; with one offset per source added, it is emitted once for each
whole number that the sum crosses. As sizes rise along the ranks, every part of the size range
is sampled at the same rate, which keeps a source's words near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm.staging import staged
from signalyard.session import load_table

WORD = r"[^\x20\x09-\x0D]+"
#: Offsets tried per source, in 1/64ths, in an order that looks random; the one whose words come
#: nearest to the target is kept.
OFFSETS = tuple((29 + 37 * i) % 64 for i in range(16))


def source_targets(sizes: DataFrame, share: float, weights: Sequence[int], most_copies: int) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times
    all words by weight. No target exceeds ``most_copies`` times its source's words; what a
    source can't take goes to the others by weight.

    That is ``least(most, level * weight)`` for one level. With sources sorted by the level at
    which they fill up, and all before a source full, the rest is left for the others at a level
    that rises as long as sources fill up and never after. So the level is the highest of these.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        weighed.withColumn("most", F.col("source_size") * most_copies)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _copies(rank: Column, rate: Column, offset: Column) -> Column:
    """How many whole numbers the running sum of expected copies crosses at this rank."""
    crossed = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    return F.least(crossed, F.ceil(rate))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: Sequence[int] = (5, 2, 1),
    most_copies: int = 2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """How often a mix takes each row of ``docs(doc_id, text, source, ...)``.

    Returns ``doc``, a struct of the columns ``keep`` of ``docs`` (default: all), with ``size`` (words of the text; 0 for
    null), ``source_size``, ``target`` (of its source, in words) and ``copies`` (0 to
    ``most_copies``). Targets are those of :func:`source_targets`. A null source is a source of
    its own. Repeated rows count each. Empty texts add no words whatever their copies. The same
    rows give the same mix.
    """
    sized = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("tie"),
    )
    order = ["source", "size", "id", "tie"]
    placed = staged(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).drop("id", "tie")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33)),
        "mix-order",
    )
    parts = placed.groupBy("source", "part").agg(
        F.min("place").alias("first"), F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    parts = staged(parts, "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most_copies)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parts.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).select(
        "part", F.col("source").alias("of"), (F.col("earlier") - F.col("first") + 1).alias("shift")
    )
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    starts = staged(
        ranked.join(rates, F.col("of").eqNullSafe(F.col("source")))
        .select("part", "of", "shift", "rate", "source_size", "target"), "mix-starts",
    )  # one row per source and partition
    rank = F.col("place") + F.col("shift")
    located = lambda rows: rows.join(starts, (rows["part"] == starts["part"]) & rows["source"].eqNullSafe(starts["of"]))
    tried = located(placed.select("size", "source", "part", "place")).groupBy("of").agg(
        F.first("target").alias("aim"),
        *[F.sum(F.col("size") * _copies(rank, F.col("rate"), F.lit(o / 64))).alias(f"words{o}") for o in OFFSETS],
    )
    misses = [
        F.struct(F.abs(F.col(f"words{o}") - F.col("aim")), F.lit(i), F.lit(o / 64).alias("offset")) for i, o in enumerate(OFFSETS)
    ]
    nearest = F.array_min(F.array(*misses))
    offsets = tried.select("of", nearest["offset"].alias("offset"))
    starts = staged(
        starts.join(offsets.withColumnRenamed("of", "its"), F.col("of").eqNullSafe(F.col("its"))).drop("its"), "mix-offsets"
    )
    return located(placed).select(
        "doc", "size", "source_size", "target", _copies(rank, F.col("rate"), F.col("offset")).alias("copies")
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it."""
    taken = mix_sources(docs, **options)
    return taken.where("copies > 0").select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, sources weighed 5 : 2 : 1 in turn."""
    mix = mix_sources(load_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
