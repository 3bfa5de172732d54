"""Removing lines that many documents repeat, with built-in functions only.

Hashes of the lines' keys are range-partitioned and sorted by hash, document (largest id first)
and position. As the document is part of the range, a line that a third of all documents share
spreads over many tasks. One pass over that order yields a row per (line, document). Lines held by
enough documents are then dropped everywhere but in their first document, and each document gets
a sparse bitmap of its dropped lines; texts are touched again only to apply it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.staging import staged
from signalyard.session import load_table

TRIMMED = " \t\n\x0b\x0c\r"
#: Rows without an id stand before all others.
NO_ID = -(1 << 63)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(TRIMMED))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def _identity() -> list[Column]:
    """What tells rows apart: repeated ids may come with different texts."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_id")]


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(id, text_id, dropped)`` for each document that loses lines.

    ``dropped`` maps a block of 64 lines to the bits of those dropped; blocks that keep all their
    lines are left out, so its size follows what is dropped and not the text.
    """
    keyed = (
        docs.select(*_identity(), _lines(F.col("text")).alias("lines"))  # the text is hashed once, not for every line
        .select("id", "text_id", F.posexplode("lines").alias("pos", "line"))
        .select("id", "text_id", "pos", _line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("line"), "id", "text_id", "pos")
    )
    order = [F.col("line"), F.col("id").desc(), F.col("text_id")]
    holders = staged(
        staged(keyed, "line-keys")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "pos")
        .groupBy("line", "id", "text_id")
        .agg(F.collect_list("pos").alias("places")),
        "line-holders",
    )
    common = staged(
        holders.groupBy("line").agg(F.max("id").alias("first"), F.count("*").alias("docs")).where(F.col("docs") >= min_docs),
        "common-lines",
    )
    return (
        holders.join(common, "line")
        .where("id != first")
        .select("id", "text_id", F.explode("places").alias("pos"))
        .groupBy("id", "text_id", F.expr("pos div 64").cast("int").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("id", "text_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
    )


def deduplicated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc``, a struct of each row of ``docs(doc_id, text, ...)``, with what is left of its text.

    A line's key is the line without white space at both ends, A-Z lower-cased. Keys of
    ``min_chars`` characters or more that ``min_docs`` documents or more hold lose all their
    lines, except in the document with the largest id among these. ``kept`` has the other lines
    in order, joined by line feeds (null for a null text); ``n_lines`` counts lines before,
    ``n_dropped`` those removed.

    A null or empty text is one empty line. Rows that repeat id and text count as one document.
    Rows without ``doc_id`` come before all others, so they keep a common line only where no
    other document holds it.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), *_identity())
    dropped = staged(dropped_lines(docs, min_chars, min_docs), "dropped-lines")
    lines = _lines(F.col("doc.text"))
    joined = rows.join(dropped, ["id", "text_id"], "left").select("doc", "dropped", lines.alias("lines"))
    stay = F.expr("filter(lines, (line, i) -> getbit(coalesce(dropped[i div 64], 0L), i % 64) = 0)")
    losing = F.col("dropped").isNotNull()
    return joined.select("doc", F.size("lines").cast("long").alias("n_lines"), F.when(losing, stay).alias("rest")).select(
        "doc",
        F.when(F.col("rest").isNull(), F.col("doc.text")).otherwise(F.array_join("rest", "\n")).alias("kept"),
        "n_lines",
        F.when(F.col("rest").isNull(), F.lit(0)).otherwise(F.col("n_lines") - F.size("rest")).cast("long").alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document keeps once lines that three documents share stay in one only."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256")
    )
