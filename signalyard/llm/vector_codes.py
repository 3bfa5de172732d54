"""Vectors compressed to one small number per part: product quantisation in whole numbers.

Each part position has a codebook, fitted by rounds of assigning every part to its nearest entry
and moving the entry to the mean of its parts. Tasks read their vectors anew in each round and
return nothing but sums per entry, so no vector is ever shuffled.

Within a batch the distinct parts form a trie, by their components in order. It is traversed depth
first: a node takes over its parent's distances to all entries and adds those of its own
component, so parts that begin alike share that work. A leaf picks the nearest entry, for all
copies of its part at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.staging import staged
from signalyard.session import load_table

#: Components are counted in 256ths.
SCALE = 256
#: Below this size all sums fit 64-bit numbers; larger components are worked on as Python integers.
SMALL = 1 << 24
#: Neighbouring leaves that are visited together.
LEAVES = 4096
SUMS = "part int, entry int, count long, sums array<string>"


def _whole(components: np.ndarray, large: bool) -> np.ndarray:
    """Components in 256ths, rounded down."""
    if not large:
        return np.floor(components * SCALE).astype(np.int64)
    exact = lambda x: int(x) * SCALE if abs(x) > 2.0**60 else math.floor(x * SCALE)
    return np.array([exact(x) for x in components.ravel().tolist()], object).reshape(components.shape)


def _parts(vectors: pa.ListArray, parts: int, width: int, large: bool) -> np.ndarray:
    """One row per vector and part; vectors that are too short end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.zeros(len(vectors) * parts * width)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat[np.repeat(np.arange(len(vectors)) * parts * width, sizes) + within] = vectors.flatten().to_numpy(zero_copy_only=False)
    return _whole(flat, large).reshape(len(vectors), parts, width)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and which of them each row is."""
    if rows.dtype == object:
        known = {row: i for i, row in enumerate(sorted(set(map(tuple, rows.tolist()))))}
        return np.array(list(known), object).reshape(-1, rows.shape[1]), np.array([known[tuple(r)] for r in rows.tolist()], np.int64)
    order = np.lexsort(rows.T[::-1])
    new = np.ones(len(rows), bool)
    new[1:] = (rows[order[1:]] != rows[order[:-1]]).any(1)
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(new) - 1
    return rows[order[new]], which


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest of ``entries`` for each of the sorted, distinct ``leaves``."""
    found, distances = np.empty(len(leaves), np.int64), np.empty(len(leaves), leaves.dtype)
    for first in range(0, len(leaves), LEAVES):
        block = leaves[first : first + LEAVES]
        shared = np.zeros((1, len(entries)), leaves.dtype)
        parent = np.zeros(len(block), np.int64)  # the node above each leaf
        for depth in range(block.shape[1]):
            new = np.ones(len(block), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (block[1:, depth] != block[:-1, depth])
            nodes = np.flatnonzero(new)
            shared = shared[parent[nodes]] + (block[nodes, depth, None] - entries[:, depth]) ** 2
            parent = np.cumsum(new) - 1
        best = np.argmin(shared, axis=1)
        found[first : first + LEAVES] = best[parent]
        distances[first : first + LEAVES] = shared[np.arange(len(shared)), best][parent]
    return found, distances


@dataclass
class Codebooks:
    """``entries[part][entry]`` has the entry's components in 256ths."""

    entries: np.ndarray

    @property
    def large(self) -> bool:
        return self.entries.dtype == object

    def assigned(self, vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: its position, the distinct parts, which one each vector has, their entries and distances."""
        rows = _parts(vectors, len(self.entries), self.entries.shape[2], self.large)
        for part, entries in enumerate(self.entries):
            leaves, which = _distinct(rows[:, part])
            yield part, leaves, which, *nearest(leaves, entries)

    def sha256(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _sum_up(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Sums and number of the parts nearest to each entry, over all vectors of a task."""
    sums = np.zeros(books.entries.shape, books.entries.dtype)
    counts = np.zeros(books.entries.shape[:2], np.int64)
    for batch in batches:
        for part, leaves, which, entry, _ in books.assigned(batch.column("vector")):
            copies = np.bincount(which, minlength=len(leaves))
            np.add.at(counts[part], entry, copies)
            np.add.at(sums[part], entry, leaves * copies[:, None])
    part, entry = np.nonzero(counts)
    columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry], [[str(x) for x in s] for s in sums[part, entry].tolist()]]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "entry", "count", "sums"])


def _mean(rows: pa.Table) -> pa.Table:
    """The mean of one entry's parts, rounded down, from a row per task."""
    count = sum(rows["count"].to_pylist())
    sums = [sum(map(int, column)) // count for column in zip(*rows["sums"].to_pylist(), strict=True)]
    made = {"part": rows["part"][:1], "entry": rows["entry"][:1], "count": [count], "sums": pa.array([list(map(str, sums))])}
    return pa.table(made)


def fit_codebooks(vectors: DataFrame, first: pa.ListArray, parts: int, rounds: int, width: int, large: bool) -> Codebooks:
    """Codebooks for ``vectors(vector)`` that start as the parts of the vectors ``first``."""
    books = Codebooks(np.ascontiguousarray(_parts(first, parts, width, large).transpose(1, 0, 2)))
    for _ in range(rounds):
        means = vectors.mapInArrow(partial(_sum_up, books=books), SUMS).groupBy("part", "entry").applyInArrow(_mean, SUMS).toArrow()
        entries = books.entries.copy()
        for part, entry, mean in zip(*(means[c].to_pylist() for c in ("part", "entry", "sums")), strict=True):
            entries[part, entry] = list(map(int, mean))
        books = Codebooks(entries)
    return books


def _encode(columns: Iterator[pa.Array], books: Codebooks) -> Iterator[pa.Array]:
    for vectors in columns:
        codes = np.empty((len(vectors), len(books.entries)), np.uint8)
        errors = np.zeros(len(vectors), books.entries.dtype)
        for part, _, which, entry, distance in books.assigned(vectors):
            codes[:, part] = entry[which]
            errors += distance[which]
        fitting = [e if e < 1 << 63 else None for e in errors.tolist()]
        made = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(fitting, pa.int64())]
        yield pa.StructArray.from_arrays(made, ["code", "error"])


def compressed_vectors(
    rows: DataFrame, vector: str, order: str, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, Codebooks | None]:
    """``(row, code, error)`` for each of ``rows``, and the codebooks.

    Components count in 256ths, rounded down. Vectors are cut into ``parts`` equal parts. Each
    part's codebook has up to 256 entries; it starts as that part of the ``entries`` first vectors by
    column ``order``, and is fitted in ``rounds`` rounds. Among equally near entries the first one
    counts; entries without parts stay. ``code`` has one byte per part, the number of the entry;
    ``error`` is the squared distance to the entries (null if it exceeds a long).

    ``row`` is a struct of all other columns. Rows whose vector is null or holds null or non-finite
    components are left out; without any other row there are no codebooks. Vectors that are shorter
    than the longest, or can't be cut equally, are continued with zeros. Repeated rows each return a row.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    others = [rows[f"`{c}`"] for c in rows.columns if c != vector]
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    kept = rows.select(
        F.struct(*others).alias("row"), F.col(f"`{order}`").alias("order"), F.col(f"`{vector}`").cast("array<double>").alias("vector")
    ).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    first = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    size, most = kept.agg(F.max(F.size("vector")), F.coalesce(largest, F.lit(0.0))).first()
    books = None
    if len(first):
        width = -(-size // parts)
        large = most * SCALE >= SMALL or width > 256
        books = fit_codebooks(kept.select("vector"), first, parts, rounds, width, large)
    encode = F.arrow_udf(partial(_encode, books=books), "struct<code: binary, error: long>", F.ArrowUDFType.SCALAR_ITER)
    return kept.select("row", encode.asNondeterministic()("vector").alias("coded")).select("row", "coded.*"), books


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with their errors alone and summed over equal labels."""
    table = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compressed_vectors(table, "embedding", "vec_id")
    coded = staged(coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    summed = F.when(F.count("*") == F.count("error"), F.sum(F.col("error").cast("decimal(38,0)")))
    by_label = staged(coded.groupBy(F.col("label").alias("of_label")).agg(summed.try_cast("long").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256")
    )
