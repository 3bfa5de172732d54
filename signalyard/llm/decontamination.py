"""Finding passages of a benchmark in training documents with suffix arrays.

Each batch of documents is a shard with a suffix array of its own, over word ids. Suffixes that
start with too few benchmark words in a row can't hold a match and are left out, so what is
sorted follows the contamination and not the text. Every test suffix is binary-searched in every
shard. The benchmark travels to the tasks in blocks of bounded size; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.llm.words import HashTable, WordHasher, text_blocks
from signalyard.session import load_table

NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK_CHARS = 8_000_000


class TestWindows:
    """The distinct windows of a block of benchmark items, ready for binary search."""

    __test__ = False

    def __init__(self, items: pa.Table, window: int):
        words, bounds = WordHasher(NOT_IN_WORDS).words(items["text"].combine_chunks())
        vocabulary, ids = np.unique(words, return_inverse=True)
        self.vocabulary = HashTable(vocabulary)
        rows, owners = [], []
        for item, start, end in zip(items["item_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            size = min(window, end - start)
            for i in range(start, end - size + 1) if size else ():
                rows.append(np.pad(ids[i : i + size] + 1, (0, window - size)))
                owners.append(item)
        table = np.array(rows, np.int64).reshape(len(rows), window)
        self.windows, which = np.unique(table, axis=0, return_inverse=True)
        self.sizes = (self.windows > 0).sum(1)
        self.items: list[set[str]] = [set() for _ in self.windows]
        for i, item in zip(which.ravel().tolist(), owners, strict=True):
            if item is not None:
                self.items[i].add(str(item))

    def word_ids(self, words: np.ndarray) -> np.ndarray:
        """Ids from 1 for words of the block, 0 for all others."""
        out = np.zeros(len(words), np.int64)
        known, ids = self.vocabulary.find(words)
        out[known] = ids + 1
        return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, sorted by their first ``depth`` ids."""
    rank, step = np.unique(text, return_inverse=True)[1], 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def search(text: np.ndarray, suffixes: np.ndarray, test: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """For each test window the range of ``suffixes`` that begin with it."""
    padded = np.concatenate([text, np.zeros(test.windows.shape[1], text.dtype)])
    ends = []
    for past_equal in (False, True):
        low = np.zeros(len(test.windows), np.int64)
        high = np.full(len(test.windows), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            order = np.zeros(len(low), np.int64)
            start = suffixes[np.minimum(middle, len(suffixes) - 1)]
            for i in range(test.windows.shape[1]):
                undecided = (order == 0) & (i < test.sizes)
                order = np.where(undecided, np.sign(padded[start + i] - test.windows[:, i]), order)
            before = (order < 0) | (past_equal & (order == 0))
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        ends.append(low)
    return ends[0], ends[1]


def _long_runs(ids: np.ndarray, breaks: np.ndarray, least: int) -> np.ndarray:
    """Positions in runs of ``least`` or more benchmark words within one document."""
    known = ids > 0
    starts = np.flatnonzero(known & (breaks[:-1] | np.concatenate([[True], ~known[:-1]])))
    stops = np.flatnonzero(np.concatenate([~known, [True]]) | breaks)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    long = ends - starts >= least
    steps = np.zeros(len(ids) + 1, np.int8)
    steps[starts[long]] += 1
    np.subtract.at(steps, ends[long], 1)
    return np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))


def find_windows(ids: np.ndarray, bounds: np.ndarray, test: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """All ``(position, window)`` where a test window occurs within a document."""
    nothing = np.empty(0, np.int64)
    if not len(test.windows):
        return nothing, nothing
    breaks = np.zeros(len(ids) + 1, bool)
    breaks[bounds] = True
    places = _long_runs(ids, breaks, int(test.sizes.min()))
    if not len(places):
        return nothing, nothing
    broken = (np.diff(places, prepend=places[0]) > 1) | breaks[places]
    text = np.insert(ids[places], np.flatnonzero(broken), 0)
    origin = np.insert(places, np.flatnonzero(broken), -1)
    suffixes = suffix_array(text, test.windows.shape[1])
    low, high = search(text, suffixes, test)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return origin[suffixes[low[window] + within]], window


MARKED = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.BinaryType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _mark(columns: Iterator[tuple[pa.Array, pa.Array]], test: TestWindows) -> Iterator[pa.Array]:
    """Adds the matches of a block of the benchmark to those found before."""
    hasher = WordHasher(NOT_IN_WORDS)
    for texts, before in columns:
        ids, sizes = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for _, block in text_blocks(texts):
            words, bounds = hasher.words(block)
            ids.append(test.word_ids(words))
            sizes.append(np.diff(bounds))
        ids, bounds = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
        places, windows = find_windows(ids, bounds, test)
        steps = np.zeros(len(ids) + 1, np.int64)
        np.add.at(steps, places, 1)
        np.subtract.at(steps, places + test.sizes[windows], 1)
        hit = np.cumsum(steps[:-1]) > 0
        marks, items = (before.field(name).to_pylist() for name in ("hits", "items"))
        docs = np.searchsorted(bounds, places, side="right") - 1
        for doc, window in np.unique(np.stack([docs, windows], 1), axis=0).tolist():
            items[doc] = test.items[window].union(items[doc] or ())
        for doc in np.unique(docs).tolist():
            bits = np.packbits(hit[bounds[doc] : bounds[doc + 1]])
            marks[doc] = (bits | np.frombuffer(marks[doc], np.uint8) if marks[doc] else bits).tobytes()
        found = pa.array([None if i is None else sorted(i) for i in items], pa.list_(pa.string()))
        yield pa.StructArray.from_arrays([pa.array(np.diff(bounds), pa.int64()), pa.array(marks, pa.binary()), found], MARKED.names)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: Sequence[str] | None = None) -> DataFrame:
    """Where the texts of ``docs(doc_id, text, ...)`` repeat those of ``benchmark(item_id, text)``.

    Words are runs of letters and digits, A-Z lower-cased, and of anything beyond ASCII. A window
    is ``window`` words of an item in a row; an item of fewer words, but not none, is one window.

    Returns ``doc``, a struct of the columns ``keep`` of ``docs`` (default: all), with ``n_words``;
    ``hits``, a bitmap of the words inside any occurrence of a window (null: none), first word in
    the highest bit; and ``items``, the ids of the items whose windows occur, sorted as strings
    (null: none). Null texts have no words. Items without an id mark words but aren't listed.
    Repeated rows each return a row.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("binary").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    marked = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("doc"),
        F.col("text").cast("string").alias("text"),
        nothing.alias("marked"),
    )
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        mark = F.arrow_udf(partial(_mark, test=TestWindows(items, window)), MARKED, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
        marked = marked.select("doc", "text", mark("text", "marked").alias("marked"))
    return marked.select("doc", "marked.*")


def contamination(matches: DataFrame, share: int = 20) -> DataFrame:
    """``matches`` with ``n_hit``, the words hit, and ``contaminated``: one word in ``share`` is hit, or more."""
    counted = matches.withColumn("n_hit", F.coalesce(F.bitmap_count("hits"), F.lit(0)).cast("long"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark items whose 13-word windows they repeat, and whether one word in 20 is hit."""
    tables = [load_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    items = F.coalesce("items", F.array().cast("array<string>"))
    return contamination(benchmark_matches(*tables, keep=["doc_id"])).select(
        "doc.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )
