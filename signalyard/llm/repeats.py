"""Removing passages that stand in more than one place, by fixed-block anchors.

Every text is cut into reference blocks, just over half a window long. Any window holds a whole
block, so two equal windows share that block, wherever it starts in the second. Therefore:

1. The blocks of all texts are indexed in a Bloom filter of fixed size.
2. Every rolling run of words as long as a block is probed against it. Blocks that are found in a
   second place are anchors; a second filter holds them.
3. Around anchors, hits are extended to all windows that hold one. These are counted exactly by
   hash; those that stand in one place only are noted for their document.
4. What remains are the repeated windows. Neighbours merge into maximal repeats, and the text is
   put together from the words outside them.

No pairs are formed, and counts are combined before they are shuffled, so a passage that a third
of all texts share costs one row per task. Full filters let more rows through and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.prefilter import maybe_in
from signalyard.llm.staging import staged
from signalyard.llm.words import WordHasher, mix, text_blocks, word_lists
from signalyard.session import load_table

#: Size of a filter, as a power of two, and of the pages in which tasks return their parts.
FILTER_BITS, PAGE_BITS = 27, 15
PROBES = 4


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by doubling: two overlapping runs stand for a longer one."""
    runs, covered = words, 1
    while covered < length:
        step = min(covered, length - covered)
        runs = mix(runs[: max(0, len(runs) - step)] * np.uint64(3) + runs[step:])
        covered += step
    return runs


class BloomFilter:
    """A set of 64-bit hashes that may also hold others."""

    def __init__(self, pages: dict[int, bytes] | None = None):
        self.bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        size = 1 << (PAGE_BITS - 3)
        for page, content in (pages or {}).items():
            self.bits[page * size : (page + 1) * size] = np.frombuffer(content, np.uint8)

    @staticmethod
    def _places(hashes: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(PROBES):
            yield mix(hashes + np.uint64(i)) >> np.uint64(64 - FILTER_BITS)

    def add(self, hashes: np.ndarray) -> None:
        for places in self._places(hashes):
            for bit in range(8):
                self.bits[places[places & np.uint64(7) == bit] >> np.uint64(3)] |= np.uint8(1 << bit)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        left = np.arange(len(hashes))
        for i in range(PROBES):
            places = mix(hashes[left] + np.uint64(i)) >> np.uint64(64 - FILTER_BITS)
            left = left[(self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        out = np.zeros(len(hashes), bool)
        out[left] = True
        return out

    def pages(self) -> pa.RecordBatch:
        rows = self.bits.reshape(-1, 1 << (PAGE_BITS - 3))
        used = np.flatnonzero(rows.any(1))
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["page", "bits"])


def _filter(parts: DataFrame) -> Broadcast:
    """The union of the filters ``parts(page, bits)``, in every executor. Its size is fixed."""
    merged = parts.groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits")).toArrow()
    return parts.sparkSession.sparkContext.broadcast(dict(zip(*(merged[c].to_pylist() for c in ("page", "bits")), strict=True)))


def _blocks_of(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in blocks, with the hashes of all runs of ``length`` words and each text's first word."""
    hasher = WordHasher(fold_case=False)
    for start, block in text_blocks(texts):
        words, bounds = hasher.words(block)
        yield start, run_hashes(words, length), bounds


def _starts(bounds: np.ndarray, runs: int, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which runs lie within a text of ``least`` words or more, and how far into it each starts."""
    sizes = np.diff(bounds)
    offset = np.arange(runs) - np.repeat(bounds[:-1], sizes)[:runs]
    room = np.repeat(np.where(sizes >= least, sizes, 0), sizes)[:runs]
    return offset + length <= room, offset


def _index(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Filter pages with the reference blocks of all texts of a task."""
    length, found = (window + 1) // 2, BloomFilter()
    for batch in batches:
        for _, runs, bounds in _blocks_of(batch.column("text"), length):
            within, offset = _starts(bounds, len(runs), length, window)
            found.add(runs[within & (offset % length == 0)])
    yield found.pages()


def _probe(batches: Iterator[pa.RecordBatch], window: int, index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Reference blocks, and all other runs that may equal one."""
    length, blocks = (window + 1) // 2, BloomFilter(index.value)
    for batch in batches:
        for _, runs, bounds in _blocks_of(batch.column("text"), length):
            within, offset = _starts(bounds, len(runs), length, window)
            reference = offset % length == 0
            hit = within & reference
            others = np.flatnonzero(within & ~reference)
            hit[others[blocks.may_hold(runs[others])]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[hit].view(np.int64)), pa.array(reference[hit])], ["run", "reference"]
            )


def _filter_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = BloomFilter()
    for batch in batches:
        found.add(batch.column("run").to_numpy().view(np.uint64))
    yield found.pages()


def _candidates(texts: pa.Array, window: int, anchors: BloomFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its first text, all runs, each text's first word, and the windows that hold an anchor."""
    length = (window + 1) // 2
    for start, runs, bounds in _blocks_of(texts, length):
        within, _ = _starts(bounds, len(runs), length, window)
        places = np.flatnonzero(within)
        places = places[anchors.may_hold(runs[places])]
        reach = window - length
        steps = np.zeros(len(runs) + 1, np.int64)
        np.add.at(steps, np.maximum(places - reach, 0), 1)
        np.subtract.at(steps, places + 1, 1)
        inside, _ = _starts(bounds, len(runs), window, window)
        yield start, runs, bounds, np.flatnonzero((np.cumsum(steps[:-1]) > 0) & inside)


def _extend(batches: Iterator[pa.RecordBatch], window: int, anchors: Broadcast) -> Iterator[pa.RecordBatch]:
    """All windows that hold an anchor, and where they start."""
    found, length = BloomFilter(anchors.value), (window + 1) // 2
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for start, runs, bounds, at in _candidates(batch.column("text"), window, found):
            text = np.searchsorted(bounds, at, side="right") - 1
            hashes = mix(runs[at] * np.uint64(3) + runs[at + window - length])
            columns = [hashes.view(np.int64), keys[start + text], at - bounds[text]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "key", "at"])


REMOVED = "struct<n_words: long, kept: string, repeats: array<struct<start: long, length: long>>>"


def _remove(columns: Iterator[tuple[pa.Array, pa.Array]], window: int, anchors: Broadcast) -> Iterator[pa.Array]:
    """Texts without the windows that hold an anchor, but for those that are known to be ``single``."""
    found = BloomFilter(anchors.value)
    for texts, singles in columns:
        sizes, kept, repeats = [], [], []
        for start, _, bounds, at in _candidates(texts, window, found):
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), start):
                starts = at[np.searchsorted(at, a) : np.searchsorted(at, b)] - a
                if len(starts) and singles[i].is_valid:
                    starts = np.setdiff1d(starts, singles[i].values.to_numpy(), assume_unique=True)
                gaps = np.flatnonzero(np.diff(starts) > window)
                first = starts[np.concatenate([[0], gaps + 1])] if len(starts) else starts
                last = starts[np.concatenate([gaps, [len(starts) - 1]])] + window if len(starts) else starts
                sizes.append(b - a)
                repeats.append([{"start": s, "length": e - s} for s, e in zip(first.tolist(), last.tolist(), strict=True)])
                kept.append(_without(texts[i], first.tolist(), last.tolist()))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(kept, pa.string()), pa.array(repeats, kind)], ["n_words", "kept", "repeats"]
        )


def _without(text: pa.Scalar, first: list[int], last: list[int]) -> str:
    """The words of ``text`` outside the ranges from ``first`` to before ``last``, joined by spaces."""
    parts, at, ranges = [], 0, list(zip(first, last, strict=True))
    for words in word_lists(text):
        stop = at + len(words)
        keep = at
        while ranges and ranges[0][0] < stop:
            a, b = ranges[0]
            parts.extend(words[keep - at : max(a, keep) - at])
            keep = min(b, stop)
            if b > stop:
                ranges[0] = stop, b
                break
            ranges.pop(0)
        parts.extend(words[keep - at :])
        at = stop
    return b" ".join(parts).decode()


def _key() -> Column:
    """What tells rows apart; copies of a row share their repeats."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text")


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc``, a struct of each row of ``docs(doc_id, text, ...)``, with what is left of its text.

    Words are the runs of characters that aren't white space, compared exactly. Each word goes that
    lies in a run of ``window`` words which also starts elsewhere, in this or another text: no
    copy stays. ``kept`` has the other words, joined by single spaces; ``n_words`` counts all words,
    and ``repeats`` has the removed stretches as word numbers, from 0, and lengths.

    A null, empty or blank text has no words. A text of fewer than ``window`` words is kept whole.
    A row that repeats another counts as a copy of its text. Rows need no ``doc_id``. Windows are
    told apart by 64-bit hashes.
    """
    docs = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), "doc_id", F.col("text").cast("string").alias("text")
    )
    texts = docs.select("text")
    index = _filter(texts.mapInArrow(partial(_index, window=window), "page long, bits binary"))
    runs = texts.mapInArrow(partial(_probe, window=window, index=index), "run long, reference boolean")
    shared = runs.groupBy("run").agg(F.count("*").alias("places"), F.max("reference").alias("reference"))
    anchors = _filter(shared.where("places > 1 and reference").select("run").mapInArrow(_filter_of, "page long, bits binary"))

    keyed = docs.select("doc", "text", _key().alias("key"))
    windows = keyed.select("text", "key").mapInArrow(
        partial(_extend, window=window, anchors=anchors), "window long, key long, at long"
    )
    counted = windows.groupBy("window").agg(F.count("*").alias("places"), F.min("key").alias("key"), F.min("at").alias("at"))
    singles = staged(counted.where("places = 1").groupBy("key").agg(F.collect_list("at").alias("singles")), "single-windows")
    # Most texts have none, and stay where they are.
    few = maybe_in(keyed, "key", singles).join(singles, "key", "left")
    none = maybe_in(keyed, "key", singles, maybe=False).withColumn("singles", F.lit(None).cast("array<long>"))
    remove = F.arrow_udf(partial(_remove, window=window, anchors=anchors), REMOVED, F.ArrowUDFType.SCALAR_ITER)
    return few.unionByName(none).select("doc", remove.asNondeterministic()("text", "singles").alias("left")).select("doc", "left.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that also stand elsewhere."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, repeat: total + repeat["length"])
    return without_repeats(docs).select(
        "doc.doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
