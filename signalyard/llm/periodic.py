"""Stretches of a text that say the same few words over and over.

Every stretch with period q that is at least three periods long has two neighbouring multiples of q
in it. So for each period only the texts' word numbers 0, q, 2q, ... are tried, n/q of them, which
is n log n for all periods of n words. A few comparisons turn most of them away; what is left is
extended in both directions by longest common extensions:

* of all suffixes only those at the places of a difference cover are sorted, a quarter of them;
* any two places reach two sorted suffixes after the same few words, which are compared directly;
* the rest of the extension is a range minimum over the common prefixes of sorted neighbours.

Short texts are worked on together. Memory follows the length of a text, not of its repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.words import word_lists

#: Every difference modulo MODULUS is one between two numbers of the cover.
MODULUS, COVER = 21, (0, 1, 6, 8, 18)
#: Words of short texts that are worked on together, and grid places tried at once.
BATCH_WORDS, GRID_PLACES = 1 << 16, 1 << 20
Run = tuple[int, int, int]


class CommonExtensions:
    """Longest common prefixes of any two suffixes of ``text``, an array of non-negative word ids."""

    def __init__(self, text: np.ndarray):
        # Words of their own after the end keep all suffixes apart.
        self.text = np.concatenate([text, -1 - np.arange(3 * MODULUS)]).astype(np.int32)
        self.in_cover = np.full(MODULUS, -1)
        self.in_cover[list(COVER)] = np.arange(len(COVER))
        self.first = np.zeros(MODULUS, np.int64)  # by difference, where in the cover a pair with it begins
        for a in COVER:
            for b in COVER:
                self.first[(b - a) % MODULUS] = a
        places = np.arange(0, len(text) + MODULUS, MODULUS)[:, None] + np.array(COVER)
        samples = places[places[:, -1] < len(text) + 2 * MODULUS].ravel()
        levels = self._ranks(samples)
        rank = levels[-1]
        order = np.argsort(rank)
        self.rank = rank
        self.table = [self._neighbours(samples, order, levels)]
        while 2 << len(self.table) - 1 <= len(self.table[0]):
            width, last = 1 << len(self.table) - 1, self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))

    def _ranks(self, samples: np.ndarray) -> list[np.ndarray]:
        """Ranks of the samples by their first MODULUS words, by twice as many, and so on."""
        rows = np.lib.stride_tricks.sliding_window_view(self.text, MODULUS)[samples]
        rank = np.unique(rows.view(np.dtype((np.void, rows.itemsize * MODULUS))).ravel(), return_inverse=True)[1]
        levels, step = [rank.astype(np.int32)], len(COVER)
        while levels[-1].max(initial=-1) + 1 < len(samples):
            after = np.zeros(len(samples), np.int64)
            after[:-step] = levels[-1][step:] + 1
            pairs = levels[-1] * np.int64(len(samples) + 1) + after
            levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            step *= 2
        return levels

    def _neighbours(self, samples: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each sorted sample and the next one."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero((np.maximum(a, b) < len(samples)))
            same = same[levels[level][a[same]] == levels[level][b[same]]]
            common[same] += MODULUS << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        x, y = samples[order[:-1]] + common, samples[order[1:]] + common
        return (common + self._compared(x, y, np.full(len(x), MODULUS))).astype(np.int32)

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``i`` and ``j`` on, up to ``most``."""
        common, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(int(most.max(initial=0))):
            open_ = open_[step < most[open_]]
            open_ = open_[self.text[i[open_] + step] == self.text[j[open_] + step]]
            common[open_] += 1
        return common

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from places ``i`` and ``j`` on; ``i`` and ``j`` differ."""
        ahead = (self.first[(j - i) % MODULUS] - i) % MODULUS
        common = self._compared(i, j, ahead)
        reached = np.flatnonzero(common == ahead)
        at = [(p[reached] + ahead[reached]) for p in (i, j)]
        low, high = (self.rank[p // MODULUS * len(COVER) + self.in_cover[p % MODULUS]] for p in at)
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            chosen = level == k
            row = self.table[k]
            common[reached[chosen]] += np.minimum(row[low[chosen]], row[high[chosen] - (1 << k)])
        return common


def _grid(starts: np.ndarray, sizes: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, period)`` of all multiples of each period in each text, some at a time."""
    most = np.where(sizes >= least, sizes // times, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    places = (sizes[text] - 1) // period - 1
    ends = np.cumsum(places)
    begin = 0
    while begin < len(text):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + GRID_PLACES, side="right")))
        count = places[begin:end]
        which = np.repeat(np.arange(begin, end), count)
        number = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        yield starts[text[which]] + number * period[which], period[which]
        begin = end


def find_runs(text: np.ndarray, bounds: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs in texts that stand on end in ``text``, a non-negative id per word.

    ``bounds`` has each text's first word and one more entry for the end.
    """
    sizes = np.diff(bounds)
    # A word of its own after each text keeps runs within it.
    apart = np.insert(text, bounds[1:], text.max(initial=0) + 1 + np.arange(len(sizes)))
    starts = bounds[:-1] + np.arange(len(sizes))
    found = []
    for place, period in _grid(starts, sizes, least, times):
        # The first multiple in a run is followed by that many words which recur one period on.
        recurring = np.maximum(period * (times - 2), least - 2 * period)
        for quarter in range(5):
            at = place + recurring * quarter // 4
            same = at + period < len(apart)
            same[same] = apart[at[same]] == apart[(at + period)[same]]
            place, period, recurring = place[same], period[same], recurring[same]
        found.append((place, period))
    nothing = np.empty(0, np.int64)
    place, period = (np.concatenate([nothing, *(f[i] for f in found)]) for i in (0, 1))
    if not len(place):
        return nothing, nothing, nothing
    # Only texts with a place left are sorted.
    owner = np.searchsorted(starts, place, side="right") - 1
    used = np.unique(owner)
    lengths = sizes[used] + 1
    shift = np.cumsum(lengths) - lengths
    kept = np.concatenate([apart[s : s + n] for s, n in zip(starts[used].tolist(), lengths.tolist(), strict=True)])
    moved = place - starts[owner] + shift[np.searchsorted(used, owner)]
    past = kept.max() + 1
    both = CommonExtensions(np.concatenate([kept, [past], kept[::-1], [past + 1]]))
    mirror = 2 * len(kept)  # the place before p stands at mirror - p + 1 in the reversed half
    end = moved + period + both.between(moved, moved + period)
    start = moved - both.between(mirror - moved + 1, mirror - moved - period + 1)
    whole = end - start >= np.maximum(least, times * period)
    move = starts[owner] - shift[np.searchsorted(used, owner)] - owner  # back to places in ``text``
    runs = np.stack([(start + move)[whole], (end + move)[whole], period[whole]], 1)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A stretch also repeats after each multiple of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return tuple(runs[first].T)


FOUND = (
    "struct<runs: array<struct<start: long, length: long, period: long>>, "
    "strongest: struct<start: long, length: long, period: long>, collapsed: string>"
)


def _by_batch(texts: pa.Array) -> Iterator[tuple[list[pa.Scalar], np.ndarray, np.ndarray]]:
    """Texts in batches, with an id per word and each text's first word. Equal words have equal ids."""
    held, ids, bounds, known = [], [], [0], {}
    for text in texts:
        held.append(text)
        size = bounds[-1]
        for words in word_lists(text):
            ids.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            size += len(words)
        bounds.append(size)
        if size >= BATCH_WORDS:
            yield held, np.concatenate(ids), np.array(bounds)
            held, ids, bounds, known = [], [], [0], {}
    if held:
        yield held, np.concatenate([np.empty(0, np.int64), *ids]), np.array(bounds)


def _collapsed(text: pa.Scalar, runs: list[Run]) -> str:
    """The words of ``text`` outside all runs but for each run's first period."""
    parts, at, todo, dropped_to = [], 0, [(s + p, s + n) for s, n, p in runs], 0
    todo.sort(reverse=True)
    for words in word_lists(text):
        stop = at + len(words)
        keep = max(at, dropped_to)
        while todo and todo[-1][0] < stop:
            a, b = todo.pop()
            parts.extend(words[keep - at : max(a, keep) - at])
            keep = dropped_to = max(b, keep)
        parts.extend(words[keep - at :])
        at = stop
    return b" ".join(parts).decode()


def _find(columns: Iterator[pa.Array], least: int, times: int) -> Iterator[pa.Array]:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    named = lambda r: dict(zip(("start", "length", "period"), r, strict=True))
    for texts in columns:
        found, strongest, collapsed = [], [], []
        for held, ids, bounds in _by_batch(texts):
            start, end, period = find_runs(ids, bounds, least, times)
            edges = np.searchsorted(start, bounds)
            for text, first, a, b in zip(held, bounds[:-1].tolist(), edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                runs = list(zip((start[a:b] - first).tolist(), (end[a:b] - start[a:b]).tolist(), period[a:b].tolist(), strict=True))
                runs.sort(key=lambda r: (r[0], r[2]))
                found.append([named(r) for r in runs])
                strongest.append(named(max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))) if runs else None)
                collapsed.append(_collapsed(text, runs))
        yield pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(run)), pa.array(strongest, run), pa.array(collapsed, pa.string())],
            ["runs", "strongest", "collapsed"],
        )


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``doc``, a struct of each row of ``docs(text, ...)``, with the repetitions in its text.

    Words are the runs of characters that aren't white space, compared exactly and numbered from 0.
    A run is a stretch of words of which each equals the one ``period`` words before, for the
    smallest such period, and which no neighbour extends. Runs of ``least`` words or more and of
    ``times`` periods or more (three at least) are returned as ``runs``, by start and period.
    ``strongest`` is the one with the most periods; among equals the first, then that with the
    smallest period (null: no runs). ``collapsed`` has all words that no run repeats, so each run's
    first period stays, joined by single spaces.

    A null, empty or blank text has no words and no runs. Repeated rows each return a row.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods can't be found by this grid")
    find = F.arrow_udf(partial(_find, least=least, times=times), FOUND, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), find(F.col("text").cast("string")).alias("found")
    )
    return rows.select("doc", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the number of runs, the strongest, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(docs).select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
