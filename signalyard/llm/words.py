"""Word and shingle hashing over Arrow string columns, many texts at a time.

Texts are hashed from their UTF-8 bytes with A-Z lower-cased. A word's hash is a polynomial
over random byte values modulo 2^64, read off one running sum per block of texts, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_NOT_WHITE_SPACE = bytes(set(range(256)) - set(WHITE_SPACE))
#: Bytes hashed at once. Hashing takes about 40 times this in memory.
BLOCK_BYTES = 1 << 19
#: How far back from the end of a piece a long text is searched for white space to cut it at.
_LONGEST_WORD = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``BLOCK_BYTES``, each with the index of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` of a text, cut after white space; a word of over 64 KB may be cut too."""
    at = 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        if stop < len(data):
            spaces = np.flatnonzero(np.isin(data[stop - _LONGEST_WORD : stop], (0x20, 0x0A)))
            if len(spaces):
                stop += int(spaces[-1]) + 1 - _LONGEST_WORD
            while data[stop] & 0xC0 == 0x80:
                stop -= 1
        yield at, stop
        at = stop


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """As :func:`text_blocks`, but with long texts in several pieces, all with the index of their text.

    They are cut after white space; a word of over 64 KB may be cut too.
    """
    for start, block in text_blocks(texts):
        data, _ = text_bytes(block)
        if len(block) > 1 or len(data) <= 2 * BLOCK_BYTES:
            yield start, block
        else:
            for a, b in _cuts(data):
                yield start, pa.array([data[a:b].tobytes().decode()])


def word_lists(text: pa.Scalar) -> Iterator[list[bytes]]:
    """The words of a text between white space, unchanged, in lists of bounded size."""
    data = memoryview(text.as_buffer()) if text.is_valid else b""
    at = 0
    while at < len(data):
        piece = bytes(data[at : at + BLOCK_BYTES])
        at += len(piece)
        if at < len(data):
            whole = piece.rstrip(_NOT_WHITE_SPACE)  # the word that the piece cuts
            if not whole:
                rest = bytes(data[at:])
                cut = len(rest) - len(rest.lstrip(_NOT_WHITE_SPACE))
                whole, at = piece + rest[:cut], at + cut
            else:
                at -= len(piece) - len(whole)
            piece = whole
        yield piece.split()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers[:] = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, _INVERSE)]
    return _powers[0][:n], _powers[1][:n]


class WordHasher:
    """Hashes the words of texts: the maximal runs of bytes that are not ``separators``."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True):
        values = np.arange(256)
        if fold_case:
            values[65:91] += 32
        self.word_byte = np.ones(256, bool)
        self.word_byte[list(separators)] = False
        self.value = mix(values.astype(np.uint64) + np.uint64(1)) * self.word_byte

    def located(self, texts: pa.Array) -> LocatedWords:
        """Where all words stand in the bytes of ``texts``."""
        return LocatedWords(self, *text_bytes(texts))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's first word (one more entry for the end).

        The bytes are taken in pieces of bounded size, so that a long text needs little more
        memory than its result. Words may run over any number of pieces.
        """
        data, text_starts = text_bytes(texts)
        sums, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        cut, cut_bytes = np.uint64(0), 0  # what earlier pieces hold of the word that runs into this one
        for at in range(0, len(data), BLOCK_BYTES):
            stop = min(at + BLOCK_BYTES, len(data))
            inner = text_starts[np.searchsorted(text_starts, at) : np.searchsorted(text_starts, stop)] - at
            piece = LocatedWords(self, data[at:stop], inner)
            found, begins = piece.sums(), piece.starts + at
            if cut_bytes:
                if len(begins) and begins[0] == at and not (len(inner) and inner[0] == 0):
                    found[:1] = cut + found[:1] * np.uint64(pow(_BASE, cut_bytes, 1 << 64))
                    begins[0] -= cut_bytes
                else:
                    sums.append(np.array([cut]))
                    starts.append(np.array([at - cut_bytes]))
            cut_bytes = 0
            if len(begins) and piece.ends[-1] == stop - at and stop < len(data):
                cut, cut_bytes = found[-1], int(stop - begins[-1])
                found, begins = found[:-1], begins[:-1]
            sums.append(found)
            starts.append(begins)
        return mix(np.concatenate(sums)), np.searchsorted(np.concatenate(starts), text_starts)


class LocatedWords:
    """The words of some texts: ``data[starts[i]:ends[i]]`` is word i, A-Z not yet lower-cased.

    ``bounds`` has the first word of each text, by where texts start in ``data``.
    """

    def __init__(self, hasher: WordHasher, data: np.ndarray, text_starts: np.ndarray):
        self.data = data
        inside = hasher.word_byte[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[text_starts] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | breaks[1:-1]
        last[:-1] &= ~inside[1:] | breaks[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, text_starts)
        power, self._inverse = _power_table(len(data))
        self._terms = hasher.value[data] * power
        self._sums = np.cumsum(self._terms)

    def sums(self, most_bytes: int | None = None) -> np.ndarray:
        """Per word the sum of its bytes' values, each times a power of the base, from power 0 on."""
        ends = self.ends if most_bytes is None else np.minimum(self.ends, self.starts + most_bytes)
        return (self._sums[ends - 1] - self._sums[self.starts] + self._terms[self.starts]) * self._inverse[self.starts]

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """Hashes of the words, or of at most their first ``most_bytes`` bytes."""
        return mix(self.sums(most_bytes))


class HashTable:
    """Positions of 64-bit values in a sorted array; a bitmap turns most other values away."""

    BITS = 20

    def __init__(self, values: np.ndarray):
        self.values = values
        self._known = np.zeros(1 << self.BITS, bool)
        self._known[values & np.uint64((1 << self.BITS) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``values`` of those in the table, and where they stand in it."""
        maybe = np.flatnonzero(self._known[values & np.uint64((1 << self.BITS) - 1)])
        at = np.minimum(np.searchsorted(self.values, values[maybe]), len(self.values) - 1)
        same = self.values[at] == values[maybe]
        return maybe[same], at[same]


def shingle_sets(words: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``k`` words.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    runs = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        runs = mix(runs * np.uint64(3) + words[i : i + len(runs)])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= k:
            yield np.unique(runs[start : end - k + 1])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for word in words[start:end]:
                whole = mix(whole * np.uint64(5) + word)
            yield whole
        else:
            yield np.empty(0, np.uint64)
