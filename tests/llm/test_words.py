import random

import numpy as np
import pyarrow as pa

from signalyard.llm import words as w


def test_pieces_change_no_hash(monkeypatch):
    rng = random.Random(2)
    texts = ["", None, " ", "ab", "x" * 500, " ü" * 40, *("".join(rng.choices("aB \n", k=rng.randint(0, 90))) for _ in range(60))]
    whole = w.WordHasher().words(pa.array(texts))
    split = [[word.lower() for word in (t or "").split()] for t in texts]
    assert np.diff(whole[1]).tolist() == [len(s) for s in split]
    assert len(set(whole[0].tolist())) == len({word for s in split for word in s})
    for size in (1, 2, 7, 64):
        monkeypatch.setattr(w, "BLOCK_BYTES", size)
        assert [a.tolist() for a in w.WordHasher().words(pa.array(texts))] == [a.tolist() for a in whole]


def test_long_texts_come_in_pieces(monkeypatch):
    monkeypatch.setattr(w, "BLOCK_BYTES", 64)
    monkeypatch.setattr(w, "_LONGEST_WORD", 16)
    texts = ["short", "word " * 100, "é" * 300, None, "end"]
    joined = [""] * len(texts)
    for start, block in w.text_pieces(pa.array(texts)):
        assert sum(len((t or "").encode()) for t in block.to_pylist()) <= 128
        for i, text in enumerate(block.to_pylist(), start):
            joined[i] += text or ""
    assert joined == [t or "" for t in texts]


def test_memory_of_a_long_text():
    import tracemalloc

    texts = pa.array(["some words of text " * 1_000_000])
    tracemalloc.start()
    hashes, _ = w.WordHasher().words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 4_000_000 and peak < 10 * len(texts[0].as_py())
