import math
import random

import numpy as np
import pytest

from signalyard.llm import vector_codes as v


def expected(rows, parts, entries, rounds):
    """Plain Python integers throughout; ``rows`` are (id, vector)."""
    kept = [(i, x) for i, x in rows if x is not None and all(c is not None and math.isfinite(c) for c in x)]
    width = -(-max((len(x) for _, x in kept), default=0) // parts)
    whole = [[math.floor(int(c) * 256 if abs(c) > 2**60 else c * 256) for c in x] + [0] * (parts * width - len(x)) for _, x in kept]
    cut = [[x[p * width : (p + 1) * width] for p in range(parts)] for x in whole]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda part, book: min((distance(part, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for x in cut:
                members[near(x[p], book)[1]].append(x[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    out = []
    for (i, _), x in zip(kept, cut, strict=True):
        found = [near(part, book) for part, book in zip(x, books, strict=True)]
        error = sum(d for d, _ in found)
        out.append((i, bytes(e for _, e in found), error if error < 2**63 else None))
    return sorted(out), [[list(e) for e in book] for book in books]


def made_up_vectors(rng, size, n=300):
    rows = [(i, [round(rng.gauss(0, 0.02), 3) for _ in range(size)]) for i in range(n)]
    rng.shuffle(rows)
    return [*rows, *rows[:3], (n, None), (n + 1, [0.0] * (size - 1) + [None]), (n + 2, [math.nan] * size), (n + 3, [math.inf] * size)]


@pytest.mark.parametrize("extra", [[], [(-5, [0.1] * 7), (400, [])], [(-5, [3e38, -1e20, 5e15 + 0.5] * 4), (7, [70000.0] * 12)]])
def test_matches_plain_integers(spark, extra):
    rows = made_up_vectors(random.Random(3), 12) + extra
    df = spark.createDataFrame([(x, i, "a", 1) for i, x in rows], "v array<double>, i long, code string, error int").repartition(5)
    got, books = v.compressed_vectors(df, "v", "i", parts=4, entries=9, rounds=2)
    wanted, entries = expected(rows, 4, 9, 2)
    assert sorted((r.row.i, bytes(r.code), r.error) for r in got.collect()) == wanted
    assert books.entries.tolist() == entries


def test_nothing_to_fit(spark):
    df = spark.createDataFrame([(1, None), (2, [None])], "i long, v array<float>")
    for rows in (df, df.limit(0)):
        got, books = v.compressed_vectors(rows, "v", "i")
        assert got.count() == 0 and books is None


def test_trie_matches_all_distances(monkeypatch):
    monkeypatch.setattr(v, "LEAVES", 50)
    rng = np.random.default_rng(1)
    leaves, _ = v._distinct(rng.integers(-3, 4, (900, 5)))
    entries = rng.integers(-4, 5, (20, 5))
    every = ((leaves[:, None] - entries) ** 2).sum(2)
    found, distances = v.nearest(leaves, entries)
    assert (found == every.argmin(1)).all() and (distances == every.min(1)).all()
