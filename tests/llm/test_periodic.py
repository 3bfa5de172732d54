import random
from fractions import Fraction

import numpy as np
import pytest

from signalyard.llm import periodic


def brute_force(words, least, times):
    """All maximal stretches by trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, times * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_text(rng):
    """Invented words of a small vocabulary, with stretches that repeat and sometimes break off."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("ab", k=rng.randint(1, 9)) if rng.random() < 0.5 else [f"w{rng.randint(0, 50)}" for _ in range(rng.randint(1, 30))]
        stretch = unit * rng.randint(1, 9)
        words += stretch[: rng.randint(1, len(stretch))]
    return words


def test_common_extensions_match_direct_comparison():
    rng = np.random.default_rng(5)
    for text in (rng.integers(0, 2, 300), np.zeros(200, int), np.tile(rng.integers(0, 9, 33), 12), np.arange(50)):
        i, j = rng.integers(0, len(text), (2, 2000))
        i, j = i[i != j], j[i != j]
        common = []
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            common.append(n)
        assert periodic.CommonExtensions(text).between(i, j).tolist() == common


@pytest.mark.parametrize(("least", "times", "places"), [(24, 3, 1 << 20), (5, 3, 64), (1, 4, 1 << 20)])
def test_runs_match_brute_force(monkeypatch, least, times, places):
    monkeypatch.setattr(periodic, "GRID_PLACES", places)
    rng = random.Random(least)
    texts = [made_up_text(rng) for _ in range(250)] + [["x"] * 500, [], ["x"]]
    names = {}
    ids = np.array([names.setdefault(w, len(names)) for t in texts for w in t])
    bounds = np.cumsum([0, *map(len, texts)])
    start, end, period = periodic.find_runs(ids, bounds, least, times)
    found = sorted(zip(start.tolist(), (end - start).tolist(), period.tolist(), strict=True))
    wanted = [(s + b, n, q) for t, b in zip(texts, bounds.tolist(), strict=False) for s, n, q in brute_force(t, least, times)]
    assert len(wanted) > 50 and found == sorted(wanted)


def test_rows(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(made_up_text(rng)) for _ in range(60)] + [None, "", " \n", "A a " * 12, "ü\t" * 30, "b " * 23]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[3], 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic.periodic_runs(df).collect()
    assert len(got) == len(rows) and any(r.runs for r in got)
    for row in got:
        words = (row.doc.text or "").split()
        runs = brute_force(words, 24, 3)
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(row.strongest) if row.strongest else None) == best
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.run_digests(df).count() == len(rows)
    assert periodic.run_digests(df.limit(0)).count() == 0
