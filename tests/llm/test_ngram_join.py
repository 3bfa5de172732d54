import random
import re

import numpy as np
import pyarrow as pa

from signalyard.llm import ngram_join
from signalyard.llm.ngram_join import near_duplicate_components, slice_keys
from signalyard.llm.words import WordHasher, shingle_sets


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower)


def shingles(text, k):
    w = words(text)
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def expected(rows, k, num, den):
    sets = [shingles(t, k) for _, t in rows]
    label = [i for i, _ in rows]
    while True:
        before = list(label)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and den * len(a & b) >= num * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def made_up_rows(seed, groups, copies):
    """Invented texts: groups of edited copies, plus odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"Wörd{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one\ntwo", "a b c", "É é x", "é É x", "a b c", "A  b\x0bc"]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 30, 90, 200]))
        for _ in range(rng.randint(1, copies)):
            edited = list(base)
            for _ in range(rng.randint(0, len(base) // 20)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited[rng.randint(0, 2) :]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def run(spark, rows, *args):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, hub int")
    return sorted(map(tuple, near_duplicate_components(df, *args).collect()))


def test_matches_brute_force(spark):
    rows = made_up_rows(1, 30, 8)
    assert run(spark, rows, 3, 90, 100) == expected(rows, 3, 90, 100)
    assert run(spark, rows, 5, 80, 100) == expected(rows, 5, 80, 100)


def test_large_groups_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SETS", 4)
    monkeypatch.setattr(ngram_join, "TILE_SIGNATURES", 8)
    rows = made_up_rows(2, 3, 40)
    assert run(spark, rows, 3, 90, 100) == expected(rows, 3, 90, 100)


def kept_keys(shingles, num, salt):
    """The keys left when a set spares those that come first in an order drawn by ``salt``."""
    kept = [sorted(keys, key=lambda key: hash((salt, int(key))))[spare:] for spare, keys in slice_keys(shingles, num, 100)]
    return {int(key) for band in kept for key in band}


def test_linked_sets_share_a_key_that_neither_spares():
    rng = np.random.default_rng(3)
    for num in (80, 90):
        for size in [*range(9, 60), 300, 1000]:
            a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            cut = size * (100 - num) // 100
            b = a[np.sort(rng.permutation(size)[cut:])]
            assert len(b) * 100 >= num * len(a)
            assert len(a) == len(b) or all(kept_keys(a, num, salt) & kept_keys(b, num, salt) for salt in range(5))


def test_empty_table_and_missing_ids(spark):
    assert run(spark, [], 3, 90, 100) == []
    df = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e f"), (4, "a b c")], "doc_id long, text string")
    found = near_duplicate_components(df, 3, 90, 100).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None)]


def test_words_are_split_and_lowered_as_stated():
    texts = ["A b", "a  B", None, "ab", "É", "é", "x\x1cy", "a b", "", "b", "a"]
    hashes, bounds = WordHasher().words(pa.array(texts))
    got = [tuple(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    want = [tuple(words(t)) for t in texts]
    for i, x in enumerate(want):
        for j, y in enumerate(want):
            assert (x == y) == (got[i] == got[j]), (texts[i], texts[j])
    assert [len(s) for s in shingle_sets(hashes, bounds, 2)] == [len(shingles(t, 2)) for t in texts]
