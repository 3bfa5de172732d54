import random
import re

import numpy as np
import pytest

from signalyard.llm import decontamination as d

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window):
    out = []
    for i, text in docs:
        w = words(text)
        hit, found = set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(window, len(p))
            windows = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if size else set()
            for k in range(len(w)):
                if size and tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        out.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def run(spark, docs, items, window):
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    items = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, hits int")
    found = d.contamination(d.benchmark_matches(docs, items, window)).collect()
    return sorted(((r.doc.doc_id, r.n_words, r.n_hit, r["items"] or [], r.contaminated) for r in found), key=str)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(d, "BLOCK_CHARS", block_chars)
    rng = random.Random(6)
    vocabulary = ["the", "of", "É", "é", "x1", "Straße", "to", "B"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([2, 3, 5, 8, 20]))) for i in range(25)] + [(90, None), (91, "-- !"), (None, "of of of of of"), (3, "to to to")]
    docs = []
    for i in range(80):
        parts = [text(rng.randint(0, 30)), (rng.choice(items)[1] or "").upper().replace(" ", " -\n"), "unseen words " * rng.randint(0, 50)]
        docs.append((i, ".".join(parts)))
    docs += [(100, None), (101, ""), (102, "..."), (None, items[0][1]), docs[0], docs[0]]
    assert run(spark, docs, items, 5) == expected(docs, items, 5)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a b")], 13) == []
    assert run(spark, [(1, "a b")], [], 13) == [(1, 2, 0, [], False)]


def test_suffix_array_sorts_suffixes():
    text = np.random.default_rng(1).integers(0, 3, 200)
    order = d.suffix_array(text, 200)
    suffixes = [tuple(text[i:]) for i in order]
    assert suffixes == sorted(suffixes)
