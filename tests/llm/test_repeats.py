import random

import pytest

from signalyard.llm import repeats, words


def expected(rows, window):
    texts = [(text or "").encode().split() for _, text in rows]
    places = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - window + 1):
            places.setdefault(tuple(text[p : p + window]), []).append((i, p))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i].update(range(p, p + window))
    left = [b" ".join(w for k, w in enumerate(text) if k not in gone[i]).decode() for i, text in enumerate(texts)]
    return sorted(((row[0], len(t), len(g), k) for row, t, g, k in zip(rows, texts, gone, left, strict=True)), key=str)


def run(spark, rows, window):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, kept string")
    found = repeats.without_repeats(df, window).collect()
    for row in found:
        spans = [(r.start, r.start + r.length) for r in row.repeats]
        assert all(a[1] < b[0] for a, b in zip(spans[:-1], spans[1:], strict=True))  # maximal
    return sorted(((r.doc.doc_id, r.n_words, sum(s.length for s in r.repeats), r.kept) for r in found), key=str)


def made_up_rows(rng):
    """Invented words; passages of many lengths stand at many offsets."""
    vocabulary = ["a", "A", "b", "ü", "\x1cc", "dd"]
    text = lambda n: [rng.choice(vocabulary) + str(rng.randint(0, 40)) for _ in range(n)]
    passages = [text(n) for n in (5, 6, 7, 8, 12, 40)]
    rows = []
    for i in range(90):
        parts = [text(rng.randint(0, 9)) + rng.choice(passages)[rng.choice([0, 0, 1, 3]) :] for _ in range(rng.randint(0, 6))]
        rows.append((i, rng.choice([" ", "\n", " \t\x0b"]).join(w for p in parts for w in p)))
    rows += [(200, None), (201, ""), (202, " \n "), (None, "a1 " * 30), (203, "x y z " * 9), rows[3], rows[3], (204, "w " * 7), (205, "v " * 8)]
    return rows


@pytest.mark.parametrize("window", [7, 8])
def test_matches_brute_force(spark, window):
    rows = made_up_rows(random.Random(window))
    assert run(spark, rows, window) == expected(rows, window)


def test_empty_table(spark):
    assert run(spark, [], 35) == []


def test_filter_finds_what_was_added():
    import numpy as np

    hashes = words.mix(np.arange(5000, dtype=np.uint64))
    bloom = repeats.BloomFilter()
    bloom.add(hashes[:1000])
    pages = bloom.pages().to_pydict()
    copy = repeats.BloomFilter(dict(zip(pages["page"], pages["bits"], strict=True)))
    assert copy.may_hold(hashes[:1000]).all() and copy.may_hold(hashes[1000:]).mean() < 0.01


def test_long_text_is_put_together_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(words, "BLOCK_BYTES", 10)
    text = " ".join(["abc", "d" * 35, "e", "ff"] * 20) + " "
    assert [w for part in words.word_lists(pa.scalar(text)) for w in part] == text.encode().split()
    split = text.split()
    for a, b, c, d in [(0, 3, 10, 70), (1, 2, 2, 3), (5, 80, 80, 80), (0, 0, 79, 80)]:
        assert repeats._without(pa.scalar(text), [a, c], [b, d]) == " ".join(split[:a] + split[b:c] + split[d:])
