import random
import re

import pytest

from signalyard.llm.mixing import mix_sources, mixed_documents, source_targets


def expected_targets(sizes, share, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 1000, "c": 10, None: 50, "": 0},
    {"x": 5}, {"a": 1, "b": 1, "c": 1000, "d": 3}, {"é": 10**6, "z": 10**6, "Z": 1},
])
def test_targets_match_repeated_resharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, 1.5, (5, 2, 1), 2).collect()}
    assert got == pytest.approx(expected_targets(sizes, 1.5, (5, 2, 1), 2))


def test_each_source_meets_its_target(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["hot"] * 5 + ["a", "b", None]), i) for i in range(3000)]
    rows += [(1, None, "a", 0), (None, "x\x0by\tz", None, 1), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = mix_sources(df).collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mix_sources(df).collect()))
    taken, sizes, target = {}, {}, {}
    for r in found:
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", r.doc.text or "")) and 0 <= r.copies <= 2
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r.size * r.copies
        sizes[r.doc.source] = sizes.get(r.doc.source, 0) + r.size
        target[r.doc.source] = r.target
        assert r.source_size >= r.size
    assert target == pytest.approx(expected_targets(sizes, 1.5, (5, 2, 1), 2))
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in found)


def test_empty_table_and_empty_texts(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    found = mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], schema)).collect()
    assert [(r.size, r.target, r.copies) for r in found] == [(0, 0.0, 0)] * 2
