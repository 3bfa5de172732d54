import math

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import vector_search as v


def expected(rows, every, k):
    whole = [(i, [math.floor(256 * x) for x in e]) for i, e in rows if i is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for q, a in {(i, tuple(e)) for i, e in whole if i % every == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in whole if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tiles", [(4096, 1024), (60, 7)])
def test_matches_brute_force(spark, monkeypatch, tiles):
    monkeypatch.setattr(v, "TILE_VECTORS", tiles[0])
    monkeypatch.setattr(v, "TILE_QUERIES", tiles[1])
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.2, 16).round(1).tolist()) for i in range(400)]
    rows += [(500 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(10, rows[10][1]), (20, None), (None, rows[1][1]), (600, [0.1, None]), (610, [float("nan")] * 16), (620, [float("inf")]),
             (630, []), (640, [0.5, -0.25]), (650, [0.0] * 16)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, query int")
    assert sorted(map(tuple, v.nearest(df, 10, 5).collect())) == expected([(i, None if e is None else [x if x is None else float(np.float32(x)) for x in e]) for i, e in rows], 10, 5)
    assert v.nearest(df.limit(0)).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [float(i % 7), i / 8, 0.0]) for i in range(40)]
    rows += [(50, [3e6, -2.0**21, 0.0]), (51, [2.0**24, 0.25, 0.0]), (52, [-5000.5, 1.0, 0.0]), (60, [1.0, 2.0, 1e300]), (70, [2.0**21 + 0.125, 1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, v.nearest(df, 10, 5).collect())) == expected(rows, 10, 5)
    for sign in (1, -1):
        with pytest.raises(Exception, match="a long"):
            v.nearest(spark.createDataFrame([(0, [1e30]), (1, [sign * 1e30])], df.schema), 10, 5).collect()


def test_few_vectors_are_scored_when_a_proof_comes_early():
    vectors = np.zeros((1000, 8), np.int64)
    vectors[:, 0] = np.arange(1000)
    found = v.ImpactIndex(vectors).candidates(np.array([3, 1, 0, 0, 0, 0, 0, 0]), 5)
    assert set(range(995, 1000)) <= set(found.tolist()) and len(found) < 600


def test_queries_share_their_reads_of_posting_lists(monkeypatch):
    reads = []

    class Lists:
        def __init__(self, lists):
            self.lists = lists

        def __getitem__(self, at):
            reads.append(at)
            return self.lists[at]

    class Watched(v.ImpactIndex):
        def __init__(self, vectors):
            super().__init__(vectors)
            self.order = Lists(self.order)

    monkeypatch.setattr(v, "ImpactIndex", Watched)
    vectors = np.random.default_rng(3).integers(-9, 10, (500, 8)) / 8
    rows = pa.table({"vec_id": range(500), "vector": vectors.tolist()})
    found = v._search(rows, rows.slice(0, 32).append_column("query", pa.array(range(32))), 5)
    assert 0 < len(reads) <= 2 * 8 * len(v.ROUNDS)
    wanted = expected(list(enumerate(vectors.tolist())), 1, 5)
    assert sorted((q, i, s) for q, _, i, s in wanted if q < 32) == sorted(zip(*(found[c].to_pylist() for c in ("query_id", "vec_id", "score")), strict=True))
