"""Exact top-k search by inner product over an impact-ordered index.

Vectors and queries meet in tiles of bounded size. Each tile has one posting list per component,
sorted by its integer value, so that for any query the postings of highest impact stand at one
end. They are added up score at a time, in rounds of falling impact, for several queries at once:
a round reads each list once for all of them. What a vector may still gain is known at any point; a
search stops when no vector outside a small set can reach the best k partial scores, and scores that
set exactly. Vectors too large for the index are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.session import load_table

TILE_VECTORS, TILE_QUERIES = 4096, 1024
#: Components become ``floor(SCALE * x)``; below MOST_IMPACT, the index adds up their products without rounding.
SCALE, MOST_IMPACT = 256, 1 << 20
#: From here on, every double is a whole number.
WHOLE_FROM = 1 << 53
#: Shares of the largest impact at which rounds end. A search stops early once so few vectors
#: per place in the result are possible that exact scores are cheaper than another round.
ROUNDS, FEW = (0.1, 0.0), 20
#: So many queries share a round, and so many posting lists are added up for them in one step.
QUERIES_AT_ONCE, LISTS_AT_ONCE = 32, 64


class ImpactIndex:
    """Posting lists of a tile of integer vectors, one per component and sorted by value.

    ``gains`` has what each posting is above the component's worst value, for positive query
    weights in the first half and for negative ones, in reverse order, in the second.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable").T
        values = np.take_along_axis(vectors, order.T, 0).T.astype(float)
        self.order = np.ascontiguousarray(np.concatenate([order, order[:, ::-1]]))
        self.gains = np.concatenate([values - values[:, :1], (values[:, -1:] - values)[:, ::-1]])

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Vectors among which the best ``k`` are, ties included."""
        return self.candidates_of_each(query[np.newaxis], [k])[0]

    def candidates_of_each(self, queries: np.ndarray, places: list[int]) -> list[np.ndarray]:
        """As ``candidates``, for several queries with as many ``places`` each.

        A posting's impact is its gain times the weight that a query gives its list. A round takes
        the postings that have its impact for any of the queries.
        """
        n = len(self.vectors)
        weights = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], axis=1).astype(float)
        heaviest = weights.max(axis=0)
        lists = np.flatnonzero(heaviest)
        possible = [np.arange(n)] * len(queries)
        unproven = [i for i, k in enumerate(places) if n > k * FEW and weights[i].any()]
        if not unproven:
            return possible
        largest = (self.gains[lists, -1] * heaviest[lists]).max()
        gained, ends = np.zeros((len(queries), n)), dict.fromkeys(lists.tolist(), n)
        for share in ROUNDS:
            left = np.zeros(len(queries))
            for at in range(0, len(lists), LISTS_AT_ONCE):
                rows = lists[at : at + LISTS_AT_ONCE]
                reached, next_gain = np.zeros((len(rows), n)), np.zeros(len(rows))
                for i, row in enumerate(rows.tolist()):
                    gains, end = self.gains[row], ends[row]
                    start = int(gains[:end].searchsorted(largest * share / heaviest[row])) if share else 0
                    reached[i, self.order[row, start:end]] = gains[start:end]
                    next_gain[i] = gains[start - 1] if start else 0
                    ends[row] = start
                gained += weights[:, rows] @ reached
                left += weights[:, rows] @ next_gain
            for i in unproven:
                least = np.partition(gained[i], n - places[i])[n - places[i]]
                possible[i] = np.flatnonzero(gained[i] + left[i] >= least)
            unproven = [i for i in unproven if len(possible[i]) > places[i] * FEW]
            if not unproven:
                break
        return possible


def best(index: ImpactIndex, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the ``k`` best vectors but its own; ties go to smaller ids."""
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        places = [k + int((ids == i).sum()) for i in own[some]]
        for query, i, found in zip(queries[some], own[some], index.candidates_of_each(queries[some], places), strict=True):
            found = found[ids[found] != i]
            scores = index.vectors[found] @ query
            top = np.lexsort((ids[found], -scores))[:k]
            yield ids[found][top], scores[top]


_exact = np.frompyfunc(lambda x: int(x) * SCALE if abs(x) >= WHOLE_FROM else int(x * SCALE), 1, 1)


def _integers(vectors: np.ndarray, exact: bool) -> np.ndarray:
    """Components as longs, or as integers of any size if ``exact``."""
    return _exact(vectors).astype(object) if exact else (vectors * SCALE).astype(np.int64)


def best_of_all(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``best``, by scoring every one of the integer ``vectors``."""
    others = np.flatnonzero(ids != own)
    others = others[np.argsort(ids[others], kind="stable")]
    scores = vectors[others] @ query
    top = np.argsort(-scores, kind="stable")[:k]
    return ids[others][top], scores[top]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(rows["vector"]).to_numpy()
    return out


def _fitting(score: int) -> int | None:
    """The score; None, which ranks last, if it is too low for a long."""
    if score >= 1 << 63:
        raise OverflowError(f"an inner product of {score} does not fit a long")
    return int(score) if score >= -(1 << 63) else None


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int, int | None]] = []
    if len(vectors) and len(queries):
        width = max(pc.max(pc.list_value_length(rows["vector"])).as_py() for rows in (vectors, queries))
        ids, numbers, own = vectors["vec_id"].to_numpy(), queries["query"].to_numpy(), queries["vec_id"].to_numpy()
        candidates, asked = _matrix(vectors, width), _matrix(queries, width)
        large, large_query = ((np.abs(m) >= MOST_IMPACT / SCALE).any(axis=1) for m in (candidates, asked))
        index = ImpactIndex(_integers(candidates[~large], False))
        most = [float(np.abs(m).max(initial=0)) * SCALE for m in (candidates, asked)]
        exact = most[0] * most[1] * width >= 1 << 62 or max(most) >= 1 << 62
        asked = _integers(asked, exact)
        every = _integers(candidates, exact) if large_query.any() else None
        too_large = _integers(candidates[large], exact)
        indexed = best(index, ids[~large], asked[~large_query].astype(np.int64), own[~large_query], k)
        for i, query in enumerate(asked):
            if large_query[i]:
                hits = [best_of_all(every, ids, query, own[i], k)]
            else:
                hits = [next(indexed)]
                if len(too_large):
                    hits.append(best_of_all(too_large, ids[large], query, own[i], k))
            found += [(numbers[i], own[i], hit, _fitting(x)) for a, b in hits for hit, x in zip(a.tolist(), b.tolist(), strict=True)]
    names = ["query", "query_id", "vec_id", "score"]
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best inner products of each query.

    Of ``vectors(vec_id, embedding)``, rows whose id is divisible by ``every`` are queries and all
    rows but those with the query's id are candidates. Components count as ``floor(256 * x)``;
    where lengths differ, missing ones are 0. Ties go to smaller ids. Rows without id, and
    vectors that are null or hold a null or non-finite component, take no part. A repeated row is
    a candidate each time, but one query. A score among the best that doesn't fit a long is an error.
    """
    size = lambda x: F.abs(x.cast("double"))
    cut = lambda x: F.when(size(x) < WHOLE_FROM / SCALE, F.floor(x.cast("double") * SCALE) / SCALE).otherwise(x.cast("double"))
    whole = F.transform("embedding", cut)
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (size(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")
    )
    rows = rows.withColumn("query", F.xxhash64("vec_id", "vector"))
    asked = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id", "vector"])
    n_vectors, n_queries = (df.count() for df in (rows, asked))
    across, down = n_vectors // TILE_VECTORS + 1, n_queries // TILE_QUERIES + 1
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The id spreads a vector that many rows share.
    column, line = F.pmod(F.hash("query", F.lit(1)), F.lit(across)), F.pmod(F.hash("query", F.lit(2)), F.lit(down))
    tiles = rows.select(column.alias("x"), numbered(down).alias("y"), "vec_id", "vector").groupBy("x", "y")
    blocks = asked.select(numbered(across).alias("x"), line.alias("y"), "query", "vec_id", "vector").groupBy("x", "y")
    found = tiles.cogroup(blocks).applyInArrow(partial(_search, k=k), "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    too_low = F.raise_error(F.lit("an inner product among the best is too low for a long"))
    return ranked.select("query_id", "rank", "vec_id", F.coalesce("score", too_low.cast("long")).alias("score"))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest(load_table(spark, data_dir, "embeddings"))
