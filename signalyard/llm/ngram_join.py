"""Near-duplicate documents: a Jaccard self-join on word n-gram sets, exact and without all pairs.

1. Every text becomes a sorted set of 64-bit shingle hashes, a hashed bitmap signature and some
   keys. Equal sets form one class.
2. Sizes are cut into bands. Within a band two linked sets differ in at most D shingles, so if
   the hash range is cut into more than D slices, some slice holds the same shingles in both.
   Each slice's hash is a key. There are more slices than needed, so that each set can do without
   the keys that most sets hold, such as those made by a common phrase. Sets that still share a
   key meet in the group of the smallest of them.
3. Groups are cut into tiles of bounded size. In each pair of tiles the bit counts of signatures
   bound every overlap from above. Sets that the bound can't part form narrower groups, of which
   each set is in one only.
4. These are tiled in the same way, now with the shingles. Pairs that aren't connected yet, and
   that the bound can't exclude, are intersected exactly. The links are contracted to components.

Nothing is capped: a large group becomes more tiles, each compared with each other one. Only
small signatures travel to every group; shingles travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm.components import connected_components
from signalyard.llm.prefilter import maybe_in
from signalyard.llm.staging import staged, staged_until_dropped
from signalyard.llm.words import WordHasher, mix, shingle_sets, text_blocks
from signalyard.session import load_table

BAND_GROWTH = 1.5
#: Sets of a tile that holds shingles. Signatures are a sixteenth as large or less.
TILE_SETS = 512
TILE_SIGNATURES = 4 * TILE_SETS
SKETCH = (
    "doc_id long, set_id long, n_shingles long, signature binary, bands array<struct<spare: int, keys: array<long>>>"
)


def _most_differing(size: int, num: int, den: int) -> int:
    """The most shingles in which two linked sets of at most ``size`` shingles differ."""
    return 2 * size * (den - num) // (den + num)


def _bands(size: int, num: int, den: int) -> Iterator[int]:
    """Upper ends of the size bands in which a set of ``size`` may meet a larger or equal one."""
    top = 1
    while top < size:
        top = int(top * BAND_GROWTH) + 1
    yield top
    while top * num < size * den:
        top = int(top * BAND_GROWTH) + 1
        yield top


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def slice_keys(shingles: np.ndarray, num: int, den: int) -> list[tuple[int, np.ndarray]]:
    """Per size band, the keys of a set and how many of them it can spare.

    Two sets with a Jaccard similarity of num/den or more still share a key after each has dropped
    that many, if both drop those that come first in one order of all keys: they share one key more
    than a set drops, and the last of these goes only after all others.
    Empty slices come first in that order, and those to spare are left out already.
    """
    found = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(7)))])
    for top in _bands(len(shingles), num, den):
        differing = _most_differing(top, num, den)
        if not differing:
            continue  # only equal sets link here
        spare = 2 + differing // 4
        n = differing + 1 + spare
        cuts = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
        edges = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        keys = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(top << 32)))
        empty = np.flatnonzero(edges[1:] == edges[:-1])[:spare]
        found.append((spare - len(empty), np.delete(keys, empty)))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of hashed shingles, in bytes; it has two bits per shingle at least."""
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flags = np.zeros(width, bool)
    flags[mix(shingles) & np.uint64(width - 1)] = True
    return np.packbits(flags)


def _same_width(signatures: list[np.ndarray]) -> np.ndarray:
    """Signatures as rows of one matrix, the wider ones folded to the narrowest."""
    width = min(map(len, signatures))
    return np.stack([np.bitwise_or.reduce(s.reshape(-1, width), axis=0) for s in signatures]).view(np.uint64)


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, np.ndarray]]:
    hasher = WordHasher()
    for start, block in text_blocks(batch.column("text")):
        yield from enumerate(shingle_sets(*hasher.words(block), k), start)


def _sketch(batches: Iterator[pa.RecordBatch], k: int, num: int, den: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, signatures, bands = [], [], [], []
        for _, shingles in _sets(batch, k):
            ids.append(_set_id(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            bands.append(slice_keys(shingles, num, den))
        spares, keys = [s for b in bands for s, _ in b], [k for b in bands for _, k in b]
        flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        slices = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(flat))
        slices = pa.StructArray.from_arrays([pa.array(spares, pa.int32()), slices], ["spare", "keys"])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(signatures, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, bands)]), pa.int32()), slices),
            ],
            ["doc_id", "set_id", "n_shingles", "signature", "bands"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The shingles of texts whose set is the one asked for; rows may share an id but not a text."""
    for batch in batches:
        wanted = batch.column("node").to_pylist()
        rows = [(i, len(s), s.tobytes()) for i, s in _sets(batch, k) if len(s) and _set_id(s) == wanted[i]]
        kept = batch.select(["hub", "node", "tiles"]).take(pa.array([i for i, _, _ in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([n for _, n, _ in rows], pa.int64()), pa.array([s for _, _, s in rows], pa.binary())],
            ["hub", "node", "tiles", "n_shingles", "content"],
        )


def tile_links(
    sizes: np.ndarray,
    signatures: list[np.ndarray],
    tiles: np.ndarray,
    num: int,
    den: int,
    sets: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Component labels under links of similarity num/den or more.

    Without ``sets``, pairs count as linked that the signatures can't part. With two different
    ``tiles`` only pairs across them are compared.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, tiles, labels = sizes[order], tiles[order], np.arange(len(sizes))
    bits = _same_width([signatures[i] for i in order])
    two = tiles.min() != tiles.max()
    for i, size in enumerate(sizes):
        rest = np.arange(i + 1, np.searchsorted(sizes, size * den // num, side="right"))
        rest = rest[(labels[rest] != labels[i]) & ((tiles[rest] != tiles[i]) if two else True)]
        if not len(rest):
            continue
        only_i = np.bitwise_count(bits[i] & ~bits[rest]).sum(1, dtype=np.int64)
        only_j = np.bitwise_count(bits[rest] & ~bits[i]).sum(1, dtype=np.int64)
        most = np.minimum(size - only_i, sizes[rest] - only_j)
        rest = rest[den * most >= num * (size + sizes[rest] - most)]
        while len(rest):
            j, rest = rest[0], rest[1:]
            if sets is not None:
                shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if den * shared < num * (size + sizes[j] - shared):
                    continue
            labels[labels == labels[j]] = labels[i]
            rest = rest[labels[rest] != labels[i]]
    out = np.empty(len(sizes), np.int64)
    out[order] = labels
    return out


def _link_tiles(batches: Iterator[pa.RecordBatch], num: int, den: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each tile pair; the rows of one pair come one after the other."""

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)
        content = [np.frombuffer(rows["content"][int(i)].as_py(), np.uint64 if exact else np.uint8) for i in first]
        signatures = [signature(s) for s in content] if exact else content
        sizes, tiles = (rows[c].to_numpy()[first] for c in ("n_shingles", "tile"))
        labels = tile_links(sizes, signatures, tiles, num, den, content if exact else None)
        _, least, member = np.unique(labels, return_index=True, return_inverse=True)
        linked = least[member] != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[least[member]][linked])], ["u", "v"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        pairs = np.stack([batch.column(c).to_numpy() for c in ("hub", "low", "high")], 1)
        starts = [0, *(np.flatnonzero((pairs[1:] != pairs[:-1]).any(1)) + 1).tolist()] if len(pairs) else []
        for start, end in zip(starts, [*starts[1:], len(pairs)], strict=True):
            pair = tuple(pairs[start])
            if held and pair != last:
                yield links(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = pair
    if held:
        yield links(held)


def _tile_counts(members: DataFrame, tile: int) -> DataFrame:
    """``(hub, tiles)`` of the groups ``members(hub, node)`` that have two members or more."""
    counts = members.groupBy("hub").count().where("count > 1")
    return counts.select("hub", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))


def _compared(members: DataFrame, num: int, den: int, exact: bool) -> DataFrame:
    """Links ``(u, v)`` within groups, from ``members(hub, node, tiles, n_shingles, content)``."""
    return (
        members.withColumn("tile", F.expr("cast(pmod(xxhash64(node), tiles) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .select("hub", "low", "high", "tile", "node", "n_shingles", "content")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high")
        .mapInArrow(partial(_link_tiles, num=num, den=den, exact=exact), "u long, v long")
    )


def _one_row_per_set(sketch: DataFrame) -> DataFrame:
    """The sketch without empty sets, and with one row, of the smallest ``doc_id``, for equal sets."""
    repeated = staged(sketch.groupBy("set_id").count().where("set_id is not null and count > 1").select("set_id"), "repeated")
    merged = maybe_in(sketch, "set_id", repeated).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "bands"))
    )
    return maybe_in(sketch, "set_id", repeated, maybe=False).unionByName(staged(merged, "equal-sets"))


def _groups(sets: DataFrame) -> DataFrame:
    """``(hub, node)``: sets by the smallest set that holds a key which they can't spare."""
    keys = sets.select(F.col("set_id").alias("node"), F.posexplode("bands").alias("band", "slices")).select(
        "node", "band", "slices.spare", F.explode("slices.keys").alias("key")
    )
    hubs = staged(keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("holders")).where("holders > 1"), "hubs")
    commonest_first = Window.partitionBy("node", "band").orderBy(F.desc("holders"), "key")
    kept = (
        maybe_in(keys, "key", hubs)
        .join(hubs, "key")
        .repartition("node")
        .withColumn("place", F.row_number().over(commonest_first))
        .where("place > spare")
    )
    return staged(kept.select("hub", "node").distinct(), "groups")


def _links(docs: DataFrame, members: DataFrame, classes: DataFrame, k: int, num: int, den: int) -> DataFrame:
    """``(u, v)``: set ids linked directly or through others; enough links to connect every component."""
    signatures = classes.select(F.col("set_id").alias("node"), "n_shingles", F.col("signature").alias("content"))
    possible = _compared(members.join(_tile_counts(members, TILE_SIGNATURES), "hub").join(signatures, "node"), num, den, exact=False)
    rooted = connected_components(possible)
    groups = staged(
        rooted.select(F.col("root").alias("hub"), "node")
        .unionByName(rooted.select(F.col("root").alias("hub"), F.col("root").alias("node")).distinct()),
        "narrow-groups",
    )
    holders = staged(
        groups.join(_tile_counts(groups, TILE_SETS), "hub")
        .join(classes.select(F.col("set_id").alias("node"), F.col("first_id").alias("doc_id")), "node"),
        "holders",
    )
    texts = maybe_in(docs, "doc_id", holders).join(holders, "doc_id").select("hub", "node", "tiles", "text")
    sets = texts.mapInArrow(partial(_shingles, k=k), "hub long, node long, tiles int, n_shingles long, content binary")
    return _compared(sets, num, den, exact=True)


def near_duplicate_components(docs: DataFrame, k: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when their sets of distinct ``k``-word shingles have a Jaccard similarity
    of num/den or more. ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included.

    A null, empty or blank text has no shingles and links with nothing. A text of fewer than
    ``k`` words is one shingle. Repeated rows each return a row. Rows without ``doc_id`` return
    the component of equal texts that have one, else null. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch, drop_sketch = staged_until_dropped(docs.mapInArrow(partial(_sketch, k=k, num=num, den=den), SKETCH), "sketch")
    distinct = _one_row_per_set(sketch)
    classes = staged(distinct.select("set_id", F.col("doc_id").alias("first_id"), "n_shingles", "signature"), "classes")
    members = _groups(distinct)
    sketch = staged(sketch.select("doc_id", "set_id", "n_shingles"), "sets")
    drop_sketch()
    roots = connected_components(_links(docs, members, classes, k, num, den))
    rooted = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(least, "root").select("set_id", "component_id"), "components")
    return sketch.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets with a Jaccard similarity of 0.9 or more."""
    return near_duplicate_components(load_table(spark, data_dir, "documents"), k=3, num=90, den=100)
