"""Toxic documents and the sentences that make them so, learnt from document labels alone.

Multiple-instance learning: a document is toxic if one of its sentences is. A sentence is toxic
with probability ``1 - exp(-sum of its words' weights)``, and noisy-or combines the sentences, so
a document's score is ``1 - exp(-sum over all its words)``. Weights are never negative; they are
fitted by expectation-maximisation, which asks of each toxic document which of its words explain
the label, while any use in a clean document counts against a word. A word stands for itself and
for its first letters, so that compounds and inflections share what is learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.decontamination import NOT_IN_WORDS
from signalyard.llm.staging import staged
from signalyard.llm.words import HashTable, LocatedWords, WordHasher, mix, text_pieces
from signalyard.session import load_table

#: A word's features: its first bytes, and the whole word.
PREFIXES = (4, 5, 6, 7, 8, 9, None)
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
#: Labelled rows that a model is fitted on at most. Their number bounds the features too.
MOST_LABELLED = 20_000
#: Uses in clean documents that every feature is charged with from the start.
PRIOR_USES = 0.1
TOXIC_FROM = 0.7


def _features(words: LocatedWords) -> np.ndarray:
    """One row per kind of feature, one column per word."""
    return np.stack([mix(words.hashes(n) + np.uint64(n or 0)) for n in PREFIXES])


@dataclass
class ToxicityModel:
    """Weights of word features, by sorted hash."""

    features: np.ndarray
    weights: np.ndarray

    def word_weights(self, words: LocatedWords) -> np.ndarray:
        table, total = HashTable(self.features), np.zeros(len(words.starts))
        if len(self.features):
            for hashes in _features(words):
                known, at = table.find(hashes)
                total[known] += self.weights[at]
        return total


def _uses(batches: Iterator[pa.RecordBatch], chosen: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Distinct features of each labelled text with the number of uses, or of the ``chosen`` ones."""
    hasher = WordHasher(NOT_IN_WORDS)
    table = None if chosen is None else HashTable(chosen)

    def rows(doc: int, toxic: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        kinds, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        uses = np.bincount(which, np.concatenate([n for _, n in parts]), len(kinds)).astype(np.int64)
        columns = [np.full(len(kinds), doc), np.full(len(kinds), toxic), kinds.view(np.int64), uses]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "toxic", "feature", "uses"])

    for batch in batches:
        ids, labels = batch.column("doc").to_numpy(), batch.column("toxic").to_numpy()
        held, last = [], 0
        for start, block in text_pieces(batch.column("text")):
            words = hasher.located(block)
            features = _features(words)
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True), start):
                found = features[:, a:b].ravel()
                if table is not None:
                    found = table.find(found)[1].astype(np.uint64)
                if held and i != last:
                    yield rows(ids[last], labels[last], held)
                    held = []
                held.append(np.unique(found, return_counts=True))
                last = i
        if held:
            yield rows(ids[last], labels[last], held)


def fit_noisy_or(doc: np.ndarray, feature: np.ndarray, uses: np.ndarray, toxic: np.ndarray, n: int, rounds: int = 300) -> np.ndarray:
    """Weights of ``n`` features from the uses of ``feature`` in ``doc``; ``toxic`` is by document."""
    weights = np.full(n, 0.1)
    charged = np.bincount(feature, uses, n) + PRIOR_USES
    in_toxic = toxic[doc] == 1
    doc, feature, uses = doc[in_toxic], feature[in_toxic], uses[in_toxic]
    for _ in range(rounds):
        total = np.bincount(doc, uses * weights[feature], len(toxic))
        explained = uses / -np.expm1(-np.maximum(total, 1e-12))[doc]
        weights *= np.bincount(feature, explained, n) / charged
    return weights


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """A model from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    At most ``most_labelled`` labels are used, picked by a hash of their ids. Labels that are
    null, or of unknown documents, are left out. Without any toxic document every score is 0.
    """
    picked = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "toxic").limit(most_labelled)
    sample = staged(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
        .select(F.monotonically_increasing_id().alias("doc"), "toxic", "text"),
        "labelled",
    )
    schema = "doc long, toxic long, feature long, uses long"
    told = (
        sample.mapInArrow(_uses, schema)
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where("toxic > 1 and toxic > clean")
    )
    features = np.sort(told.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    if not len(features):
        return ToxicityModel(features, np.empty(0))
    uses = sample.mapInArrow(partial(_uses, chosen=features), schema).toArrow()
    _, first, doc = np.unique(uses["doc"].to_numpy(), return_index=True, return_inverse=True)
    weights = fit_noisy_or(
        doc, uses["feature"].to_numpy(), uses["uses"].to_numpy(), uses["toxic"].to_numpy()[first], len(features)
    )
    used = weights > 1e-3
    return ToxicityModel(features[used], weights[used])


SCORED = "struct<score: double, sentences: array<struct<sentence: string, score: double>>>"


def _score(columns: Iterator[pa.Array], model: ToxicityModel) -> Iterator[pa.Array]:
    hasher = WordHasher(NOT_IN_WORDS)
    for texts in columns:
        totals = np.zeros(len(texts))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for start, block in text_pieces(texts):
            words = hasher.located(block)
            weights = model.word_weights(words)
            sums = np.concatenate([[0.0], np.cumsum(weights)])
            totals[start : start + len(block)] += sums[words.bounds[1:]] - sums[words.bounds[:-1]]
            heavy = np.flatnonzero(weights)
            if not len(heavy):
                continue
            ended = np.cumsum(SENTENCE_ENDS[words.data])[words.starts]
            docs = np.searchsorted(words.bounds, heavy, side="right") - 1
            for doc, sentence in np.unique(np.stack([docs, ended[heavy]], 1), axis=0).tolist():
                a, b = words.bounds[doc], words.bounds[doc + 1]
                first, last = a + np.searchsorted(ended[a:b], [sentence, sentence + 1])
                text = words.data[words.starts[first] : words.ends[last - 1]].tobytes().decode()
                found[start + doc].append({"sentence": text, "score": -float(np.expm1(sums[first] - sums[last]))})
        scores = np.maximum(-np.expm1(-totals), 0.0)
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        named = pa.array([_to_blame(s, score) for s, score in zip(found, scores.tolist(), strict=True)], kind)
        yield pa.StructArray.from_arrays([pa.array(scores), named], ["score", "sentences"])


def _to_blame(sentences: list[dict], score: float) -> list[dict] | None:
    """The sentences that are toxic by themselves; of a text that is so only as a whole, the worst."""
    toxic = [s for s in sentences if s["score"] >= 0.5]
    if not toxic and sentences and score >= TOXIC_FROM:
        toxic = [max(sentences, key=lambda s: s["score"])]
    return toxic or None


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``score`` (0 to 1) of every row of ``docs(text, ...)``, from its whole text.

    ``doc`` is a struct of the columns ``keep`` (default: all). ``sentences`` has the sentences
    that are toxic more likely than not, with their own scores, in order; where only all sentences
    together reach ``TOXIC_FROM``, the one with the highest score (null: none). Null and empty
    texts score 0. Repeated rows each return a row. Only texts are sent to Python.
    """
    score = F.arrow_udf(partial(_score, model=model), SCORED, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("doc"), score(F.col("text").cast("string")).alias("scored")
    )
    return rows.select("doc", "scored.score", "scored.sentences")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the labels of a third of them."""
    docs, labels = (load_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    return toxicity_scores(docs, model, keep=["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
