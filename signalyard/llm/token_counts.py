"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each character, longest first.
Dynamic programming keeps, per character, the best score so far and the number of pieces of that
path. As no piece crosses from a word into the white space after it, words are counted one by one
and their counts remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.session import load_table

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered per task, and the longest of them.
MOST_REMEMBERED, LONGEST_REMEMBERED = 500_000, 40
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class UnigramVocabulary:
    """Pieces with their scores. Unknown characters count as their bytes, or one for each run of them."""

    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str, ranked: bool = False) -> UnigramVocabulary:
        """The vocabulary of a SentencePiece model file.

        With ``ranked``, for files that order pieces by frequency but score none, a piece of rank
        r gets the log probability that Zipf's law gives it, rounded to 64ths so that sums are exact.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        score = (lambda i: -round(64 * math.log(i + 3)) / 64) if ranked else model.get_score
        return cls({model.id_to_piece(i): score(i) for i in plain}, any(map(model.is_byte, ids)))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        pieces = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            pieces.add_word(piece, (len(piece), score))
        pieces.make_automaton()
        return pieces

    @cached_property
    def crossing(self) -> bool:
        """Whether some piece holds white space after something else, so that words depend on each other."""
        return any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __getstate__(self) -> dict:
        return {"scores": self.scores, "byte_fallback": self.byte_fallback}

    def count(self, text: str) -> int:
        """Pieces of the best segmentation of ``text``; of equal ones, that whose last piece is longest, and so on back."""
        unknown_score = self.unknown_score
        best, counts, unknown = [0.0], [0], [False]
        matches = self.automaton.iter(text) if self.scores else iter(())
        match = next(matches, None)
        for end, char in enumerate(text):
            top, start, single = -math.inf, end, False
            while match and match[0] == end:
                size, score = match[1]
                single |= size == 1
                if best[end + 1 - size] + score > top:
                    top, start = best[end + 1 - size] + score, end + 1 - size
                match = next(matches, None)
            if not single and best[end] + unknown_score > top:
                best.append(best[end] + unknown_score)
                counts.append(counts[end] + (len(char.encode()) if self.byte_fallback else not unknown[end]))
                unknown.append(True)
            else:
                best.append(top)
                counts.append(counts[start] + 1)
                unknown.append(False)
        return counts[-1]


def _count(batches: Iterator[pa.RecordBatch], vocabulary: UnigramVocabulary) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    count = vocabulary.count
    for batch in batches:
        totals = []
        for text in batch.column("text"):
            text = text.as_py()
            if not text:
                totals.append(0)
                continue
            marked, total = SPACE + text.replace(" ", SPACE), 0
            for word in [marked] if vocabulary.crossing else _CHUNK.findall(marked):
                n = known.get(word)
                if n is None:
                    n = count(word)
                    if len(word) <= LONGEST_REMEMBERED:
                        if len(known) >= MOST_REMEMBERED:
                            known.clear()
                        known[word] = n
                total += n
            totals.append(total)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(totals, pa.int64())], ["doc", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, keep: list[str] | None = None) -> DataFrame:
    """``doc``, a struct of the columns ``keep`` (default: all) of ``docs(text, ...)``, with ``n_tokens``.

    White space is kept as it is, and a text begins as if after a space. Null and empty texts have
    no tokens. Repeated rows each return a row.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("doc"), F.col("text").cast("string").alias("text")
    )
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(partial(_count, vocabulary=vocabulary), f"doc {kind}, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary's folder defaults to the environment's TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = UnigramVocabulary.load(path, ranked=True)
    return count_tokens(load_table(spark, data_dir, "documents"), vocabulary, ["doc_id"]).select("doc.doc_id", "n_tokens")
