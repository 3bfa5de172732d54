"""From raw documents to a training mix, one written step after the other.

Each stage takes the documents that its predecessor kept, and returns documents with the same
columns; the last returns the mix, in which a document may stand twice. Rows that repeat an id
are expected to be copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import toxicity
from signalyard.llm.decontamination import benchmark_matches, contamination
from signalyard.llm.line_dedup import deduplicated_lines
from signalyard.llm.mixing import mixed_documents
from signalyard.llm.ngram_join import near_duplicate_components
from signalyard.llm.prefilter import maybe_in
from signalyard.llm.staging import staged
from signalyard.session import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that a model trained on the labels finds toxic. Empty texts stay."""
    labels = load_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; lines that three or more share stay in one of them. ``n_chars`` follows the text."""
    kept = deduplicated_lines(docs).select(F.col("doc").withField("text", F.col("kept")).alias("doc"), "n_dropped")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("doc.text")).otherwise(F.col("doc.n_chars"))
        kept = kept.select(F.col("doc").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)).alias("doc"))
    return kept.select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by five-word shingles at a similarity of 0.8, the document with the smallest id.

    Texts without words are in no group. Rows without an id stay, and repeated rows become one.
    """
    linked = near_duplicate_components(docs, k=5, num=80, den=100)
    others = staged(linked.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Most rows have an id of neither kind and stay where they are.
    suspects = staged(others.unionByName(repeated).where("doc_id is not null"), "suspects")
    unclear = maybe_in(docs, "doc_id", suspects).unionByName(docs.where("doc_id is null"))
    cleared = unclear.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return maybe_in(docs, "doc_id", suspects, maybe=False).unionByName(cleared)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of which a twentieth or more repeats benchmark passages."""
    matches = benchmark_matches(docs, load_table(spark, sf_dir, "benchmark"))
    return contamination(matches).where("not contaminated").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the words of the documents, sources weighed 5 : 2 : 1 in turn."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's ``documents``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
