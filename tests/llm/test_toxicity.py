import random

from pyspark.sql import functions as F

from signalyard.llm import toxicity


def made_up_documents(n, seed=3):
    """Invented words; a document is toxic if one sentence has a word that begins with "grumf"."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "li", "mé", "nu", "ra", "so", "ti"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 5)))
    docs = []
    for i in range(n):
        sentences = [" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 12))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += f" GRUMF{word()} {word()}"
        docs.append((i, ". ".join(sentences) + ".", toxic, "en"))
    return docs


def test_finds_held_out_toxic_documents_and_their_sentences(spark):
    df = spark.createDataFrame(made_up_documents(600), "doc_id long, text string, toxic int, score string")
    train = df.where(~toxicity.held_out())
    model = toxicity.train(df, train.select("doc_id", "toxic"))
    rows = toxicity.toxicity_scores(df, model).where(toxicity.held_out("doc.doc_id")).collect()
    right = sum((r.score >= toxicity.TOXIC_FROM) == r.doc.toxic for r in rows)
    assert len(rows) > 150 and right >= 0.97 * len(rows)
    found = [s.sentence for r in rows if r.doc.toxic for s in r.sentences or []]
    assert len(found) > 30 and sum("GRUMF" in s and "." not in s for s in found) >= 0.95 * len(found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "x. y"), (3, "x. y")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, 1), (3, None), (None, 1), (9, 1), (3, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [(r.score, r.sentences) for r in toxicity.toxicity_scores(docs, model).collect()] == [(0.0, None)] * 5
    empty = docs.limit(0)
    assert toxicity.toxicity_scores(empty, toxicity.train(empty, docs.select("doc_id", F.lit(1).alias("toxic")))).count() == 0
