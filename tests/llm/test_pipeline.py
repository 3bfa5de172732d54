import corpus_pipeline
from signalyard.llm.staging import staged


def test_stages_keep_columns_and_remove_what_they_find(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumnRenamed("lang", "size")
    counts = [docs.count()]
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, kept, odd_dir), "stage")
        assert kept.columns == docs.columns, name
        counts.append(kept.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > counts[0] / 2


def test_run_returns_a_mix(spark, odd_dir):
    mix = corpus_pipeline.run(spark, odd_dir)
    per_document = mix.groupBy("doc_id").count().agg({"count": "max"}).first()[0]
    assert per_document == 2


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
