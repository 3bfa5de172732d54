from signalyard.llm import prefilter


def test_keeps_all_matches_and_few_others(spark, monkeypatch):
    keys = [-(1 << 63), -5, -1, 0, 1, 7, 8, 32767, 32768, 32769, (1 << 63) - 1]
    others = spark.createDataFrame([(k,) for k in keys] * 2, "key long")
    rows = spark.createDataFrame([(k, "x") for k in [*keys, *range(100, 2000), None]], "key long, tag string")
    assert sorted(r.key for r in prefilter.maybe_in(rows, "key", others).collect()) == sorted(keys)
    assert prefilter.maybe_in(rows, "key", others, maybe=False).count() == 1900
    monkeypatch.setattr(prefilter, "BITS", 1 << 10)
    assert set(keys) <= {r.key for r in prefilter.maybe_in(rows, "key", others).collect()}
    assert prefilter.maybe_in(rows, "key", others.limit(0)).count() == 0
