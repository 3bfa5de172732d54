"""Plan shapes that keep the jobs cheap at scale: partial aggregation before
every shuffle (so a hot device, partition or group of copies is combined in
each task first), and no shuffle at all where rows are only decoded and
filtered."""

import pytest

from signalyard.plans import archive, commits, records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        records.signal_counts_per_device,
        records.top_devices_by_records,
        records.topic_partition_extents,
        records.producer_retry_duplicates,
        records.replayed_record_copies,
        records.key_validity_report,
        records.approx_distinct_devices_per_signal,
        records.ingest_delay_quantiles,
        archive.archive_batch_inventory,
        commits.latest_commit_positions,
    ],
    ids=lambda f: f.__name__,
)
def test_aggregates_combine_before_shuffling(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Exchange" in plan
    assert "partial_" in plan


@pytest.mark.parametrize(
    "query",
    [
        records.decode_signals_lenient,
        records.decode_header_device_time,
        records.quarantine_malformed_records,
        records.documented_signal_query,
        archive.reingest_text_archive,
    ],
    ids=lambda f: f.__name__,
)
def test_decoding_does_not_shuffle(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_documented_query_pushes_the_signal_into_the_scan(spark, sf001):
    plan = _plan(records.documented_signal_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(value), EqualTo(value," in plan
    assert "ReadSchema: struct<key:binary,value:binary,timestamp:timestamp>" in plan
