import datetime as dt

from signalyard.operators.commits import consumer_lag, latest_commit_positions
from tests.helpers import record, records_df

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "consumer_group string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_commit_rules(spark):
    # Made-up commit log: a rewind, a tie at one instant, an exact duplicate.
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 50, _at(1), None),
            ("g", "t", 0, 20, _at(2), "rewind"),
            ("g", "t", 0, 20, _at(2), "rewind"),
            ("g", "t", 1, 7, _at(3), ""),
            ("g", "t", 1, 9, _at(3), ""),
            ("h", "gone", 0, 4, _at(1), None),
        ],
        SCHEMA,
    )
    got = {(r.consumer_group, r.topic, r.partition): (r.committed_offset, r.n_commits)
           for r in latest_commit_positions(commits).collect()}
    assert got == {("g", "t", 0): (20, 2), ("g", "t", 1): (9, 2), ("h", "gone", 0): (4, 1)}

    records = records_df(spark, [record("A#B", "S", o, topic="t", partition=p) for p, o in [(0, 0), (0, 30), (1, 5)]])
    lag = {(r.consumer_group, r.topic, r.partition): (r.end_offset, r.committed_offset, r.lag)
           for r in consumer_lag(records, commits).collect()}
    assert lag == {
        ("g", "t", 0): (31, 20, 11),
        ("g", "t", 1): (6, 9, 0),
        ("h", "t", 0): (31, None, None),
        ("h", "t", 1): (6, None, None),
    }

