from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalyard.functions.text import render_signal_text
from signalyard.operators.archive import archive_batch_inventory, archive_late_lines, parse_archive

PATH = "archive/all/2026/3/1772323200000/part-00000"
# Made-up archive lines, clean and damaged.
CASES = [
    ("DeviceSignal{devType='DT1', devID='DID2', timestamp=1772323199000, signal='SIGNAL3'}", ("DT1", "DID2", "SIGNAL3", 1772323199000)),
    ("DeviceSignal{devType='DT1', devID='DID2', timestamp=5, signal='SIGNAL3'}\r", ("DT1", "DID2", "SIGNAL3", 5)),
    ("DeviceSignal{devType='null', devID='null', timestamp=null, signal='null'}", (None, None, None, None)),
    ("DeviceSignal{devType='a', devID='b, devID='c', timestamp=-1, signal='x'}y'}", ("a", "b, devID='c", "x'}y", -1)),
    ("DeviceSignal{devType='DT1', devID='DID2', timestamp=١٢, signal='S'}", None),
    ("DeviceSignal{devType='DT1', devID='DID2', timestamp=99999999999999999999, signal='S'}", None),
    ("DeviceSignal{devType='DT1', devID='DID2', timestamp=5, signal='S'}\r\r", None),
    (" DeviceSignal{devType='DT1', devID='DID2', timestamp=5, signal='S'}", None),
    ("DeviceSignal{devType='DT1', devID='DID2', timest", None),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_parse_archive_line(spark, line, expected):
    df = spark.createDataFrame([(PATH, line)], "file_path string, line string")
    signals, quarantine = parse_archive(df)
    got = [(r.devType, r.devID, r.signal, r.timestamp) for r in signals.collect()]
    if expected is None:
        assert got == [] and quarantine.count() == 1
    else:
        assert got == [expected] and quarantine.count() == 0
        row = signals.first()
        assert (row.root, row.year, row.month, row.batch_ms) == ("all", 2026, 3, 1772323200000)


def test_inventory_and_late_lines(spark):
    rows = [
        ("archive/all/2026/3/1772323200000/part-00000", "DeviceSignal{devType='A', devID='B', timestamp=1772323200001, signal='S'}"),
        ("archive/all/2026/3/1772323200000/part-00000", "DeviceSignal{devType='A', devID='B', timestamp=1, signal='S'}"),
        ("archive/all/2026/3/1772323200000/part-00001", ""),
        ("archive/all/2026/3/1772323200000/part-00001", "\r"),
        ("archive/filtered/2026/2/1772323200000/part-00000", "DeviceSignal{devType='A', devID='B', timestamp=1772323200000, signal='S'}"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line string")
    inv = {(r.root, r.month): (r.n_files, r.n_lines, r.utc_match) for r in archive_batch_inventory(df).collect()}
    assert inv == {("all", 3): (2, 3, True), ("filtered", 2): (1, 1, False)}
    signals, _ = parse_archive(df)
    late = sorted((r.kind, r.lag_ms) for r in archive_late_lines(signals).collect())
    assert late == [("ahead", -1), ("late", 1772323199999)]


_TEXT = st.text(alphabet=st.characters(blacklist_characters="'", blacklist_categories=("Cs",)), max_size=12).filter(
    lambda v: v != "null"
)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), _TEXT),
            st.one_of(st.none(), _TEXT),
            st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
            st.one_of(st.none(), _TEXT),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_render_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "devType string, devID string, timestamp bigint, signal string")
    rendered = df.select(
        F.lit(PATH).alias("file_path"),
        render_signal_text(F.col("devType"), F.col("devID"), F.col("timestamp"), F.col("signal")).alias("line"),
    )
    signals, quarantine = parse_archive(rendered)
    assert quarantine.count() == 0
    got = Counter((r.devType, r.devID, r.timestamp, r.signal) for r in signals.collect())
    assert got == Counter(rows)
