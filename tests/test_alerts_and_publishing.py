"""The publisher and the alerts, run in slices with restarts, against plain Python."""

import random
from collections import Counter

import numpy as np
import pandas as pd

from signalyard.operators.decode import decode_signals
from signalyard.schema import SIGNAL_SCHEMA
from signalyard.sources.topics import read_landing
from signalyard.streaming.alerts import DAY_MS, _count, alert_table, start_signal_alerts
from signalyard.streaming.outputs import BOUNDED_TRIGGER, drain
from signalyard.streaming.publish import publish_continuously, read_published
from tests.helpers import record, records_df


def test_alerts_follow_late_and_repeated_records(spark, scratch):
    rng = random.Random(3)
    # Made-up records: one busy device, late times, a lower-case signal, no valid time.
    rows = [
        (rng.choice(["DT1#D1", "DT1#D1", "DT1#D1", "DT2#D2", "#D3", "DT4#"]), rng.choice(["S", "S", "s", "T"]), rng.randint(-DAY_MS, 4 * DAY_MS))
        for _ in range(200)
    ]
    rows += rows[:20]

    def alerts():
        times = {}
        for key, value, ts in sent:
            if value == "S" and ts >= 0 and key != "DT4#":
                times.setdefault((*key.split("#"), ts // DAY_MS * DAY_MS), []).append(ts)
        return {(*k, len(t), sorted(t)[3]) for k, t in times.items() if len(t) >= 4}

    sent = []
    for i in range(0, len(rows), 55):
        sent += rows[i : i + 55]
        records_df(spark, [record(k, v, n, ts) for n, (k, v, ts) in enumerate(rows[i : i + 55])]).write.mode("append").parquet(scratch + "/in")
        for _ in range(2):  # the second start finds nothing new
            decoded = decode_signals(read_landing(spark, scratch + "/in", stream=True), on_malformed="drop", header_time=True)
            drain([start_signal_alerts(decoded, scratch + "/out", scratch + "/ck", "S", 4, trigger=BOUNDED_TRIGGER)])
        found = [tuple(r) for r in alert_table(spark, scratch + "/out").read().collect()]
        assert len(found) == len(set(found)) and set(found) == alerts()
    assert len(found) > 5


def test_publishing_in_slices(spark, scratch):
    rows = [(f"D{i % 7}", "DT1", f"S{i % 3}", i) for i in range(300)] + [("D1", "DT1", "S1", 1)] * 5 + [(None, "DT1", "S", 1), ("a#b", "T", "S", 2)]
    random.Random(1).shuffle(rows)
    last = {}
    for i in range(0, len(rows), 100):
        spark.createDataFrame(rows[i : i + 100], SIGNAL_SCHEMA).repartition(3).write.mode("append").parquet(scratch + "/in")
        for _ in range(2):
            stream = spark.readStream.schema(SIGNAL_SCHEMA).parquet(scratch + "/in")
            drain([publish_continuously(stream, scratch + "/topic", scratch + "/ck", "out", scratch + "/rejects", 4, BOUNDED_TRIGGER)])
        stored = read_published(spark, scratch + "/topic").collect()
        new = [r for r in stored if r.offset > max(last.values(), default=-1)]
        assert len(stored) - len(new) == sum(1 for r in stored if r.offset <= max(last.values(), default=-1))
        for r in new:
            assert r.offset > last.get(r.partition, -1)
        for r in new:
            last[r.partition] = max(last.get(r.partition, -1), r.offset)
    sent = [r for r in rows if r[0] not in (None, "a#b")]
    assert sorted(r.offset for r in stored) == list(range(len(sent)))
    assert Counter((bytes(r.key).decode(), bytes(r.value).decode(), int(r.headers[0].value)) for r in stored) == Counter(
        (f"{t}#{d}", s, ts) for d, t, s, ts in sent
    )
    partitions = {}
    for r in stored:
        partitions.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in partitions.values())
    assert read_published(spark, scratch + "/none").count() == 0
    assert len(rows) - len(sent) == sum(1 for _ in spark.read.option("recursiveFileLookup", "true").parquet(scratch + "/rejects").collect())


def test_devices_share_a_state():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()
    part = lambda *rows: pd.DataFrame([("T", d, len(t), np.array(t)) for d, *t in rows], columns=["devType", "devID", "n_rows", "earliest"])
    assert not list(_count((0, 7), iter([part(("a", 5), ("b", 1, 2))]), state, 3))
    found = list(_count((0, 7), iter([part(("b", 9)), part(("a", 3), ("a", 4, 8))]), state, 3))
    assert sorted(map(tuple, found[0].values)) == [("T", "a", 0, 4, 5), ("T", "b", 0, 3, 9)]
