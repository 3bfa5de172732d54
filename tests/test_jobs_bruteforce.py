"""Streaming and publishing jobs checked against batch answers computed in Python
over the sf0.001 records and signals."""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from signalyard.plans import publish, streams

WELL = re.compile(r"#[^#]", re.S)
ESCAPED = set(chr(c) for c in range(1, 32)) | set("\"#%'*/:=?\\\x7f{[]^")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def recs(small):
    out = []
    for r in pq.read_table(f"{small}/signal_records.parquet").to_pylist():
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        val = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        ok = key is not None and val is not None and bool(WELL.search(key))
        hdr = None
        for h in r["headers"] or []:
            if h["key"] == "event_ts_ms":
                s = None if h["value"] is None else bytes(h["value"]).decode("utf-8", "replace")
                hdr = int(s) if s is not None and re.fullmatch(r"-?[0-9]+", s) and -(2**63) <= int(s) < 2**63 else None
                break
        ms = int(round(r["timestamp"].timestamp() * 1000))
        t, i = (key.split("#", 1)[0], key.split("#", 1)[1].split("#", 1)[0]) if ok else (None, None)
        out.append(dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], ok=ok, devType=t, devID=i,
                        signal=val if ok else None, ts=ms, hdr=hdr, key=r["key"], value=r["value"]))
    return out


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _signals(recs, signal=None):
    return [(r["devID"], r["devType"], r["signal"], r["ts"]) for r in recs if r["ok"] and (signal is None or r["signal"] == signal)]


def test_tables_and_fan_out(spark, small, recs):
    got = _bag(streams.ingest_signals_to_tables(spark, small).collect())
    want = _bag([("all", *s) for s in _signals(recs)] + [("filtered", *s) for s in _signals(recs, "SIGNAL3")])
    assert got == want


def test_quarantine_tables(spark, small, recs):
    got = _bag(streams.ingest_signals_with_quarantine(spark, small).collect())
    want = []
    for r in recs:
        pos = (r["topic"], r["partition"], r["offset"])
        if r["ok"]:
            want.append(("all", *pos, r["devID"], r["devType"], r["signal"], r["ts"], None))
            if r["signal"] == "SIGNAL3":
                want.append(("filtered", *pos, r["devID"], r["devType"], r["signal"], r["ts"], None))
        else:
            reason = "null_key" if r["key"] is None else "null_value" if WELL.search(bytes(r["key"]).decode("utf-8", "replace")) else "bad_key"
            want.append(("quarantine", *pos, None, None, None, None, reason))
    assert got == _bag(want)


def _dir_len(col, v):
    if v is None or v == "":
        return len(col) + 1 + len("__HIVE_DEFAULT_PARTITION__")
    return len(col) + 1 + sum(3 if c in ESCAPED else len(c.encode("utf-8")) for c in v)


@pytest.mark.parametrize("job", [streams.ingest_signals_to_json, streams.ingest_signals_to_parquet])
def test_partitioned_ingest(spark, small, recs, job):
    got = _bag(job(spark, small).collect())
    want = []
    for root, sig in (("all", None), ("filtered", "SIGNAL3")):
        for d, t, s, ts in _signals(recs, sig):
            if _dir_len("devType", t) <= 255 and _dir_len("signal", s) <= 255:
                want.append((root, d, t or None, s or None, ts))
    assert got == _bag(want)


def test_text_archive_ingest(spark, small, recs):
    rows = streams.ingest_signals_to_text_archive(spark, small).collect()
    want = []
    for root, sig in (("all", None), ("filtered", "SIGNAL3")):
        for d, t, s, ts in _signals(recs, sig):
            want.append((root, f"DeviceSignal{{devType='{t}', devID='{d}', timestamp={ts}, signal='{s}'}}"))
    assert _bag((r.root, r.line) for r in rows) == _bag(want)
    for r in rows:
        when = dt.datetime.fromtimestamp(r.batch_ms / 1000, dt.timezone.utc)
        assert (r.year, r.month) == (when.year, when.month)


def test_all_outputs_counts(spark, small, recs):
    got = {(r.output, r.root): (r.n_rows, r.n_rejected) for r in streams.ingest_signals_all_outputs(spark, small).collect()}
    for root, sig in (("all", None), ("filtered", "SIGNAL3")):
        rows = _signals(recs, sig)
        rejected = sum(1 for d, t, s, ts in rows if _dir_len("devType", t) > 255 or _dir_len("signal", s) > 255)
        assert got[("table", root)] == (len(rows), 0)
        assert got[("text", root)] == (len(rows), 0)
        assert got[("json", root)] == (len(rows) - rejected, rejected)
        assert got[("parquet", root)] == (len(rows) - rejected, rejected)


def test_source_topics_and_offsets(spark, small, recs):
    got = Counter((r.topic, r.partition, r.offset) for r in streams.source_topics(spark, small).collect())
    assert got == Counter((r["topic"], r["partition"], r["offset"]) for r in recs if r["topic"] in ("signals-v2", "signals-eu"))
    got = Counter((r.topic, r.partition, r.offset) for r in streams.source_start_offsets(spark, small).collect())
    assert got == Counter((r["topic"], r["partition"], r["offset"]) for r in recs if r["topic"] == "signals" and r["offset"] >= 500)


def test_replay_from_commits(spark, small, recs):
    commits = pq.read_table(f"{small}/offset_commits.parquet").to_pylist()
    latest = {}
    for c in commits:
        if c["consumer_group"] != "audit-replay":
            continue
        k = (c["topic"], c["partition"])
        cand = (c["committed_at"], c["committed_offset"])
        latest[k] = max(latest.get(k, cand), cand)
    first = {}
    for r in recs:
        k = (r["topic"], r["partition"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
    start = {k: latest[k][1] if k in latest else v for k, v in first.items()}
    got = _bag(streams.replay_ingest_from_commits(spark, small).collect())
    want = [(r["topic"], r["partition"], r["offset"], r["devID"], r["devType"], r["signal"], r["ts"])
            for r in recs if r["ok"] and r["offset"] >= start[(r["topic"], r["partition"])]]
    assert got == _bag(want)


def test_device_last_seen(spark, small, recs):
    state = {}
    for r in recs:
        if not r["ok"]:
            continue
        ts = r["hdr"] if r["hdr"] is not None else r["ts"]
        k = (r["devType"], r["devID"])
        n, lo, best = state.get(k, (0, ts, None))
        cand = (ts, r["topic"].encode("utf-32-be"), r["partition"], r["offset"], r["signal"])
        state[k] = (n + 1, min(lo, ts), cand if best is None or cand > best else best)
    want = {k: (n, lo, best[0], best[4]) for k, (n, lo, best) in state.items()}
    got = {(r.devType, r.devID): (r.n_rows, r.first_ts, r.last_ts, r.last_signal) for r in streams.device_last_seen(spark, small).collect()}
    assert got == want


def test_publish_properties(spark, small):
    signals = pq.read_table(f"{small}/device_signals.parquet").to_pylist()
    ok = [s for s in signals if None not in s.values() and "#" not in s["devType"] and "#" not in s["devID"]
          and s["devID"] != "" and s["timestamp"] >= 0]
    rows = publish.publish_device_signals(spark, small).collect()
    assert Counter((r.key, r.value, r.event_ts_ms) for r in rows) == Counter(
        (f"{s['devType']}#{s['devID']}", s["signal"], s["timestamp"]) for s in ok)
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)
    partitions = {}
    for r in rows:
        partitions.setdefault(r.key, set()).add(r.partition)
        assert 0 <= r.partition < 12
    assert all(len(p) == 1 for p in partitions.values())
    report = publish.delivery_report(spark, small).collect()
    assert Counter((r.key, r.value, r.timestamp) for r in report) == Counter(
        (f"{s['devType']}#{s['devID']}", s["signal"], s["timestamp"]) for s in ok)
