"""Record jobs checked against a plain-Python decoder over the sf0.01 records.

Python's UTF-8 decoder with errors='replace' substitutes one U+FFFD per
maximal ill-formed subsequence, the same rule the jobs follow, so it serves
as an independent statement of the decoding.
"""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from signalyard.plans import records as R

WELL = re.compile(r"#[^#]", re.S)


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _header_ms(headers):
    for h in headers or []:
        if h["key"] == "event_ts_ms":
            v = h["value"]
            if v is None:
                return None
            s = bytes(v).decode("utf-8", errors="replace")
            if re.fullmatch(r"-?[0-9]+", s) and -(2**63) <= int(s) < 2**63:
                return int(s)
            return None
    return None


@pytest.fixture(scope="module")
def decoded_py(sf001):
    table = pq.read_table(f"{sf001}/signal_records.parquet").to_pylist()
    out = []
    for r in table:
        key, value = _text(r["key"]), _text(r["value"])
        ts_ms = (r["timestamp"].timestamp() * 1000)
        ts_ms = int(round(ts_ms))
        reason = None
        if r["key"] is None:
            reason = "null_key"
        elif not WELL.search(key):
            reason = "bad_key"
        elif r["value"] is None:
            reason = "null_value"
        dev_type = dev_id = None
        if reason is None:
            dev_type, rest = key.split("#", 1)
            dev_id = rest.split("#", 1)[0]
        out.append(dict(r, key_text=key, value_text=value, ts_ms=ts_ms, reason=reason,
                        devType=dev_type, devID=dev_id, signal=value if reason is None else None,
                        header_ms=_header_ms(r["headers"])))
    return out


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_lenient_decode(spark, sf001, decoded_py):
    got = _bag(R.decode_signals_lenient(spark, sf001).collect())
    want = _bag((r["topic"], r["partition"], r["offset"], r["devID"], r["devType"], r["signal"], r["ts_ms"])
                for r in decoded_py if r["reason"] is None)
    assert got == want


def test_quarantine(spark, sf001, decoded_py):
    got = _bag((r.topic, r.partition, r.offset, r.reason) for r in R.quarantine_malformed_records(spark, sf001).collect())
    want = _bag((r["topic"], r["partition"], r["offset"], r["reason"]) for r in decoded_py if r["reason"])
    assert got == want


def test_deserialize_and_split(spark, sf001, decoded_py):
    got = _bag(R.deserialize_records(spark, sf001).collect())
    assert got == _bag((r["topic"], r["partition"], r["offset"], r["key_text"], r["value_text"]) for r in decoded_py)
    split = _bag(R.split_device_key(spark, sf001).collect())
    want = []
    for r in decoded_py:
        ok = r["key_text"] is not None and bool(WELL.search(r["key_text"]))
        t = r["key_text"].split("#", 1)[0] if ok else None
        i = r["key_text"].split("#", 1)[1].split("#", 1)[0] if ok else None
        want.append((r["topic"], r["partition"], r["offset"], t, i, ok))
    assert split == _bag(want)


def test_header_time(spark, sf001, decoded_py):
    got = _bag(R.decode_header_device_time(spark, sf001).collect())
    want = []
    for r in decoded_py:
        if r["reason"] is None:
            h = r["header_ms"]
            want.append((r["topic"], r["partition"], r["offset"], r["devID"], r["devType"], r["signal"],
                         h if h is not None else r["ts_ms"], "header" if h is not None else "record"))
    assert got == _bag(want)


def test_documented_query_and_counts(spark, sf001, decoded_py):
    good = [r for r in decoded_py if r["reason"] is None]
    got = _bag(R.documented_signal_query(spark, sf001).collect())
    assert got == _bag((r["devID"], r["devType"], r["signal"], r["ts_ms"]) for r in good if r["signal"] == "SIGNAL3")
    counts = {(r.devType, r.devID, r.signal): r.n_rows for r in R.signal_counts_per_device(spark, sf001).collect()}
    assert counts == dict(Counter((r["devType"], r["devID"], r["signal"]) for r in good))


def test_top_devices(spark, sf001, decoded_py):
    per = Counter((r["devType"], r["devID"]) for r in decoded_py if r["reason"] is None)
    ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0][0].encode("utf-32-be"), kv[0][1].encode("utf-32-be")))[:10]
    got = [(r.rank, r.devType, r.devID, r.n_records) for r in R.top_devices_by_records(spark, sf001).collect()]
    assert sorted(got) == [(i + 1, t, d, n) for i, ((t, d), n) in enumerate(ranked)]


def test_approx_distinct_within_bound(spark, sf001, decoded_py):
    exact = {}
    for r in decoded_py:
        if r["reason"] is None:
            exact.setdefault(r["signal"], set()).add((r["devType"], r["devID"]))
    got = {r.signal: r.n_devices for r in R.approx_distinct_devices_per_signal(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, devs in exact.items():
        assert abs(got[s] - len(devs)) <= 0.05 * len(devs)


def test_delay_quantiles_rank_bound(spark, sf001, decoded_py):
    delays = {}
    for r in decoded_py:
        if r["reason"] is None and r["header_ms"] is not None:
            delays.setdefault(r["topic"], []).append(r["ts_ms"] - r["header_ms"])
    got = {r.topic: r for r in R.ingest_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays)
    for topic, values in delays.items():
        values.sort()
        n = len(values)
        assert got[topic].n == n
        for q, v in ((0.5, got[topic].p50), (0.95, got[topic].p95), (0.99, got[topic].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.005 * n + 1 for k in ranks)


def test_key_validity_report(spark, sf001, decoded_py):
    got = {r.topic: r for r in R.key_validity_report(spark, sf001).collect()}
    for topic in {r["topic"] for r in decoded_py}:
        rows = [r for r in decoded_py if r["topic"] == topic]
        good = [r for r in rows if r["reason"] is None]

        def invalid(b):
            if b is None:
                return False
            try:
                bytes(b).decode("utf-8")
                return False
            except UnicodeDecodeError:
                return True

        def padded(s):
            return s.startswith(" ") or s.endswith(" ")

        g = got[topic]
        assert g.n_records == len(rows)
        assert g.n_well_formed == len(good)
        assert g.n_null_key == sum(r["reason"] == "null_key" for r in rows)
        assert g.n_bad_key == sum(r["reason"] == "bad_key" for r in rows)
        assert g.n_null_value == sum(r["reason"] == "null_value" for r in rows)
        assert g.n_replacement == sum(invalid(r["key"]) or invalid(r["value"]) for r in rows)
        assert g.n_extra_tokens == sum(r["key_text"].count("#") > 1 for r in good)
        assert g.n_padded == sum(padded(r["devType"]) or padded(r["devID"]) or padded(r["signal"]) for r in good)


def test_strict_decode_fails(spark, sf001):
    with pytest.raises(Exception, match="malformed record"):
        R.decode_signals(spark, sf001).count()
