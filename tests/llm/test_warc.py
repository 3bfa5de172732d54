import gzip
import random
from hashlib import sha1
from time import perf_counter

import pytest

from signalyard.llm import warc

BIG = "é" * 600


@pytest.fixture()
def pages(spark):
    rows = [(1, "http://a/1", BIG), (2, None, BIG), (3, "http://a/3\r\nX: y", "x" * 999), (4, "http://b/4", "x" * 999), (5, "u", None),
            (6, "u", "\r\n\r\nWARC/1.1\r\n" * 5), (2, "twice", BIG), (None, "n", BIG), (7, "long", "ab" * 10**6), (8, "é", "")]
    return spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, payload string")


def test_round_trip(spark, pages, tmp_path):
    warc.write_warc(warc.page_records(pages), f"file://{tmp_path}/a")
    found = warc.read_warc(spark, f"file://{tmp_path}/a").collect()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(found) == 10
    for r in found:
        page = int(r.record_id.split(":")[-1] or 2)
        assert r.payload_bytes == len(html[page]) and r.payload_digest == sha1(html[page]).hexdigest()
        assert r.payload == (None if r.record_type == "revisit" else html[page])
    assert sorted(r.record_id for r in found if r.refers_to == "urn:page:2") == ["urn:page:", "urn:page:1"]
    assert {r.target_uri for r in found if r.record_id == "urn:page:3"} == {"http://a/3 X: y"}
    bare = warc.read_warc(spark, f"file://{tmp_path}/a", payload=False)
    assert {(r.record_id, r.payload_bytes, r.payload) for r in bare.collect()} == {(r.record_id, r.payload_bytes, None) for r in found}


def test_ranges_and_plain_gzip_members(spark, pages, tmp_path, monkeypatch):
    rows = [r.asDict() for r in warc.page_records(pages).collect()]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(warc.record(r, "2024-01-01T00:00:00Z")) for r in rows))
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    reader = warc.WarcReader({"path": str(tmp_path)})
    parts = reader.partitions()
    found = [r for p in parts for b in reader.read(p) for r in b.to_pylist()]
    assert len(parts) > 3 and sorted(r["record_id"] for r in found) == sorted(r["record_id"] for r in rows)
    assert {len(r["payload"] or b"") for r in found} == {len(r["payload"] or b"") for r in rows}


def test_filters_are_pushed(spark, pages, tmp_path):
    warc.write_warc(warc.page_records(pages), str(tmp_path / "a"))
    spark.conf.set(warc.PUSHDOWN_CONF, "true")
    try:
        found = warc.read_warc(spark, str(tmp_path / "a"))
        some = found.where("record_type = 'response' and target_uri like 'http://%' and payload_bytes < 1100")
        assert sorted(r.record_id for r in some.collect()) == ["urn:page:3", "urn:page:4"]
    finally:
        spark.conf.unset(warc.PUSHDOWN_CONF)


def test_no_pages(spark, pages, tmp_path):
    warc.write_warc(warc.page_records(pages.limit(0)), str(tmp_path / "a"))
    assert warc.read_warc(spark, str(tmp_path / "a")).count() == 0


def test_reading_a_payload_takes_time_in_proportion_to_its_length(tmp_path):
    def seconds(size):
        noise = random.Random(size).randbytes(size)  # does not compress, so it is read in many pieces
        row = {"record_type": "response", "record_id": "r", "target_uri": "u", "payload_digest": "00" * 20, "refers_to": None}
        path = tmp_path / f"{size}.warc.gz"
        path.write_bytes(warc.gzip_member(warc.record(row | {"payload_bytes": size, "payload": noise}, "2024-01-01T00:00:00Z")))
        reader, start = warc.WarcReader({"path": str(path)}), perf_counter()
        (found,) = (r for p in reader.partitions() for b in reader.read(p) for r in b.to_pylist())
        assert found["payload"] == noise
        return perf_counter() - start

    assert seconds(64_000_000) < 12 * seconds(16_000_000) + 1
