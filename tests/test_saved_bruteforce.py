"""Saved-data readers and archive parsing checked against plain Python over the
sf0.01 and odd tables."""

import json
import os
from collections import Counter
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from signalyard.operators.archive import archive_late_lines, parse_archive
from signalyard.operators.partitions import count_rows_per_partition_dir

DEFAULT = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _lines(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _stage(rows, root):
    """Write each (file_path, line) row, in order, to root/file_path."""
    handles = {}
    for r in rows:
        path = os.path.join(root, r["file_path"])
        if path not in handles:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            handles[path] = open(path, "w", encoding="utf-8", newline="")
        handles[path].write(r["line"] + "\n")
    for h in handles.values():
        h.close()


def _dir_value(path, column):
    seg = [s for s in path.split("/") if s.startswith(column + "=")][0].split("=", 1)[1]
    return None if seg == DEFAULT else unquote(seg)


def _json_fields(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    dev_id = doc.get("devID")
    ts = doc.get("timestamp")
    dev_id = dev_id if isinstance(dev_id, str) else None
    ok = isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63
    return dev_id, ts if ok else None


def test_partition_dir_counts_match_python(spark, tables):
    rows = _lines(tables, "json_signal_lines")
    df = spark.read.parquet(os.path.join(tables, "json_signal_lines.parquet"))
    got = {(r.dataset, r.devType, r.signal): (r.n_files, r.n_rows) for r in count_rows_per_partition_dir(df, ["devType", "signal"]).collect()}
    files, lines = {}, Counter()
    for r in rows:
        k = (r["file_path"].split("/devType=")[0], _dir_value(r["file_path"], "devType"), _dir_value(r["file_path"], "signal"))
        files.setdefault(k, set()).add(r["file_path"])
        lines[k] += r["line"] != ""
    assert got == {k: (len(v), lines[k]) for k, v in files.items()}


def _null_word(s):
    return None if s == "null" else s


def _parse_line(line):
    """The archive line rule, by position: each field runs to the first following delimiter."""
    if line.endswith("\r"):
        line = line[:-1]
    head = "DeviceSignal{devType='"
    if not line.startswith(head) or not line.endswith("'}"):
        return None
    rest = line[len(head):]
    out = []
    for delim in ("', devID='", "', timestamp=", ", signal='"):
        i = rest.find(delim)
        if i < 0:
            return None
        out.append(rest[:i])
        rest = rest[i + len(delim):]
    if not rest.endswith("'}"):
        return None
    out.append(rest[:-2])
    t_type, d_id, ts, sig = out
    if ts == "null":
        ts_val = None
    else:
        body = ts[1:] if ts.startswith("-") else ts
        if not body or not all(c in "0123456789" for c in body):
            return None
        ts_val = int(ts)
        if not -(2**63) <= ts_val < 2**63:
            return None
    return _null_word(t_type), _null_word(d_id), _null_word(sig), ts_val


def test_archive_parse_matches_python(spark, tables):
    rows = _lines(tables, "archive_lines")
    df = spark.read.parquet(os.path.join(tables, "archive_lines.parquet"))
    signals, quarantine = parse_archive(df)
    want, bad = Counter(), 0
    for r in rows:
        if r["line"] == "":
            continue
        p = _parse_line(r["line"])
        seg = r["file_path"].split("/")
        if p is None:
            bad += 1
            continue
        want[(seg[-5], int(seg[-4]), int(seg[-3]), int(seg[-2]), p[1], p[0], p[2], p[3])] += 1
    got = Counter(tuple(x) for x in signals.collect())
    assert got == want
    assert quarantine.count() == bad
    late = Counter(tuple(x) for x in archive_late_lines(signals).collect())
    want_late = Counter()
    for (root, _y, _m, batch, d_id, t_type, sig, ts), n in want.items():
        if ts is None:
            continue
        kind = "late" if ts < batch - 3_600_000 else "ahead" if ts > batch else None
        if kind:
            want_late[(root, batch, t_type, d_id, sig, ts, kind, batch - ts)] += n
    assert late == want_late
