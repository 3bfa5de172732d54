"""Datasets of many small files: each line is read once, and the driver holds no list of the files."""

import os
import time

from pyarrow import fs

from signalyard.plans.saved import ReadBack
from signalyard.sources import lines as src
from signalyard.streaming.outputs import BOUNDED_TRIGGER


def save(root, names):
    for name in names:
        os.makedirs(f"{root}/devType=T/signal=S{name % 3}", exist_ok=True)
        with open(f"{root}/devType=T/signal=S{name % 3}/part-{name}.json", "w") as file:
            file.write(f'{{"devID":"{name}","timestamp":{name}}}\n' * 2)


def test_read_back_has_no_file_names(spark, scratch):
    save(scratch, range(9))
    back = ReadBack(spark, scratch, "json")
    assert back.count.first().n_rows == 18 and back.preview.count() == 18
    assert [f.inputFiles() for f in (back.data, back.count)] == [[], []]


def test_ranges_of_a_file_hold_each_line_once(scratch, monkeypatch):
    text = b"a\n\nbcd\r\n" + b"e" * 20 + b"\nf"
    with open(f"{scratch}/f", "wb") as file:
        file.write(text)
    for step in range(1, len(text) + 2):
        monkeypatch.setattr(src, "RANGE_BYTES", step)
        ranges = src._ranges(fs.LocalFileSystem().get_file_info(f"{scratch}/f"))
        found = [line for r in ranges for line in src._lines(fs.LocalFileSystem(), *r)]
        assert sorted(found) == sorted(text.split(b"\n")), step
