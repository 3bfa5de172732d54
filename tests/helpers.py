"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from signalyard.schema import ENVELOPE_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def _bytes(x):
    if x is None or isinstance(x, (bytes, bytearray)):
        return x
    return x.encode("utf-8")


def record(key, value, offset=0, ts_ms=1_522_540_800_000, topic="t", partition=0, headers=None):
    return (_bytes(key), _bytes(value), topic, partition, offset, at_ms(ts_ms), 0, headers)


def records_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def bag(rows):
    return Counter(tuple(r) for r in rows)
