"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_HEADER = "event_ts_ms"


def epoch_millis(ts: Column) -> Column:
    """Instant as whole epoch milliseconds, rounded down; -1 ms stays -1."""
    return F.unix_millis(ts)


def millis_to_timestamp(ms: Column) -> Column:
    """Inverse of :func:`epoch_millis`."""
    return F.timestamp_millis(ms)


def local_wall_time(ms: Column, zone: str | Column) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of epoch milliseconds in ``zone``.

    Working on TIMESTAMP_NTZ keeps year() and month() independent of the
    session time zone.
    """
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wall)


def batch_calendar_path(batch_ms: Column, zone: str | Column) -> Column:
    """``year/month/batch_ms`` of a batch time in ``zone``; month unpadded, day unused."""
    wall = local_wall_time(batch_ms, zone)
    return F.concat_ws("/", F.year(wall), F.month(wall), batch_ms)


def header_device_millis(headers: Column, name: str = EVENT_TIME_HEADER) -> Column:
    """Device time from the first header named ``name``.

    The value must be ASCII digits with an optional leading '-' that fit a
    bigint; anything else (null, 'n/a', overflow) gives null.
    """
    # Field arrays and array_position stay inside generated code, unlike a lambda.
    position = F.array_position(headers.getField("key"), F.lit(name))
    text = F.get(headers.getField("value"), (position - F.lit(1)).cast("int")).cast("string")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
