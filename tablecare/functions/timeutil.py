"""Time helpers: zone-free timestamp literals and the weekday bit of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, matching the wall-clock columns of the catalog."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def weekday_bit(as_of: str | dt.datetime | dt.date) -> int:
    """Exclusion-mask bit of the run's weekday: Sunday 1, Monday 2 ... Saturday 64.

    The weekday is read once per run, from the run's own clock.
    """
    day = as_datetime(as_of)
    sunday_based = day.isoweekday() % 7  # Sunday 0 .. Saturday 6
    return 1 << sunday_based


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                            c.cast("timestamp_ntz"))


def floor_epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970, rounded down (also before 1970)."""
    us = epoch_micros(col)
    return F.call_function("div", us - F.pmod(us, F.lit(1_000_000)), F.lit(1_000_000))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: 00.9 -> 01.1 is 1, 00.1 -> 00.9 is 0."""
    return floor_epoch_seconds(end) - floor_epoch_seconds(start)
