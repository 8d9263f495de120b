"""Timestamp and date helpers. The session time zone is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null


def _dated(c: Column) -> Column:
    """The text, or null where it holds no date: a time alone would count as one of today."""
    return F.when(~c.rlike(r"^\s*(T|\d{1,2}:)"), c)


def parse_ts(c: Column) -> Column:
    """ISO-8601 text with an offset to a UTC timestamp; '' or unparseable text is null."""
    return _dated(blank_to_null(c)).try_cast("timestamp")


def parse_date(c: Column) -> Column:
    return _dated(blank_to_null(c)).try_cast("date")


def ts_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal read in UTC, e.g. '2026-08-24 00:00:00'."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from start to end, cut toward zero (negative if end is earlier)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(86_400_000_000)).cast("int")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def whole_years(born: Column, on: Column) -> Column:
    """Age in whole years on a date; a birthday counts once reached (29 February on 1 March)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
