"""Date expressions.  Timestamps are read as instants and bucketed in UTC,
whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date (null stays null)."""
    return F.trunc(col_of(d), "month")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return month_start(utc_date(ts))


def month_of(as_of: dt.date) -> dt.date:
    return as_of.replace(day=1)


def next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def in_month(d: Column | str, as_of: dt.date) -> Column:
    """True when a date lies in the calendar month containing ``as_of``.

    Written as a half-open range of literals, so the test reaches the Parquet
    reader as pushed filters and row-group statistics can skip data."""
    start = month_of(as_of)
    c = col_of(d)
    return (c >= F.lit(start)) & (c < F.lit(next_month(start)))
