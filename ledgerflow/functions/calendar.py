"""Calendar expressions (UTC session time zone assumed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def whole_years(start: Column | str, as_of: dt.date | Column) -> Column:
    """Signed whole years from ``start`` to ``as_of``, truncated toward zero.

    Born 2024-02-29 gives 0 on 2025-02-28 and 1 on 2025-03-01; NULL stays NULL.
    """
    end = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return F.timestamp_diff("YEAR", _c(start), end).cast("int")


def month_index(start: Column | str, end: Column | str) -> Column:
    """12 times the year difference plus the month difference; may be negative."""
    s, e = _c(start), _c(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def midnight(day) -> Column:
    """The start of ``day`` in the session's time zone, whatever zone the calling machine is in."""
    return F.lit(day).cast("timestamp")
