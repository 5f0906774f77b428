"""Calendar helpers: run clock, half-open periods and anniversaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_date(as_of: dt.date | str | None = None) -> dt.date:
    """The run date: ``as_of`` if given, else today (read once per job)."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def run_timestamp(now: dt.datetime | str | None = None) -> dt.datetime:
    """The run timestamp: ``now`` if given, else the current local time, read once."""
    if now is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(now, str):
        return dt.datetime.fromisoformat(now)
    return now


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``)."""
    stamp = run_timestamp(value)
    return F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str | None) -> Column:
    return F.lit(run_date(value).isoformat()).cast("date")


def period_bounds(year: int, month: int | None = None) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a calendar month (or year) and of the next one."""
    if month is None:
        return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_period(column: str, year: int, month: int | None = None) -> Column:
    """``start <= column < end`` on a zone-less timestamp.

    A range on the raw column reaches the Parquet scan as pushed filters,
    unlike ``year(column) = y``.
    """
    start, end = period_bounds(year, month)
    return (F.col(column) >= ts_literal(start)) & (F.col(column) < ts_literal(end))


def same_month_day(column: str, as_of: dt.date | str | None) -> Column:
    """Same month and day as ``as_of`` in any year; 29 February matches only itself."""
    day = run_date(as_of)
    return (F.month(column) == day.month) & (F.dayofmonth(column) == day.day)
