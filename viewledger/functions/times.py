"""Date and time expressions, independent of the session time zone. ``timestamp_ntz`` columns hold UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.exact import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def _to_naive_utc(moment: date | datetime) -> datetime:
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def wall_clock(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(_to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``timestamp`` literal, treating naive datetimes as UTC."""
    return F.timestamp_micros(
        F.lit((_to_naive_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    )


def to_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, comparable with ``unix_micros`` of a ``timestamp``."""
    return integer_divide(
        F.col(column) - wall_clock(_EPOCH), F.lit(timedelta(microseconds=1))
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, wall_clock(_EPOCH))


def month_start(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_month(column: str, year: int, month: int) -> Column:
    """Return a filter for a calendar month, as a half-open range to allow Parquet predicate pushdown."""
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    return (F.col(column) >= wall_clock(date(year, month, 1))) & (
        F.col(column) < wall_clock(next_month_start)
    )


def age_in_years(birth_date: str, as_of: date) -> Column:
    """Return age in whole years, truncated toward zero. A 29 February birthday falls on 1 March in non-leap years."""
    birth_yyyymmdd = (
        F.year(birth_date) * 10_000 + F.month(birth_date) * 100 + F.day(birth_date)
    )
    as_of_yyyymmdd = as_of.year * 10_000 + as_of.month * 100 + as_of.day
    return ((as_of_yyyymmdd - birth_yyyymmdd) / 10_000).cast("int")
