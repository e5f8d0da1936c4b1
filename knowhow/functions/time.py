"""Time arithmetic as Catalyst expressions, independent of the session time zone.

Every value is computed from microseconds since the epoch, so results do not
change with ``spark.sql.session.timeZone`` and stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from knowhow.config import MICROS_PER_DAY, micros


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(ts: datetime) -> Column:
    """A timestamp literal for an instant (naive values are read as UTC)."""
    return F.timestamp_micros(F.lit(micros(ts)))


def span_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    An event less than a day before ``start`` has span 0. The quotient of two
    exact longs below 2**53 is exact enough that casting to long truncates it
    correctly.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (diff / F.lit(MICROS_PER_DAY)).cast("long")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_midnight(ts: Column | str) -> Column:
    """The timestamp at 00:00 UTC of the day of ``ts``."""
    return F.timestamp_micros(utc_day_number(ts).cast("long") * F.lit(MICROS_PER_DAY))


def week_of_day(day_number: Column, origin: date, week_days: int = 7) -> Column:
    """Week index (floor) of a day number relative to ``origin``; negative before it."""
    origin_day = (origin - date(1970, 1, 1)).days
    return F.floor((day_number - F.lit(origin_day)) / F.lit(week_days)).cast("int")


def week_of_date(d: Column | str, origin: date, week_days: int = 7) -> Column:
    """Week index of a DATE column relative to ``origin``."""
    return week_of_day(F.unix_date(_col(d)), origin, week_days)


def week_of_ts(ts: Column | str, origin: date, week_days: int = 7) -> Column:
    """Week index of the UTC date of a timestamp relative to ``origin``."""
    return week_of_day(utc_day_number(ts), origin, week_days)
