"""Named report periods and week numbering.

A period is a range of whole calendar days ending at an explicit report date
``as_of`` (no job reads the clock).  Day boundaries are taken in the time zone
``tz`` (UTC by default) and turned into UTC timestamp literals, so the filter
compares the raw ``created_at`` column with constants and reaches the Parquet
scan as a pushed-down range predicate.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, functions as F

PERIODS = ("day", "last_7", "last_8", "last_31", "month", "year")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_days(period: str, as_of=None, year: int | None = None) -> tuple[dt.date, dt.date]:
    """First and last calendar day (both inclusive) of a named period."""
    if period == "year":
        if year is None:
            year = as_date(as_of).year
        return dt.date(year, 1, 1), dt.date(year, 12, 31)
    end = as_date(as_of)
    if period == "day":
        return end, end
    if period == "last_7":
        return end - dt.timedelta(days=6), end
    if period == "last_8":
        return end - dt.timedelta(days=7), end
    if period == "last_31":
        return end - dt.timedelta(days=30), end
    if period == "month":
        return end.replace(day=1), end
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_months(period: str, as_of=None, year: int | None = None,
                  tz: str = "UTC") -> tuple[str, str]:
    """First and last UTC month ('yyyy-MM') a period's sales can fall in."""
    first, last = period_days(period, as_of, year)
    lo = _utc_midnight(first, tz)
    hi = _utc_midnight(last + dt.timedelta(days=1), tz) - dt.timedelta(microseconds=1)
    return lo.strftime("%Y-%m"), hi.strftime("%Y-%m")


def months_of(*ranges: tuple[str, str]) -> tuple[str, str]:
    """The smallest month range covering all ``ranges``."""
    return min(r[0] for r in ranges), max(r[1] for r in ranges)


def _utc_midnight(day: dt.date, tz: str) -> dt.datetime:
    local = dt.datetime.combine(day, dt.time(), tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` constant (folded by Catalyst, pushable to Parquet)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(first: dt.date, last: dt.date, tz: str = "UTC") -> tuple[Column, Column]:
    """Half-open UTC timestamp bounds covering local days first..last."""
    lo = _utc_midnight(first, tz)
    hi = _utc_midnight(last + dt.timedelta(days=1), tz)
    return ts_literal(lo), ts_literal(hi)


def in_days(ts: Column, first: dt.date, last: dt.date, tz: str = "UTC") -> Column:
    lo, hi = day_range(first, last, tz)
    return (ts >= lo) & (ts < hi)


def in_period(ts: Column, period: str, as_of=None, year: int | None = None,
              tz: str = "UTC") -> Column:
    """Predicate: the local day of ``ts`` falls in the named period."""
    first, last = period_days(period, as_of, year)
    return in_days(ts, first, last, tz)


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """The calendar day of a UTC ``timestamp_ntz`` in time zone ``tz``."""
    if tz == "UTC":
        return F.to_date(ts)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), ts))


def week_number(day: Column, mode: str = "sunday") -> Column:
    """Week of the year of a date.

    ``sunday``: days before the year's first Sunday are week 0 and week n
    starts on its n-th Sunday (0 to 53).  ``monday``: the same with Monday.
    ``iso``: the ISO-8601 week number.
    """
    if mode == "sunday":
        return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")
    if mode == "monday":
        return F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")
    if mode == "iso":
        return F.weekofyear(day)
    raise ValueError(f"unknown week mode {mode!r}")
