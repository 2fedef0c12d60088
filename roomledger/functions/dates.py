"""Calendar and time helpers as column expressions.

Weeks start on Monday (ISO).  Functions that need "today" take an explicit
``as_of`` value instead of reading the clock, so a job gives the same answer
whenever it is rerun.  Timestamps are instants rendered in the session zone,
which the jobs pin to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def date_part(datepart: str, c: Column | str) -> Column:
    """Any field of a date or timestamp (``year``, ``month``, ``doy`` ...)."""
    return F.date_part(F.lit(datepart), _col(c))


def day_of_month(c) -> Column:
    return F.dayofmonth(_col(c))


def day_of_year(c) -> Column:
    return F.dayofyear(_col(c))


def day_of_week(c, isoweek: bool = True) -> Column:
    """Monday 1 .. Sunday 7 when ``isoweek``; otherwise Sunday 1 .. Saturday 7."""
    return (F.weekday(_col(c)) + 1) if isoweek else F.dayofweek(_col(c))


def day_name(c, short: bool = True) -> Column:
    """English day name, ``Mon`` or ``Monday``."""
    return F.date_format(_col(c), "EEE" if short else "EEEE")


def month_name(c, short: bool = True) -> Column:
    """English month name, ``Nov`` or ``November``."""
    return F.date_format(_col(c), "MMM" if short else "MMMM")


def week_start(c) -> Column:
    """Monday of the (ISO) week holding the date."""
    return F.trunc(F.to_date(_col(c)), "week")


def week_end(c) -> Column:
    """Sunday of the (ISO) week holding the date."""
    return F.date_add(week_start(c), 6)


def iso_week_of_year(c) -> Column:
    return F.weekofyear(_col(c))


def month_start(c) -> Column:
    return F.trunc(F.to_date(_col(c)), "month")


def convert_timezone(c, target_tz: str, source_tz: str = "UTC") -> Column:
    """Shift a wall-clock timestamp from one zone's clock to another's."""
    return F.from_utc_timestamp(F.to_utc_timestamp(_col(c), source_tz), target_tz)


def local_wall_clock(c, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, as a timestamp without zone.

    Daylight saving follows the zone rules.  Assumes a UTC session.
    """
    return F.from_utc_timestamp(_col(c), zone).cast("timestamp_ntz")


def now(as_of, tz: str = "UTC") -> Column:
    """The run's reference time in ``tz``."""
    return convert_timezone(_lit(as_of).cast("timestamp"), tz)


def today(as_of, tz: str = "UTC") -> Column:
    return F.to_date(now(as_of, tz))


def n_days_ago(n: int, date) -> Column:
    return F.date_sub(F.to_date(_lit(date)), n)


def n_days_away(n: int, date) -> Column:
    return F.date_add(F.to_date(_lit(date)), n)


def n_weeks_ago(n: int, date) -> Column:
    """Start (Monday) of the week ``n`` weeks before ``date``."""
    return F.trunc(F.date_sub(F.to_date(_lit(date)), 7 * n), "week")


def n_weeks_away(n: int, date) -> Column:
    return F.trunc(F.date_add(F.to_date(_lit(date)), 7 * n), "week")


def n_months_ago(n: int, date) -> Column:
    """First day of the month ``n`` months before ``date``."""
    return F.trunc(F.add_months(F.to_date(_lit(date)), -n), "month")


def n_months_away(n: int, date) -> Column:
    return F.trunc(F.add_months(F.to_date(_lit(date)), n), "month")


def last_month_name(date, short: bool = True) -> Column:
    return month_name(n_months_ago(1, date), short)


def next_month_name(date, short: bool = True) -> Column:
    return month_name(n_months_away(1, date), short)


def last_month_number(date) -> Column:
    return F.month(n_months_ago(1, date))


def next_month_number(date) -> Column:
    return F.month(n_months_away(1, date))


def periods_since(c, period: str, as_of) -> Column:
    """Calendar ``period`` boundaries crossed from the value up to ``as_of``.

    ``period`` is ``day``, ``week``, ``month``, ``quarter`` or ``year``; both
    ends are truncated first, so 31 Jan to 1 Feb is one month.
    """
    start = F.to_date(_col(c))
    end = F.to_date(_lit(as_of))
    if period == "day":
        return F.datediff(end, start)
    if period == "week":
        return F.floor(F.datediff(F.trunc(end, "week"), F.trunc(start, "week")) / 7).cast("int")
    if period == "month":
        return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
    if period == "quarter":
        return ((F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)).cast("int")
    if period == "year":
        return (F.year(end) - F.year(start)).cast("int")
    raise ValueError(f"unsupported period {period!r}")


def round_timestamp(c) -> Column:
    """Nearest midnight as a date; noon rounds up."""
    return F.to_date(_col(c) + F.expr("INTERVAL 12 HOURS"))


def from_unixtimestamp(c, fmt: str = "seconds") -> Column:
    """Epoch number to a timestamp; ``fmt`` is seconds, milliseconds or microseconds."""
    value = _col(c)
    if fmt == "seconds":
        return F.timestamp_seconds(value)
    if fmt == "milliseconds":
        return F.timestamp_millis(value.cast("long"))
    if fmt == "microseconds":
        return F.timestamp_micros(value.cast("long"))
    raise ValueError(f"unsupported epoch format {fmt!r}")


def to_unixtimestamp(c) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC, rounded down."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def as_date(value) -> dt.date:
    """Calendar date of a date, datetime or ISO text value."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
