"""Calendar expressions on zone-free timestamps.

All timestamps of the platform are ``timestamp_ntz``; these helpers keep them
that way so results never depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_lit(as_of: str | datetime | None = None) -> Column:
    """The given time of a run as a ``timestamp_ntz`` literal; the current local time without one."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day (date) of the calendar month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_start_ts(ts: Column | str) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``."""
    return month_start(ts).cast("timestamp_ntz")


def day_start_ts(ts: Column | str) -> Column:
    """Midnight of the day, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start_ts(ts: Column | str) -> Column:
    """The clock hour of a zone-free timestamp, computed without any time-zone conversion."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Calendar-month difference, less one when the end's day and time fall before the start's."""
    return F.timestamp_diff("MONTH", _col(start), _col(end))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def add_months_ts(ts: Column | str, months: Column | int) -> Column:
    """``ts`` plus a number of calendar months, keeping the time of day (end-of-month clamps)."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.timestamp_add("MONTH", m, _col(ts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
