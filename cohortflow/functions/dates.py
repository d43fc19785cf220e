"""Calendar arithmetic on ``timestamp_ntz`` and ``date`` columns.

All results stay zone-free: ``trunc`` and ``add_months`` work on dates, and timestamps are
shifted with day-time intervals so the clock time is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def month_start(c: Column) -> Column:
    """First day (a date) of the month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def next_month_start(c: Column) -> Column:
    """Midnight on the first day of the month after ``c``, as ``timestamp_ntz``."""
    return F.add_months(month_start(c), 1).cast("timestamp_ntz")


def month_last_millisecond(month_first: Column) -> Column:
    """23:59:59.999 on the last day of the month that starts at midnight ``month_first``."""
    return F.add_months(F.to_date(month_first), 1).cast("timestamp_ntz") - F.expr(
        "INTERVAL 1 MILLISECOND"
    )


def add_days(ts: Column, days: int) -> Column:
    """``ts`` plus whole days, keeping the clock time (``date_add`` would drop it)."""
    return ts + F.make_dt_interval(days=F.lit(days))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from its text, so no time zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days as a fraction, to the microsecond.

    Computed on the wall-clock values, so the session time zone and its daylight-saving
    shifts play no part.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(86_400_000_000.0)


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, ignoring time zones."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a fraction, to the microsecond."""
    return days_between(later, earlier) * F.lit(24.0)


def whole_months(born: Column, on: Column) -> Column:
    """Greatest m such that ``born`` plus m months (clamped to month end) is not after ``on``."""
    m = (F.year(on) - F.year(born)) * 12 + (F.month(on) - F.month(born))
    return F.when(F.add_months(born, m) > on, m - 1).otherwise(m)


def age_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday falling on ``on`` counts."""
    return F.floor(whole_months(born, on) / F.lit(12)).cast("int")
