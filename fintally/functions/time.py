"""Calendar buckets and elapsed time, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fintally.functions._util import as_col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")


def week_start(c) -> Column:
    """The Sunday on or before a date or timestamp, as a date (weeks start on Sunday)."""
    d = F.to_date(as_col(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def whole_days(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero; may be negative.

    23:00 to 01:00 the next day is 0 days, unlike a difference of calendar dates.
    """
    return _elapsed(start, end, _MICROS_PER_DAY)


def whole_hours(start, end) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero."""
    return _elapsed(start, end, _MICROS_PER_HOUR)


def _elapsed(start, end, unit_micros: int) -> Column:
    span = F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))
    # Integral division truncates toward zero.
    return F.call_function("div", span, F.lit(unit_micros))
