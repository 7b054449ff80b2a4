"""Lenient parsing of values that arrive as text.

Source systems deliver some ids, amounts and times as text, with junk mixed in
(``''``, ``N/A``, ``31/12/2025``, ``2025-02-30 10:00:00``, ``123.0``, ``NaN``).
Each parser accepts exactly one documented shape, checked with a regular expression
up to the true end of the text (a trailing line break is junk too), and yields NULL for everything else, so no input row is ever dropped or
raises.  All of them are built-in Spark expressions and stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fintally.functions._util import as_col

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_text_id(c) -> Column:
    """Integer id from text made only of digits; anything else (``''``, ``123.0``) is NULL."""
    c = as_col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def parse_decimal_text(c) -> Column:
    """Double from plain decimal text such as ``12.50`` or ``-3``; junk, ``NaN``, ``1,5`` are NULL."""
    c = as_col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_text_ts(c) -> Column:
    """UTC timestamp from ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS[.fraction]Z``.

    The calendar date and clock must be real (``2025-02-30`` is NULL).  A fraction is
    kept to the microsecond.  Timestamps that already arrive typed pass through.
    Requires the session time zone to be UTC (see :func:`fintally.session.use_utc`).
    """
    c = as_col(c)
    whole = F.try_to_timestamp(
        F.regexp_replace(F.substring(c, 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")
    )
    # Fraction digits after the seconds, right-padded to microseconds.
    frac = F.rpad(F.regexp_extract(c, r"\.([0-9]+)Z\z", 1), 6, "0").substr(1, 6)
    with_frac = F.timestamp_micros(F.unix_micros(whole) + frac.try_cast("bigint"))
    return F.when(c.rlike(_PLAIN_TS), whole).when(c.rlike(_ISO_TS), with_frac)


def parse_iso_date(c) -> Column:
    """Date from ``YYYY-MM-DD`` text with a real calendar date; anything else is NULL."""
    c = as_col(c)
    return F.when(c.rlike(_ISO_DATE), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))
