"""Rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fintally.functions._util import as_col


def round_half_away(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, on the binary value.

    Scaling first makes ``1.005`` (stored just below 1.005) round to 1.0, as the
    value actually held, instead of rounding its shortest decimal spelling.
    """
    scale = float(10**places)
    return F.round(as_col(c) * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))
