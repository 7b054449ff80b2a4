"""Column-level helpers: lenient parsing, calendar buckets, rounding, keys and ranking."""

from fintally.functions.keys import SURROGATE_NULL, surrogate_key
from fintally.functions.numeric import ratio, round_half_away
from fintally.functions.parsing import (
    parse_decimal_text,
    parse_iso_date,
    parse_text_id,
    parse_text_ts,
)
from fintally.functions.time import month_start, week_start, whole_days, whole_hours
from fintally.functions.windows import latest_per_key

__all__ = [
    "SURROGATE_NULL",
    "latest_per_key",
    "month_start",
    "parse_decimal_text",
    "parse_iso_date",
    "parse_text_id",
    "parse_text_ts",
    "ratio",
    "round_half_away",
    "surrogate_key",
    "week_start",
    "whole_days",
    "whole_hours",
]
