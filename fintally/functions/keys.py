"""Deterministic surrogate keys for grains made of several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fintally.functions._util import as_col

# Text that stands for NULL inside a surrogate key, so that NULL and '' differ
# and no key collides when a component is missing.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """Lower-hex MD5 of the columns as text joined by ``-``, NULL written as :data:`SURROGATE_NULL`.

    Dates render as ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
