"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order_desc`` (each descending, NULL last).

    Rows with a NULL key are dropped; rows equal in ``order_desc`` are told apart by their
    other columns, in order.  An aggregate keeps one row per key in each map task, so a
    merchant with a third of all rows does not overload one task, and Spark knows that the
    keys are unique: a left join to the result goes when none of its columns is used.
    Select the columns you need first; the aggregate reads all it gets.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    rest = [c for c in df.columns if c not in keys and c not in order_desc]
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_desc, *rest)).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
