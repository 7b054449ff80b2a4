"""Exact numbers of different payers over any range of days, from a small summary.

For every day the summary counts the payers by the day on which they last paid before.  In a range
of days, each payer is new exactly once: on its first day there, whose day before lies outside.  So
the payers of a range are the sum of those counts, and payments are not read again.  The summary
has at most one row for each pair of days, however many payments there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col
PERIODS = (1, 7, 30, 365)


def paying_days(payments: DataFrame) -> DataFrame:
    """Each organization and UTC day on which it initiated an outbound payment (org_id, day)."""
    paid = payments.where("direction = 'outbound' and organization_id is not null and initiated_at is not null")
    return paid.select(c("organization_id").alias("org_id"), F.to_date(c("initiated_at").cast("timestamp")).alias("day")).distinct()


def latest_days(days: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The last day on which each organization paid; ``earlier`` is this table from before ``days``."""
    known = days if earlier is None else days.unionByName(earlier)
    return known.groupBy("org_id").agg(F.max("day").alias("day"))


def payer_summary(days: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """day, previous_day (NULL at first) and the number of payers with these two.

    To go on from an earlier summary, pass only new, later days and the ``latest_days`` before them:
    the result is then what to append.
    """
    known = days.withColumn("new", F.lit(True))
    if earlier is not None:
        known = known.unionByName(earlier.withColumn("new", F.lit(False)))
    previous = F.lag("day").over(Window.partitionBy("org_id").orderBy("day"))
    return known.withColumn("previous_day", previous).where("new").groupBy("day", "previous_day").agg(F.count("*").alias("payers"))


def payers_between(summary: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: the different payers from ``first_day`` to ``last_day``, both included."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    inside = summary.where(c("day").between(first, last) & (c("previous_day").isNull() | (c("previous_day") < first)))
    return inside.agg(F.coalesce(F.sum("payers"), F.lit(0)).alias("payers"))


def payers_by_period(summary: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """For every day from the first to the last active one, the payers of each period that ends with it.

    A payer counts from the day it pays, or from when its payment before leaves the period, until
    this one leaves it; these changes are summed along the days.
    """
    changes = []
    for length in periods:
        since, until = F.greatest("day", F.date_add("previous_day", length)), F.date_add("day", length)
        changes += [F.struct(F.lit(length).alias("length"), d.alias("day"), n.alias("n")) for d, n in ((since, c("payers")), (until, -c("payers")))]
    moves = summary.select(F.inline(F.array(*changes)))
    daily = moves.groupBy("day").agg(*(F.sum(F.when(c("length") == n, c("n"))).alias(f"payers_{n}d") for n in periods))
    calendar = summary.agg(F.min("day").alias("a"), F.max("day").alias("z")).where("a is not null").select(F.explode(F.sequence("a", "z")).alias("day"))
    along = Window.orderBy("day")  # one row a day
    return calendar.join(daily, "day", "left").select("day", *(F.sum(F.coalesce(f"payers_{n}d", F.lit(0))).over(along).alias(f"payers_{n}d") for n in periods))
