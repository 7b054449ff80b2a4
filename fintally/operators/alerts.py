"""Merchants whose disputes cross the allowed share of their card sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions import parse_text_ts

c = F.col

LIMIT, LEAST_DISPUTES, WINDOW_DAYS = 0.01, 3, 30


def sale_events(txns: DataFrame) -> DataFrame:
    """org_id, at and id of each approved card sale with a merchant and a readable time."""
    return txns.where("transaction_type = 'sale' and outcome = 'approved'").select(c("organization_id").alias("org_id"), parse_text_ts("created_at").alias("at"), "id").dropna()


def dispute_events(chargebacks: DataFrame) -> DataFrame:
    """org_id, at and id of each dispute with a merchant and a readable time of receipt."""
    return chargebacks.select(c("organization_id").alias("org_id"), parse_text_ts("received_at").alias("at"), "id").dropna()


def chargeback_alerts(sales: DataFrame, disputes: DataFrame) -> DataFrame:
    """The instants at which a merchant goes over the dispute limit, with both counts of its last 30 days.

    A merchant is over it while it has at least three disputes, and more than one for each hundred
    sales, in the 30 days up to a dispute, both ends included.  Both tables have org_id, at and id,
    each event once.

    The counts of a window are those up to its end less those before its begin.  Both are running
    counts within a day on top of those of the days before, so a merchant with much of all sales is
    spread over its days.
    """
    events = sales.select("org_id", "at", F.lit(0).alias("disputes"), F.lit(1).alias("sales")).unionByName(disputes.select("org_id", "at", F.lit(1).alias("disputes"), F.lit(0).alias("sales")))
    events = events.withColumns({"alert_at": F.lit(None).cast("timestamp"), "turn": F.lit(1)})
    ends = disputes.select("org_id", c("at").alias("alert_at")).distinct().withColumn("turn", F.explode(F.array(F.lit(0), F.lit(2))))
    at = F.when(c("turn") == 2, c("alert_at")).otherwise(F.timestamp_micros(F.unix_micros("alert_at") - WINDOW_DAYS * 86_400_000_000))
    ends = ends.withColumns({"at": at, "disputes": F.lit(0), "sales": F.lit(0)})

    in_day, along = Window.partitionBy("org_id", "day").orderBy("at", "turn"), Window.partitionBy("org_id").orderBy("day")
    rows = events.unionByName(ends).withColumn("day", F.to_date("at"))
    so_far = rows.select("org_id", "day", "alert_at", "turn", *(F.sum(n).over(in_day).alias(n) for n in ("disputes", "sales"))).where("alert_at is not null")
    before = lambda n: F.coalesce(F.sum(n).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = rows.groupBy("org_id", "day").agg(F.sum("disputes").alias("disputes"), F.sum("sales").alias("sales"))
    days = days.select("org_id", "day", before("disputes").alias("d0"), before("sales").alias("s0"))

    within = lambda n, offset: F.sum((c("turn") - 1) * (c(n) + c(offset))).alias(n)
    windows = so_far.join(days, ["org_id", "day"]).groupBy("org_id", "alert_at").agg(within("disputes", "d0"), within("sales", "s0"))
    windows = windows.withColumn("over", (c("disputes") >= LEAST_DISPUTES) & (c("disputes") > LIMIT * c("sales")))
    was_over = F.coalesce(F.lag("over").over(Window.partitionBy("org_id").orderBy("alert_at")), F.lit(False))
    return windows.withColumn("was_over", was_over).where("over and not was_over").select("org_id", "alert_at", "disputes", c("sales").alias("approved_sales"))
