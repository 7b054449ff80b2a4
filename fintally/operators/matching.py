"""Matches card activity in time: sales with the plan in force, refunds with the sales they use up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions import month_start, parse_text_ts

c = F.col

#: Parts into which the refunded money of a merchant is cut, so that several tasks match it.
SLICES = 64


def _approved(txns: DataFrame, *types: str) -> DataFrame:
    return txns.where(c("outcome") == "approved").where(c("transaction_type").isin(*types))


def subscription_at_transaction(txns: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """The subscription that each approved card sale's merchant had in force at that moment.

    Of several in force, the last one to start counts (ties: the larger id).  Today's status plays
    no part, except that a canceled subscription without a readable end was never in force.
    Every sale stays, with NULLs if its merchant had no subscription.

    Subscriptions are listed under each month in which they ran, and sales look them up by merchant
    and month: a merchant with much of all sales is spread over its months.
    """
    sales = _approved(txns, "sale").select("id", c("organization_id").alias("org_id"), parse_text_ts("created_at").alias("created_at"), "amount_usd")
    last = sales.agg(month_start(F.max("created_at")).alias("last_month"))  # one row
    start, end = parse_text_ts("started_at"), parse_text_ts("canceled_at")
    ran = subscriptions.select(c("organization_id").alias("sub_org"), "status", start.alias("start"), end.alias("end"), c("id").alias("subscription_id"), "plan_id")
    ran = ran.where("start is not null and (end > start or (end is null and not status <=> 'canceled'))").crossJoin(F.broadcast(last))
    until = F.least(month_start("end"), c("last_month"))
    by_month = ran.where(month_start("start") <= c("last_month")).withColumn("month", F.explode(F.sequence(month_start("start"), until, F.expr("interval 1 month"))))

    in_force = (c("org_id") == c("sub_org")) & (month_start("created_at") == c("month")) & (c("start") <= c("created_at")) & (c("end").isNull() | (c("end") > c("created_at")))
    newest = F.max(F.when(c("start").isNotNull(), F.struct("start", "subscription_id", "plan_id"))).alias("s")
    # Copies of a sale are equal, so grouping by all its columns leaves one row for each id.
    found = sales.join(by_month.drop("last_month", "status"), in_force, "left").groupBy("id", "org_id", "created_at", "amount_usd").agg(newest)
    tiers = plans.select(c("id").alias("plan_id"), c("tier").alias("plan_tier"))
    return (
        found.select(c("id").alias("card_transaction_id"), "org_id", "created_at", "amount_usd", "s.subscription_id", "s.plan_id")
        .join(tiers, "plan_id", "left")
        .select("card_transaction_id", "org_id", "created_at", "amount_usd", "subscription_id", "plan_id", "plan_tier")
    )


def _running(column: Column, window, upto: int = 0) -> Column:
    return F.coalesce(column.over(window.rowsBetween(Window.unboundedPreceding, upto)), F.lit(0))


def refund_allocation(txns: DataFrame) -> DataFrame:
    """Which approved card sales each merchant's approved refunds use up, oldest sales first.

    One row per refund and sale with the amount that the refund takes from it.  A refund only takes
    from sales made before it (at one instant: sales first, then by id); what no sale is left for
    stays with a NULL sale.  So a refund's rows add up to its amount, and no sale gives more than
    its own.  Equal ids count once; rows without a merchant, a readable time or an amount of at
    least a cent take no part.

    Laid end to end, sales and refunds are two lines of money, and a refund uses the sales that lie
    beside it.  Running sums are built from days, and the lines are cut into slices, so a merchant
    with much of all activity is spread over many tasks.
    """
    rows = _approved(txns, "sale", "refund").select(
        c("organization_id").alias("org_id"), "id", parse_text_ts("created_at").alias("at"), (c("transaction_type") == "refund").alias("is_refund"),
        F.round(c("amount_usd") * 100).cast("bigint").alias("cents"),
    ).where("org_id is not null and at is not null and cents > 0").dropDuplicates(["org_id", "at", "id"]).withColumn("day", F.to_date("at"))
    amounts = rows.withColumn("sold", F.when(~c("is_refund"), c("cents")).otherwise(0)).withColumn("refunded", c("cents") - c("sold"))

    # Sums since the day began, and how far refunds were ahead of sales at worst.
    in_day = Window.partitionBy("org_id", "day").orderBy("at", "is_refund", "id")
    amounts = amounts.withColumn("s", _running(F.sum("sold"), in_day)).withColumn("r", _running(F.sum("refunded"), in_day)).withColumn("ahead", c("r") - c("s"))
    amounts = amounts.withColumn("peak", F.max("ahead").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    amounts = amounts.withColumn("peak_before", F.max("ahead").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = amounts.groupBy("org_id", "day").agg(F.sum("sold").alias("s"), F.sum("refunded").alias("r"), F.max("ahead").alias("peak"))
    along = Window.partitionBy("org_id").orderBy("day")
    days = days.withColumn("s0", _running(F.sum("s"), along, -1)).withColumn("r0", _running(F.sum("r"), along, -1))
    days = days.withColumn("lost0", F.greatest(F.lit(0), _running(F.max(c("r0") - c("s0") + c("peak")), along, -1))).select("org_id", "day", "s0", "r0", "lost0")
    placed = amounts.join(days, ["org_id", "day"])
    lost = lambda peak: F.greatest(c("lost0"), c("r0") - c("s0") + c(peak))  # refunds that found no sale so far
    placed = placed.withColumn("lost", lost("peak")).withColumn("missing", c("lost") - lost("peak_before"))

    # Each sale and refund as a stretch of the merchant's line; only the refunded part of it matters.
    item = F.struct("id", "at")
    refunds = placed.where("is_refund").select("org_id", item.alias("refund"), "missing", (c("r0") + c("r") - c("lost")).alias("end"), (c("cents") - c("missing")).alias("size"))
    total = refunds.groupBy("org_id").agg(F.max("end").alias("total"))
    none = F.lit(None).cast("struct<id: bigint, at: timestamp>")
    sales = placed.where("not is_refund").select("org_id", none.alias("refund"), item.alias("sale"), (c("s0") + c("s")).alias("end"), c("cents").alias("size"))
    lines = refunds.select("org_id", "refund", none.alias("sale"), "end", "size").unionByName(sales).where("size > 0")
    lines = lines.join(total, "org_id").withColumn("begin", c("end") - c("size")).where("begin < total").withColumn("width", F.expr(f"total div {SLICES} + 1"))
    lines = lines.withColumn("end", F.least("end", "total")).withColumn("slice", F.explode(F.expr("sequence(begin div width, (end - 1) div width)")))
    lines = lines.withColumn("begin", F.greatest("begin", c("slice") * c("width"))).withColumn("slice_end", F.least("total", (c("slice") + 1) * c("width")))

    in_slice = Window.partitionBy("org_id", "slice").orderBy("begin", c("sale").isNull())
    so_far = lambda name: F.last(name, ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
    cents = (F.coalesce(F.lead("begin").over(in_slice), c("slice_end")) - c("begin")).alias("cents")
    matched = lines.select("org_id", so_far("refund"), so_far("sale"), cents).where("cents > 0")
    unmatched = refunds.where("missing > 0").select("org_id", "refund", none.alias("sale"), c("missing").alias("cents"))
    return matched.unionByName(unmatched).groupBy("org_id", "refund", "sale").agg((F.sum("cents") / 100).alias("amount_usd")).select(
        "org_id", c("refund.id").alias("refund_id"), c("refund.at").alias("refunded_at"), c("sale.id").alias("sale_id"), c("sale.at").alias("sold_at"), "amount_usd"
    )
