"""How customers, cards and users behave over time: survival, retries, usual weeks, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.config import Params
from fintally.functions import month_start, parse_text_ts, whole_days

c = F.col

RETRY_DAYS = 7
USUAL_WEEKS, LEAST_WEEKS, USUAL_SPREADS = 8, 6, 3


def churn_survival_curve(orgs: DataFrame, params: Params) -> DataFrame:
    """The share of customers still there after so many days, by signup source (Kaplan-Meier).

    Customers who are still there count as at risk for as long as they have been seen.  One row for
    each source and number of days after which someone churned; ``survival`` is the product of all
    rows up to it.  Churns without a readable time, or before the organization was created, are
    left out.  Organizations are counted by days of stay before they meet a window.
    """
    as_of = F.lit(params.as_of).cast("timestamp")
    seen = orgs.select("signup_source", c("created_at").cast("timestamp").alias("start"), "account_status", "display_name", parse_text_ts("churned_at").alias("churn"))
    seen = seen.where((c("start") <= as_of) & ~c("display_name").startswith("[Internal]"))
    seen = seen.where("not account_status <=> 'churned' or churn >= start")
    left = (c("account_status").eqNullSafe("churned")) & (c("churn") <= as_of)
    days = whole_days("start", F.when(left, c("churn")).otherwise(as_of)).alias("days")
    stays = seen.select("signup_source", days, F.coalesce(left, F.lit(False)).alias("left")).groupBy("signup_source", "days").agg(
        F.count("*").alias("n"), F.count_if("left").alias("churned")
    )
    by_source = Window.partitionBy("signup_source").orderBy("days")
    at_risk = F.sum("n").over(by_source.rowsBetween(0, Window.unboundedFollowing))
    steps = stays.withColumn("at_risk", at_risk).where("churned > 0").withColumn("kept", 1 - c("churned") / c("at_risk"))
    return steps.select("signup_source", "days", "at_risk", "churned", F.product("kept").over(by_source).alias("survival"))


def declined_then_recovered(txns: DataFrame) -> DataFrame:
    """What becomes of declined card sales, by month and processor of the first decline.

    A card's decline begins a streak of attempts, each at most a week after the one before, which
    ends with the first approval.  ``recovered_elsewhere`` counts the approvals by another
    processor, ``lost_usd`` the first declines of streaks without one.  The card is the key, so a
    large merchant is spread over its customers' cards.
    """
    card = ["organization_id", "card_brand", "card_last4"]
    tries = txns.where("transaction_type = 'sale' and outcome in ('approved', 'declined')").dropna(subset=card).select(
        *card, "id", parse_text_ts("created_at").alias("at"), (c("outcome") == "approved").alias("ok"), "processor_id", "amount_usd"
    ).where("at is not null")
    by_card = Window.partitionBy(*card).orderBy("at", "id")
    before = lambda name: F.lag(name).over(by_card)
    tries = tries.withColumn("copy", before("id") == c("id")).where("not copy <=> true")
    late = F.unix_micros("at") - F.unix_micros(before("at")) > RETRY_DAYS * 86_400_000_000
    tries = tries.withColumn("begins", F.coalesce(before("ok") | late, F.lit(True)).cast("int")).withColumn("streak", F.sum("begins").over(by_card))
    attempt = F.struct("at", "id", "ok", "processor_id", "amount_usd")
    streaks = tries.groupBy(*card, "streak").agg(F.min(attempt).alias("first"), F.max(attempt).alias("last")).where("not first.ok")
    elsewhere = c("last.ok") & (c("last.processor_id") != c("first.processor_id"))
    return streaks.groupBy(month_start("first.at").alias("month"), c("first.processor_id").alias("processor_id")).agg(
        F.count("*").alias("streaks"), F.count_if("last.ok").alias("recovered"), F.count_if(elsewhere).alias("recovered_elsewhere"),
        F.coalesce(F.sum(F.when(~c("last.ok"), c("first.amount_usd"))), F.lit(0.0)).alias("lost_usd"),
    )


def payment_volume_anomalies(txns: DataFrame) -> DataFrame:
    """Days on which a merchant's card sales are far from those of the same weekday before.

    A day is judged by the eight weeks before it, if they lie within the merchant's time and saw
    sales on six of these days; it stands out if it is more than three standard deviations from
    their mean.  Days without sales count as 0 and are judged too.  Each day with sales is handed
    on to the days that it helps to judge, so no calendar of all merchants and days is built.
    """
    sales = txns.where("transaction_type = 'sale' and outcome = 'approved' and organization_id is not null").select(
        c("organization_id").alias("org_id"), "id", F.to_date(parse_text_ts("created_at")).alias("day"), F.coalesce("amount_usd", F.lit(0.0)).alias("usd")
    ).where("day is not null").dropDuplicates(["org_id", "day", "id"])
    daily = sales.groupBy("org_id", "day").agg(F.sum("usd").alias("usd"))
    daily = daily.withColumn("first_day", F.min("day").over(Window.partitionBy("org_id")))
    last = daily.agg(F.max("day").alias("last_day"))  # one row
    weeks = F.explode(F.sequence(F.lit(0), F.lit(USUAL_WEEKS))).alias("weeks")
    judged = daily.select("org_id", "day", "usd", "first_day", weeks).withColumn("day", F.date_add("day", c("weeks") * 7))
    judged = judged.where(F.date_diff("day", "first_day") >= 7 * USUAL_WEEKS).groupBy("org_id", "day").agg(
        F.coalesce(F.sum(F.when(c("weeks") == 0, c("usd"))), F.lit(0.0)).alias("volume_usd"), F.collect_list(F.when(c("weeks") > 0, c("usd"))).alias("usual")
    ).where(F.size("usual") >= LEAST_WEEKS).join(F.broadcast(last), c("day") <= c("last_day"))
    usual = F.concat("usual", F.array_repeat(F.lit(0.0), USUAL_WEEKS - F.size("usual")))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    judged = judged.withColumn("usual", F.array_sort(usual)).withColumn("expected_usd", total("usual") / USUAL_WEEKS)
    spread = F.sqrt(total(F.transform("usual", lambda x: (x - c("expected_usd")) * (x - c("expected_usd")))) / USUAL_WEEKS)
    judged = judged.withColumn("spread_usd", spread).where(F.abs(c("volume_usd") - c("expected_usd")) > USUAL_SPREADS * c("spread_usd"))
    return judged.select("org_id", "day", "volume_usd", "expected_usd", "spread_usd")


def event_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How long users work at a stretch, by the day on which they begin.

    A session goes on while each event comes less than ``gap_minutes`` after the one before; its
    length is that from its first to its last event, 0 for a single one.  Lengths are whole
    seconds, so that the exact median of a day keeps a count for each length and not each session.
    Events without a user or time are left out.
    """
    gap = f"{gap_minutes} minutes"
    seen = events.where("user_id is not null and ts is not null").select("user_id", c("ts").cast("timestamp").alias("ts"))
    sessions = seen.groupBy("user_id", F.session_window("ts", gap)).agg(F.count("*").alias("events"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    seconds = F.expr("(unix_micros(last) - unix_micros(first)) div 1000000")
    return sessions.withColumn("seconds", seconds).groupBy(F.to_date("first").alias("day")).agg(
        F.count("*").alias("sessions"), F.approx_count_distinct("user_id", 0.02).alias("approx_users"), F.sum("events").alias("events"),
        F.avg("seconds").alias("avg_seconds"), F.percentile("seconds", 0.5).alias("median_seconds"), F.max("seconds").alias("longest_seconds"),
    )
