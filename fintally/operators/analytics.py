"""Operational reports over the staged tables.

Each is one or two aggregations keyed by organization and a calendar bucket.
Map-side partial aggregation folds the rows of a very large merchant before the
shuffle, so no report needs salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions import parse_text_ts, ratio

c = F.col


def chargeback_rate_by_org_month(stg_txns: DataFrame, stg_chargebacks: DataFrame) -> DataFrame:
    """Approved sales, chargebacks received and their ratio per merchant and month.

    Both sides are aggregated to (org, month) first and then full-outer joined on
    that key, so each side shuffles only its partial aggregates.
    """
    sales = (
        stg_txns.where(c("is_sale") & c("is_approved") & c("org_id").isNotNull() & c("txn_month").isNotNull())
        .groupBy("org_id", c("txn_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("approved_sale_count"), F.sum("amount_usd").alias("sale_volume_usd"))
    )
    cbs = (
        stg_chargebacks.where(c("org_id").isNotNull() & c("received_month").isNotNull())
        .groupBy("org_id", c("received_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("chargeback_count"), F.sum("lost_amount").alias("lost_amount_usd"))
    )
    joined = sales.join(cbs, ["org_id", "month"], "full_outer")
    return joined.select(
        "org_id",
        "month",
        F.coalesce(c("approved_sale_count"), F.lit(0)).cast("bigint").alias("approved_sale_count"),
        F.coalesce(c("sale_volume_usd"), F.lit(0.0)).alias("sale_volume_usd"),
        F.coalesce(c("chargeback_count"), F.lit(0)).cast("bigint").alias("chargeback_count"),
        F.coalesce(c("lost_amount_usd"), F.lit(0.0)).alias("lost_amount_usd"),
        ratio(F.coalesce(c("chargeback_count"), F.lit(0)), c("approved_sale_count")).alias("chargeback_rate"),
    )


def refund_rate_by_org_month(stg_txns: DataFrame) -> DataFrame:
    """Refunds against sales per merchant and month, by count and USD amount (any outcome)."""
    return (
        stg_txns.where(c("transaction_type").isin("sale", "refund"))
        .groupBy("org_id", c("txn_month").alias("month"))
        .agg(
            F.count_if(c("is_sale")).alias("sale_count"),
            F.count_if(c("is_refund")).alias("refund_count"),
            F.sum(F.when(c("is_sale"), c("amount_usd"))).alias("sale_usd"),
            F.sum(F.when(c("is_refund"), c("amount_usd"))).alias("refund_usd"),
        )
        .withColumn("refund_rate", ratio("refund_count", "sale_count"))
    )


def decline_rate_by_card_brand_month(stg_txns: DataFrame) -> DataFrame:
    """Card sale declines by card brand, funding type and month, with approved USD volume.

    Every sale row counts (repeats included); a NULL outcome is neither approved nor
    declined, so ``decline_rate`` is declines over decided sales.
    """
    agg = stg_txns.where(c("is_sale")).groupBy(
        c("txn_month").alias("month"), "card_brand", "card_funding_type"
    ).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count_if(c("is_approved")).alias("approved_count"),
        F.count_if(c("is_declined")).alias("declined_count"),
        F.sum(F.when(c("is_approved"), c("amount_usd"))).alias("approved_usd"),
    )
    return agg.withColumn(
        "decline_rate", ratio("declined_count", c("approved_count") + c("declined_count"))
    )


def payment_volume_by_org_week(stg_payments: DataFrame) -> DataFrame:
    """Weekly payment counts and USD volume per organization and direction."""
    return stg_payments.groupBy("org_id", "initiated_week", "direction").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(c("is_completed")).alias("completed_count"),
        F.count_if(c("is_failed")).alias("failed_count"),
        F.sum("amount_usd").alias("volume_usd"),
        F.coalesce(F.sum(F.when(c("is_completed"), c("amount_usd"))), F.lit(0.0)).alias("completed_volume_usd"),
    )


def payment_completion_time_by_week(stg_payments: DataFrame) -> DataFrame:
    """Whole hours from initiation to completion of completed payments, by week and direction."""
    done = stg_payments.where(c("is_completed") & c("completed_at").isNotNull())
    return done.groupBy("initiated_week", "direction").agg(
        F.count(F.lit(1)).alias("completed_count"),
        F.avg("hours_to_complete").alias("avg_hours"),
        F.max("hours_to_complete").alias("max_hours"),
    )


def payment_gross_profit_by_org_month(stg_payments: DataFrame) -> DataFrame:
    """Platform fee revenue, third-party fee cost and gross profit per organization and month."""
    return stg_payments.groupBy("org_id", c("initiated_month").alias("month")).agg(
        F.sum("platform_fee_amount").alias("platform_fee_usd"),
        F.sum("third_party_fee_amount").alias("third_party_fee_usd"),
        F.sum("gross_profit_usd").alias("gross_profit_usd"),
    )


def chargeback_outcomes_by_reason_month(stg_chargebacks: DataFrame) -> DataFrame:
    """Dispute win and loss rates and financial losses by reason category and received month."""
    agg = stg_chargebacks.groupBy("received_month", "reason_category").agg(
        F.count(F.lit(1)).alias("chargeback_count"),
        F.count_if(c("merchant_won")).alias("won_count"),
        F.count_if(c("merchant_lost")).alias("lost_count"),
        F.sum("lost_amount").alias("lost_amount_usd"),
        F.count_if(c("has_financial_loss")).alias("loss_count"),
    )
    return agg.select(
        "received_month",
        "reason_category",
        "chargeback_count",
        "won_count",
        "lost_count",
        (c("chargeback_count") - c("won_count") - c("lost_count")).alias("open_count"),
        ratio("won_count", c("won_count") + c("lost_count")).alias("win_rate"),
        "lost_amount_usd",
        "loss_count",
    )


AT_RISK_COLUMNS = (
    "org_id", "legal_name", "account_status", "plan_tier", "partner_short_code", "mrr_usd",
    "health_score_date", "health_score", "churn_risk_score", "is_high_churn_risk",
    "shows_login_decline",
)


def at_risk_organizations(org_summary_df: DataFrame) -> DataFrame:
    """Non-churned customers whose latest snapshot shows high churn risk or login decline."""
    not_churned = (c("account_status") != "churned") | c("account_status").isNull()
    at_risk = c("is_high_churn_risk") | c("shows_login_decline")
    return org_summary_df.where(not_churned & F.coalesce(at_risk, F.lit(False))).select(*AT_RISK_COLUMNS)


def health_band_mix_by_week(stg_health: DataFrame) -> DataFrame:
    """Organizations per health band and snapshot date, with mean score and churn risk.

    Exact repeated snapshots count once: the needed columns, the id among them, are
    made distinct (a hash aggregate on all of them) before the per-date aggregation.
    """
    distinct_rows = (
        stg_health.where(c("score_date").isNotNull())
        .select("health_score_id", "org_id", "score_date", "health_band", "health_score", "churn_risk_score")
        .distinct()
    )
    return distinct_rows.groupBy("score_date", "health_band").agg(
        F.count_distinct("org_id").alias("org_count"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.avg("health_score").alias("avg_health_score"),
        F.avg("churn_risk_score").alias("avg_churn_risk"),
    )


#: How deliveries of one payment merge: the latest completion wins, and all are counted.
PAYMENT_MERGES = {"version": F.max, "deliveries": F.sum}


def payment_versions(payments: DataFrame) -> DataFrame:
    """The raw deliveries of payments as rows to merge by id with ``PAYMENT_MERGES``.

    Among deliveries of one id, the one with the latest parseable ``completed_at`` wins; when none
    has one, the deliveries are exact repeats and any will do.  The winner is the maximum of a
    struct led by the completion time (NULL sorts lowest), so deliveries may come in any order.
    """
    version = F.struct(parse_text_ts("completed_at").alias("completed_at"), "status", "organization_id", "amount_usd")
    return payments.select("id", version.alias("version"), F.lit(1).cast("bigint").alias("deliveries"))


def payment_rows(merged: DataFrame) -> DataFrame:
    """The merged versions as a payments table, one current row per id."""
    return merged.select("id", "version.organization_id", "version.status", "version.amount_usd", "version.completed_at", "deliveries")


def top_merchants_by_card_volume(stg_txns: DataFrame, orgs: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` organizations by approved card sale volume in USD.

    Ranks by volume descending, ties by org id ascending.  The per-organization
    totals are one aggregation; the top-k is taken per partition and merged (no
    global sort), and only the ``top_n`` rows meet the organization lookup.
    """
    totals = (
        stg_txns.where(c("is_sale") & c("is_approved") & c("org_id").isNotNull())
        .groupBy("org_id")
        .agg(F.sum("amount_usd").alias("volume_usd"), F.count(F.lit(1)).alias("sale_count"))
    )
    order = [c("volume_usd").desc_nulls_last(), c("org_id").asc()]
    top = totals.orderBy(*order).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    names = orgs.select(c("id").alias("org_id"), "legal_name")
    return ranked.join(names, "org_id", "left").select(
        "rank", "org_id", "legal_name", "volume_usd", "sale_count"
    )


def processor_volume_share_month(stg_txns: DataFrame, processors: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each processor's share of the month's card sale volume (approved or declined)."""
    processor = processors.select(c("id").alias("processor_id"), c("name").alias("processor_name"))
    known_orgs = orgs.select(c("id").alias("org_id"))
    per_org = (
        stg_txns.where(c("is_sale"))
        .groupBy("org_id", "processor_id", "txn_month")
        .agg(F.sum("amount_usd").alias("usd"))
    )
    by_processor = (
        per_org.join(processor, "processor_id", "inner")
        .join(known_orgs, "org_id", "inner")
        .groupBy("txn_month", "processor_name")
        .agg(F.sum("usd").alias("volume_usd"))
    )
    month_total = F.sum("volume_usd").over(Window.partitionBy("txn_month"))
    return by_processor.select(
        "txn_month", "processor_name", "volume_usd", ratio("volume_usd", month_total).alias("volume_share")
    )


def approx_counterparties_by_org_month(stg_payments: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct counterparties per organization and month.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each task builds a sketch per
    group and only sketches are shuffled.  Small groups are held as exact coupon
    lists, so counts up to a few hundred are exact; larger ones are within about
    ``1.04 / sqrt(2**lg_k)`` relative error (1.6% at the default).
    """
    rows = stg_payments.where(c("org_id").isNotNull() & c("counterparty_id").isNotNull())
    return rows.groupBy("org_id", c("initiated_month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("counterparty_id", lg_k)).alias("approx_counterparties")
    )


def approx_resolution_hours_quantiles(stg_tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per feature area and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    rows = stg_tickets.where(c("time_to_resolution_seconds").isNotNull()).withColumn(
        "hours", c("time_to_resolution_seconds") / 3600.0
    )
    agg = rows.groupBy("feature_area", c("ticket_month").alias("month")).agg(
        F.count(F.lit(1)).alias("resolved_count"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "feature_area", "month", "resolved_count", c("q")[0].alias("p50_hours"), c("q")[1].alias("p90_hours")
    )


def approx_card_amount_quantiles_by_processor(
    stg_txns: DataFrame, processors: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of card sale amounts per processor and month."""
    processor = processors.select(c("id").alias("processor_id"), c("name").alias("processor_name"))
    rows = stg_txns.where(c("is_sale") & c("amount_usd").isNotNull()).join(processor, "processor_id", "inner")
    agg = rows.groupBy("processor_name", c("txn_month").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.percentile_approx("amount_usd", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "processor_name",
        "month",
        "sale_count",
        c("q")[0].alias("p50_usd"),
        c("q")[1].alias("p95_usd"),
        c("q")[2].alias("p99_usd"),
    )



def activation_conversion(funnel: DataFrame) -> DataFrame:
    """Stages reached per (cohort month, signup source); each stage counts by itself, NULL as not reached."""
    passed = [f"passed_{s}" for s in ("personal_details", "company_details", "legal_details")]
    return funnel.groupBy("cohort_month", "signup_source").agg(
        F.count(F.lit(1)).alias("orgs"),
        *[F.count_if(F.col(p) == 1).alias(f"{p}_orgs") for p in passed],
        F.count_if("had_legal_details_retry").alias("legal_details_retry_orgs"),
        F.count_if(F.col("passed_industry") == 1).alias("passed_industry_orgs"),
        F.count_if("added_payment_method").alias("payment_method_orgs"),
        F.count_if("completed_first_payment").alias("first_payment_orgs"),
        (F.count_if("completed_first_payment") / F.count(F.lit(1))).alias("activation_rate"),
    )
