"""Marts: the reporting tables, each at a stated grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.config import Params
from fintally.functions import month_start, ratio, round_half_away, surrogate_key, whole_days
from fintally.operators import blocks

c = F.col

ORG_SUMMARY_COLUMNS = (
    "org_id", "legal_name", "display_name", "account_status", "signup_source", "city",
    "state_or_region", "default_currency_code", "nps_score_latest", "churn_reason",
    "is_churned", "is_active", "is_kyc_stalled", "days_as_customer", "is_bad_fit_campaign_org",
    "plan_tier", "plan_base_price_usd", "included_payments_count",
    "mrr_usd", "arr_usd", "is_migrated_plan", "is_grandfathered",
    "partner_name", "partner_short_code", "partnership_type",
    "industry_name", "industry_sector", "industry_typical_cb_rate",
    "org_created_at", "activated_at", "trial_ended_at", "churned_at", "org_created_month",
    "health_score_date", "health_score", "health_band", "churn_risk_score",
    "primary_risk_signal", "login_count_30d", "payments_count_30d", "payment_volume_30d_usd",
    "is_sleeping", "is_high_churn_risk", "shows_login_decline",
)


def org_summary(
    stg_orgs: DataFrame,
    plans: DataFrame,
    partnerships: DataFrame,
    industries: DataFrame,
    stg_subs: DataFrame,
    stg_health: DataFrame,
) -> DataFrame:
    """One wide row per customer organization.

    Customer organizations are those whose display name does not start with
    ``[Internal]`` (a NULL name drops).  Plan, partner and industry attach from
    lookups; the current live subscription and the latest health snapshot attach
    per organization.  Both per-organization sides come out of a shuffle on
    ``org_id``, so the joins to them reuse that partitioning.
    """
    orgs = stg_orgs.where(c("is_customer_org"))
    plan = plans.select(
        c("id").alias("current_plan_id"),
        c("tier").alias("plan_tier"),
        c("base_price_usd").alias("plan_base_price_usd"),
        "included_payments_count",
    )
    partner = partnerships.select(
        c("id").alias("partner_id"),
        c("name").alias("partner_name"),
        "partner_short_code",
        "partnership_type",
    )
    industry = industries.select(
        c("id").alias("industry_id"),
        c("name").alias("industry_name"),
        c("sector").alias("industry_sector"),
        c("typical_chargeback_rate").alias("industry_typical_cb_rate"),
    )
    subs = stg_subs.select(
        "org_id", "subscription_id", "status", "started_at", "mrr_usd", "arr_usd", "is_migrated", "is_grandfathered"
    )
    sub = blocks.latest_subscription(subs).select(
        "org_id",
        c("mrr_usd").alias("sub_mrr_usd"),
        c("arr_usd").alias("sub_arr_usd"),
        c("is_migrated").alias("is_migrated_plan"),
        "is_grandfathered",
    )
    snapshots = stg_health.select(
        "org_id", "health_score_id", "score_date", "health_score", "health_band", "churn_risk_score",
        "primary_risk_signal", "login_count_30d", "payments_count_30d", "payment_volume_30d_usd",
        "is_sleeping", "is_high_churn_risk", "shows_login_decline",
    )
    health = blocks.latest_health(snapshots).select(
        "org_id",
        c("score_date").alias("health_score_date"),
        "health_score",
        "health_band",
        "churn_risk_score",
        "primary_risk_signal",
        "login_count_30d",
        "payments_count_30d",
        "payment_volume_30d_usd",
        "is_sleeping",
        "is_high_churn_risk",
        "shows_login_decline",
    )
    joined = (
        orgs.join(plan, "current_plan_id", "left")
        .join(partner, "partner_id", "left")
        .join(industry, "industry_id", "left")
        .join(sub, "org_id", "left")
        .join(health, "org_id", "left")
        .withColumn("mrr_usd", F.coalesce(c("sub_mrr_usd"), F.lit(0.0)))
        .withColumn("arr_usd", F.coalesce(c("sub_arr_usd"), F.lit(0.0)))
        .withColumn("org_created_month", month_start("org_created_at"))
    )
    return joined.select(*ORG_SUMMARY_COLUMNS)


#: What the campaign catalogue adds to the campaign mart.
CATALOGUE_COLUMNS = (
    "campaign_name", "campaign_type", "channel", "campaign_start_date", "campaign_end_date", "spend_usd", "is_bad_fit_campaign",
)


def campaign_cohort_churn(
    campaigns: DataFrame,
    attributions: DataFrame,
    org_summary_df: DataFrame,
    params: Params,
    campaign_columns: tuple[str, ...] = ("is_bad_fit_campaign",),
) -> DataFrame:
    """Per campaign: attributed organizations, activations, churn within the window and mean MRR.

    ``campaigns`` holds ``campaign_id`` and the descriptive ``campaign_columns``
    (with ``spend_usd`` among them, acquisition cost per activation is added).
    ``attributions`` is one row per organization (``organization_id,
    marketing_campaign_id``).  Attributed organizations missing from the summary
    still count in ``attributed_orgs``.  The cohort is aggregated per campaign id
    before the campaign attributes are attached, so the wide campaign columns never
    travel through the shuffle.  A campaign nobody is attributed to keeps zero
    counts and NULL ratios.
    """
    summary = org_summary_df.select(
        c("org_id").alias("organization_id"),
        "account_status",
        "mrr_usd",
        (
            (c("account_status") == "churned")
            & (whole_days("org_created_at", "churned_at") <= params.churn_window_days)
        ).alias("churned_early"),
    )
    cohort = (
        attributions.join(summary, "organization_id", "left")
        .groupBy(c("marketing_campaign_id").alias("campaign_id"))
        .agg(
            # Attributions are one row per organization, so counting rows counts organizations.
            F.count("organization_id").alias("attributed_orgs"),
            F.count_if(c("account_status").isin("active", "past_due", "churned", "suspended")).alias(
                "activated_orgs"
            ),
            F.count_if(c("account_status") == "churned").alias("churned_orgs"),
            F.count_if(c("churned_early")).alias("churned_within_90d"),
            F.avg("mrr_usd").alias("mean_mrr"),
        )
    )
    out = campaigns.select("campaign_id", *campaign_columns).join(cohort, "campaign_id", "left")
    counts = ["attributed_orgs", "activated_orgs", "churned_orgs", "churned_within_90d"]
    for name in counts:
        out = out.withColumn(name, F.coalesce(c(name), F.lit(0)).cast("bigint"))
    cols = [
        "campaign_id",
        *campaign_columns,
        *counts,
        round_half_away(ratio("churned_within_90d", "attributed_orgs"), 4).alias("churn_rate_90d"),
        round_half_away(c("mean_mrr"), 2).alias("avg_org_mrr_usd"),
    ]
    if "spend_usd" in campaign_columns:
        cols.append(round_half_away(ratio("spend_usd", "activated_orgs"), 2).alias("cac_usd"))
    return out.select(*cols)


ACTIVATION_FUNNEL_COLUMNS = (
    "org_id", "legal_name", "account_status", "signup_source", "plan_tier", "partner_short_code",
    "is_bad_fit_campaign_org", "org_created_at", "activated_at",
    "passed_personal_details", "passed_company_details", "passed_legal_details", "passed_industry",
    "legal_details_failure_reason", "legal_details_attempts", "had_legal_details_retry",
    "first_pm_added_at", "first_payment_initiated_at", "first_payment_completed_at",
    "reached_legal_details_pass", "added_payment_method", "completed_first_payment",
    "days_reg_to_activation", "days_reg_to_first_pm", "days_reg_to_first_payment",
    "days_pm_to_first_payment", "cohort_month",
)


def activation_funnel(
    org_summary_df: DataFrame,
    kyc_outcomes: DataFrame,
    first_pm: DataFrame,
    first_payment: DataFrame,
    params: Params,
) -> DataFrame:
    """Per mature customer organization: KYC outcomes, payment milestones and day spans.

    An organization is mature when its creation date is at least
    ``cohort_maturity_days`` before ``as_of``.  Stage order is not enforced; spans may
    be negative.  All three sides are keyed by ``org_id``.
    """
    cutoff = F.date_sub(F.to_date(F.lit(params.as_of).cast("timestamp")), params.cohort_maturity_days)
    orgs = org_summary_df.where(F.to_date("org_created_at") <= cutoff).select(
        "org_id", "legal_name", "account_status", "signup_source", "plan_tier",
        "partner_short_code", "is_bad_fit_campaign_org", "org_created_at", "activated_at",
    )
    out = (
        orgs.join(kyc_outcomes, "org_id", "left")
        .join(first_pm, "org_id", "left")
        .join(first_payment, "org_id", "left")
        .withColumn("had_legal_details_retry", c("legal_details_attempts") > 1)
        .withColumn("reached_legal_details_pass", c("passed_legal_details") == 1)
        .withColumn("added_payment_method", c("first_pm_added_at").isNotNull())
        .withColumn("completed_first_payment", c("first_payment_completed_at").isNotNull())
        .withColumn("days_reg_to_activation", whole_days("org_created_at", "activated_at"))
        .withColumn("days_reg_to_first_pm", whole_days("org_created_at", "first_pm_added_at"))
        .withColumn("days_reg_to_first_payment", whole_days("org_created_at", "first_payment_completed_at"))
        .withColumn("days_pm_to_first_payment", whole_days("first_pm_added_at", "first_payment_completed_at"))
        .withColumn("cohort_month", month_start("org_created_at"))
    )
    return out.select(*ACTIVATION_FUNNEL_COLUMNS)


CHARGEBACK_RATE_COLUMNS = (
    "industry_month_key", "txn_month", "industry_name", "sector", "industry_baseline_cb_rate",
    "approved_sale_count", "sale_volume_usd", "chargeback_count", "disputed_amount_usd",
    "lost_amount_usd", "chargeback_rate", "cb_rate_vs_baseline", "is_subscription_box",
)


def chargeback_rate_by_industry_month(
    stg_txns: DataFrame,
    stg_chargebacks: DataFrame,
    orgs: DataFrame,
    industries: DataFrame,
    params: Params,
) -> DataFrame:
    """Monthly chargebacks over approved sales per industry, against the industry's typical rate.

    One row per month with approved sales; chargebacks count in the month they were
    received and attach on (month, industry id), missing sides giving 0.  The rate
    can exceed 1.
    """
    sales = blocks.monthly_approved_sales(stg_txns, orgs, industries)
    cbs = blocks.monthly_chargebacks(stg_chargebacks, orgs).withColumnRenamed("cb_month", "txn_month")
    industry = industries.select(
        c("id").alias("industry_id"),
        c("name").alias("industry_name"),
        "sector",
        c("typical_chargeback_rate").alias("industry_baseline_cb_rate"),
    )
    joined = (
        sales.join(cbs, ["txn_month", "industry_id"], "left")
        .join(industry, "industry_id", "inner")
        .withColumn("chargeback_count", F.coalesce(c("chargeback_count"), F.lit(0)).cast("bigint"))
        .withColumn("disputed_amount_usd", F.coalesce(c("disputed_amount_usd"), F.lit(0.0)))
        .withColumn("lost_amount_usd", F.coalesce(c("lost_amount_usd"), F.lit(0.0)))
        .withColumn("_rate", ratio("chargeback_count", "approved_sale_count"))
    )
    return joined.select(
        surrogate_key("industry_name", "txn_month").alias("industry_month_key"),
        "txn_month",
        "industry_name",
        "sector",
        "industry_baseline_cb_rate",
        "approved_sale_count",
        "sale_volume_usd",
        "chargeback_count",
        "disputed_amount_usd",
        "lost_amount_usd",
        round_half_away(c("_rate"), 6).alias("chargeback_rate"),
        round_half_away(c("_rate") - c("industry_baseline_cb_rate"), 6).alias("cb_rate_vs_baseline"),
        (c("industry_name") == params.focus_industry).alias("is_subscription_box"),
    )


INTERCHANGE_KEYS = (
    "txn_month", "processor_name", "processor_type", "mcc_category", "mcc_risk_band",
    "plan_tier", "partner_short_code",
)


def card_interchange_by_processor_month(
    stg_txns: DataFrame,
    processors: DataFrame,
    mcc_codes: DataFrame,
    orgs: DataFrame,
    plans: DataFrame,
    partnerships: DataFrame,
    params: Params,
) -> DataFrame:
    """Monthly card sale volume, interchange cost, decline rate and risk.

    Sales of any outcome, by processor, merchant category, plan tier and partner.
    Rows are first summed per (organization, processor, MCC, month) — sums and
    counts only, so every mean stays exact — and only those partial rows meet the
    dimension joins.
    """
    partial = (
        stg_txns.where(c("is_sale"))
        .groupBy("org_id", "processor_id", "mcc_id", "txn_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount_usd").alias("usd"),
            F.sum("interchange_amount").alias("interchange"),
            F.sum("interchange_rate_bps").alias("bps_sum"),
            F.count("interchange_rate_bps").alias("bps_n"),
            F.sum("risk_score").alias("risk_sum"),
            F.count("risk_score").alias("risk_n"),
            F.count_if(c("outcome") == "declined").alias("declined"),
        )
    )
    processor = processors.select(
        c("id").alias("processor_id"), c("name").alias("processor_name"), "processor_type"
    )
    mcc = mcc_codes.select(c("id").alias("mcc_id"), c("category").alias("mcc_category"), c("risk_band").alias("mcc_risk_band"))
    org = orgs.select(c("id").alias("org_id"), "current_plan_id", "partner_id")
    plan = plans.select(c("id").alias("current_plan_id"), c("tier").alias("plan_tier"))
    partner = partnerships.select(c("id").alias("partner_id"), "partner_short_code")
    joined = (
        partial.join(processor, "processor_id", "inner")
        .join(org, "org_id", "inner")
        .join(mcc, "mcc_id", "left")
        .join(plan, "current_plan_id", "left")
        .join(partner, "partner_id", "left")
    )
    is_focus = c("processor_name") == params.focus_processor
    agg = joined.groupBy(*INTERCHANGE_KEYS).agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("usd").alias("volume_usd"),
        F.sum("interchange").alias("total_interchange_usd"),
        F.sum("bps_sum").alias("bps_sum"),
        F.sum("bps_n").alias("bps_n"),
        F.sum(F.when(is_focus, c("usd")).otherwise(F.lit(0.0))).alias("focus_usd"),
        F.sum("risk_sum").alias("risk_sum"),
        F.sum("risk_n").alias("risk_n"),
        F.sum("declined").alias("declined"),
    )
    return agg.select(
        surrogate_key("txn_month", "processor_name", "mcc_category", "plan_tier", "partner_short_code").alias(
            "processor_month_key"
        ),
        *INTERCHANGE_KEYS,
        "txn_count",
        "volume_usd",
        "total_interchange_usd",
        round_half_away(ratio("bps_sum", "bps_n"), 2).alias("avg_interchange_bps"),
        round_half_away(ratio("total_interchange_usd", "volume_usd"), 6).alias("effective_interchange_rate"),
        round_half_away(ratio("focus_usd", "volume_usd"), 4).alias("helios_volume_share"),
        round_half_away(ratio("risk_sum", "risk_n"), 4).alias("avg_risk_score"),
        round_half_away(ratio("declined", "txn_count"), 4).alias("decline_rate"),
    )


SUPPORT_KEYS = ("ticket_week", "feature_area", "category", "sub_category", "priority", "channel")


def support_tickets_by_feature_week(stg_tickets: DataFrame, params: Params) -> DataFrame:
    """Weekly ticket volume, resolution, SLA, sentiment, satisfaction and spike counts.

    Every ticket row counts, so the counts add up to the input row count.
    """
    agg = stg_tickets.groupBy(*SUPPORT_KEYS).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(c("is_resolved")).alias("resolved_count"),
        F.count_if(c("sla_breached")).alias("sla_breached_count"),
        F.count_if(c("is_negative")).alias("negative_sentiment_count"),
        F.count_if(c("escalated")).alias("escalated_count"),
        F.count_if(c("is_v418_spike_ticket")).alias("spike_window_ticket_count"),
        F.avg("time_to_resolution_seconds").alias("mean_resolution_seconds"),
        F.avg(c("csat_score").cast("double")).alias("mean_csat"),
        F.count_if(c("linked_release_id") == params.spike_release_id).alias("linked_to_v418"),
    )
    spike = c("ticket_week").between(F.lit(params.spike_week_start), F.lit(params.spike_week_end))
    return agg.select(
        surrogate_key(*SUPPORT_KEYS).alias("feature_week_key"),
        *SUPPORT_KEYS,
        "ticket_count",
        "resolved_count",
        "sla_breached_count",
        "negative_sentiment_count",
        "escalated_count",
        "spike_window_ticket_count",
        round_half_away(c("mean_resolution_seconds") / 3600.0, 2).alias("avg_hours_to_resolve"),
        round_half_away(c("mean_csat"), 2).alias("avg_csat"),
        "linked_to_v418",
        spike.alias("in_spike_window"),
    )


def time_spine(spark: SparkSession, params: Params) -> DataFrame:
    """One ``date_day`` per calendar day from ``spine_start`` to ``spine_end`` (end excluded)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(params.spine_start), F.date_sub(F.lit(params.spine_end), 1))
        ).alias("date_day")
    )
