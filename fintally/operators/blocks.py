"""Building blocks of the marts, each useful on its own.

All of them reduce a fact table to one row per organization or per
(month, industry) before anything is joined, so joins see small inputs and a
merchant holding a large share of the rows is folded by map-side partial
aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.functions import latest_per_key

c = F.col


def latest_subscription(stg_subs: DataFrame) -> DataFrame:
    """The current live subscription per organization.

    Keeps subscriptions whose status is exactly ``active`` or ``past_due`` first,
    then the newest ``started_at`` per organization (NULL last, ties to the larger id).
    """
    live = stg_subs.where(c("status").isin("active", "past_due"))
    return latest_per_key(live, ["org_id"], ["started_at", "subscription_id"])


def latest_health(stg_health: DataFrame) -> DataFrame:
    """The most recent weekly health snapshot per organization (ties to the larger id)."""
    return latest_per_key(stg_health, ["org_id"], ["score_date", "health_score_id"])


def last_touch_attribution(campaign_attributions: DataFrame) -> DataFrame:
    """Last-touch campaign per organization from a touchpoint log.

    Input: ``organization_id, marketing_campaign_id, touchpoint_at, attribution_model``.
    Keeps ``last_touch`` rows and the newest touchpoint per organization (ties to the
    larger campaign id).  Returns ``organization_id, marketing_campaign_id``.
    """
    touches = campaign_attributions.where(c("attribution_model") == "last_touch")
    latest = latest_per_key(touches, ["organization_id"], ["touchpoint_at", "marketing_campaign_id"])
    return latest.select("organization_id", "marketing_campaign_id")


def signup_attribution(orgs: DataFrame) -> DataFrame:
    """Attribution by signup campaign, for platforms that keep no touchpoint log.

    Each organization with a signup campaign is attributed to it; one row per
    organization, so no shuffle is needed.
    """
    return orgs.where(c("signup_campaign_id").isNotNull()).select(
        c("id").alias("organization_id"), c("signup_campaign_id").alias("marketing_campaign_id")
    )


def kyc_step_outcomes(kyc_checks: DataFrame, stg_steps: DataFrame) -> DataFrame:
    """Per organization: which KYC steps ever passed, the legal-details failure reason and attempts.

    ``kyc_checks`` holds ``id, organization_id``; steps join to their check (inner).
    The failure reason is the alphabetically first among failed legal-details steps.
    """
    steps = stg_steps.join(
        kyc_checks.select(c("id").alias("check_id"), "organization_id"), "check_id", "inner"
    )

    def ever_passed(step: str) -> F.Column:
        return F.max(F.when((c("step_name") == step) & c("passed"), 1).otherwise(0))

    legal = c("step_name") == "legal_details"
    return steps.groupBy(c("organization_id").alias("org_id")).agg(
        ever_passed("personal_details").alias("passed_personal_details"),
        ever_passed("company_details").alias("passed_company_details"),
        ever_passed("legal_details").alias("passed_legal_details"),
        ever_passed("industry").alias("passed_industry"),
        F.min(F.when(legal & c("failed"), c("failure_reason"))).alias("legal_details_failure_reason"),
        F.count_if(legal).alias("legal_details_attempts"),
    )


def first_payment_method(payment_methods: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Earliest payment-method time per organization (``first_pm_added_at``).

    ``payment_methods`` holds ``organization_id`` and a timestamp column ``time_col``.
    The organization id may be NULL, which forms its own group.
    """
    return payment_methods.groupBy(c("organization_id").alias("org_id")).agg(
        F.min(time_col).alias("first_pm_added_at")
    )


def payment_method_first_use(payments: DataFrame) -> DataFrame:
    """Payment-method events from payments: each payment naming a method is a use of it.

    Returns ``organization_id, created_at`` rows for :func:`first_payment_method`, so
    the first use of any method stands in for when a method was first added.
    """
    return payments.where(c("payment_method_id").isNotNull()).select(
        "organization_id", c("initiated_at").cast("timestamp").alias("created_at")
    )


def first_outbound_payment(stg_payments: DataFrame) -> DataFrame:
    """Per organization: first outbound initiation, and first outbound completion.

    The two may come from different payments; every delivery of a payment counts.
    """
    return (
        stg_payments.where(c("is_outbound"))
        .groupBy("org_id")
        .agg(
            F.min("initiated_at").alias("first_payment_initiated_at"),
            F.min(F.when(c("is_completed"), c("completed_at"))).alias("first_payment_completed_at"),
        )
    )


def _per_org_month_sales(stg_txns: DataFrame) -> DataFrame:
    return (
        stg_txns.where(c("is_sale") & c("is_approved"))
        .groupBy("org_id", "txn_month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"))
    )


def monthly_approved_sales(stg_txns: DataFrame, orgs: DataFrame, industries: DataFrame) -> DataFrame:
    """Approved card sales per (txn_month, industry_id): count and USD volume.

    Sales are summed per (organization, month) first; only those partial rows are
    joined to organizations and industries (inner: unmatched merchants drop).
    """
    per_org = _per_org_month_sales(stg_txns)
    org_industry = orgs.select(c("id").alias("org_id"), "industry_id")
    known = industries.select(c("id").alias("industry_id"))
    return (
        per_org.join(org_industry, "org_id", "inner")
        .join(known, "industry_id", "inner")
        .groupBy("txn_month", "industry_id")
        .agg(
            F.sum("n").cast("bigint").alias("approved_sale_count"),
            F.sum("usd").alias("sale_volume_usd"),
        )
    )


def monthly_chargebacks(stg_chargebacks: DataFrame, orgs: DataFrame) -> DataFrame:
    """Chargebacks per (received month, industry_id), any status: count, disputed and lost amounts."""
    per_org = stg_chargebacks.groupBy("org_id", c("received_month").alias("cb_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("dispute_amount").alias("disputed"),
        F.sum("lost_amount").alias("lost"),
    )
    org_industry = orgs.select(c("id").alias("org_id"), "industry_id")
    return (
        per_org.join(org_industry, "org_id", "inner")
        .groupBy("cb_month", "industry_id")
        .agg(
            F.sum("n").cast("bigint").alias("chargeback_count"),
            F.sum("disputed").alias("disputed_amount_usd"),
            F.sum("lost").alias("lost_amount_usd"),
        )
    )
