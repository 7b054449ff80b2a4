"""Staging: one ``select`` per raw table.

Each staging model keeps every input row (repeats included), renames the key,
applies the lenient parsers to text ids and times and adds boolean flags.  Flags
follow SQL three-valued logic: a NULL input gives a NULL flag, except presence
flags, which test the raw value.  Being a single projection, staging never
shuffles; Catalyst fuses it into the scan's codegen stage and pushes any later
filter on a flag down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.config import Params
from fintally.functions import (
    month_start,
    parse_decimal_text,
    parse_iso_date,
    parse_text_id,
    parse_text_ts,
    week_start,
    whole_days,
    whole_hours,
)

c = F.col


def _eq(col: str, value) -> F.Column:
    return c(col) == F.lit(value)


def stage_organizations(orgs: DataFrame, params: Params) -> DataFrame:
    """Organizations with customer and status flags, tenure and the bad-fit campaign flag."""
    created = c("created_at").cast("timestamp")
    churned = parse_text_ts("churned_at")
    as_of = F.lit(params.as_of).cast("timestamp")
    return orgs.select(
        c("id").alias("org_id"),
        "legal_name",
        "display_name",
        "partner_id",
        "current_plan_id",
        "industry_id",
        "country_id",
        "account_status",
        "signup_source",
        "signup_campaign_id",
        "city",
        "state_or_region",
        "default_currency_code",
        "nps_score_latest",
        "churn_reason",
        "internal_notes",
        created.alias("org_created_at"),
        parse_text_ts("activated_at").alias("activated_at"),
        parse_text_ts("trial_ended_at").alias("trial_ended_at"),
        churned.alias("churned_at"),
        parse_text_ts("deleted_at").alias("deleted_at"),
        # Case-sensitive prefix test; the platform's own organization is '[Internal] ...'.
        (~c("display_name").startswith("[Internal]")).alias("is_customer_org"),
        _eq("account_status", "churned").alias("is_churned"),
        _eq("account_status", "active").alias("is_active"),
        _eq("account_status", "kyc_stalled").alias("is_kyc_stalled"),
        whole_days(created, F.coalesce(churned, as_of)).alias("days_as_customer"),
        (c("signup_campaign_id") == F.lit(params.bad_fit_campaign_id)).alias("is_bad_fit_campaign_org"),
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """Payments with parsed ids and fees, gross profit, status/direction flags and time buckets."""
    initiated = c("initiated_at").cast("timestamp")
    completed = parse_text_ts("completed_at")
    third_party = parse_decimal_text("third_party_fee_amount")
    return payments.select(
        c("id").alias("payment_id"),
        c("organization_id").alias("org_id"),
        "counterparty_id",
        "payment_method_id",
        "delivery_method_id",
        parse_text_id("created_by_user_id").alias("created_by_user_id"),
        parse_text_id("approved_by_user_id").alias("approved_by_user_id"),
        parse_text_id("processor_id").alias("processor_id"),
        parse_text_id("sanctions_screening_id").alias("sanctions_screening_id"),
        "direction",
        "status",
        "currency_code",
        "amount",
        "amount_usd",
        "platform_fee_amount",
        third_party.alias("third_party_fee_amount"),
        "memo",
        "risk_review_required",
        "risk_decision",
        initiated.alias("initiated_at"),
        completed.alias("completed_at"),
        parse_text_ts("failed_at").alias("failed_at"),
        parse_text_ts("scheduled_for").alias("scheduled_for"),
        (c("platform_fee_amount") - F.coalesce(third_party, F.lit(0.0))).alias("gross_profit_usd"),
        _eq("status", "completed").alias("is_completed"),
        c("status").isin("failed", "returned").alias("is_failed"),
        _eq("direction", "outbound").alias("is_outbound"),
        _eq("direction", "inbound").alias("is_inbound"),
        # Presence of the raw text: an empty id still means a screening was attempted.
        c("sanctions_screening_id").isNotNull().alias("was_sanctions_screened"),
        whole_hours(initiated, completed).alias("hours_to_complete"),
        F.to_date(initiated).alias("initiated_date"),
        week_start(initiated).alias("initiated_week"),
        month_start(initiated).alias("initiated_month"),
    )


def stage_card_transactions(txns: DataFrame) -> DataFrame:
    """Card transactions with sale/refund/approval flags, the Q4 flag and date buckets."""
    created = parse_text_ts("created_at")
    month = F.month(created)
    return txns.select(
        c("id").alias("card_transaction_id"),
        c("organization_id").alias("org_id"),
        parse_text_id("payment_id").alias("payment_id"),
        parse_text_id("invoice_id").alias("invoice_id"),
        parse_text_id("counterparty_id").alias("counterparty_id"),
        parse_text_id("parent_transaction_id").alias("parent_transaction_id"),
        "mcc_id",
        "processor_id",
        "transaction_type",
        "outcome",
        "currency_code",
        "amount",
        "amount_usd",
        "card_brand",
        "card_last4",
        "card_country",
        "card_funding_type",
        "interchange_amount",
        "interchange_rate_bps",
        "platform_fee_amount",
        "net_settlement_amount",
        "risk_score",
        "risk_decision",
        "three_ds_status",
        "avs_result",
        "cvv_result",
        created.alias("created_at"),
        parse_text_ts("settled_at").alias("settled_at"),
        _eq("transaction_type", "sale").alias("is_sale"),
        _eq("transaction_type", "refund").alias("is_refund"),
        _eq("outcome", "approved").alias("is_approved"),
        _eq("outcome", "declined").alias("is_declined"),
        # Peak season is November and December; October is deliberately left out.
        month.isin(11, 12).alias("is_q4"),
        F.to_date(created).alias("txn_date"),
        month_start(created).alias("txn_month"),
    )


def stage_chargebacks(chargebacks: DataFrame) -> DataFrame:
    """Chargebacks with won/lost flags, a financial-loss flag and the received month."""
    received = parse_text_ts("received_at")
    return chargebacks.select(
        c("id").alias("chargeback_id"),
        "card_transaction_id",
        c("organization_id").alias("org_id"),
        parse_text_id("dispute_case_id").alias("dispute_case_id"),
        "counterparty_id",
        "reason_code",
        "reason_category",
        "status",
        "network",
        "dispute_amount",
        "currency_code",
        "won_amount",
        "lost_amount",
        received.alias("received_at"),
        parse_text_ts("respond_by").alias("respond_by"),
        parse_text_ts("responded_at").alias("responded_at"),
        parse_text_ts("resolved_at").alias("resolved_at"),
        _eq("status", "won").alias("merchant_won"),
        c("status").isin("lost", "accepted").alias("merchant_lost"),
        (c("lost_amount") > 0).alias("has_financial_loss"),
        month_start(received).alias("received_month"),
    )


def stage_subscriptions(subs: DataFrame) -> DataFrame:
    """Subscriptions with status flags, migration and grandfathered-pricing flags and start month."""
    started = parse_text_ts("started_at")
    return subs.select(
        c("id").alias("subscription_id"),
        c("organization_id").alias("org_id"),
        "plan_id",
        parse_text_id("upgraded_from_subscription_id").alias("upgraded_from_subscription_id"),
        "status",
        "mrr_usd",
        "arr_usd",
        "discount_percent",
        "auto_renew",
        "renewal_count",
        "cancel_reason",
        "custom_pricing_json",
        started.alias("started_at"),
        parse_text_ts("canceled_at").alias("canceled_at"),
        parse_text_ts("converted_to_paid_at").alias("converted_to_paid_at"),
        parse_text_ts("trial_started_at").alias("trial_started_at"),
        parse_text_ts("trial_ended_at").alias("trial_ended_at"),
        _eq("status", "active").alias("is_active"),
        _eq("status", "canceled").alias("is_canceled"),
        # Presence of the raw text, so an empty id still marks a migration.
        c("upgraded_from_subscription_id").isNotNull().alias("is_migrated"),
        # LIKE pattern: '_' matches any one character, exactly one space after the colon.
        c("custom_pricing_json").like('%"unlimited_usage": true%').alias("is_grandfathered"),
        month_start(started).alias("started_month"),
    )


def stage_health_scores(scores: DataFrame, params: Params) -> DataFrame:
    """Weekly health snapshots with the parsed date and risk flags."""
    return scores.select(
        c("id").alias("health_score_id"),
        c("organization_id").alias("org_id"),
        parse_iso_date("score_date").alias("score_date"),
        "health_score",
        "health_band",
        "churn_risk_score",
        "primary_risk_signal",
        "login_count_7d",
        "login_count_30d",
        "payments_count_30d",
        "payment_volume_30d_usd",
        "support_ticket_count_30d",
        "nps_latest",
        "days_since_last_payment",
        "days_since_last_login",
        _eq("health_band", "red").alias("is_red_band"),
        _eq("primary_risk_signal", "sleeping").alias("is_sleeping"),
        (c("churn_risk_score") >= F.lit(params.high_churn_risk)).alias("is_high_churn_risk"),
        ((c("login_count_30d") < 5) & (c("days_since_last_login") > 14)).alias("shows_login_decline"),
    )


def stage_support_tickets(tickets: DataFrame, params: Params) -> DataFrame:
    """Support tickets with resolution/sentiment flags, the release-spike flag and time buckets."""
    created = parse_text_ts("created_at")
    start = F.lit(params.spike_ticket_start).cast("timestamp")
    end = F.lit(params.spike_ticket_end).cast("timestamp")
    return tickets.select(
        c("id").alias("ticket_id"),
        c("organization_id").alias("org_id"),
        parse_text_id("created_by_user_id").alias("created_by_user_id"),
        parse_text_id("assigned_user_id").alias("assigned_user_id"),
        parse_text_id("linked_release_id").alias("linked_release_id"),
        "channel",
        "subject",
        "category",
        "sub_category",
        "feature_area",
        "priority",
        "status",
        "sentiment",
        "csat_score",
        "message_count",
        "reopened_count",
        "escalated",
        "sla_breached",
        "time_to_first_response_seconds",
        "time_to_resolution_seconds",
        created.alias("created_at"),
        parse_text_ts("first_response_at").alias("first_response_at"),
        parse_text_ts("resolved_at").alias("resolved_at"),
        parse_text_ts("closed_at").alias("closed_at"),
        c("status").isin("resolved", "closed").alias("is_resolved"),
        _eq("sentiment", "negative").alias("is_negative"),
        (created.between(start, end) & _eq("feature_area", params.spike_feature)).alias(
            "is_v418_spike_ticket"
        ),
        week_start(created).alias("ticket_week"),
        month_start(created).alias("ticket_month"),
    )


def campaigns_from_signups(orgs: DataFrame, params: Params) -> DataFrame:
    """Campaign rows built from organizations' signup campaigns.

    Without a campaign catalogue, each distinct non-NULL ``signup_campaign_id`` is a
    campaign: signups (internal organizations included), activations (a parseable
    ``activated_at``) and churn within the churn window from creation.  One
    aggregation shuffled on the campaign id, with map-side partial counts.
    """
    churned = parse_text_ts("churned_at")
    days = whole_days(c("created_at").cast("timestamp"), churned)
    churned_early = (
        _eq("account_status", "churned") & churned.isNotNull() & (days <= params.churn_window_days)
    )
    return (
        orgs.where(c("signup_campaign_id").isNotNull())
        .groupBy(c("signup_campaign_id").alias("campaign_id"))
        .agg(
            F.count(F.lit(1)).alias("signups_count"),
            F.count_if(parse_text_ts("activated_at").isNotNull()).alias("activated_count"),
            F.count_if(churned_early).alias("churned_within_90d_count"),
        )
        .select(
            "campaign_id",
            "signups_count",
            "activated_count",
            "churned_within_90d_count",
            F.try_divide(c("churned_within_90d_count").cast("double"), c("signups_count")).alias(
                "churn_rate_90d"
            ),
            (c("campaign_id") == F.lit(params.bad_fit_campaign_id)).alias("is_bad_fit_campaign"),
        )
    )


def stage_marketing_campaigns(campaigns: DataFrame, params: Params) -> DataFrame:
    """A marketing campaign catalogue with lenient casts, the reported churn rate and the bad-fit flag.

    Input columns: ``id, name, campaign_type, channel, target_segment, utm_source,
    utm_medium, utm_campaign, budget_usd, spend_usd, signups_count, activated_count,
    churned_within_90d_count, cac_usd`` (amounts as decimal text) and
    ``started_at, ended_at`` (date text).  ``churn_rate_90d`` is the rate the source
    reports, unrounded; it is NULL without signups.
    """
    signups = c("signups_count").try_cast("bigint")
    churned = c("churned_within_90d_count").try_cast("bigint")
    return campaigns.select(
        c("id").alias("campaign_id"),
        c("name").alias("campaign_name"),
        "campaign_type",
        "channel",
        "target_segment",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        parse_decimal_text("budget_usd").alias("budget_usd"),
        parse_decimal_text("spend_usd").alias("spend_usd"),
        signups.alias("signups_count"),
        c("activated_count").try_cast("bigint").alias("activated_count"),
        churned.alias("churned_within_90d_count"),
        parse_decimal_text("cac_usd").alias("cac_usd"),
        F.try_divide(churned.cast("double"), signups).alias("churn_rate_90d"),
        parse_iso_date(c("started_at").cast("string")).alias("campaign_start_date"),
        parse_iso_date(c("ended_at").cast("string")).alias("campaign_end_date"),
        (c("id") == F.lit(params.bad_fit_campaign_id)).alias("is_bad_fit_campaign"),
    )


# Documented order of the KYC/KYB onboarding steps.
KYC_STEP_ORDER = ("personal_details", "company_details", "legal_details", "industry")


def stage_kyc_steps(steps: DataFrame) -> DataFrame:
    """KYC/KYB check steps with pass/fail flags, the legal-details flag and the step order.

    Input columns: ``id, kyc_kyb_check_id, user_id (text), step_number, step_name,
    status, failure_reason, duration_seconds, started_at (text), completed_at (text)``.
    """
    order = F.lit(None).cast("int")
    for pos, name in reversed(list(enumerate(KYC_STEP_ORDER, start=1))):
        order = F.when(_eq("step_name", name), F.lit(pos)).otherwise(order)
    return steps.select(
        c("id").alias("step_id"),
        c("kyc_kyb_check_id").alias("check_id"),
        parse_text_id("user_id").alias("user_id"),
        "step_number",
        "step_name",
        "status",
        "failure_reason",
        "duration_seconds",
        parse_text_ts("started_at").alias("started_at"),
        parse_text_ts("completed_at").alias("completed_at"),
        _eq("status", "passed").alias("passed"),
        _eq("status", "failed").alias("failed"),
        _eq("step_name", "legal_details").alias("is_legal_details_step"),
        F.when(c("step_name").isNotNull(), order).alias("step_order"),
    )


def stage_sanctions_screenings(screenings: DataFrame, params: Params) -> DataFrame:
    """Sanctions screenings with outcome flags, the problematic list version flag and month.

    Input columns: ``id, target_type, target_id (text), organization_id,
    reviewer_user_id (text), screening_list_version, outcome, match_score,
    matched_list, review_outcome, caused_payment_delay, delay_seconds,
    screened_at (text), reviewed_at (text)``.  A potential match counts as a false
    positive whatever the later review found.
    """
    screened = parse_text_ts("screened_at")
    return screenings.select(
        c("id").alias("screening_id"),
        "target_type",
        parse_text_id("target_id").alias("target_id"),
        c("organization_id").alias("org_id"),
        parse_text_id("reviewer_user_id").alias("reviewer_user_id"),
        "screening_list_version",
        "outcome",
        "match_score",
        "matched_list",
        "review_outcome",
        "caused_payment_delay",
        "delay_seconds",
        screened.alias("screened_at"),
        parse_text_ts("reviewed_at").alias("reviewed_at"),
        _eq("outcome", "clear").alias("is_clear"),
        _eq("outcome", "potential_match").alias("is_false_positive"),
        _eq("outcome", "confirmed_match").alias("is_true_positive"),
        (c("caused_payment_delay") == F.lit(True)).alias("caused_delay"),
        _eq("screening_list_version", params.problem_list_version).alias("is_problematic_list_version"),
        month_start(screened).alias("screened_month"),
    )
