"""Operators on hand-written rows: flags, tie-breaks, windows, ratios and assertions.

All organizations, payments and tickets below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fintally import Params
from fintally.operators import blocks, marts, staging
from tests.rows import raw, ts

P = Params(as_of=dt.datetime(2026, 8, 1))


def _lookups(spark):
    plans = raw(spark, "plans", [{"id": 1, "tier": "growth", "base_price_usd": 99.0}])
    partners = raw(spark, "partnerships", [{"id": 1, "name": "Bank", "partner_short_code": "BK"}])
    industries = raw(
        spark, "industries",
        [{"id": 1, "name": "Subscription Box / DTC Recurring", "sector": "Retail", "typical_chargeback_rate": 0.01}],
    )
    return plans, partners, industries


def test_organization_flags(spark):
    orgs = raw(spark, "organizations", [
        {"id": 1, "display_name": "[Internal] Ops", "account_status": "active", "created_at": ts("2025-01-01 00:00:00")},
        {"id": 2, "display_name": None, "account_status": " Active", "created_at": ts("2025-01-01 00:00:00")},
        {"id": 3, "display_name": "Acme", "account_status": "churned", "created_at": ts("2025-01-01 23:00:00"),
         "churned_at": "2025-01-03 01:00:00", "signup_campaign_id": 310000017},
        {"id": 4, "display_name": "[internal] lower", "account_status": None, "created_at": ts("2026-07-31 12:00:00")},
    ])
    rows = {r.org_id: r for r in staging.stage_organizations(orgs, P).collect()}
    assert [rows[i].is_customer_org for i in (1, 2, 3, 4)] == [False, None, True, True]
    assert rows[2].is_active is False and rows[4].is_active is None
    assert rows[3].days_as_customer == 1 and rows[3].is_bad_fit_campaign_org is True
    assert rows[4].days_as_customer == 0 and rows[1].is_bad_fit_campaign_org is None


def test_payment_fees_and_screening_flag(spark):
    pay = raw(spark, "payments", [
        {"id": 1, "platform_fee_amount": 5.0, "third_party_fee_amount": "n/a", "sanctions_screening_id": "",
         "initiated_at": ts("2025-01-01 00:59:00"), "completed_at": "2025-01-01 02:58:00", "status": "completed",
         "direction": "OUTBOUND"},
        {"id": 2, "platform_fee_amount": None, "third_party_fee_amount": "1.5", "status": None, "direction": "outbound"},
    ])
    r = {x.payment_id: x for x in staging.stage_payments(pay).collect()}
    assert r[1].gross_profit_usd == 5.0 and r[1].sanctions_screening_id is None and r[1].was_sanctions_screened
    assert r[1].hours_to_complete == 1 and r[1].is_outbound is False
    assert r[2].gross_profit_usd is None and r[2].is_completed is None and r[2].third_party_fee_amount == 1.5


def test_card_fourth_quarter_excludes_october(spark):
    txns = raw(spark, "card_transactions", [
        {"id": 1, "created_at": "2025-10-31 23:59:59"}, {"id": 2, "created_at": "2025-11-01 00:00:00"},
        {"id": 3, "created_at": "nope"},
    ])
    got = {r.card_transaction_id: r.is_q4 for r in staging.stage_card_transactions(txns).collect()}
    assert got == {1: False, 2: True, 3: None}


def test_subscription_migration_and_grandfathering(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "upgraded_from_subscription_id": "", "custom_pricing_json": '{"unlimited_usage":true}'},
        {"id": 2, "upgraded_from_subscription_id": None, "custom_pricing_json": '{"unlimited_usage": true}'},
        {"id": 3, "upgraded_from_subscription_id": "42", "custom_pricing_json": '{"unlimited-usage": true}'},
    ])
    r = {x.subscription_id: x for x in staging.stage_subscriptions(subs).collect()}
    assert (r[1].upgraded_from_subscription_id, r[1].is_migrated, r[1].is_grandfathered) == (None, True, False)
    assert (r[2].is_migrated, r[2].is_grandfathered) == (False, True)
    assert (r[3].upgraded_from_subscription_id, r[3].is_grandfathered) == (42, True)


def test_health_flags_at_boundaries(spark):
    h = raw(spark, "customer_health_scores", [
        {"id": 1, "churn_risk_score": 0.70, "login_count_30d": 4, "days_since_last_login": 14},
        {"id": 2, "churn_risk_score": None, "login_count_30d": 4, "days_since_last_login": 15},
        {"id": 3, "login_count_30d": None, "days_since_last_login": 3},
    ])
    r = {x.health_score_id: x for x in staging.stage_health_scores(h, P).collect()}
    assert (r[1].is_high_churn_risk, r[1].shows_login_decline) == (True, False)
    assert (r[2].is_high_churn_risk, r[2].shows_login_decline) == (None, True)
    assert r[3].shows_login_decline is False


def test_ticket_spike_flags_and_week_window(spark):
    t = raw(spark, "support_tickets", [
        {"id": 1, "feature_area": "ocr_upload", "created_at": "2025-08-25 00:00:00"},
        {"id": 2, "feature_area": "ocr_upload", "created_at": "2025-08-25 00:00:01"},
        {"id": 3, "feature_area": "ocr_upload", "created_at": "2025-08-16 10:00:00", "linked_release_id": "520000018"},
        {"id": 4, "feature_area": "ocr_upload", "created_at": "2025-08-17 10:00:00", "linked_release_id": "520000018.0"},
    ])
    st = staging.stage_support_tickets(t, P)
    flags = {r.ticket_id: r.is_v418_spike_ticket for r in st.collect()}
    assert flags == {1: True, 2: False, 3: True, 4: True}
    weeks = {r.ticket_week: r for r in marts.support_tickets_by_feature_week(st, P).collect()}
    assert weeks[dt.date(2025, 8, 10)].in_spike_window is False
    assert weeks[dt.date(2025, 8, 17)].in_spike_window is True
    assert weeks[dt.date(2025, 8, 10)].linked_to_v418 == 1
    assert sum(r.ticket_count for r in weeks.values()) == 4


def test_latest_subscription_prefers_live_then_newest_then_larger_id(spark):
    subs = staging.stage_subscriptions(raw(spark, "subscriptions", [
        {"id": 1, "organization_id": 7, "status": "active", "started_at": "2024-01-01 00:00:00", "mrr_usd": 10.0},
        {"id": 2, "organization_id": 7, "status": "canceled", "started_at": "2025-01-01 00:00:00", "mrr_usd": 99.0},
        {"id": 3, "organization_id": 8, "status": "active", "started_at": "2024-01-01 00:00:00", "mrr_usd": 1.0},
        {"id": 4, "organization_id": 8, "status": "past_due", "started_at": "2024-01-01 00:00:00", "mrr_usd": 2.0},
        {"id": 5, "organization_id": 8, "status": "active", "started_at": "junk", "mrr_usd": 3.0},
        {"id": 6, "organization_id": None, "status": "active", "started_at": "2026-01-01 00:00:00"},
    ]))
    got = {r.org_id: r.subscription_id for r in blocks.latest_subscription(subs).collect()}
    assert got == {7: 1, 8: 4}


def test_org_summary_defaults_without_subscription_or_health(spark):
    plans, partners, industries = _lookups(spark)
    orgs = staging.stage_organizations(raw(spark, "organizations", [
        {"id": 1, "display_name": "Acme", "current_plan_id": 1, "partner_id": 99, "created_at": ts("2025-03-15 00:00:00")},
    ]), P)
    empty_subs = staging.stage_subscriptions(raw(spark, "subscriptions", []))
    empty_health = staging.stage_health_scores(raw(spark, "customer_health_scores", []), P)
    (row,) = marts.org_summary(orgs, plans, partners, industries, empty_subs, empty_health).collect()
    assert (row.mrr_usd, row.arr_usd, row.is_migrated_plan, row.health_score) == (0.0, 0.0, None, None)
    assert row.plan_tier == "growth" and row.partner_name is None
    assert row.org_created_month == dt.date(2025, 3, 1)


def test_campaign_churn_window_and_empty_campaign(spark):
    summary = spark.createDataFrame(
        [(1, "churned", 10.0, ts("2025-01-01 00:00:00"), ts("2025-04-01 23:00:00")),
         (2, "churned", 20.0, ts("2025-01-01 00:00:00"), ts("2025-04-02 00:00:00")),
         (3, "active", 30.0, ts("2025-01-01 00:00:00"), None)],
        "org_id bigint, account_status string, mrr_usd double, org_created_at timestamp, churned_at timestamp",
    )
    attributions = spark.createDataFrame([(1, 100), (2, 100), (3, 100), (4, 100)], "organization_id bigint, marketing_campaign_id bigint")
    campaigns = spark.createDataFrame([(100, False), (200, False)], "campaign_id bigint, is_bad_fit_campaign boolean")
    r = {x.campaign_id: x for x in marts.campaign_cohort_churn(campaigns, attributions, summary, P).collect()}
    assert (r[100].attributed_orgs, r[100].activated_orgs, r[100].churned_within_90d) == (4, 3, 1)
    assert r[100].churn_rate_90d == 0.25 and r[100].avg_org_mrr_usd == 20.0
    assert (r[200].attributed_orgs, r[200].churn_rate_90d, r[200].avg_org_mrr_usd) == (0, None, None)


def test_chargebacks_in_month_without_sales_are_dropped(spark):
    _, _, industries = _lookups(spark)
    orgs = raw(spark, "organizations", [{"id": 1, "industry_id": 1}])
    sales = [{"id": i, "organization_id": 1, "transaction_type": "sale", "outcome": "approved",
              "amount_usd": 10.0, "created_at": "2025-01-10 00:00:00"} for i in range(4)]
    txns = staging.stage_card_transactions(raw(spark, "card_transactions", sales))
    cbs = staging.stage_chargebacks(raw(spark, "chargebacks", [
        {"id": 1, "card_transaction_id": 0, "organization_id": 1, "received_at": "2025-01-20 00:00:00", "dispute_amount": 10.0},
        {"id": 2, "card_transaction_id": 1, "organization_id": 1, "received_at": "2025-02-20 00:00:00", "dispute_amount": 10.0},
    ]))
    (row,) = marts.chargeback_rate_by_industry_month(txns, cbs, orgs, industries, P).collect()
    assert (row.txn_month, row.approved_sale_count, row.chargeback_count) == (dt.date(2025, 1, 1), 4, 1)
    assert row.chargeback_rate == 0.25 and row.cb_rate_vs_baseline == 0.24 and row.lost_amount_usd == 0.0
    assert row.is_subscription_box is True


def test_interchange_counts_declined_sales(spark):
    plans, partners, _ = _lookups(spark)
    processors = raw(spark, "processors", [{"id": 1, "name": "Helios Acquiring"}])
    mcc = raw(spark, "mcc_codes", [{"id": 5, "category": "food", "risk_band": "low"}, {"id": 6, "category": "food", "risk_band": "high"}])
    orgs = raw(spark, "organizations", [{"id": 1, "current_plan_id": 1}])
    txns = staging.stage_card_transactions(raw(spark, "card_transactions", [
        {"id": 1, "organization_id": 1, "processor_id": 1, "mcc_id": 5, "transaction_type": "sale", "outcome": "approved",
         "amount_usd": 100.0, "interchange_amount": 2.0, "interchange_rate_bps": 200.0, "created_at": "2025-05-01 00:00:00"},
        {"id": 2, "organization_id": 1, "processor_id": 1, "mcc_id": 5, "transaction_type": "sale", "outcome": "declined",
         "amount_usd": 100.0, "interchange_amount": 0.0, "interchange_rate_bps": None, "created_at": "2025-05-02 00:00:00"},
        {"id": 3, "organization_id": 1, "processor_id": 1, "mcc_id": 6, "transaction_type": "sale", "outcome": "approved",
         "amount_usd": 50.0, "created_at": "2025-05-02 00:00:00"},
    ]))
    out = marts.card_interchange_by_processor_month(txns, processors, mcc, orgs, plans, partners, P).collect()
    assert len(out) == 2 and len({r.processor_month_key for r in out}) == 1
    low = next(r for r in out if r.mcc_risk_band == "low")
    assert (low.txn_count, low.volume_usd, low.decline_rate, low.avg_interchange_bps) == (2, 200.0, 0.5, 200.0)
    assert low.helios_volume_share == 1.0 and low.effective_interchange_rate == 0.01


def test_kyc_outcomes_take_alphabetical_reason_and_count_attempts(spark):
    checks = spark.createDataFrame([(1, 50)], "id bigint, organization_id bigint")
    steps = spark.createDataFrame(
        [(1, 1, "legal_details", "failed", "z"), (2, 1, "legal_details", "failed", "a"),
         (3, 1, "legal_details", "passed", None), (4, 1, "personal_details", "passed", None)],
        "id bigint, kyc_kyb_check_id bigint, step_name string, status string, failure_reason string",
    )
    for col, typ in (("user_id", "string"), ("step_number", "bigint"), ("duration_seconds", "bigint"),
                     ("started_at", "string"), ("completed_at", "string")):
        steps = steps.withColumn(col, F.lit(None).cast(typ))
    (r,) = blocks.kyc_step_outcomes(checks, staging.stage_kyc_steps(steps)).collect()
    assert (r.org_id, r.passed_legal_details, r.legal_details_failure_reason, r.legal_details_attempts) == (50, 1, "a", 3)
    assert (r.passed_personal_details, r.passed_industry) == (1, 0)


def test_activation_funnel_maturity_and_missing_sides(spark):
    summary = spark.createDataFrame(
        [(1, ts("2026-07-02 00:00:00")), (2, ts("2026-07-03 00:00:00"))], "org_id bigint, org_created_at timestamp"
    )
    for col, typ in (("legal_name", "string"), ("account_status", "string"), ("signup_source", "string"),
                     ("plan_tier", "string"), ("partner_short_code", "string"), ("is_bad_fit_campaign_org", "boolean"),
                     ("activated_at", "timestamp")):
        summary = summary.withColumn(col, F.lit(None).cast(typ))
    kyc = spark.createDataFrame([], "org_id bigint, passed_legal_details int, legal_details_attempts bigint")
    pm = spark.createDataFrame([], "org_id bigint, first_pm_added_at timestamp")
    first = spark.createDataFrame([(1, ts("2026-07-05 00:00:00"), None)], "org_id bigint, first_payment_initiated_at timestamp, first_payment_completed_at timestamp")
    kyc = kyc.withColumn("passed_personal_details", F.lit(None).cast("int")).withColumn(
        "passed_company_details", F.lit(None).cast("int")).withColumn("passed_industry", F.lit(None).cast("int")).withColumn(
        "legal_details_failure_reason", F.lit(None).cast("string"))
    rows = marts.activation_funnel(summary, kyc, pm, first, P).collect()
    assert [r.org_id for r in rows] == [1]
    assert rows[0].completed_first_payment is False and rows[0].had_legal_details_retry is None


def test_current_state_prefers_latest_completion(spark, tmp_path):
    pay = raw(spark, "payments", [
        {"id": 1, "status": "processing", "completed_at": None, "amount_usd": 5.0},
        {"id": 1, "status": "completed", "completed_at": "2025-01-02 00:00:00", "amount_usd": 5.0},
        {"id": 1, "status": "completed", "completed_at": "junk", "amount_usd": 5.0},
        {"id": 2, "status": "processing", "completed_at": None},
        {"id": 2, "status": "processing", "completed_at": None},
    ])
    from fintally.plans.jobs import merge_payments

    got = {r.id: r for r in merge_payments(pay, str(tmp_path / "payments")).collect()}
    assert (got[1].status, got[1].completed_at, got[1].deliveries) == ("completed", dt.datetime(2025, 1, 2), 3)
    assert (got[2].status, got[2].deliveries) == ("processing", 2)


def test_last_touch_attribution_keeps_newest_last_touch(spark):
    touches = spark.createDataFrame(
        [(1, 10, ts("2025-01-01 00:00:00"), "last_touch"), (1, 11, ts("2025-02-01 00:00:00"), "last_touch"),
         (1, 12, ts("2025-03-01 00:00:00"), "first_touch"), (2, 20, None, "last_touch"),
         (2, 21, ts("2024-01-01 00:00:00"), "last_touch"), (3, 30, ts("2025-01-01 00:00:00"), "last_touch"),
         (3, 31, ts("2025-01-01 00:00:00"), "last_touch")],
        "organization_id bigint, marketing_campaign_id bigint, touchpoint_at timestamp, attribution_model string",
    )
    got = {r.organization_id: r.marketing_campaign_id for r in blocks.last_touch_attribution(touches).collect()}
    assert got == {1: 11, 2: 21, 3: 31}


def test_marketing_campaign_staging_and_cohort_cost(spark):
    campaigns = spark.createDataFrame(
        [(310000017, "Spring", "paid_social", "meta", "1000.5", "40", "10", "2025-03-01"),
         (5, "Zero", "referral", "email", "0", "0", "0", "2025-02-30")],
        "id bigint, name string, campaign_type string, channel string, spend_usd string, signups_count string, "
        "churned_within_90d_count string, started_at string",
    )
    for col in ("target_segment", "utm_source", "utm_medium", "utm_campaign", "budget_usd", "activated_count",
                "cac_usd", "ended_at"):
        campaigns = campaigns.withColumn(col, F.lit(None).cast("string"))
    staged = {r.campaign_id: r for r in staging.stage_marketing_campaigns(campaigns, P).collect()}
    assert staged[310000017].churn_rate_90d == 0.25 and staged[310000017].is_bad_fit_campaign
    assert staged[5].churn_rate_90d is None and staged[5].campaign_start_date is None
    summary = spark.createDataFrame(
        [(1, "active", 10.0, ts("2025-01-01 00:00:00"), None), (2, "trial", 0.0, ts("2025-01-01 00:00:00"), None)],
        "org_id bigint, account_status string, mrr_usd double, org_created_at timestamp, churned_at timestamp",
    )
    attributions = spark.createDataFrame([(1, 310000017), (2, 310000017)], "organization_id bigint, marketing_campaign_id bigint")
    stg = staging.stage_marketing_campaigns(campaigns, P)
    (row,) = marts.campaign_cohort_churn(
        stg.where("campaign_id = 310000017"), attributions, summary, P,
        campaign_columns=("campaign_name", "channel", "spend_usd", "is_bad_fit_campaign"),
    ).collect()
    assert (row.attributed_orgs, row.activated_orgs, row.cac_usd) == (2, 1, 1000.5)


def test_sanctions_screening_flags(spark):
    screenings = spark.createDataFrame(
        [(1, "potential_match", "v2026.03", True, "2026-03-02 10:00:00", "7"),
         (2, "clear", "v2026.02", None, "bad", ""),
         (3, None, None, False, None, None)],
        "id bigint, outcome string, screening_list_version string, caused_payment_delay boolean, screened_at string, target_id string",
    )
    for col, typ in (("target_type", "string"), ("organization_id", "bigint"), ("reviewer_user_id", "string"),
                     ("match_score", "double"), ("matched_list", "string"), ("review_outcome", "string"),
                     ("delay_seconds", "bigint"), ("reviewed_at", "string")):
        screenings = screenings.withColumn(col, F.lit(None).cast(typ))
    got = {r.screening_id: r for r in staging.stage_sanctions_screenings(screenings, P).collect()}
    assert (got[1].is_false_positive, got[1].is_problematic_list_version, got[1].caused_delay) == (True, True, True)
    assert got[1].screened_month == dt.date(2026, 3, 1) and got[1].target_id == 7
    assert (got[2].is_clear, got[2].caused_delay, got[2].screened_month, got[2].target_id) == (True, None, None, None)
    assert (got[3].is_clear, got[3].is_problematic_list_version) == (None, None)
