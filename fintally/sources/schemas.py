"""Declared schemas of the raw tables as the nightly jobs receive them.

Ids and times that some upstream systems deliver as text are declared as strings
here and parsed leniently in staging; columns declared typed must arrive typed.
Reading with a declared schema (instead of inferring it) keeps every run's plan the
same and makes a changed upstream type fail loudly at the scan.
"""

from __future__ import annotations


# DDL text; Spark parses it when a reader is built, so no session is needed at import.
SOURCE_SCHEMAS: dict[str, str] = {
    "industries": "id bigint, name string, sector string, typical_chargeback_rate double",
    "plans": "id bigint, tier string, base_price_usd double, included_payments_count bigint",
    "partnerships": "id bigint, name string, partner_short_code string, partnership_type string",
    "processors": "id bigint, name string, processor_type string",
    "mcc_codes": "id bigint, category string, risk_band string",
    "organizations": (
        "id bigint, legal_name string, display_name string, partner_id bigint, "
        "current_plan_id bigint, industry_id bigint, country_id bigint, account_status string, "
        "signup_source string, signup_campaign_id bigint, city string, state_or_region string, "
        "default_currency_code string, nps_score_latest bigint, churn_reason string, "
        "internal_notes string, created_at timestamp, activated_at string, trial_ended_at string, "
        "churned_at string, deleted_at string"
    ),
    "card_transactions": (
        "id bigint, organization_id bigint, payment_id string, invoice_id string, "
        "counterparty_id string, mcc_id bigint, processor_id bigint, parent_transaction_id string, "
        "transaction_type string, outcome string, currency_code string, amount double, "
        "amount_usd double, card_brand string, card_last4 string, card_country string, "
        "card_funding_type string, interchange_amount double, interchange_rate_bps double, "
        "platform_fee_amount double, net_settlement_amount double, risk_score double, "
        "risk_decision string, three_ds_status string, avs_result string, cvv_result string, "
        "created_at string, settled_at string"
    ),
    "chargebacks": (
        "id bigint, card_transaction_id bigint, organization_id bigint, counterparty_id string, "
        "dispute_case_id string, reason_code string, reason_category string, status string, "
        "network string, dispute_amount double, currency_code string, won_amount double, "
        "lost_amount double, received_at string, respond_by string, responded_at string, "
        "resolved_at string"
    ),
    "payments": (
        "id bigint, organization_id bigint, counterparty_id bigint, payment_method_id bigint, "
        "delivery_method_id bigint, processor_id string, created_by_user_id string, "
        "approved_by_user_id string, sanctions_screening_id string, direction string, "
        "status string, currency_code string, amount double, amount_usd double, "
        "platform_fee_amount double, third_party_fee_amount string, memo string, "
        "risk_review_required boolean, risk_decision string, initiated_at timestamp, "
        "completed_at string, failed_at string, scheduled_for string"
    ),
    "subscriptions": (
        "id bigint, organization_id bigint, plan_id bigint, upgraded_from_subscription_id string, "
        "status string, mrr_usd double, arr_usd double, discount_percent double, "
        "auto_renew boolean, renewal_count bigint, cancel_reason string, "
        "custom_pricing_json string, started_at string, canceled_at string, "
        "converted_to_paid_at string, trial_started_at string, trial_ended_at string"
    ),
    "customer_health_scores": (
        "id bigint, organization_id bigint, score_date string, health_score double, "
        "health_band string, churn_risk_score double, primary_risk_signal string, "
        "login_count_7d bigint, login_count_30d bigint, payments_count_30d bigint, "
        "payment_volume_30d_usd double, support_ticket_count_30d bigint, nps_latest bigint, "
        "days_since_last_payment bigint, days_since_last_login bigint"
    ),
    "support_tickets": (
        "id bigint, organization_id bigint, created_by_user_id string, assigned_user_id string, "
        "linked_release_id string, channel string, subject string, category string, "
        "sub_category string, feature_area string, priority string, status string, "
        "sentiment string, csat_score bigint, message_count bigint, reopened_count bigint, "
        "escalated boolean, time_to_first_response_seconds bigint, "
        "time_to_resolution_seconds bigint, sla_breached boolean, created_at string, "
        "first_response_at string, resolved_at string, closed_at string"
    ),
    "kyc_kyb_checks": (
        "id bigint, organization_id bigint, check_type string, status string, started_at string, completed_at string"
    ),
    "kyc_kyb_check_steps": (
        "id bigint, kyc_kyb_check_id bigint, user_id string, step_number bigint, step_name string, "
        "status string, failure_reason string, duration_seconds bigint, started_at string, completed_at string"
    ),
    "marketing_campaigns": (
        "id bigint, name string, campaign_type string, channel string, target_segment string, utm_source string, "
        "utm_medium string, utm_campaign string, budget_usd string, spend_usd string, signups_count string, "
        "activated_count string, churned_within_90d_count string, cac_usd string, started_at string, ended_at string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "subscription_usage": (
        "id bigint, organization_id bigint, usage_month string, active_users bigint, login_count bigint, "
        "payments_count bigint, features_used bigint"
    ),
}

# Small reference tables whose size does not grow with the business.
LOOKUP_TABLES = ("industries", "plans", "partnerships", "processors", "mcc_codes")
