"""Reference SQL for the jobs, written independently for DuckDB.

Each entry states what one job returns as plain SQL over the raw tables, registered
as views under their own names.  The test suite runs both and compares the results;
where the SQL and the job disagree, one of them misreads the definition.  Text
parsing, weeks, elapsed time and rounding are spelled out with DuckDB's own
functions rather than shared with the Spark code.
"""

from __future__ import annotations

import datetime as dt

from fintally.config import Params

_P = Params()


def _ts(x: str) -> str:
    """Text timestamp: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS[.fraction]Z', else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z') "
        f"THEN try_strptime(substr({x}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds("
        f"CAST(substr(rpad(regexp_extract({x}, '\\.([0-9]+)Z$', 1), 6, '0'), 1, 6) AS BIGINT)) END)"
    )


def _tsz(x: str) -> str:
    """A typed UTC timestamp column as a naive UTC timestamp."""
    return f"timezone('UTC', {x})"


def _id(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END)"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def _month(t: str) -> str:
    return f"CAST(date_trunc('month', {t}) AS DATE)"


def _week(t: str) -> str:
    # DuckDB's dayofweek is 0 on Sunday; weeks start on Sunday.
    return f"(CAST({t} AS DATE) - CAST(dayofweek(CAST({t} AS DATE)) AS INTEGER))"


def _days(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _hours(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 3600000000.0) AS BIGINT)"


def _ratio(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0))"


def _key(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '_dbt_utils_surrogate_key_null_')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _as_of(as_of: dt.datetime) -> str:
    return f"TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}'"


def staged_organizations(as_of: dt.datetime) -> str:
    created = _tsz("created_at")
    return f"""
SELECT id AS org_id, legal_name, display_name, partner_id, current_plan_id, industry_id,
       account_status, signup_campaign_id, {created} AS org_created_at,
       {_ts('activated_at')} AS activated_at, {_ts('trial_ended_at')} AS trial_ended_at,
       {_ts('churned_at')} AS churned_at, {_ts('deleted_at')} AS deleted_at,
       NOT starts_with(display_name, '[Internal]') AS is_customer_org,
       account_status = 'churned' AS is_churned, account_status = 'active' AS is_active,
       account_status = 'kyc_stalled' AS is_kyc_stalled,
       {_days(created, f"coalesce({_ts('churned_at')}, {_as_of(as_of)})")} AS days_as_customer,
       signup_campaign_id = {_P.bad_fit_campaign_id} AS is_bad_fit_campaign_org
FROM organizations"""


STAGED_PAYMENTS = f"""
SELECT id AS payment_id, organization_id AS org_id, {_id('processor_id')} AS processor_id,
       {_id('sanctions_screening_id')} AS sanctions_screening_id, direction, status, amount_usd,
       platform_fee_amount, {_dec('third_party_fee_amount')} AS third_party_fee_amount,
       {_tsz('initiated_at')} AS initiated_at, {_ts('completed_at')} AS completed_at,
       platform_fee_amount - coalesce({_dec('third_party_fee_amount')}, 0) AS gross_profit_usd,
       status = 'completed' AS is_completed, status IN ('failed', 'returned') AS is_failed,
       direction = 'outbound' AS is_outbound, direction = 'inbound' AS is_inbound,
       sanctions_screening_id IS NOT NULL AS was_sanctions_screened,
       {_hours(_tsz('initiated_at'), _ts('completed_at'))} AS hours_to_complete,
       CAST({_tsz('initiated_at')} AS DATE) AS initiated_date,
       {_week(_tsz('initiated_at'))} AS initiated_week,
       {_month(_tsz('initiated_at'))} AS initiated_month
FROM payments"""

STAGED_CARD_TRANSACTIONS = f"""
SELECT id AS card_transaction_id, organization_id AS org_id, {_id('payment_id')} AS payment_id,
       mcc_id, processor_id, transaction_type, outcome, amount_usd, interchange_amount,
       interchange_rate_bps, risk_score, {_ts('created_at')} AS created_at,
       {_ts('settled_at')} AS settled_at,
       transaction_type = 'sale' AS is_sale, transaction_type = 'refund' AS is_refund,
       outcome = 'approved' AS is_approved, outcome = 'declined' AS is_declined,
       month({_ts('created_at')}) IN (11, 12) AS is_q4,
       CAST({_ts('created_at')} AS DATE) AS txn_date, {_month(_ts('created_at'))} AS txn_month
FROM card_transactions"""

STAGED_CHARGEBACKS = f"""
SELECT id AS chargeback_id, card_transaction_id, organization_id AS org_id, reason_category,
       status, dispute_amount, won_amount, lost_amount, {_ts('received_at')} AS received_at,
       {_ts('resolved_at')} AS resolved_at, status = 'won' AS merchant_won,
       status IN ('lost', 'accepted') AS merchant_lost, lost_amount > 0 AS has_financial_loss,
       {_month(_ts('received_at'))} AS received_month
FROM chargebacks"""

STAGED_SUBSCRIPTIONS = f"""
SELECT id AS subscription_id, organization_id AS org_id, plan_id,
       {_id('upgraded_from_subscription_id')} AS upgraded_from_subscription_id, status, mrr_usd,
       arr_usd, custom_pricing_json, {_ts('started_at')} AS started_at,
       {_ts('canceled_at')} AS canceled_at, status = 'active' AS is_active,
       status = 'canceled' AS is_canceled,
       upgraded_from_subscription_id IS NOT NULL AS is_migrated,
       custom_pricing_json LIKE '%"unlimited_usage": true%' AS is_grandfathered,
       {_month(_ts('started_at'))} AS started_month
FROM subscriptions"""

STAGED_HEALTH_SCORES = f"""
SELECT id AS health_score_id, organization_id AS org_id, {_date('score_date')} AS score_date,
       health_score, health_band, churn_risk_score, primary_risk_signal, login_count_30d,
       days_since_last_login, health_band = 'red' AS is_red_band,
       primary_risk_signal = 'sleeping' AS is_sleeping,
       churn_risk_score >= 0.70 AS is_high_churn_risk,
       login_count_30d < 5 AND days_since_last_login > 14 AS shows_login_decline
FROM customer_health_scores"""

STAGED_SUPPORT_TICKETS = f"""
SELECT id AS ticket_id, organization_id AS org_id, {_id('linked_release_id')} AS linked_release_id,
       channel, category, sub_category, feature_area, priority, status, sentiment, csat_score,
       escalated, sla_breached, time_to_resolution_seconds, {_ts('created_at')} AS created_at,
       {_ts('resolved_at')} AS resolved_at, status IN ('resolved', 'closed') AS is_resolved,
       sentiment = 'negative' AS is_negative,
       {_ts('created_at')} BETWEEN TIMESTAMP '2025-08-15 00:00:00' AND TIMESTAMP '2025-08-25 00:00:00'
           AND feature_area = 'ocr_upload' AS is_v418_spike_ticket,
       {_week(_ts('created_at'))} AS ticket_week, {_month(_ts('created_at'))} AS ticket_month
FROM support_tickets"""

STAGED_CAMPAIGNS = f"""
SELECT signup_campaign_id AS campaign_id, count(*) AS signups_count,
       count(*) FILTER (WHERE {_ts('activated_at')} IS NOT NULL) AS activated_count,
       count(*) FILTER (WHERE account_status = 'churned' AND {_ts('churned_at')} IS NOT NULL
                          AND {_days(_tsz('created_at'), _ts('churned_at'))} <= 90) AS churned_within_90d_count,
       CAST(count(*) FILTER (WHERE account_status = 'churned' AND {_ts('churned_at')} IS NOT NULL
                          AND {_days(_tsz('created_at'), _ts('churned_at'))} <= 90) AS DOUBLE) / count(*) AS churn_rate_90d,
       signup_campaign_id = {_P.bad_fit_campaign_id} AS is_bad_fit_campaign
FROM organizations WHERE signup_campaign_id IS NOT NULL GROUP BY signup_campaign_id"""

LATEST_SUBSCRIPTION = f"""
SELECT org_id, subscription_id, plan_id, status, mrr_usd, arr_usd, started_at FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY started_at DESC NULLS LAST, subscription_id DESC) AS rn
  FROM ({STAGED_SUBSCRIPTIONS}) s WHERE status IN ('active', 'past_due') AND org_id IS NOT NULL
) WHERE rn = 1"""

LATEST_HEALTH = f"""
SELECT org_id, health_score_id, score_date, health_score, health_band, churn_risk_score,
       primary_risk_signal, login_count_30d, days_since_last_login FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY score_date DESC NULLS LAST, health_score_id DESC) AS rn
  FROM ({STAGED_HEALTH_SCORES}) h WHERE org_id IS NOT NULL
) WHERE rn = 1"""

LAST_TOUCH_ATTRIBUTION = """
SELECT id AS organization_id, signup_campaign_id AS marketing_campaign_id
FROM organizations WHERE signup_campaign_id IS NOT NULL"""

FIRST_PAYMENT_METHOD = f"""
SELECT organization_id AS org_id, min({_tsz('initiated_at')}) AS first_pm_used_at
FROM payments WHERE payment_method_id IS NOT NULL GROUP BY organization_id"""

FIRST_OUTBOUND_PAYMENT = f"""
SELECT organization_id AS org_id, min({_tsz('initiated_at')}) AS first_payment_initiated_at,
       min(CASE WHEN status = 'completed' THEN {_ts('completed_at')} END) AS first_payment_completed_at
FROM payments WHERE direction = 'outbound' GROUP BY organization_id"""

MONTHLY_APPROVED_SALES = f"""
SELECT {_month(_ts('t.created_at'))} AS txn_month, o.industry_id, count(*) AS approved_sale_count,
       sum(t.amount_usd) AS sale_volume_usd
FROM card_transactions t JOIN organizations o ON t.organization_id = o.id
JOIN industries i ON o.industry_id = i.id
WHERE t.transaction_type = 'sale' AND t.outcome = 'approved'
GROUP BY 1, 2"""

MONTHLY_CHARGEBACKS = f"""
SELECT {_month(_ts('c.received_at'))} AS cb_month, o.industry_id, count(*) AS chargeback_count,
       sum(c.dispute_amount) AS disputed_amount_usd, sum(c.lost_amount) AS lost_amount_usd
FROM chargebacks c JOIN organizations o ON c.organization_id = o.id
GROUP BY 1, 2"""


def org_summary(as_of: dt.datetime) -> str:
    return f"""
WITH o AS ({staged_organizations(as_of)}),
org_extra AS (SELECT id, signup_source, city, state_or_region, default_currency_code,
                     nps_score_latest, churn_reason FROM organizations),
sub AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY started_at DESC NULLS LAST, subscription_id DESC) AS rn
  FROM ({STAGED_SUBSCRIPTIONS}) s WHERE status IN ('active', 'past_due') AND org_id IS NOT NULL) WHERE rn = 1),
h AS (SELECT * FROM (
  SELECT hs.*, c.login_count_7d, c.payments_count_30d, c.payment_volume_30d_usd,
         row_number() OVER (PARTITION BY hs.org_id ORDER BY hs.score_date DESC NULLS LAST, hs.health_score_id DESC) AS rn
  FROM ({STAGED_HEALTH_SCORES}) hs
  JOIN (SELECT DISTINCT id, login_count_7d, payments_count_30d, payment_volume_30d_usd FROM customer_health_scores) c
    ON c.id = hs.health_score_id
  WHERE hs.org_id IS NOT NULL) WHERE rn = 1)
SELECT o.org_id, o.legal_name, o.display_name, o.account_status, e.signup_source, e.city,
       e.state_or_region, e.default_currency_code, e.nps_score_latest, e.churn_reason,
       o.is_churned, o.is_active, o.is_kyc_stalled, o.days_as_customer, o.is_bad_fit_campaign_org,
       p.tier AS plan_tier, p.base_price_usd AS plan_base_price_usd, p.included_payments_count,
       coalesce(sub.mrr_usd, 0) AS mrr_usd, coalesce(sub.arr_usd, 0) AS arr_usd,
       sub.is_migrated AS is_migrated_plan, sub.is_grandfathered,
       pa.name AS partner_name, pa.partner_short_code, pa.partnership_type,
       i.name AS industry_name, i.sector AS industry_sector, i.typical_chargeback_rate AS industry_typical_cb_rate,
       o.org_created_at, o.activated_at, o.trial_ended_at, o.churned_at,
       {_month('o.org_created_at')} AS org_created_month,
       h.score_date AS health_score_date, h.health_score, h.health_band, h.churn_risk_score,
       h.primary_risk_signal, h.login_count_30d, h.payments_count_30d, h.payment_volume_30d_usd,
       h.is_sleeping, h.is_high_churn_risk, h.shows_login_decline
FROM o JOIN org_extra e ON e.id = o.org_id
LEFT JOIN plans p ON p.id = o.current_plan_id
LEFT JOIN partnerships pa ON pa.id = o.partner_id
LEFT JOIN industries i ON i.id = o.industry_id
LEFT JOIN sub ON sub.org_id = o.org_id
LEFT JOIN h ON h.org_id = o.org_id
WHERE o.is_customer_org"""


def campaign_cohort_churn(as_of: dt.datetime) -> str:
    return f"""
WITH s AS ({org_summary(as_of)}),
a AS (SELECT id AS organization_id, signup_campaign_id AS campaign_id FROM organizations
      WHERE signup_campaign_id IS NOT NULL)
SELECT a.campaign_id, a.campaign_id = {_P.bad_fit_campaign_id} AS is_bad_fit_campaign,
       count(DISTINCT a.organization_id) AS attributed_orgs,
       count(*) FILTER (WHERE s.account_status IN ('active', 'past_due', 'churned', 'suspended')) AS activated_orgs,
       count(*) FILTER (WHERE s.account_status = 'churned') AS churned_orgs,
       count(*) FILTER (WHERE s.account_status = 'churned'
                          AND {_days('s.org_created_at', 's.churned_at')} <= 90) AS churned_within_90d,
       round({_ratio("count(*) FILTER (WHERE s.account_status = 'churned' AND " + _days('s.org_created_at', 's.churned_at') + " <= 90)", 'count(DISTINCT a.organization_id)')}, 4) AS churn_rate_90d,
       round(avg(s.mrr_usd), 2) AS avg_org_mrr_usd
FROM a LEFT JOIN s ON s.org_id = a.organization_id
GROUP BY a.campaign_id"""


CHARGEBACK_RATE_BY_INDUSTRY_MONTH = f"""
WITH sales AS ({MONTHLY_APPROVED_SALES}), cb AS ({MONTHLY_CHARGEBACKS}),
j AS (
  SELECT s.txn_month, i.name AS industry_name, i.sector, i.typical_chargeback_rate AS industry_baseline_cb_rate,
         s.approved_sale_count, s.sale_volume_usd,
         coalesce(cb.chargeback_count, 0) AS chargeback_count,
         coalesce(cb.disputed_amount_usd, 0) AS disputed_amount_usd,
         coalesce(cb.lost_amount_usd, 0) AS lost_amount_usd
  FROM sales s JOIN industries i ON i.id = s.industry_id
  LEFT JOIN cb ON cb.cb_month = s.txn_month AND cb.industry_id = s.industry_id)
SELECT {_key('industry_name', 'txn_month')} AS industry_month_key, txn_month, industry_name, sector,
       industry_baseline_cb_rate, approved_sale_count, sale_volume_usd, chargeback_count,
       disputed_amount_usd, lost_amount_usd,
       round({_ratio('chargeback_count', 'approved_sale_count')}, 6) AS chargeback_rate,
       round({_ratio('chargeback_count', 'approved_sale_count')} - industry_baseline_cb_rate, 6) AS cb_rate_vs_baseline,
       industry_name = 'Subscription Box / DTC Recurring' AS is_subscription_box
FROM j"""

CARD_INTERCHANGE_BY_PROCESSOR_MONTH = f"""
WITH t AS (
  SELECT {_month(_ts('t.created_at'))} AS txn_month, p.name AS processor_name, p.processor_type,
         m.category AS mcc_category, m.risk_band AS mcc_risk_band, pl.tier AS plan_tier,
         pa.partner_short_code, t.amount_usd, t.interchange_amount, t.interchange_rate_bps,
         t.risk_score, t.outcome
  FROM card_transactions t
  JOIN processors p ON p.id = t.processor_id
  JOIN organizations o ON o.id = t.organization_id
  LEFT JOIN mcc_codes m ON m.id = t.mcc_id
  LEFT JOIN plans pl ON pl.id = o.current_plan_id
  LEFT JOIN partnerships pa ON pa.id = o.partner_id
  WHERE t.transaction_type = 'sale')
SELECT {_key('txn_month', 'processor_name', 'mcc_category', 'plan_tier', 'partner_short_code')} AS processor_month_key,
       txn_month, processor_name, processor_type, mcc_category, mcc_risk_band, plan_tier, partner_short_code,
       count(*) AS txn_count, sum(amount_usd) AS volume_usd, sum(interchange_amount) AS total_interchange_usd,
       round(avg(interchange_rate_bps), 2) AS avg_interchange_bps,
       round({_ratio('sum(interchange_amount)', 'sum(amount_usd)')}, 6) AS effective_interchange_rate,
       round({_ratio("sum(CASE WHEN processor_name = 'Helios Acquiring' THEN amount_usd ELSE 0 END)", 'sum(amount_usd)')}, 4) AS helios_volume_share,
       round(avg(risk_score), 4) AS avg_risk_score,
       round({_ratio("count(*) FILTER (WHERE outcome = 'declined')", 'count(*)')}, 4) AS decline_rate
FROM t GROUP BY ALL"""

SUPPORT_TICKETS_BY_FEATURE_WEEK = f"""
WITH t AS ({STAGED_SUPPORT_TICKETS})
SELECT {_key('ticket_week', 'feature_area', 'category', 'sub_category', 'priority', 'channel')} AS feature_week_key,
       ticket_week, feature_area, category, sub_category, priority, channel,
       count(*) AS ticket_count,
       count(*) FILTER (WHERE is_resolved) AS resolved_count,
       count(*) FILTER (WHERE sla_breached) AS sla_breached_count,
       count(*) FILTER (WHERE is_negative) AS negative_sentiment_count,
       count(*) FILTER (WHERE escalated) AS escalated_count,
       count(*) FILTER (WHERE is_v418_spike_ticket) AS spike_window_ticket_count,
       round(avg(time_to_resolution_seconds) / 3600, 2) AS avg_hours_to_resolve,
       round(avg(CAST(csat_score AS DOUBLE)), 2) AS avg_csat,
       count(*) FILTER (WHERE linked_release_id = {_P.spike_release_id}) AS linked_to_v418,
       ticket_week BETWEEN DATE '2025-08-11' AND DATE '2025-08-25' AS in_spike_window
FROM t GROUP BY ALL"""


def metrics_org(as_of: dt.datetime) -> str:
    return f"""
SELECT org_created_month, plan_tier, account_status, count(org_id) AS org_count,
       sum(mrr_usd) AS total_mrr, sum(arr_usd) AS total_arr, avg(mrr_usd) AS avg_mrr_per_org,
       avg(health_score) AS avg_health_score, avg(churn_risk_score) AS avg_churn_risk
FROM ({org_summary(as_of)}) GROUP BY ALL"""


def metrics_campaign(as_of: dt.datetime) -> str:
    return f"""
SELECT CAST(coalesce(sum(attributed_orgs), 0) AS BIGINT) AS total_attributed_orgs,
       CAST(coalesce(sum(churned_within_90d), 0) AS BIGINT) AS total_churned_within_90d,
       avg(churn_rate_90d) AS avg_churn_rate_90d, avg(avg_org_mrr_usd) AS avg_org_mrr_usd
FROM ({campaign_cohort_churn(as_of)})"""


METRICS_CHARGEBACK = f"""
SELECT txn_month, sector, CAST(sum(approved_sale_count) AS BIGINT) AS total_approved_sales,
       CAST(sum(chargeback_count) AS BIGINT) AS total_chargebacks,
       sum(lost_amount_usd) AS total_chargeback_losses, avg(chargeback_rate) AS avg_chargeback_rate
FROM ({CHARGEBACK_RATE_BY_INDUSTRY_MONTH}) GROUP BY ALL"""

METRICS_INTERCHANGE = f"""
SELECT txn_month, processor_name, CAST(sum(txn_count) AS BIGINT) AS total_card_txn_count,
       sum(volume_usd) AS total_card_volume, sum(total_interchange_usd) AS total_interchange_cost,
       avg(avg_interchange_bps) AS avg_interchange_bps, avg(helios_volume_share) AS avg_helios_volume_share
FROM ({CARD_INTERCHANGE_BY_PROCESSOR_MONTH}) GROUP BY ALL"""

METRICS_SUPPORT = f"""
SELECT ticket_week, feature_area, in_spike_window,
       CAST(sum(ticket_count) AS BIGINT) AS total_support_tickets,
       CAST(sum(resolved_count) AS BIGINT) AS total_resolved_tickets,
       CAST(sum(sla_breached_count) AS BIGINT) AS sla_breach_count,
       avg(avg_hours_to_resolve) AS avg_hours_to_resolve, avg(avg_csat) AS avg_csat_score
FROM ({SUPPORT_TICKETS_BY_FEATURE_WEEK}) GROUP BY ALL"""


def mrr_by_plan_tier_month(as_of: dt.datetime) -> str:
    return f"""
SELECT org_created_month, plan_tier, sum(mrr_usd) AS total_mrr
FROM ({org_summary(as_of)}) GROUP BY ALL"""


def at_risk_organizations(as_of: dt.datetime) -> str:
    return f"""
SELECT org_id, legal_name, account_status, plan_tier, partner_short_code, mrr_usd,
       health_score_date, health_score, churn_risk_score, is_high_churn_risk, shows_login_decline
FROM ({org_summary(as_of)})
WHERE (account_status IS DISTINCT FROM 'churned') AND (is_high_churn_risk OR shows_login_decline)"""


def assert_campaign_churn_elevated(as_of: dt.datetime) -> str:
    return f"""
WITH c AS ({campaign_cohort_churn(as_of)}),
r AS (SELECT max(churn_rate_90d) FILTER (WHERE campaign_id = {_P.bad_fit_campaign_id}) AS flagged_rate,
             avg(churn_rate_90d) FILTER (WHERE campaign_id <> {_P.bad_fit_campaign_id} AND attributed_orgs >= 20) AS baseline_rate
      FROM c)
SELECT flagged_rate, baseline_rate, NOT coalesce(flagged_rate < 1.5 * baseline_rate, false) AS passed FROM r"""


ASSERT_CHARGEBACK_RATE_RAMP = f"""
WITH r AS (
  SELECT avg(chargeback_rate) FILTER (WHERE txn_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01') AS rate_2025_h1,
         avg(chargeback_rate) FILTER (WHERE txn_month BETWEEN DATE '2026-01-01' AND DATE '2026-06-01') AS rate_2026_h1
  FROM ({CHARGEBACK_RATE_BY_INDUSTRY_MONTH}) WHERE industry_name = 'Subscription Box / DTC Recurring')
SELECT rate_2025_h1, rate_2026_h1, NOT coalesce(rate_2026_h1 <= rate_2025_h1, false) AS passed FROM r"""

DUPLICATE_SOURCE_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS occurrences FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
    for t in ("organizations", "payments", "card_transactions", "chargebacks", "subscriptions", "support_tickets")
)

NULL_CHECK_FAILURES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {col} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, "
    f"'error' AS severity FROM {t}"
    for t, col in (
        ("organizations", "id"), ("organizations", "partner_id"), ("organizations", "current_plan_id"),
        ("payments", "id"), ("payments", "amount_usd"), ("card_transactions", "id"), ("chargebacks", "id"),
        ("subscriptions", "id"), ("support_tickets", "id"),
    )
)


def _domain(t: str, col: str, values: tuple[str, ...], severity: str) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{t}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS rows, "
        f"'{severity}' AS severity FROM {t} WHERE {col} NOT IN ({vals}) GROUP BY {col}"
    )


ACCEPTED_VALUE_FAILURES = " UNION ALL ".join(
    [
        _domain("organizations", "account_status",
                ("active", "past_due", "suspended", "churned", "trial", "trial_expired", "kyc_stalled"), "warn"),
        _domain("payments", "status",
                ("scheduled", "initiated", "processing", "completed", "failed", "canceled", "returned", "refunded"), "warn"),
        _domain("payments", "direction", ("outbound", "inbound"), "error"),
        _domain("card_transactions", "transaction_type", ("sale", "refund", "void", "auth", "capture"), "error"),
        _domain("card_transactions", "outcome", ("approved", "declined"), "error"),
        _domain("subscriptions", "status", ("trialing", "active", "past_due", "paused", "canceled"), "warn"),
    ]
)

NEGATIVE_VALUE_CHECK = "SELECT id, net_settlement_amount FROM card_transactions WHERE net_settlement_amount < 0"

CHARGEBACK_RATE_BY_ORG_MONTH = f"""
WITH s AS (SELECT organization_id AS org_id, {_month(_ts('created_at'))} AS month, count(*) AS n,
                  sum(amount_usd) AS usd
           FROM card_transactions WHERE transaction_type = 'sale' AND outcome = 'approved' GROUP BY 1, 2),
c AS (SELECT organization_id AS org_id, {_month(_ts('received_at'))} AS month, count(*) AS n,
             sum(lost_amount) AS lost
      FROM chargebacks GROUP BY 1, 2)
SELECT coalesce(s.org_id, c.org_id) AS org_id, coalesce(s.month, c.month) AS month,
       coalesce(s.n, 0) AS approved_sale_count, coalesce(s.usd, 0) AS sale_volume_usd,
       coalesce(c.n, 0) AS chargeback_count, coalesce(c.lost, 0) AS lost_amount_usd,
       {_ratio('coalesce(c.n, 0)', 's.n')} AS chargeback_rate
FROM s FULL OUTER JOIN c ON s.org_id = c.org_id AND s.month = c.month
WHERE coalesce(s.org_id, c.org_id) IS NOT NULL AND coalesce(s.month, c.month) IS NOT NULL"""

REFUND_RATE_BY_ORG_MONTH = f"""
SELECT organization_id AS org_id, {_month(_ts('created_at'))} AS month,
       count(*) FILTER (WHERE transaction_type = 'sale') AS sale_count,
       count(*) FILTER (WHERE transaction_type = 'refund') AS refund_count,
       sum(amount_usd) FILTER (WHERE transaction_type = 'sale') AS sale_usd,
       sum(amount_usd) FILTER (WHERE transaction_type = 'refund') AS refund_usd,
       {_ratio("count(*) FILTER (WHERE transaction_type = 'refund')", "count(*) FILTER (WHERE transaction_type = 'sale')")} AS refund_rate
FROM card_transactions WHERE transaction_type IN ('sale', 'refund') GROUP BY 1, 2"""

DECLINE_RATE_BY_CARD_BRAND_MONTH = f"""
SELECT {_month(_ts('created_at'))} AS month, card_brand, card_funding_type, count(*) AS sale_count,
       count(*) FILTER (WHERE outcome = 'approved') AS approved_count,
       count(*) FILTER (WHERE outcome = 'declined') AS declined_count,
       sum(amount_usd) FILTER (WHERE outcome = 'approved') AS approved_usd,
       {_ratio("count(*) FILTER (WHERE outcome = 'declined')", "count(*) FILTER (WHERE outcome IN ('approved', 'declined'))")} AS decline_rate
FROM card_transactions WHERE transaction_type = 'sale' GROUP BY 1, 2, 3"""

PAYMENT_VOLUME_BY_ORG_WEEK = f"""
SELECT organization_id AS org_id, {_week(_tsz('initiated_at'))} AS initiated_week, direction,
       count(*) AS payment_count, count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status IN ('failed', 'returned')) AS failed_count,
       sum(amount_usd) AS volume_usd,
       coalesce(sum(amount_usd) FILTER (WHERE status = 'completed'), 0) AS completed_volume_usd
FROM payments GROUP BY 1, 2, 3"""

PAYMENT_COMPLETION_TIME_BY_WEEK = f"""
SELECT {_week(_tsz('initiated_at'))} AS initiated_week, direction, count(*) AS completed_count,
       avg({_hours(_tsz('initiated_at'), _ts('completed_at'))}) AS avg_hours,
       max({_hours(_tsz('initiated_at'), _ts('completed_at'))}) AS max_hours
FROM payments WHERE status = 'completed' AND {_ts('completed_at')} IS NOT NULL GROUP BY 1, 2"""

PAYMENT_GROSS_PROFIT_BY_ORG_MONTH = f"""
SELECT organization_id AS org_id, {_month(_tsz('initiated_at'))} AS month,
       sum(platform_fee_amount) AS platform_fee_usd,
       sum({_dec('third_party_fee_amount')}) AS third_party_fee_usd,
       sum(platform_fee_amount - coalesce({_dec('third_party_fee_amount')}, 0)) AS gross_profit_usd
FROM payments GROUP BY 1, 2"""

CHARGEBACK_OUTCOMES_BY_REASON_MONTH = f"""
SELECT {_month(_ts('received_at'))} AS received_month, reason_category, count(*) AS chargeback_count,
       count(*) FILTER (WHERE status = 'won') AS won_count,
       count(*) FILTER (WHERE status IN ('lost', 'accepted')) AS lost_count,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('won', 'lost', 'accepted')) AS open_count,
       {_ratio("count(*) FILTER (WHERE status = 'won')", "count(*) FILTER (WHERE status IN ('won', 'lost', 'accepted'))")} AS win_rate,
       sum(lost_amount) AS lost_amount_usd, count(*) FILTER (WHERE lost_amount > 0) AS loss_count
FROM chargebacks GROUP BY 1, 2"""

HEALTH_BAND_MIX_BY_WEEK = f"""
WITH d AS (SELECT DISTINCT * FROM customer_health_scores WHERE {_date('score_date')} IS NOT NULL)
SELECT {_date('score_date')} AS score_date, health_band, count(DISTINCT organization_id) AS org_count,
       count(*) AS snapshot_count, avg(health_score) AS avg_health_score, avg(churn_risk_score) AS avg_churn_risk
FROM d GROUP BY 1, 2"""

PAYMENTS_CURRENT_STATE = f"""
WITH r AS (SELECT id, organization_id, status, amount_usd, {_ts('completed_at')} AS completed_at,
                  count(*) OVER (PARTITION BY id) AS deliveries,
                  row_number() OVER (PARTITION BY id ORDER BY {_ts('completed_at')} DESC NULLS LAST,
                                     status DESC, organization_id DESC, amount_usd DESC) AS rn
           FROM payments)
SELECT id, organization_id, status, amount_usd, completed_at, deliveries FROM r WHERE rn = 1"""

TOP_MERCHANTS_BY_CARD_VOLUME = f"""
WITH v AS (SELECT organization_id AS org_id, sum(amount_usd) AS volume_usd, count(*) AS sale_count
           FROM card_transactions
           WHERE transaction_type = 'sale' AND outcome = 'approved' AND organization_id IS NOT NULL
           GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY volume_usd DESC NULLS LAST, org_id) AS INTEGER) AS rank, * FROM v)
SELECT r.rank, r.org_id, o.legal_name, r.volume_usd, r.sale_count
FROM r LEFT JOIN organizations o ON o.id = r.org_id WHERE r.rank <= 100"""

PROCESSOR_VOLUME_SHARE_MONTH = f"""
WITH v AS (SELECT {_month(_ts('t.created_at'))} AS txn_month, p.name AS processor_name, sum(t.amount_usd) AS volume_usd
           FROM card_transactions t JOIN processors p ON p.id = t.processor_id
           JOIN organizations o ON o.id = t.organization_id
           WHERE t.transaction_type = 'sale' GROUP BY 1, 2)
SELECT txn_month, processor_name, volume_usd,
       volume_usd / NULLIF(sum(volume_usd) OVER (PARTITION BY txn_month), 0) AS volume_share
FROM v"""


SUPPORT_TICKETS_BY_FEATURE_WEEK_STREAM = f"""
WITH t AS ({STAGED_SUPPORT_TICKETS})
SELECT ticket_week, feature_area, category, sub_category, priority, channel, count(*) AS ticket_count,
       count(*) FILTER (WHERE is_resolved) AS resolved_count,
       count(*) FILTER (WHERE sla_breached) AS sla_breached_count
FROM t GROUP BY ALL"""

CARD_INTERCHANGE_STREAM = f"""
SELECT {_month(_ts('t.created_at'))} AS txn_month, p.name AS processor_name, count(*) AS txn_count,
       sum(t.amount_usd) AS volume_usd, sum(t.interchange_amount) AS total_interchange_usd,
       count(*) FILTER (WHERE t.outcome = 'declined') AS declined_count
FROM card_transactions t JOIN processors p ON p.id = t.processor_id
WHERE t.transaction_type = 'sale' GROUP BY 1, 2"""


def reference_sql(as_of: dt.datetime | None = None) -> dict[str, str]:
    """Reference SQL per job name; ``as_of`` pins the clock of tenure-based columns."""
    as_of = as_of or Params().as_of
    return {
        "staged_organizations": staged_organizations(as_of),
        "staged_payments": STAGED_PAYMENTS,
        "staged_card_transactions": STAGED_CARD_TRANSACTIONS,
        "staged_chargebacks": STAGED_CHARGEBACKS,
        "staged_subscriptions": STAGED_SUBSCRIPTIONS,
        "staged_health_scores": STAGED_HEALTH_SCORES,
        "staged_support_tickets": STAGED_SUPPORT_TICKETS,
        "staged_campaigns": STAGED_CAMPAIGNS,
        "latest_subscription": LATEST_SUBSCRIPTION,
        "latest_health": LATEST_HEALTH,
        "last_touch_attribution": LAST_TOUCH_ATTRIBUTION,
        "first_payment_method": FIRST_PAYMENT_METHOD,
        "first_outbound_payment": FIRST_OUTBOUND_PAYMENT,
        "monthly_approved_sales": MONTHLY_APPROVED_SALES,
        "monthly_chargebacks": MONTHLY_CHARGEBACKS,
        "org_summary": org_summary(as_of),
        "campaign_cohort_churn": campaign_cohort_churn(as_of),
        "chargeback_rate_by_industry_month": CHARGEBACK_RATE_BY_INDUSTRY_MONTH,
        "card_interchange_by_processor_month": CARD_INTERCHANGE_BY_PROCESSOR_MONTH,
        "support_tickets_by_feature_week": SUPPORT_TICKETS_BY_FEATURE_WEEK,
        "metrics_org": metrics_org(as_of),
        "metrics_campaign": metrics_campaign(as_of),
        "metrics_chargeback": METRICS_CHARGEBACK,
        "metrics_interchange": METRICS_INTERCHANGE,
        "metrics_support": METRICS_SUPPORT,
        "mrr_by_plan_tier_month": mrr_by_plan_tier_month(as_of),
        "at_risk_organizations": at_risk_organizations(as_of),
        "assert_campaign_churn_elevated": assert_campaign_churn_elevated(as_of),
        "assert_chargeback_rate_ramp": ASSERT_CHARGEBACK_RATE_RAMP,
        "duplicate_source_keys": DUPLICATE_SOURCE_KEYS,
        "null_check_failures": NULL_CHECK_FAILURES,
        "accepted_value_failures": ACCEPTED_VALUE_FAILURES,
        "negative_value_check": NEGATIVE_VALUE_CHECK,
        "chargeback_rate_by_org_month": CHARGEBACK_RATE_BY_ORG_MONTH,
        "refund_rate_by_org_month": REFUND_RATE_BY_ORG_MONTH,
        "payment_volume_by_org_week": PAYMENT_VOLUME_BY_ORG_WEEK,
        "decline_rate_by_card_brand_month": DECLINE_RATE_BY_CARD_BRAND_MONTH,
        "payment_completion_time_by_week": PAYMENT_COMPLETION_TIME_BY_WEEK,
        "payment_gross_profit_by_org_month": PAYMENT_GROSS_PROFIT_BY_ORG_MONTH,
        "chargeback_outcomes_by_reason_month": CHARGEBACK_OUTCOMES_BY_REASON_MONTH,
        "health_band_mix_by_week": HEALTH_BAND_MIX_BY_WEEK,
        "payments_current_state": PAYMENTS_CURRENT_STATE,
        "top_merchants_by_card_volume": TOP_MERCHANTS_BY_CARD_VOLUME,
        "processor_volume_share_month": PROCESSOR_VOLUME_SHARE_MONTH,
        "support_tickets_by_feature_week_stream": SUPPORT_TICKETS_BY_FEATURE_WEEK_STREAM,
        "approved_sales_by_industry_month_stream": MONTHLY_APPROVED_SALES,
        "card_interchange_stream": CARD_INTERCHANGE_STREAM,
        "payments_current_state_stream": PAYMENTS_CURRENT_STATE,
    }
