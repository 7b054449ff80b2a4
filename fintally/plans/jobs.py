"""Jobs, one per report: each takes a Spark session and the folder holding the raw
tables (``<root>/<table>.parquet``) and returns the result as a DataFrame.

Marts that the business stores are also written: each such job overwrites its table
in a fresh folder under the cluster's shared work folder (``spark.checkpoint.dir``)
and returns the table read back, which cuts the lineage and is what downstream
readers see.  Staging jobs publish a temporary view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.config import Params
from fintally.operators import analytics, blocks, churn_model, growth, marts, metrics, quality
from fintally.plans.pipeline import Pipeline
from fintally.session import new_run_dir
from fintally.sources import publish_view, write_table
from fintally.streaming.merged_table import MergedTable

c = F.col


def _written(spark: SparkSession, df: DataFrame, job: str, partition_by: str | None, sort_by) -> DataFrame:
    path = new_run_dir(spark, job)
    write_table(df, path, partition_by=partition_by, sort_by=sort_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- staging views

STAGED_ORGANIZATIONS_COLUMNS = (
    "org_id", "legal_name", "display_name", "partner_id", "current_plan_id", "industry_id",
    "account_status", "signup_campaign_id", "org_created_at", "activated_at", "trial_ended_at",
    "churned_at", "deleted_at", "is_customer_org", "is_churned", "is_active", "is_kyc_stalled",
    "days_as_customer", "is_bad_fit_campaign_org",
)
STAGED_PAYMENTS_COLUMNS = (
    "payment_id", "org_id", "processor_id", "sanctions_screening_id", "direction", "status",
    "amount_usd", "platform_fee_amount", "third_party_fee_amount", "initiated_at", "completed_at",
    "gross_profit_usd", "is_completed", "is_failed", "is_outbound", "is_inbound",
    "was_sanctions_screened", "hours_to_complete", "initiated_date", "initiated_week", "initiated_month",
)
STAGED_CARD_TRANSACTIONS_COLUMNS = (
    "card_transaction_id", "org_id", "payment_id", "mcc_id", "processor_id", "transaction_type",
    "outcome", "amount_usd", "interchange_amount", "interchange_rate_bps", "risk_score", "created_at",
    "settled_at", "is_sale", "is_refund", "is_approved", "is_declined", "is_q4", "txn_date", "txn_month",
)
STAGED_CHARGEBACKS_COLUMNS = (
    "chargeback_id", "card_transaction_id", "org_id", "reason_category", "status", "dispute_amount",
    "won_amount", "lost_amount", "received_at", "resolved_at", "merchant_won", "merchant_lost",
    "has_financial_loss", "received_month",
)
STAGED_SUBSCRIPTIONS_COLUMNS = (
    "subscription_id", "org_id", "plan_id", "upgraded_from_subscription_id", "status", "mrr_usd",
    "arr_usd", "custom_pricing_json", "started_at", "canceled_at", "is_active", "is_canceled",
    "is_migrated", "is_grandfathered", "started_month",
)
STAGED_HEALTH_SCORES_COLUMNS = (
    "health_score_id", "org_id", "score_date", "health_score", "health_band", "churn_risk_score",
    "primary_risk_signal", "login_count_30d", "days_since_last_login", "is_red_band", "is_sleeping",
    "is_high_churn_risk", "shows_login_decline",
)
STAGED_SUPPORT_TICKETS_COLUMNS = (
    "ticket_id", "org_id", "linked_release_id", "channel", "category", "sub_category", "feature_area",
    "priority", "status", "sentiment", "csat_score", "escalated", "sla_breached",
    "time_to_resolution_seconds", "created_at", "resolved_at", "is_resolved", "is_negative",
    "is_v418_spike_ticket", "ticket_week", "ticket_month",
)


def staged_organizations(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    """Organizations with lenient casts, customer/status flags, tenure and the bad-fit flag."""
    p = Pipeline(spark, root, params)
    return publish_view(p.stg_organizations, "stg_organizations").select(*STAGED_ORGANIZATIONS_COLUMNS)


def staged_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with lenient casts, gross profit, flags, hours to complete and date buckets."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_payments, "stg_payments").select(*STAGED_PAYMENTS_COLUMNS)


def staged_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions with lenient casts, sale/refund/approval/Q4 flags and date buckets."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_card_transactions, "stg_card_transactions").select(
        *STAGED_CARD_TRANSACTIONS_COLUMNS
    )


def staged_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    """Chargebacks with lenient casts, won/lost/loss flags and the received month."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_chargebacks, "stg_chargebacks").select(*STAGED_CHARGEBACKS_COLUMNS)


def staged_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with lenient casts, status, migration and grandfathered flags."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_subscriptions, "stg_subscriptions").select(*STAGED_SUBSCRIPTIONS_COLUMNS)


def staged_health_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weekly health snapshots with the parsed date and risk flags."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_health_scores, "stg_customer_health_scores").select(
        *STAGED_HEALTH_SCORES_COLUMNS
    )


def staged_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets with lenient casts, resolution/sentiment/spike flags and time buckets."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_support_tickets, "stg_support_tickets").select(*STAGED_SUPPORT_TICKETS_COLUMNS)


def staged_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign rows built from organizations' signup campaigns."""
    p = Pipeline(spark, root)
    return publish_view(p.stg_campaigns, "stg_marketing_campaigns")


# ---------------------------------------------------------------- building blocks


def latest_subscription(spark: SparkSession, root: str) -> DataFrame:
    """The current live subscription per organization."""
    p = Pipeline(spark, root)
    return blocks.latest_subscription(p.stg_subscriptions).select(
        "org_id", "subscription_id", "plan_id", "status", "mrr_usd", "arr_usd", "started_at"
    )


def latest_health(spark: SparkSession, root: str) -> DataFrame:
    """The most recent weekly health snapshot per organization."""
    p = Pipeline(spark, root)
    return blocks.latest_health(p.stg_health_scores).select(
        "org_id", "health_score_id", "score_date", "health_score", "health_band", "churn_risk_score",
        "primary_risk_signal", "login_count_30d", "days_since_last_login",
    )


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The campaign each organization is attributed to (its signup campaign)."""
    return Pipeline(spark, root).attributions


def first_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """When each organization first paid with a payment method."""
    return Pipeline(spark, root).first_payment_method.withColumnRenamed("first_pm_added_at", "first_pm_used_at")


def first_outbound_payment(spark: SparkSession, root: str) -> DataFrame:
    """Per organization, its first outbound initiation and first outbound completion."""
    return Pipeline(spark, root).first_outbound_payment


def monthly_approved_sales(spark: SparkSession, root: str) -> DataFrame:
    """Approved card sale count and USD volume per month and merchant industry."""
    p = Pipeline(spark, root)
    return blocks.monthly_approved_sales(
        p.stg_card_transactions, p.src["organizations"], p.lookup("industries")
    )


def monthly_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    """Chargeback count, disputed and lost amounts per received month and merchant industry."""
    p = Pipeline(spark, root)
    return blocks.monthly_chargebacks(p.stg_chargebacks, p.src["organizations"])


# ---------------------------------------------------------------- marts


def org_summary(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    """One row per customer organization; written partitioned by creation month."""
    p = Pipeline(spark, root, params)
    return _written(
        spark, p.org_summary, "org_summary", "org_created_month",
        ("account_status", "plan_tier", "partner_short_code"),
    )


def campaign_cohort_churn(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    """Per signup campaign: attributed organizations, activations, 90-day churn, mean MRR."""
    p = Pipeline(spark, root, params)
    return _written(spark, p.campaign_cohort_churn, "campaign_cohort_churn", None, ("campaign_id",))


def chargeback_rate_by_industry_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly chargeback rate per industry; written partitioned by month."""
    p = Pipeline(spark, root)
    return _written(
        spark, p.chargeback_rate_by_industry_month, "chargeback_rate_by_industry_month",
        "txn_month", ("industry_name",),
    )


def card_interchange_by_processor_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly card volume, interchange and decline rate; written partitioned by month."""
    p = Pipeline(spark, root)
    return _written(
        spark, p.card_interchange_by_processor_month, "card_interchange_by_processor_month",
        "txn_month", ("processor_name", "mcc_category"),
    )


def support_tickets_by_feature_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly support ticket load per feature area; written partitioned by week."""
    p = Pipeline(spark, root)
    return _written(
        spark, p.support_tickets_by_feature_week, "support_tickets_by_feature_week",
        "ticket_week", ("feature_area", "category"),
    )


# ---------------------------------------------------------------- metrics


def metrics_org(spark: SparkSession, root: str) -> DataFrame:
    """The six organization metrics by creation month, plan tier and account status."""
    p = Pipeline(spark, root)
    names = ["org_count", "total_mrr", "total_arr", "avg_mrr_per_org", "avg_health_score", "avg_churn_risk"]
    return metrics.metric_rollup(p.org_summary, "org_summary", names, by=["plan_tier", "account_status"])


def metrics_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Campaign churn metrics over all signup campaigns (one row)."""
    p = Pipeline(spark, root)
    names = ["total_attributed_orgs", "total_churned_within_90d", "avg_churn_rate_90d", "avg_org_mrr_usd"]
    out = metrics.metric_rollup(p.campaign_cohort_churn, "campaign_cohort_churn", names, time=False)
    return out.select(
        F.coalesce(c("total_attributed_orgs"), F.lit(0)).cast("bigint").alias("total_attributed_orgs"),
        F.coalesce(c("total_churned_within_90d"), F.lit(0)).cast("bigint").alias("total_churned_within_90d"),
        "avg_churn_rate_90d",
        "avg_org_mrr_usd",
    )


def metrics_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """The four chargeback metrics by month and sector."""
    p = Pipeline(spark, root)
    names = ["total_approved_sales", "total_chargebacks", "total_chargeback_losses", "avg_chargeback_rate"]
    return metrics.metric_rollup(p.chargeback_rate_by_industry_month, "chargeback_rate_by_industry_month", names, by=["sector"])


def metrics_interchange(spark: SparkSession, root: str) -> DataFrame:
    """The five interchange metrics by month and processor."""
    p = Pipeline(spark, root)
    names = [
        "total_card_txn_count", "total_card_volume", "total_interchange_cost",
        "avg_interchange_bps", "avg_helios_volume_share",
    ]
    return metrics.metric_rollup(
        p.card_interchange_by_processor_month, "card_interchange_by_processor_month", names, by=["processor_name"]
    )


def metrics_support(spark: SparkSession, root: str) -> DataFrame:
    """The five support metrics by week, feature area and spike-window flag."""
    p = Pipeline(spark, root)
    names = [
        "total_support_tickets", "total_resolved_tickets", "sla_breach_count",
        "avg_hours_to_resolve", "avg_csat_score",
    ]
    return metrics.metric_rollup(
        p.support_tickets_by_feature_week, "support_tickets_by_feature_week", names,
        by=["feature_area", "in_spike_window"],
    )


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every declared metric of every mart per quarter, overall and by each declared dimension."""
    p = Pipeline(spark, root)
    parts = [metrics.all_metrics(getattr(p, name), name, grain="quarter") for name in metrics.SEMANTIC_MODELS]
    return reduce(DataFrame.unionByName, parts)


def activation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per mature customer organization: KYC outcomes, first payment method and first outbound payment."""
    return Pipeline(spark, root).activation_funnel


def staged_kyc_steps(spark: SparkSession, root: str) -> DataFrame:
    """KYC and KYB check steps with pass and fail flags and the documented step order."""
    return publish_view(Pipeline(spark, root).stg_kyc_steps, "stg_kyc_check_steps")


def kyc_step_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per organization: KYC steps ever passed, legal-details failure reason and attempts."""
    return Pipeline(spark, root).kyc_step_outcomes


def activation_conversion_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many organizations of each monthly cohort and signup source reach each activation stage."""
    return analytics.activation_conversion(Pipeline(spark, root).activation_funnel)


def mrr_by_plan_tier_month(spark: SparkSession, root: str) -> DataFrame:
    """Total MRR of customer organizations by plan tier and creation month."""
    p = Pipeline(spark, root)
    return metrics.metric_rollup(p.org_summary, "org_summary", ["total_mrr"], by=["plan_tier"])


# ---------------------------------------------------------------- checks


def _raw_tables(p: Pipeline) -> dict[str, DataFrame]:
    names = ("organizations", "payments", "card_transactions", "chargebacks", "subscriptions", "support_tickets")
    return {n: p.src[n] for n in names}


def duplicate_source_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each repeated id in the raw tables whose ids are declared unique."""
    p = Pipeline(spark, root)
    parts = [
        quality.check_unique(df.select("id"), "id").select(F.lit(name).alias("table_name"), "id", "occurrences")
        for name, df in _raw_tables(p).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


NULL_CHECKS = (
    ("organizations", "id"), ("organizations", "partner_id"), ("organizations", "current_plan_id"),
    ("payments", "id"), ("payments", "amount_usd"), ("card_transactions", "id"), ("chargebacks", "id"),
    ("subscriptions", "id"), ("support_tickets", "id"),
)


def null_check_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failing row count of each declared not-null check on raw columns (0 when passing)."""
    p = Pipeline(spark, root)
    checks = [quality.Check(t, col, "not_null") for t, col in NULL_CHECKS]
    report = quality.check_report(_raw_tables(p), checks)
    return report.select(
        c("table").alias("table_name"),
        c("column").alias("column_name"),
        "failures",
        F.when(c("failures") == 0, "pass").otherwise("fail").alias("status"),
        "severity",
    )


ACCEPTED_VALUE_CHECKS = tuple(
    k for k in quality.SOURCE_CHECKS if k.kind == "accepted_values"
)


def accepted_value_failures(spark: SparkSession, root: str) -> DataFrame:
    """Each value outside its documented domain on raw status/direction/type/outcome columns."""
    p = Pipeline(spark, root)
    tables = _raw_tables(p)
    out = None
    for table in dict.fromkeys(k.table for k in ACCEPTED_VALUE_CHECKS):
        # One pass for all columns of a table: each row yields only its values outside their domains.
        strays = F.array(*(
            F.struct(
                F.lit(k.column).alias("column_name"),
                F.when(~c(k.column).isin(*k.values), c(k.column)).alias("value"),
                F.lit(k.severity).alias("severity"),
            )
            for k in ACCEPTED_VALUE_CHECKS if k.table == table
        ))
        found = tables[table].select(F.inline(strays)).where("value is not null")
        part = found.groupBy("column_name", "value", "severity").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(table).alias("table_name"), "column_name", "value", "rows", "severity")
        out = part if out is None else out.unionByName(part)
    return out


def negative_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions whose net settlement amount is below zero."""
    p = Pipeline(spark, root)
    return quality.check_non_negative(p.src["card_transactions"], "net_settlement_amount", keep=["id"])


def assert_chargeback_rate_ramp(spark: SparkSession, root: str) -> DataFrame:
    """The subscription-box industry's chargeback rate must rise from early 2025 to early 2026."""
    p = Pipeline(spark, root)
    return quality.assert_chargeback_rate_ramp(p.chargeback_rate_by_industry_month, p.params)


def assert_campaign_churn_elevated(spark: SparkSession, root: str) -> DataFrame:
    """The bad-fit campaign must churn at least 1.5 times the sizeable-campaign mean."""
    p = Pipeline(spark, root)
    return quality.assert_campaign_churn_elevated(p.campaign_cohort_churn, p.params)


def check_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check on raw tables, staging views and marts, with severity and status."""
    p = Pipeline(spark, root)
    # Both feed several branches of the report: build them once.
    p.org_summary = _written(spark, p.org_summary, "org_summary", None, ())
    p.chargeback_rate_by_industry_month = _written(spark, p.chargeback_rate_by_industry_month, "chargeback_rates", None, ())
    tables = all_checked_tables(p)
    return quality.check_report(tables, evaluate_on=quality.STAGED_FROM_RAW, assertions=business_assertions(p, tables))


def business_assertions(p: Pipeline, tables: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Both business assertions, by name, with the mart that each is about."""
    churn, rates = "campaign_cohort_churn", "chargeback_rate_by_industry_month"
    return {
        "campaign_churn_elevated": (churn, quality.assert_campaign_churn_elevated(tables[churn], p.params)),
        "chargeback_rate_ramp": (rates, quality.assert_chargeback_rate_ramp(tables[rates], p.params)),
    }


def all_checked_tables(p: Pipeline, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    tables = dict(_raw_tables(p))
    tables.update(
        {
            "stg_organizations": p.stg_organizations,
            "stg_payments": p.stg_payments,
            "stg_card_transactions": p.stg_card_transactions,
            "stg_subscriptions": p.stg_subscriptions,
            "stg_chargebacks": p.stg_chargebacks,
            "stg_support_tickets": p.stg_support_tickets,
            "stg_customer_health_scores": p.stg_health_scores,
            "stg_kyc_check_steps": p.stg_kyc_steps,
            "stg_marketing_campaigns": p.campaign_catalogue,
        }
    )
    tables.update(
        stored
        or {
            "org_summary": p.org_summary,
            "campaign_cohort_churn": p.campaign_cohort_churn,
            "chargeback_rate_by_industry_month": p.chargeback_rate_by_industry_month,
            "card_interchange_by_processor_month": p.card_interchange_by_processor_month,
            "activation_funnel": p.activation_funnel,
        }
    )
    return tables


# ---------------------------------------------------------------- operational reports


def chargeback_rate_by_org_month(spark: SparkSession, root: str) -> DataFrame:
    """Merchant-level monthly dispute monitoring."""
    p = Pipeline(spark, root)
    return analytics.chargeback_rate_by_org_month(p.stg_card_transactions, p.stg_chargebacks)


def refund_rate_by_org_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly refunds against sales per merchant."""
    return analytics.refund_rate_by_org_month(Pipeline(spark, root).stg_card_transactions)


def decline_rate_by_card_brand_month(spark: SparkSession, root: str) -> DataFrame:
    """Card sale decline rate and approved volume by card brand, funding type and month."""
    return analytics.decline_rate_by_card_brand_month(Pipeline(spark, root).stg_card_transactions)


def payment_volume_by_org_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly payment counts and USD volume per organization and direction."""
    return analytics.payment_volume_by_org_week(Pipeline(spark, root).stg_payments)


def payment_completion_time_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Hours to complete completed payments by initiation week and direction."""
    return analytics.payment_completion_time_by_week(Pipeline(spark, root).stg_payments)


def payment_gross_profit_by_org_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fee revenue, third-party cost and gross profit per organization."""
    return analytics.payment_gross_profit_by_org_month(Pipeline(spark, root).stg_payments)


def chargeback_outcomes_by_reason_month(spark: SparkSession, root: str) -> DataFrame:
    """Dispute outcomes and losses by reason category and received month."""
    return analytics.chargeback_outcomes_by_reason_month(Pipeline(spark, root).stg_chargebacks)


def at_risk_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose latest health snapshot shows high churn risk or login decline."""
    return analytics.at_risk_organizations(Pipeline(spark, root).org_summary)


def health_band_mix_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Organizations per health band and snapshot date."""
    return analytics.health_band_mix_by_week(Pipeline(spark, root).stg_health_scores)


def payments_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per payment id from the raw deliveries."""
    return merge_payments(Pipeline(spark, root).src["payments"], new_run_dir(spark, "payments_current_state"))


def merge_payments(deliveries: DataFrame, path: str, batch: int = 0) -> DataFrame:
    """Merge new deliveries into the current payments table at ``path``, and return that.

    Number the batches upwards: one that is merged again after a stop counts once.
    """
    table = MergedTable(path, ("id",), analytics.PAYMENT_MERGES)
    table.add(analytics.payment_versions(deliveries), batch)
    table.compact(deliveries.sparkSession)
    return analytics.payment_rows(table.current(deliveries.sparkSession))


def top_merchants_by_card_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 100 organizations with the largest approved card sale volume."""
    p = Pipeline(spark, root)
    return analytics.top_merchants_by_card_volume(p.stg_card_transactions, p.src["organizations"])


def processor_volume_share_month(spark: SparkSession, root: str) -> DataFrame:
    """Each processor's share of monthly card sale volume."""
    p = Pipeline(spark, root)
    return analytics.processor_volume_share_month(
        p.stg_card_transactions, p.lookup("processors"), p.src["organizations"]
    )


def approx_counterparties_by_org_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counterparties per organization and month."""
    return analytics.approx_counterparties_by_org_month(Pipeline(spark, root).stg_payments)


def approx_resolution_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per feature area and month."""
    return analytics.approx_resolution_hours_quantiles(Pipeline(spark, root).stg_support_tickets)


def approx_card_amount_quantiles_by_processor(spark: SparkSession, root: str) -> DataFrame:
    """Approximate card sale amount percentiles per processor and month."""
    p = Pipeline(spark, root)
    return analytics.approx_card_amount_quantiles_by_processor(p.stg_card_transactions, p.lookup("processors"))



def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the churn model on all labeled health snapshots and score current customers."""
    p = Pipeline(spark, root)
    labeled = churn_model.labeled_snapshots(p.stg_health_scores, p.stg_organizations)
    model = churn_model.train_churn_model(labeled)
    return churn_model.score_current_customers(model, p.stg_health_scores, p.stg_organizations)


# ---------------------------------------------------------------- revenue, acquisition and integrity

_WITH_ORGANIZATION = (
    "card_transactions", "chargebacks", "payments", "subscriptions", "customer_health_scores", "support_tickets",
    "kyc_kyb_checks", "subscription_usage",
)
REFERENCES = (
    *((table, "organization_id", "organizations") for table in _WITH_ORGANIZATION),
    ("organizations", "partner_id", "partnerships"), ("organizations", "current_plan_id", "plans"),
    ("organizations", "industry_id", "industries"), ("organizations", "signup_campaign_id", "marketing_campaigns"),
    ("card_transactions", "processor_id", "processors"), ("card_transactions", "mcc_id", "mcc_codes"),
    ("chargebacks", "card_transaction_id", "card_transactions"), ("subscriptions", "plan_id", "plans"),
    ("kyc_kyb_check_steps", "kyc_kyb_check_id", "kyc_kyb_checks"),
)


def mrr_movement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """What new, growing, shrinking and lost customers add to or take from monthly recurring revenue."""
    return growth.mrr_movement_by_month(Pipeline(spark, root).src["subscriptions"])


def campaign_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    """What each marketing campaign spent, how many organizations it won and what an activated one cost."""
    p = Pipeline(spark, root)
    cost = p.campaign_performance().drop("is_bad_fit_campaign", "churned_orgs", "churned_within_90d", "churn_rate_90d")
    return _written(spark, cost, "campaign_acquisition_cost", None, ("campaign_id",))


def marketing_build(spark: SparkSession, root: str) -> DataFrame:
    """Cohort size, early churn, revenue and acquisition cost of each campaign of the catalogue.

    Publishes the staged catalogue as ``stg_marketing_campaigns`` and, as ``campaign_type_failures``,
    the campaign types outside the declared list; the campaign table is written and read back.
    """
    p = Pipeline(spark, root)
    publish_view(p.campaign_catalogue, "stg_marketing_campaigns")
    unknown = quality.check_accepted_values(p.campaign_catalogue, "campaign_type", quality.CAMPAIGN_TYPES)
    publish_view(unknown, "campaign_type_failures")
    return _written(spark, p.campaign_performance(), "marketing_build", None, ("campaign_id",))


def unmatched_references(spark: SparkSession, root: str) -> DataFrame:
    """For every key that points to another table, how many rows point to nothing."""
    p = Pipeline(spark, root)
    names = {name for table, _, to in REFERENCES for name in (table, to)}
    return growth.unmatched_references({name: p.src[name] for name in sorted(names)}, REFERENCES)


def compliance_and_campaign_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failures and status of the declared checks on KYC steps and marketing campaigns."""
    p = Pipeline(spark, root)
    steps, campaigns = "kyc_kyb_check_steps", "marketing_campaigns"
    checks = [quality.Check(table, "id", kind) for table in (steps, campaigns) for kind in ("unique", "not_null")]
    checks += [
        quality.Check(steps, "step_name", "accepted_values", values=quality.KYC_STEP_NAMES),
        quality.Check(steps, "status", "accepted_values", values=quality.KYC_STEP_STATUSES),
        quality.Check(campaigns, "campaign_type", "accepted_values", values=quality.CAMPAIGN_TYPES),
    ]
    report = quality.check_report({name: p.src[name] for name in (steps, campaigns)}, checks)
    return report.select(c("table").alias("table_name"), c("column").alias("column_name"), c("check").alias("check_type"), "failures", "status")
