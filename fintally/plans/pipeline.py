"""One build over one root folder: sources read once, staged once, marts built once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fintally.config import Params
from fintally.operators import blocks, marts, staging
from fintally.session import use_utc
from fintally.sources import Sources


class Pipeline:
    """Lazily built staging models and marts for the raw tables under ``root``.

    Nothing runs until an action is taken on a returned DataFrame; each property is
    built once, so a mart used by two others (the organization summary) is one
    logical plan that Spark can reuse.
    """

    def __init__(self, spark: SparkSession, root: str, params: Params | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.params = params or Params()
        self.src = Sources(spark, root)

    # Lookups: small, fixed-size tables, broadcast behind a row-count check.
    def lookup(self, name: str) -> DataFrame:
        return self.src.lookup(name)

    # Staging
    @cached_property
    def stg_organizations(self) -> DataFrame:
        return staging.stage_organizations(self.src["organizations"], self.params)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stage_payments(self.src["payments"])

    @cached_property
    def stg_card_transactions(self) -> DataFrame:
        return staging.stage_card_transactions(self.src["card_transactions"])

    @cached_property
    def stg_chargebacks(self) -> DataFrame:
        return staging.stage_chargebacks(self.src["chargebacks"])

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.src["subscriptions"])

    @cached_property
    def stg_health_scores(self) -> DataFrame:
        return staging.stage_health_scores(self.src["customer_health_scores"], self.params)

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return staging.stage_support_tickets(self.src["support_tickets"], self.params)

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return staging.campaigns_from_signups(self.src["organizations"], self.params)

    @cached_property
    def campaign_catalogue(self) -> DataFrame:
        return staging.stage_marketing_campaigns(self.src["marketing_campaigns"], self.params)

    # Marts
    @cached_property
    def org_summary(self) -> DataFrame:
        return marts.org_summary(
            self.stg_organizations,
            self.lookup("plans"),
            self.lookup("partnerships"),
            self.lookup("industries"),
            self.stg_subscriptions,
            self.stg_health_scores,
        )

    @cached_property
    def attributions(self) -> DataFrame:
        return blocks.signup_attribution(self.src["organizations"])

    @cached_property
    def campaign_cohort_churn(self) -> DataFrame:
        return marts.campaign_cohort_churn(
            self.stg_campaigns, self.attributions, self.org_summary, self.params
        )

    def campaign_performance(self, org_summary: DataFrame | None = None, attributions: DataFrame | None = None) -> DataFrame:
        """The campaign mart over the catalogue, with spend and acquisition cost."""
        return marts.campaign_cohort_churn(
            self.campaign_catalogue, attributions or self.attributions, org_summary or self.org_summary, self.params, marts.CATALOGUE_COLUMNS
        )

    @cached_property
    def chargeback_rate_by_industry_month(self) -> DataFrame:
        return marts.chargeback_rate_by_industry_month(
            self.stg_card_transactions,
            self.stg_chargebacks,
            self.src["organizations"],
            self.lookup("industries"),
            self.params,
        )

    @cached_property
    def card_interchange_by_processor_month(self) -> DataFrame:
        return marts.card_interchange_by_processor_month(
            self.stg_card_transactions,
            self.lookup("processors"),
            self.lookup("mcc_codes"),
            self.src["organizations"],
            self.lookup("plans"),
            self.lookup("partnerships"),
            self.params,
        )

    @cached_property
    def support_tickets_by_feature_week(self) -> DataFrame:
        return marts.support_tickets_by_feature_week(self.stg_support_tickets, self.params)

    @cached_property
    def stg_kyc_steps(self) -> DataFrame:
        return staging.stage_kyc_steps(self.src["kyc_kyb_check_steps"])

    @cached_property
    def kyc_step_outcomes(self) -> DataFrame:
        return blocks.kyc_step_outcomes(self.src["kyc_kyb_checks"], self.stg_kyc_steps)

    @cached_property
    def activation_funnel(self) -> DataFrame:
        return marts.activation_funnel(
            self.org_summary, self.kyc_step_outcomes, self.first_payment_method, self.first_outbound_payment, self.params
        )

    @cached_property
    def first_payment_method(self) -> DataFrame:
        return blocks.first_payment_method(blocks.payment_method_first_use(self.src["payments"]))

    @cached_property
    def first_outbound_payment(self) -> DataFrame:
        return blocks.first_outbound_payment(self.stg_payments)

    def time_spine(self) -> DataFrame:
        return marts.time_spine(self.spark, self.params)
