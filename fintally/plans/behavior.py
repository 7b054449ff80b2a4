"""Jobs on behavior over time; like those of :mod:`fintally.plans.jobs`, each takes a session and the raw tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.config import Params
from fintally.operators import active_payers, behavior, matching, network
from fintally.plans.pipeline import Pipeline
from fintally.session import new_run_dir
from fintally.sources import write_table


def subscription_at_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The subscription and plan that each approved card sale's merchant had at that moment."""
    p = Pipeline(spark, root)
    return matching.subscription_at_transaction(p.src["card_transactions"], p.src["subscriptions"], p.lookup("plans"))


def refund_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Which card sales each merchant's refunds use up, oldest first."""
    return matching.refund_allocation(Pipeline(spark, root).src["card_transactions"])


def churn_survival_curve(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    """How long customers stay, by signup source, those who are still there included."""
    p = Pipeline(spark, root, params)
    return behavior.churn_survival_curve(p.src["organizations"], p.params)


def declined_then_recovered(spark: SparkSession, root: str) -> DataFrame:
    """How many declined card sales succeed on a retry, and what is lost for good."""
    return behavior.declined_then_recovered(Pipeline(spark, root).src["card_transactions"])


def payment_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a merchant's card sales leave its usual weekly pattern."""
    return behavior.payment_volume_anomalies(Pipeline(spark, root).src["card_transactions"])


def payment_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Which organizations and counterparties the payment network depends on."""
    return network.payment_network_rank(Pipeline(spark, root).src["payments"])


def event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How long users work at a stretch, by day."""
    return behavior.event_sessions(Pipeline(spark, root).src["events"])


def active_payers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Different paying organizations of the day, week, month and year up to each day.

    The summary behind them is written first; it answers any other range as well.
    """
    days = active_payers.paying_days(Pipeline(spark, root).src["payments"])
    path = new_run_dir(spark, "payer_summary")
    write_table(active_payers.payer_summary(days), path, sort_by=("day", "previous_day"))
    return active_payers.payers_by_period(spark.read.schema("day date, previous_day date, payers bigint").parquet(path))
