"""Whole-table jobs: invariants, plan shape, the nightly build, approximations and the model."""

import contextlib
import glob
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from fintally.operators import analytics, blocks, churn_model
from fintally.plans import jobs
from fintally.plans.pipeline import Pipeline
from fintally.sources import read_source, write_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_keeps_every_row(spark, folder):
    from tests.conftest import data_dir

    p = Pipeline(spark, data_dir(folder))
    for raw_name, staged in (
        ("organizations", p.stg_organizations), ("payments", p.stg_payments),
        ("card_transactions", p.stg_card_transactions), ("chargebacks", p.stg_chargebacks),
        ("subscriptions", p.stg_subscriptions), ("customer_health_scores", p.stg_health_scores),
        ("support_tickets", p.stg_support_tickets),
    ):
        assert staged.count() == p.src[raw_name].count(), raw_name


def test_marts_unique_on_their_keys_and_counts_add_up(spark, odd):
    p = Pipeline(spark, odd)
    summary = p.org_summary
    assert summary.count() == summary.select("org_id").distinct().count()
    tickets = p.support_tickets_by_feature_week.agg(F.sum("ticket_count")).first()[0]
    assert tickets == p.src["support_tickets"].count()
    support = jobs.metrics_support(spark, odd).agg(F.sum("total_support_tickets")).first()[0]
    assert support == tickets
    by_tier = jobs.mrr_by_plan_tier_month(spark, odd).agg(F.sum("total_mrr")).first()[0]
    assert by_tier == pytest.approx(summary.agg(F.sum("mrr_usd")).first()[0])


def test_staging_has_no_shuffle_and_no_python(spark, sf001):
    p = Pipeline(spark, sf001)
    for df in (p.stg_card_transactions, p.stg_payments, p.stg_support_tickets):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = Pipeline(spark, sf001)
    plan = _plan(p.chargeback_rate_by_industry_month)
    assert "EqualTo(transaction_type,sale)" in plan and "EqualTo(outcome,approved)" in plan
    assert "net_settlement_amount" not in plan and "card_brand" not in plan


def test_latest_row_per_key_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(blocks.latest_health(Pipeline(spark, sf001).stg_health_scores))
    assert "partial_max(struct(score_date" in plan and "Window" not in plan


def test_approximate_distinct_counterparties(spark, sf001):
    p = Pipeline(spark, sf001)
    approx = analytics.approx_counterparties_by_org_month(p.stg_payments)
    exact = (
        p.stg_payments.where(F.col("org_id").isNotNull() & F.col("counterparty_id").isNotNull())
        .groupBy("org_id", F.col("initiated_month").alias("month"))
        .agg(F.count_distinct("counterparty_id").alias("exact"))
    )
    rows = approx.join(exact, ["org_id", "month"], "full_outer").collect()
    assert all(r.approx_counterparties is not None and r.exact is not None for r in rows)
    assert all(r.approx_counterparties == r.exact for r in rows if r.exact <= 10)
    within = sum(abs(r.approx_counterparties - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)


def test_approximate_quantiles_fall_within_rank_tolerance(spark, sf001):
    p = Pipeline(spark, sf001)
    approx = analytics.approx_resolution_hours_quantiles(p.stg_support_tickets).collect()
    hours = (
        p.stg_support_tickets.where(F.col("time_to_resolution_seconds").isNotNull())
        .select("feature_area", F.col("ticket_month").alias("month"), (F.col("time_to_resolution_seconds") / 3600.0).alias("h"))
        .collect()
    )
    groups = {}
    for r in hours:
        groups.setdefault((r.feature_area, r.month), []).append(r.h)
    for row in approx:
        values = sorted(groups[(row.feature_area, row.month)])
        n = len(values)
        assert row.resolved_count == n
        for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_merchants_rank_ties_by_org_id(spark, odd):
    top = jobs.top_merchants_by_card_volume(spark, odd).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for a, b in zip(top, top[1:]):
        assert (a.volume_usd > b.volume_usd) or (a.volume_usd == b.volume_usd and a.org_id < b.org_id)


def _planted_churn(spark, n_orgs=400):
    """Made-up organizations and weekly snapshots where high churn risk precedes churn."""
    import datetime as dt
    import random

    from fintally import Params
    from fintally.operators import staging
    from tests.rows import raw

    rng = random.Random(11)
    orgs, snaps = [], []
    start = dt.date(2025, 1, 6)
    for org in range(1, n_orgs + 1):
        risky = rng.random() < 0.3
        churn_week = rng.randint(10, 40) if risky else None
        orgs.append({
            "id": org, "display_name": f"Org {org}", "account_status": "churned" if risky else "active",
            "created_at": dt.datetime(2024, 1, 1),
            "churned_at": (start + dt.timedelta(weeks=churn_week)).isoformat() + " 00:00:00" if risky else None,
        })
        for week in range(0, 52):
            if churn_week is not None and week >= churn_week:
                break
            near = churn_week is not None and churn_week - week <= 12
            risk = min(1.0, max(0.0, rng.gauss(0.75 if near else 0.3, 0.12)))
            snaps.append({
                "id": org * 1000 + week, "organization_id": org,
                "score_date": (start + dt.timedelta(weeks=week)).isoformat(),
                "churn_risk_score": risk, "health_score": 100 * (1 - risk) + rng.gauss(0, 5),
                "login_count_30d": rng.randint(0, 30),
            })
    params = Params(as_of=dt.datetime(2026, 1, 1))
    return (staging.stage_health_scores(raw(spark, "customer_health_scores", snaps), params),
            staging.stage_organizations(raw(spark, "organizations", orgs), params))


def test_churn_model_learns_planted_signal_on_held_out_organizations(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    health, orgs = _planted_churn(spark)
    labeled = churn_model.labeled_snapshots(health, orgs)
    train_orgs, test_orgs = labeled.select("org_id").distinct().randomSplit([0.7, 0.3], seed=7)
    model = churn_model.train_churn_model(labeled.join(train_orgs, "org_id"))
    test = labeled.join(test_orgs, "org_id")
    assert test.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    assert auc > 0.85
    means = churn_model.score(model, test).agg(F.avg("churn_probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(means.p - means.y) < 0.05


def test_churn_model_scores_current_customers(spark, sf001):
    scored = jobs.churn_risk_model(spark, sf001)
    assert scored.where("churn_probability < 0 OR churn_probability > 1 OR churn_probability IS NULL").count() == 0
    p = Pipeline(spark, sf001)
    with_snapshot = (
        p.stg_organizations.where("is_customer_org AND NOT coalesce(is_churned, false)")
        .join(p.stg_health_scores.select("org_id").distinct(), "org_id")
    )
    assert scored.count() == with_snapshot.count()


def test_read_source_uses_declared_schema(spark, sf001):
    df = read_source(spark, sf001, "payments")
    assert dict(df.dtypes)["third_party_fee_amount"] == "string"
    assert dict(df.dtypes)["initiated_at"] == "timestamp"


def test_mrr_rollup_does_not_read_health_scores(spark, sf001):
    plan = jobs.mrr_by_plan_tier_month(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "health_score" not in plan


def test_empty_partitioned_mart_keeps_its_types(spark, sf001, tmp_path):
    path = str(tmp_path / "m")
    empty = spark.createDataFrame([], "month date, n bigint")
    write_table(empty, path, partition_by="month", sort_by=("n",))
    assert spark.read.schema(empty.schema).parquet(path).select("month", "n").dtypes == empty.dtypes


def test_activation_conversion_adds_up_to_the_funnel(spark, sf001):
    cohorts = jobs.activation_conversion_by_cohort(spark, sf001)
    funnel = jobs.activation_funnel(spark, sf001)
    assert cohorts.agg(F.sum("orgs")).first()[0] == funnel.count() == funnel.select("org_id").distinct().count()
    assert cohorts.where("first_payment_orgs > orgs or activation_rate > 1").isEmpty()
