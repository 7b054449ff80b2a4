"""Matching, retries, survival, sessions and active payers on small made-up rows and by brute force."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from fintally import Params
from fintally.operators import active_payers, behavior, matching, network
from fintally.plans import jobs
from fintally.plans.behavior import refund_allocation
from fintally.plans.pipeline import Pipeline
from tests.conftest import data_dir
from tests.rows import raw, ts


def allocate(rows):
    """First in, first out: each refund takes from the merchant's oldest sales that have something left."""
    left, out = defaultdict(deque), defaultdict(int)
    for org, _, is_refund, id_, cents in sorted(rows):
        if not is_refund:
            left[org].append([id_, cents])
            continue
        while cents:
            if not left[org]:
                out[org, id_, None] += cents
                break
            taken = min(cents, left[org][0][1])
            out[org, id_, left[org][0][0]] += taken
            left[org][0][1] -= taken
            cents -= taken
            if not left[org][0][1]:
                left[org].popleft()
    return dict(out)


def test_refunds_use_up_the_oldest_sales(spark):
    rng = random.Random(4)
    rows, start = [], dt.datetime(2025, 1, 1)
    for i in range(1500):
        at = start + dt.timedelta(minutes=rng.randrange(60 * 24 * 20))
        rows.append((rng.choice([1, 1, 1, 2, 3]), at, rng.random() < 0.5, i, rng.choice([1, 500, 999, rng.randrange(1, 100_000)])))
    txns = raw(spark, "card_transactions", [
        {"id": i, "organization_id": org, "created_at": str(at), "amount_usd": cents / 100, "transaction_type": "refund" if refund else "sale", "outcome": "approved"}
        for org, at, refund, i, cents in [*rows, *rows[:50]]
    ])
    got = {(r.org_id, r.refund_id, r.sale_id): round(r.amount_usd * 100) for r in matching.refund_allocation(txns).collect()}
    assert got == allocate(rows)
    assert any(sale is None for _, _, sale in got)
    assert matching.refund_allocation(txns.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_add_up(spark, folder):
    root = data_dir(folder)
    txns = spark.read.parquet(f"{root}/card_transactions.parquet").where("outcome = 'approved' and organization_id is not null and amount_usd > 0").dropDuplicates(["id"])
    found = refund_allocation(spark, root).cache()
    refunds = found.groupBy(F.col("refund_id").alias("id")).agg(F.sum("amount_usd").alias("used")).join(txns, "id")
    assert refunds.where("abs(used - amount_usd) > 0.001").count() == 0
    assert found.where("sold_at > refunded_at").count() == 0
    sales = found.groupBy(F.col("sale_id").alias("id")).agg(F.sum("amount_usd").alias("used")).join(txns, "id")
    assert sales.where("used > amount_usd + 0.001").count() == 0 and sales.count() > 0


def test_plan_in_force_at_each_sale(spark):
    sale = {"organization_id": 1, "transaction_type": "sale", "outcome": "approved", "amount_usd": 5.0}
    times = ["2025-01-31 23:59:59", "2025-02-01 00:00:00", "2025-02-15 00:00:00", "2025-03-01 00:00:00", "2025-06-01 00:00:00", "junk"]
    txns = raw(spark, "card_transactions", [{**sale, "id": i, "created_at": t} for i, t in enumerate(times)] + [{**sale, "id": 9, "organization_id": None, "created_at": times[1]}])
    subs = raw(spark, "subscriptions", [
        {"id": 10, "organization_id": 1, "plan_id": 1, "status": "canceled", "started_at": "2025-02-01 00:00:00", "canceled_at": "2025-05-01 00:00:00"},
        {"id": 11, "organization_id": 1, "plan_id": 7, "status": "active", "started_at": "2025-02-15 00:00:00", "canceled_at": "2025-03-01 00:00:00"},
        {"id": 12, "organization_id": 1, "plan_id": 1, "status": "canceled", "started_at": "2025-02-20 00:00:00", "canceled_at": "junk"},
        {"id": 13, "organization_id": 1, "plan_id": 1, "status": "active", "started_at": "2025-03-09 00:00:00", "canceled_at": "2025-03-08 00:00:00"},
    ])
    plans = raw(spark, "plans", [{"id": 1, "tier": "growth"}])
    got = {r.card_transaction_id: (r.subscription_id, r.plan_tier) for r in matching.subscription_at_transaction(txns, subs, plans).collect()}
    none = (None, None)
    # The later subscription ends in March; the earlier one is in force again until May.
    assert got == {0: none, 1: (10, "growth"), 2: (11, None), 3: (10, "growth"), 4: none, 5: none, 9: none}


def test_survival_by_hand(spark):
    day = lambda n: str(dt.datetime(2025, 1, 1) + dt.timedelta(days=n))
    org = {"signup_source": "web", "display_name": "Shop", "created_at": ts("2025-01-01T00:00:00"), "account_status": "active"}
    gone = {**org, "account_status": "churned"}
    orgs = raw(spark, "organizations", [
        {**gone, "id": 1, "churned_at": day(10)}, {**gone, "id": 2, "churned_at": day(10)}, {**gone, "id": 3, "churned_at": day(20)},
        {**org, "id": 4}, {**gone, "id": 5, "churned_at": day(400)}, {**gone, "id": 6, "churned_at": "junk"}, {**gone, "id": 7, "churned_at": day(-1)},
        {**gone, "id": 8, "display_name": "[Internal] Ops", "churned_at": day(10)}, {**org, "id": 9, "created_at": ts("2026-01-01T00:00:00")},
    ])
    got = [tuple(r) for r in behavior.churn_survival_curve(orgs, Params(as_of=dt.datetime(2025, 4, 1))).orderBy("days").collect()]
    assert got == [("web", 10, 5, 2, pytest.approx(0.6)), ("web", 20, 3, 1, pytest.approx(0.4))]


def test_retries_by_hand(spark):
    card = {"organization_id": 1, "card_brand": "visa", "card_last4": "1111", "transaction_type": "sale", "amount_usd": 10.0}
    tries = [("01", "declined", 1), ("08", "declined", 1), ("09", "approved", 2), ("10", "approved", 1), ("11", "declined", None), ("19", "approved", 1), ("20", "declined", 1)]
    rows = [{**card, "id": i, "created_at": f"2025-01-{d} 00:00:00", "outcome": o, "processor_id": p} for i, (d, o, p) in enumerate(tries)]
    txns = raw(spark, "card_transactions", [*rows, rows[0], {**rows[0], "id": 50, "card_last4": None}])
    got = {r.processor_id: tuple(r)[2:] for r in behavior.declined_then_recovered(txns).collect()}
    assert got == {1: (2, 1, 1, 10.0), None: (1, 0, 0, 10.0)}


def test_an_unusual_day(spark):
    sale = {"organization_id": 1, "transaction_type": "sale", "outcome": "approved"}
    weekly = [10.0, 12.0, None, 11.0, 9.0, 10.0, 8.0, 10.0, 90.0]  # the third week has no sale
    rows = [{**sale, "id": i, "created_at": str(dt.datetime(2025, 1, 6) + dt.timedelta(weeks=i)), "amount_usd": usd} for i, usd in enumerate(weekly) if usd]
    rows.append({**sale, "id": 99, "organization_id": 2, "created_at": "2025-03-17 00:00:00", "amount_usd": 1.0})
    (r,) = behavior.payment_volume_anomalies(raw(spark, "card_transactions", rows)).collect()
    usual = [u or 0.0 for u in weekly[:8]]
    mean = sum(usual) / 8
    assert (r.day, r.volume_usd, r.expected_usd) == (dt.date(2025, 3, 3), 90.0, pytest.approx(mean))
    assert r.spread_usd == pytest.approx((sum((u - mean) ** 2 for u in usual) / 8) ** 0.5)


def test_sessions_agree_with_a_walk_through_the_events(spark):
    root = data_dir("sf0.01")
    events = Pipeline(spark, root).src["events"]
    times = defaultdict(list)
    for user, at in events.select("user_id", "ts").dropna().collect():
        times[user].append(at)
    days = defaultdict(list)
    for seen in times.values():
        seen.sort()
        first = last = seen[0]
        count = 0
        for at in [*seen, dt.datetime.max]:
            if at - last >= dt.timedelta(minutes=30):
                days[first.date()].append((int((last - first).total_seconds()), count))
                first, count = at, 0
            last, count = at, count + 1
    got = {r.day: (r.sessions, r.events, r.longest_seconds) for r in behavior.event_sessions(events).collect()}
    assert got == {day: (len(s), sum(n for _, n in s), max(length for length, _ in s)) for day, s in days.items()}


def test_payers_of_any_range_and_days_added_later(spark):
    rng = random.Random(6)
    paid = {(rng.randrange(40), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(100))) for _ in range(400)}
    days = spark.createDataFrame(sorted(paid), "org_id long, day date")
    old, new = days.where("day < '2025-02-20'"), days.where("day >= '2025-02-20'")
    summary = active_payers.payer_summary(old).unionByName(active_payers.payer_summary(new, active_payers.latest_days(old))).cache()
    assert summary.exceptAll(active_payers.payer_summary(days)).count() == 0
    for first, last in (("2025-01-01", "2025-04-30"), ("2025-02-10", "2025-03-01"), ("2025-02-20", "2025-02-20"), ("2030-01-01", "2030-02-01")):
        (got,) = active_payers.payers_between(summary, first, last).first()
        assert got == len({org for org, day in paid if first <= str(day) <= last})


def test_marketing_build_reports_unknown_campaign_types(spark):
    assert jobs.marketing_build(spark, data_dir("odd")).count() == spark.read.parquet(data_dir("odd") + "/marketing_campaigns.parquet").count()
    assert [r.value for r in spark.table("campaign_type_failures").collect()] == ["event"]


def test_network_ranks_solve_their_equation(spark):
    rng = random.Random(9)
    rows = [
        {"id": i, "organization_id": rng.randrange(8), "counterparty_id": rng.randrange(12), "direction": rng.choice(["outbound", "outbound", "inbound"]), "status": "completed", "amount_usd": rng.randrange(1, 900) / 10}
        for i in range(60)
    ]
    odd = [{**rows[0], "amount_usd": 0.05}, {**rows[1], "id": 99, "status": "failed"}, {**rows[1], "id": 98, "counterparty_id": None}, {**rows[1], "id": 97, "amount_usd": None}]
    got = {(r.party_type[0], r.party_id): (r.rank, r.received_usd) for r in network.payment_network_rank(raw(spark, "payments", rows + odd)).collect()}
    flows = defaultdict(float)
    for r in rows:
        pair = (("o", r["organization_id"]), ("c", r["counterparty_id"]))
        flows[pair if r["direction"] == "outbound" else pair[::-1]] += r["amount_usd"]
    paid, received = defaultdict(float), defaultdict(float)
    for (payer, payee), usd in flows.items():
        paid[payer] += usd
        received[payee] += usd
    assert set(got) == {party for pair in flows for party in pair} and sum(rank for rank, _ in got.values()) == pytest.approx(1)
    idle = sum(rank for party, (rank, _) in got.items() if party not in paid)
    for party, (rank, usd) in got.items():
        passed = sum(got[payer][0] * amount / paid[payer] for (payer, payee), amount in flows.items() if payee == party)
        assert rank == pytest.approx(0.15 / len(got) + 0.85 * (passed + idle / len(got)), rel=1e-6)
        assert usd == pytest.approx(received[party])
    assert network.payment_network_rank(raw(spark, "payments", [])).count() == 0
