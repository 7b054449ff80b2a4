"""Streaming marts end equal to their batch jobs, across restarts and replayed batches."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from fintally.operators.analytics import PAYMENT_MERGES
from fintally.plans import jobs
from fintally.sources import read_source
from fintally.streaming import jobs as stream_jobs
from fintally.streaming.jobs import StreamRun
from fintally.streaming.merged_table import MergedTable
from tests.compare import assert_same_rows
from tests.rows import raw


def _same(a, b):
    assert a.columns == b.columns
    assert_same_rows(a.collect(), b.collect(), a.columns)


def test_support_stream_equals_batch(spark, sf001):
    streamed = stream_jobs.support_tickets_by_feature_week_stream(spark, sf001)
    batch = jobs.support_tickets_by_feature_week(spark, sf001).select(*streamed.columns)
    _same(streamed, batch)


def test_approved_sales_stream_equals_batch(spark, sf001):
    _same(stream_jobs.approved_sales_by_industry_month_stream(spark, sf001), jobs.monthly_approved_sales(spark, sf001))


def test_card_interchange_stream_equals_batch(spark, sf001):
    streamed = stream_jobs.card_interchange_stream(spark, sf001)
    batch = (
        jobs.card_interchange_by_processor_month(spark, sf001)
        .withColumn("declined", F.round(F.col("decline_rate") * F.col("txn_count")))
        .groupBy("txn_month", "processor_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("volume_usd").alias("volume_usd"),
            F.sum("total_interchange_usd").alias("total_interchange_usd"),
        )
    )
    assert_same_rows(
        streamed.select("txn_month", "processor_name", "txn_count", "volume_usd", "total_interchange_usd").collect(),
        batch.collect(),
        ["txn_month", "processor_name", "txn_count", "volume_usd", "total_interchange_usd"],
    )


def _deliver(df, landing, name, lo, hi, total_parts):
    """Append the rows whose slot lies in [lo, hi) to the landing folder as one new file."""
    part = df.where((F.col("_slot") >= lo) & (F.col("_slot") < hi)).drop("_slot")
    part.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def test_payment_upsert_restarts_without_double_counting(spark, odd):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = StreamRun(checkpoint=f"{run_dir}/checkpoint", table=f"{run_dir}/table")
    raw = read_source(spark, odd, "payments").withColumn("_slot", F.pmod(F.xxhash64("id", "status", "completed_at"), F.lit(4)))
    # First delivery: half of the rows, in two files.
    for slot in (0, 1):
        _deliver(raw, landing, "payments", slot, slot + 1, 4)
    stream_jobs.payments_current_state_stream(spark, landing, run=run)
    # Lose the record of the last finished batch, as if the job died before committing it.
    commits = sorted(glob.glob(f"{run.checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    # Second delivery: the other half; the restarted job replays the lost batch, then continues.
    for slot in (2, 3):
        _deliver(raw, landing, "payments", slot, slot + 1, 4)
    resumed = stream_jobs.payments_current_state_stream(spark, landing, run=run, bytes_per_batch=1)
    _same(resumed, jobs.payments_current_state(spark, odd))
    _one_stored_row_per_id(spark, run.table)


def _one_stored_row_per_id(spark, path):
    table = MergedTable(path, ("id",), PAYMENT_MERGES)
    (folder,) = table.stored_in(spark)
    stored = spark.read.parquet(folder)
    assert stored.count() == stored.select("id").distinct().count() > 0
    assert folder not in table.replaced(spark) and table.replaced(spark)


def test_payments_merged_in_batches_equal_one_run(spark, odd):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payments = read_source(spark, odd, "payments")
    part = lambda n: payments.where(F.pmod(F.xxhash64("id", "status"), F.lit(3)) == n)
    jobs.merge_payments(part(0), path, batch=0)
    jobs.merge_payments(part(1), path, batch=1)
    jobs.merge_payments(part(1), path, batch=1)  # again, after a stop
    half_written = f"{path}/batches/2-lost"
    part(2).limit(3).write.parquet(half_written)
    os.remove(f"{half_written}/_SUCCESS")
    _same(jobs.merge_payments(part(2), path, batch=2), jobs.payments_current_state(spark, odd))
    _one_stored_row_per_id(spark, path)


def test_support_stream_restart_counts_late_and_repeated_rows_once(spark, odd):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = StreamRun(checkpoint=f"{run_dir}/checkpoint", table=f"{run_dir}/table")
    raw = read_source(spark, odd, "support_tickets").withColumn("_slot", F.pmod(F.col("id"), F.lit(3)))
    _deliver(raw, landing, "support_tickets", 0, 1, 3)
    stream_jobs.support_tickets_by_feature_week_stream(spark, landing, run=run)
    _deliver(raw, landing, "support_tickets", 1, 3, 3)
    resumed = stream_jobs.support_tickets_by_feature_week_stream(spark, landing, run=run)
    batch = jobs.support_tickets_by_feature_week(spark, odd).select(*resumed.columns)
    _same(resumed, batch)


def test_late_disputes_add_and_late_sales_withdraw_alerts(spark):
    landing, run_dir = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    run = StreamRun(checkpoint=f"{run_dir}/checkpoint", table=f"{run_dir}/table")
    sale = {"transaction_type": "sale", "outcome": "approved"}

    def deliver(disputes, sales):
        raw(spark, "chargebacks", [{"id": i, "organization_id": org, "received_at": f"2025-03-{day} 00:00:00"} for i, org, day in disputes]).coalesce(1).write.mode("append").parquet(f"{landing}/chargebacks.parquet")
        raw(spark, "card_transactions", [{**sale, "id": i, "organization_id": org, "created_at": f"2025-03-{day} 00:00:00"} for i, org, day in sales]).coalesce(1).write.mode("append").parquet(f"{landing}/card_transactions.parquet")
        return {(r.org_id, r.alert_at.day): (r.disputes, r.approved_sales) for r in stream_jobs.chargeback_alerts_stream(spark, landing, run=run).collect()}

    assert deliver([(1, 1, "10"), (2, 1, "11"), (3, 1, "12"), (4, 2, "01"), (5, 2, "30")], [(1, 1, "01")]) == {(1, 12): (3, 1)}
    # A dispute of merchant 2 was missing; merchant 1 had 300 more sales, the repeated ones not counted.
    assert deliver([(6, 2, "31"), (1, 1, "10")], [(i, 1, "02") for i in [*range(2, 302), 2, 3]]) == {(2, 31): (3, 0)}
