"""Streaming jobs: marts kept current from the raw tables read as streams.

Each job reads its raw table with the file stream source (files in arrival order), stages each
micro-batch with the same column functions as the batch jobs, aggregates it, and merges the result
into a :class:`MergedTable`.  The table itself is the state: the checkpoint only remembers which
files were read, and a batch that is repeated after a failure counts once.  Because the aggregates
are sums, counts and maxima over every row (repeats and late rows included), the table equals the
batch job's result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.config import Params
from fintally.operators import alerts, staging
from fintally.operators.analytics import PAYMENT_MERGES, payment_rows, payment_versions
from fintally.session import new_run_dir, use_utc
from fintally.sources.schemas import SOURCE_SCHEMAS
from fintally.sources.tables import read_source, sized_broadcast
from fintally.streaming.merged_table import COMPACT_AFTER, MergedTable

c = F.col

#: Bytes of new files that one micro-batch takes at most (but always a whole file).
BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, root: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Raw table ``name`` under ``root`` as a stream of its files, oldest first.

    The path is given as a one-character glob so that it matches both a single
    Parquet file and a folder that new part files land in.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamRun":
        base = new_run_dir(spark, job)
        return cls(checkpoint=f"{base}/checkpoint", table=f"{base}/table")


def run_until_caught_up(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: tuple[str, ...], merges: Mapping[str, Callable[[str], Column]], run: StreamRun
) -> DataFrame:
    """Merge every file available now into the table, compact it and return it; rerun with the same ``run`` to go on."""
    table = MergedTable(run.table, keys, merges)

    def merge(rows: DataFrame, batch: int) -> None:
        table.add(aggregate(rows), batch)
        table.compact(rows.sparkSession, after=COMPACT_AFTER)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", run.checkpoint).trigger(availableNow=True)
    writer.start().awaitTermination()
    table.compact(stream.sparkSession)
    return table.current(stream.sparkSession)


SUPPORT_STREAM_KEYS = ("ticket_week", "feature_area", "category", "sub_category", "priority", "channel")


def support_tickets_by_feature_week_aggregation(tickets: DataFrame, params: Params) -> DataFrame:
    staged = staging.stage_support_tickets(tickets, params)
    return staged.groupBy(*SUPPORT_STREAM_KEYS).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(c("is_resolved")).alias("resolved_count"),
        F.count_if(c("sla_breached")).alias("sla_breached_count"),
    )


def approved_sales_by_industry_month_aggregation(
    txns: DataFrame, orgs: DataFrame, industries: DataFrame
) -> DataFrame:
    staged = staging.stage_card_transactions(txns)
    # Broadcast the two-column organization projection when its row count allows, so a
    # merchant with a large share of each micro-batch does not land in one join task.
    org_industry = sized_broadcast(orgs.select(c("id").alias("org_id"), "industry_id"))
    known = industries.select(c("id").alias("industry_id"))
    return (
        staged.where(c("is_sale") & c("is_approved"))
        .join(org_industry, "org_id", "inner")
        .join(known, "industry_id", "inner")
        .groupBy("txn_month", "industry_id")
        .agg(F.count(F.lit(1)).alias("approved_sale_count"), F.sum("amount_usd").alias("sale_volume_usd"))
    )


def card_interchange_aggregation(txns: DataFrame, processors: DataFrame) -> DataFrame:
    staged = staging.stage_card_transactions(txns)
    processor = processors.select(c("id").alias("processor_id"), c("name").alias("processor_name"))
    return (
        staged.where(c("is_sale"))
        .join(processor, "processor_id", "inner")
        .groupBy("txn_month", "processor_name")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount_usd").alias("volume_usd"),
            F.sum("interchange_amount").alias("total_interchange_usd"),
            F.count_if(c("is_declined")).alias("declined_count"),
        )
    )


def support_tickets_by_feature_week_stream(
    spark: SparkSession, root: str, run: StreamRun | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Weekly support ticket counts kept current from the ticket stream."""
    use_utc(spark)
    run = run or StreamRun.fresh(spark, "support_tickets_by_feature_week_stream")
    counts = ("ticket_count", "resolved_count", "sla_breached_count")
    tickets = read_stream(spark, root, "support_tickets", bytes_per_batch)
    aggregate = lambda rows: support_tickets_by_feature_week_aggregation(rows, Params())
    return run_until_caught_up(tickets, aggregate, SUPPORT_STREAM_KEYS, dict.fromkeys(counts, F.sum), run).select(*SUPPORT_STREAM_KEYS, *counts)


def approved_sales_by_industry_month_stream(
    spark: SparkSession, root: str, run: StreamRun | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Monthly approved card sales per industry kept current from the card stream."""
    use_utc(spark)
    run = run or StreamRun.fresh(spark, "approved_sales_by_industry_month_stream")
    orgs, industries = read_source(spark, root, "organizations"), sized_broadcast(read_source(spark, root, "industries"))
    keys, amounts = ("txn_month", "industry_id"), ("approved_sale_count", "sale_volume_usd")
    txns = read_stream(spark, root, "card_transactions", bytes_per_batch)
    aggregate = lambda rows: approved_sales_by_industry_month_aggregation(rows, orgs, industries)
    return run_until_caught_up(txns, aggregate, keys, dict.fromkeys(amounts, F.sum), run).select(*keys, *amounts)


def card_interchange_stream(
    spark: SparkSession, root: str, run: StreamRun | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Monthly card volume and interchange per processor kept current from the card stream."""
    use_utc(spark)
    run = run or StreamRun.fresh(spark, "card_interchange_stream")
    processors = sized_broadcast(read_source(spark, root, "processors"))
    keys, amounts = ("txn_month", "processor_name"), ("txn_count", "volume_usd", "total_interchange_usd", "declined_count")
    txns = read_stream(spark, root, "card_transactions", bytes_per_batch)
    aggregate = lambda rows: card_interchange_aggregation(rows, processors)
    return run_until_caught_up(txns, aggregate, keys, dict.fromkeys(amounts, F.sum), run).select(*keys, *amounts)


def payments_current_state_stream(
    spark: SparkSession, root: str, run: StreamRun | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """One current row per payment id, upserted from the payment delivery stream."""
    use_utc(spark)
    run = run or StreamRun.fresh(spark, "payments_current_state_stream")
    deliveries = read_stream(spark, root, "payments", bytes_per_batch)
    return payment_rows(run_until_caught_up(deliveries, payment_versions, ("id",), PAYMENT_MERGES, run))


def chargeback_alerts_stream(
    spark: SparkSession, root: str, run: StreamRun | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Alerts on merchants whose disputes cross the allowed share of their sales, as both stream in.

    Sales and disputes are each merged into a table of their own, every event once.  Alerts follow
    from these tables, so late rows add the alerts that were missing and withdraw those they disprove.
    """
    use_utc(spark)
    run = run or StreamRun.fresh(spark, "chargeback_alerts_stream")
    seen = []
    for name, events in (("card_transactions", alerts.sale_events), ("chargebacks", alerts.dispute_events)):
        once = lambda rows, events=events: events(rows).withColumn("copies", F.lit(1))
        part = StreamRun(f"{run.checkpoint}/{name}", f"{run.table}/{name}")
        seen.append(run_until_caught_up(read_stream(spark, root, name, bytes_per_batch), once, ("org_id", "at", "id"), {"copies": F.sum}, part))
    return alerts.chargeback_alerts(*seen)
