"""Revenue movement and references between tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions import month_start, parse_text_ts

c = F.col


def mrr_movement_by_month(subscriptions: DataFrame) -> DataFrame:
    """The monthly bridge from starting to ending recurring revenue.

    A subscription adds its revenue in the month it starts and takes it away in the month it is
    canceled.  Only these changes are summed along each organization's months, so the work grows
    with the changes and not with organizations times months.  Sums are decimals, hence exact.
    """
    subs = subscriptions.select(
        "organization_id", "status", c("mrr_usd").try_cast("decimal(28,8)").alias("mrr"),
        month_start(parse_text_ts("started_at")).alias("first"), month_start(parse_text_ts("canceled_at")).alias("last"),
    ).where("organization_id is not null and mrr > 0 and first is not null and (last is not null or not status <=> 'canceled')")
    live = subs.where("last is null or last > first")
    changes = live.select("organization_id", c("first").alias("month"), c("mrr").alias("change")).unionByName(
        live.where("last is not null").select("organization_id", c("last").alias("month"), (-c("mrr")).alias("change"))
    )
    months = Window.partitionBy("organization_id").orderBy("month")
    after = F.round(F.sum("change").over(months.rowsBetween(Window.unboundedPreceding, 0)), 2)
    moves = changes.groupBy("organization_id", "month").agg(F.sum("change").alias("change")).withColumn("after", after)
    moves = moves.withColumn("before", F.coalesce(F.lag("after").over(months), F.lit(0))).withColumn("rise", c("after") - c("before"))

    def total(name: str, amount: str, when: str):
        return F.sum(F.when(F.expr(when), F.expr(amount))).alias(name)

    by_month = moves.groupBy("month").agg(
        total("new", "after", "before = 0"), total("churned", "before", "after = 0"),
        total("expansion", "rise", "before > 0 and rise > 0"), total("contraction", "-rise", "after > 0 and rise < 0"),
        F.sum("rise").alias("rise"), (F.count_if((c("before") == 0) & (c("after") > 0)) - F.count_if((c("before") > 0) & (c("after") == 0))).alias("orgs"),
    )
    span = subs.agg(F.min("first").alias("a"), F.greatest(F.max("first"), F.max("last")).alias("z")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "z", F.expr("interval 1 month"))).alias("month"))
    along = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    out = calendar.join(by_month, "month", "left").fillna(0).withColumn("ending", F.sum("rise").over(along)).withColumn("paying_orgs", F.sum("orgs").over(along))
    out = out.withColumn("starting", c("ending") - c("rise"))
    amounts = ("starting", "new", "expansion", "contraction", "churned", "ending")
    return out.select("month", *(c(name).cast("double").alias(f"{name}_mrr_usd") for name in amounts), "paying_orgs")


def unmatched_references(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]]) -> DataFrame:
    """For each (table, column, referenced table): filled rows, rows and distinct keys that point to no id.

    Each table is read once for all its references, and its rows are counted per key before they
    meet the ids, so a very common key is one row in the join.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = None
    for name in dict.fromkeys(t for t, _, _ in references):
        columns = [(col, to) for t, col, to in references if t == name]
        pairs = F.array(*(F.struct(F.lit(col).alias("column_name"), F.lit(to).alias("referenced_table"), c(col).cast("bigint").alias("key")) for col, to in columns))
        part = tables[name].select(F.inline(pairs)).where("key is not null").groupBy("column_name", "referenced_table", "key").agg(F.count("*").alias("n"))
        part = part.withColumn("table_name", F.lit(name))
        keys = part if keys is None else keys.unionByName(part)
    ids = None
    for name in dict.fromkeys(to for _, _, to in references):
        part = tables[name].select(F.lit(name).alias("referenced_table"), c("id").alias("key")).where("key is not null").distinct()
        ids = part if ids is None else ids.unionByName(part)
    missing = c("found").isNull()
    where = ["table_name", "column_name", "referenced_table"]
    counts = keys.join(ids.withColumn("found", F.lit(True)), ["referenced_table", "key"], "left").groupBy(*where).agg(
        F.sum("n").alias("filled_rows"), F.sum(F.when(missing, c("n"))).alias("unmatched_rows"), F.count_if(missing).alias("unmatched_keys")
    )
    listed = spark.createDataFrame(list(references), "table_name string, column_name string, referenced_table string")
    return listed.join(counts, where, "left").fillna(0)
