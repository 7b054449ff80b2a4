"""Ranks the parties of the payment network by the money that reaches them, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.session import new_run_dir

c = F.col

DAMPING = 0.85
#: Share of all rank that may still be on its way when the ranking stops.
TOLERANCE = 1e-9
#: Steps that one job takes before its result is written.
STEPS = 6


def payment_flows(payments: DataFrame) -> DataFrame:
    """payer, payee and usd for each pair with completed payments; parties are structs of party_type and party_id.

    Rows that are equal in id, parties and direction are one payment, of their largest amount.
    """
    done = payments.where("status = 'completed' and direction in ('outbound', 'inbound') and amount_usd > 0").dropna(subset=["organization_id", "counterparty_id"])
    once = done.groupBy("id", "organization_id", "counterparty_id", "direction").agg(F.max("amount_usd").alias("usd"))
    pairs = once.groupBy("organization_id", "counterparty_id", "direction").agg(F.sum("usd").alias("usd"))
    party = lambda kind, column: F.struct(F.lit(kind).alias("party_type"), c(column).alias("party_id"))
    org, other, out = party("organization", "organization_id"), party("counterparty", "counterparty_id"), c("direction") == "outbound"
    return pairs.select(F.when(out, org).otherwise(other).alias("payer"), F.when(out, other).otherwise(org).alias("payee"), "usd")


def payment_network_rank(payments: DataFrame) -> DataFrame:
    """party_type, party_id, rank and received_usd of every party that pays or is paid.

    A party passes 85 % of its rank on to those it pays, by their share of its money.  The rest,
    and the rank of parties that pay nobody, goes to all alike; ranks sum to 1.

    What all get alike is one common factor.  So every party starts with 1, which is passed on until
    hardly any is on its way, and the sums are scaled at the end.  Steps are written to the shared
    folder in groups.
    """
    spark = payments.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "payment_network")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    flows = stored(payment_flows(payments))
    paid = flows.groupBy("payer").agg(F.sum("usd").alias("paid"))
    received = flows.select(c("payee").alias("party"), "usd").unionByName(flows.select(c("payer").alias("party"), F.lit(0.0).alias("usd")))
    received = stored(received.groupBy("party").agg(F.sum("usd").alias("received_usd")))
    shares = flows.join(paid, "payer").select("payer", "payee", (DAMPING * c("usd") / c("paid")).alias("share"), F.lit(0.0).alias("kept"))
    # Each party also hands itself what it has so far, so that a step reads the ranks only once.
    shares = stored(shares.unionByName(received.select(c("party").alias("payer"), c("party").alias("payee"), F.lit(0.0).alias("share"), F.lit(1.0).alias("kept"))))
    ranks = received.select("party", F.lit(1.0).alias("moving"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS):
            moved = c("share") * c("moving")
            ranks = shares.join(ranks, c("payer") == c("party")).groupBy(c("payee").alias("party")).agg(
                F.sum(moved).alias("moving"), F.sum(moved + c("kept") * c("total")).alias("total")
            )
        ranks = stored(ranks)
        moving, total = ranks.agg(F.sum("moving"), F.sum("total")).first()
        if not total or moving <= TOLERANCE * total:
            break
    return ranks.join(received, "party").select("party.party_type", "party.party_id", (c("total") / F.lit(total or 1.0)).alias("rank"), "received_usd")
