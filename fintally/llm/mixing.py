"""Mixing sources to target weights by hierarchical budgeting, with Spark's own functions only.

A budget of tokens flows down a tree of domains, languages and sources by the weights of each
node among its siblings.  What a node cannot fill, even by repeating its documents, goes to its
siblings; only what all of them cannot fill goes to other branches.  Each leaf then shuffles its
documents anew for every epoch, by a seeded hash, and takes them in that order up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.storage import row_key, stored

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixTarget:
    """``weights``: for each level, the weight of a value among its siblings; others have weight 1."""

    budget_share: float = 0.8
    max_epochs: int = 4
    seed: int = 17
    weights: Mapping[str, Mapping[str, float]] = field(
        default_factory=lambda: {"domain": {"long": 3.0, "short": 2.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
    )


def count_tokens(text: Column) -> Column:
    """Words between white space; a null text has none."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1).cast("long")


def by_length(docs: DataFrame) -> DataFrame:
    """doc_id, tokens and the three levels; documents of 300 words or more are the domain ``long``."""
    rows = docs.select("doc_id", count_tokens(F.col("text")).alias("tokens"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    return rows.withColumn("domain", F.when(F.col("tokens") >= 300, "long").otherwise("short"))


def _weight(level: str, target: MixTarget) -> Column:
    out = F.lit(1.0)
    for value, weight in target.weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(supply: DataFrame, target: MixTarget) -> DataFrame:
    """The levels, tokens and budget of each leaf; ``supply`` has the levels and tokens, one row a leaf.

    Siblings with weights w and capacities c get min(c, x * w).  In the order of c / w, the
    level x is the largest of (budget - capacities before) / (weights from here on).
    """
    wanted = reduce(Column.__and__, (_weight(level, target) > 0 for level in LEVELS))  # others give their ancestors no room
    nodes = supply.filter(wanted).withColumn("room", F.col("tokens") * F.lit(float(target.max_epochs)))
    total = supply.agg((F.sum("tokens") * F.lit(target.budget_share)).alias("budget"))
    parents, above = total, []
    for depth, level in enumerate(LEVELS):
        path = [*above, level]
        rows = nodes.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", _weight(level, target)).filter("weight > 0 and room > 0")
        rows = rows.join(parents, above) if depth else rows.join(F.broadcast(parents))  # one row: the whole budget
        siblings = Window.partitionBy(*above, "budget")
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        met = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        rows = rows.withColumn("x", (F.col("budget") - met) / left).withColumn("x", F.max("x").over(siblings))
        parents = rows.select(*path, F.least("room", F.col("x") * F.col("weight")).alias("budget"))
        above = path
    return supply.join(parents, list(LEVELS))


def select_mix(sized: DataFrame, target: MixTarget | None = None) -> DataFrame:
    """doc_id, the levels, epoch (from 0), tokens and taken tokens of each selected document.

    ``sized`` has doc_id, tokens and the levels.  The last document of a leaf is taken in part,
    so that budgets are met to the token.  Documents without tokens are not selected.  Repeated
    rows count as often as they stand there.
    """
    target = target or MixTarget()
    leaves = list(LEVELS)
    # Read several times below: count the tokens of the texts only once.
    sized = stored(sized.select("doc_id", "tokens", *leaves).filter("tokens > 0"), "mix_supply")
    budgets = leaf_budgets(sized.groupBy(*leaves).agg(F.sum("tokens").alias("tokens")), target)
    plan = budgets.select(*leaves, F.floor(F.col("budget") / F.col("tokens")).alias("full"), F.round(F.col("budget") % F.col("tokens")).cast("long").alias("rest"))
    rows = sized.join(stored(plan, "mix_plan"), leaves)  # one row a leaf, read by each branch below
    whole = rows.filter("full > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full").cast("int") - 1))).withColumn("taken", F.col("tokens"))
    # The last epoch ends within the leaf: find the slice of the shuffled order where, then the document.
    part = rows.filter("rest > 0").withColumn("epoch", F.col("full").cast("int"))
    part = part.withColumn("order", F.xxhash64("doc_id", "epoch", F.lit(target.seed))).withColumn("slice", F.shiftrightunsigned("order", 48))
    along = Window.partitionBy(*leaves).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = part.groupBy(*leaves, "slice").agg(F.sum("tokens").alias("size")).withColumn("begin", F.coalesce(F.sum("size").over(along), F.lit(0)))
    placed = part.join(slices, [*leaves, "slice"]).filter("begin < rest")
    inside = placed.filter("begin + size <= rest").withColumn("taken", F.col("tokens"))
    within = Window.partitionBy(*leaves, "slice").orderBy("order", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    cut = placed.filter("begin + size > rest").withColumn("at", F.col("begin") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    cut = cut.withColumn("taken", F.least("tokens", F.col("rest") - F.col("at"))).filter("taken > 0")
    columns = ["doc_id", *leaves, "epoch", "tokens", "taken"]
    return whole.select(columns).unionByName(inside.select(columns)).unionByName(cut.select(columns))


def mixed_documents(docs: DataFrame, target: MixTarget) -> DataFrame:
    """The selected documents, each once, with all their columns; those without an id are told apart by text."""
    sized = by_length(docs.select(row_key(docs).alias("doc_id"), "text", "lang", "source"))
    taken = select_mix(sized, target).select("doc_id").distinct()
    return docs.join(taken, row_key(docs) == taken["doc_id"], "left_semi")
