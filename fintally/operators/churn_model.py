"""Churn risk model: learn from weekly health snapshots which organizations churn.

A snapshot is labeled 1 when its organization churned within ``horizon_days``
after the snapshot date.  Only snapshots whose whole horizon lies inside the
observed period are used for training (the label of a recent snapshot is not yet
known), and snapshots taken after the churn are dropped, as are churned
organizations without a churn time, whose label nobody knows.  Churn is rare and
classes are not reweighted, so that a probability means what it says.  The model is a Spark ML
pipeline (feature assembly, scaling, logistic regression), trained
with distributed gradient aggregation over all labeled snapshots; current customers
are scored on their latest snapshot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.operators import blocks

c = F.col

NUMERIC_FEATURES = (
    "health_score", "churn_risk_score", "login_count_7d", "login_count_30d", "payments_count_30d",
    "support_ticket_count_30d", "days_since_last_payment", "days_since_last_login",
)


def snapshot_features(stg_health: DataFrame) -> DataFrame:
    """Numeric feature columns of each snapshot; missing values become 0 plus a flag."""
    cols = [F.coalesce(c(f).cast("double"), F.lit(0.0)).alias(f"f_{f}") for f in NUMERIC_FEATURES]
    cols += [
        F.log1p(F.greatest(F.coalesce(c("payment_volume_30d_usd"), F.lit(0.0)), F.lit(0.0))).alias("f_log_volume"),
        F.coalesce(c("is_red_band").cast("double"), F.lit(0.0)).alias("f_red_band"),
        F.coalesce(c("is_sleeping").cast("double"), F.lit(0.0)).alias("f_sleeping"),
        c("health_score").isNull().cast("double").alias("f_missing_score"),
    ]
    return stg_health.select("org_id", "health_score_id", "score_date", *cols)


def feature_names(features: DataFrame) -> list[str]:
    return [n for n in features.columns if n.startswith("f_")]


def labeled_snapshots(stg_health: DataFrame, stg_orgs: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Snapshots with a known outcome: ``label`` 1 when the organization churned within the horizon."""
    snaps = stg_health.where(c("score_date").isNotNull() & c("org_id").isNotNull()).dropDuplicates(
        ["health_score_id"]
    )
    last_seen = snaps.agg(F.max("score_date").alias("last_seen"))
    customers = stg_orgs.where(c("is_customer_org"))
    orgs = customers.select("org_id", "account_status", F.to_date("churned_at").alias("churn_date"))
    churned = F.coalesce(c("account_status") == "churned", F.lit(False))
    days_to_churn = F.datediff(c("churn_date"), c("score_date"))
    joined = (
        snapshot_features(snaps)
        .join(orgs, "org_id", "inner")
        # One row: the end of the observed period, broadcast to every task.
        .crossJoin(F.broadcast(last_seen))
        .where(~churned | (days_to_churn > 0))
        .where(F.date_add(c("score_date"), horizon_days) <= c("last_seen"))
    )
    label = F.when(churned & (days_to_churn <= horizon_days), 1.0).otherwise(0.0)
    return joined.withColumn("label", label).drop("account_status", "churn_date", "last_seen")


def train_churn_model(labeled: DataFrame, max_iter: int = 25) -> PipelineModel:
    """Fit the scaled logistic regression on labeled snapshots."""
    names = feature_names(labeled)
    # Training makes one pass per iteration: checkpoint the rows once (to the
    # shared checkpoint folder) so that each pass reads them instead of recomputing joins.
    rows = labeled.checkpoint()
    pipeline = MLPipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
        ]
    )
    return pipeline.fit(rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Churn probability per row of ``features``."""
    scored = model.transform(features)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def score_current_customers(model: PipelineModel, stg_health: DataFrame, stg_orgs: DataFrame) -> DataFrame:
    """Latest snapshot of each non-churned customer organization, with its churn probability."""
    current = stg_orgs.where(c("is_customer_org") & ~F.coalesce(c("is_churned"), F.lit(False))).select(
        "org_id", "legal_name", "account_status"
    )
    latest = snapshot_features(blocks.latest_health(stg_health))
    scored = score(model, latest.join(current, "org_id", "inner"))
    return scored.select(
        "org_id",
        "legal_name",
        "account_status",
        "score_date",
        "churn_probability",
        (c("churn_probability") >= 0.5).alias("predicted_churn"),
    )
