"""Revenue movement, acquisition cost and unmatched references, on small made-up rows and whole tables."""

from pyspark.sql import functions as F

from fintally.operators import growth
from fintally.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


def test_revenue_bridge_by_hand(spark):
    rows = [  # made up for the test
        (1, "active", 10.0, "2025-01-05 00:00:00", None),
        (1, "canceled", 5.0, "2025-02-01 00:00:00", "2025-04-30 23:59:59"),
        (2, "canceled", 7.5, "2025-01-31 10:00:00", "2025-02-01 00:00:00"),
        (2, "canceled", 9.0, "2025-01-31 10:00:00", "junk"),
        (None, "active", 3.0, "2024-01-01 00:00:00", None),
    ]
    subs = spark.createDataFrame(rows, "organization_id long, status string, mrr_usd double, started_at string, canceled_at string")
    got = [tuple(r)[1:] for r in growth.mrr_movement_by_month(subs).orderBy("month").collect()]
    assert got == [
        (0.0, 17.5, 0.0, 0.0, 0.0, 17.5, 2),
        (17.5, 0.0, 5.0, 0.0, 7.5, 15.0, 1),
        (15.0, 0.0, 0.0, 0.0, 0.0, 15.0, 1),
        (15.0, 0.0, 0.0, 5.0, 0.0, 10.0, 1),
    ]
    assert growth.mrr_movement_by_month(subs.limit(0)).count() == 0


def test_references_agree_with_anti_joins(spark):
    root = data_dir("odd")
    con = duck(root, sorted({n for t, _, to in jobs.REFERENCES for n in (t, to)}))
    got = {(r.table_name, r.column_name): tuple(r)[3:] for r in jobs.unmatched_references(spark, root).collect()}
    assert len(got) == len(jobs.REFERENCES)
    for table, column, to in jobs.REFERENCES:
        lost = f"{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {to} r WHERE r.id = t.{column})"
        sql = f"SELECT count({column}), count(*) FILTER ({lost}), count(DISTINCT {column}) FILTER ({lost}) FROM {table} t"
        assert got[table, column] == con.execute(sql).fetchone(), (table, column)


def test_campaign_cost_and_checks(spark):
    root = data_dir("odd")
    cost = jobs.campaign_acquisition_cost(spark, root)
    assert cost.count() == spark.read.parquet(f"{root}/marketing_campaigns.parquet").count()
    assert cost.where(F.col("activated_orgs") > F.col("attributed_orgs")).count() == 0
    assert cost.where("cac_usd is not null and activated_orgs = 0").count() == 0
    assert jobs.compliance_and_campaign_checks(spark, root).count() == 7


def test_value_domains_take_one_scan_a_table(spark):
    plan = jobs.accepted_value_failures(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == len({k.table for k in jobs.ACCEPTED_VALUE_CHECKS})
