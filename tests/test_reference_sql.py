"""Every job with reference SQL returns the same rows as the SQL, on clean and odd data."""

import datetime as dt
import inspect

import pytest

from fintally import Params
from fintally.plans import jobs
from fintally.plans.reference_sql import org_summary, reference_sql
from fintally.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import RAW_TABLES, data_dir

AS_OF = dt.datetime(2026, 8, 1)
NAMES = sorted(reference_sql(AS_OF))


def _run(spark, name, root):
    fn = getattr(stream_jobs, name) if name.endswith("_stream") else getattr(jobs, name)
    if "params" in inspect.signature(fn).parameters:
        return fn(spark, root, params=Params(as_of=AS_OF))
    return fn(spark, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    sql = reference_sql(AS_OF)[name]
    if name in ("metrics_org", "metrics_campaign", "mrr_by_plan_tier_month", "at_risk_organizations",
                "assert_campaign_churn_elevated"):
        # These build on the organization summary through the default clock.
        sql = reference_sql(Params().as_of)[name]
    df = _run(spark, name, root)
    con = duck(root, RAW_TABLES)
    expected = con.execute(f"SELECT * FROM ({sql}) q").fetchall()
    expected_cols = [d[0] for d in con.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, df.columns)
