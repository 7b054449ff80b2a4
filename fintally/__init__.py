"""fintally: reporting tables for a B2B payments platform, built as Spark DataFrame jobs.

Raw organization, payment, card, chargeback, subscription, health-score and support
tables are staged with lenient casts and flags, joined into marts (organization
summary, campaign churn, chargeback rate, interchange cost, support load), rolled up
into named metrics and checked by data-quality rules.  Everything is expressed with
Spark's own DataFrame functions so Catalyst can push filters into the Parquet scans,
prune columns and plan the shuffles.
"""

from fintally.config import Params

__all__ = ["Params"]
