"""Sinks: views for staging models, overwritten Parquet tables for marts.

Marts that are read by time are partitioned by their date column (readers prune
partitions) and sorted within each partition by the columns they are filtered on
(Parquet min/max statistics then skip row groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a temporary view; no rows are stored."""
    df.createOrReplaceTempView(name)
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the whole table at ``path``.

    With ``partition_by`` the rows are range-partitioned by that column and then by
    ``sort_by``: small months share a task, a large one is split over several, and each
    file is sorted by ``sort_by``.
    Without it, rows are range-partitioned by ``sort_by`` so files hold disjoint
    key ranges.
    """
    out = df
    if partition_by is not None:
        # An explicit count keeps adaptive execution from folding the shuffle into one
        # task that would then write every date folder in turn.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(tasks, partition_by, *sort_by).sortWithinPartitions(partition_by, *sort_by)
        writer = out.write.mode("overwrite").partitionBy(partition_by)
    else:
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
    writer.parquet(path)
