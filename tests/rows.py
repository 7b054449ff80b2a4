"""Builds raw-table DataFrames from a few hand-written rows (unlisted columns are NULL)."""

from __future__ import annotations

import datetime as dt

from fintally.sources.schemas import SOURCE_SCHEMAS


def raw(spark, table: str, rows: list[dict]):
    schema = spark.createDataFrame([], SOURCE_SCHEMAS[table]).schema
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table} has no columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
