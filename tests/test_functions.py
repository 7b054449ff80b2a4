"""Column helpers on hand-written values, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fintally.functions import (
    parse_decimal_text,
    parse_iso_date,
    parse_text_id,
    parse_text_ts,
    round_half_away,
    surrogate_key,
    week_start,
    whole_days,
    whole_hours,
)


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-04 05:06:07", dt.datetime(2025, 3, 4, 5, 6, 7)),
        ("2025-03-04T05:06:07.123456Z", dt.datetime(2025, 3, 4, 5, 6, 7, 123456)),
        ("2025-03-04T05:06:07.5Z", dt.datetime(2025, 3, 4, 5, 6, 7, 500000)),
        ("2025-03-04T05:06:07Z", dt.datetime(2025, 3, 4, 5, 6, 7)),
        ("2025-02-30 10:00:00", None),
        ("2025-03-04 24:00:00", None),
        ("31/12/2025", None),
        ("N/A", None),
        ("", None),
        ("2025-03-04", None),
        (None, None),
    ],
)
def test_parse_text_ts(spark, text, expected):
    assert _one(spark, parse_text_ts("v"), text) == expected


@pytest.mark.parametrize("text, expected", [("123", 123), ("", None), ("123.0", None), ("n/a", None), ("-5", None), (None, None)])
def test_parse_text_id(spark, text, expected):
    assert _one(spark, parse_text_id("v"), text) == expected


@pytest.mark.parametrize("text, expected", [("12.5", 12.5), ("-3", -3.0), ("NaN", None), ("1,5", None), ("-", None), ("", None)])
def test_parse_decimal_text(spark, text, expected):
    assert _one(spark, parse_decimal_text("v"), text) == expected


@pytest.mark.parametrize("text, expected", [("2025-01-06", dt.date(2025, 1, 6)), ("2025-02-30", None), ("2025-1-7", None), ("13/05/2025", None)])
def test_parse_iso_date(spark, text, expected):
    assert _one(spark, parse_iso_date("v"), text) == expected


@pytest.mark.parametrize(
    "day, sunday",
    [(dt.date(2025, 8, 16), dt.date(2025, 8, 10)), (dt.date(2025, 8, 17), dt.date(2025, 8, 17)), (dt.date(2025, 8, 18), dt.date(2025, 8, 17))],
)
def test_week_starts_on_sunday(spark, day, sunday):
    assert _one(spark, week_start("v"), day, "v date") == sunday


def test_whole_days_and_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1)),
         (dt.datetime(2025, 1, 3, 1), dt.datetime(2025, 1, 1, 23)),
         (dt.datetime(2025, 1, 1, 0, 59), dt.datetime(2025, 1, 1, 2, 58))],
        "a timestamp, b timestamp",
    )
    rows = df.select(whole_days("a", "b").alias("d"), whole_hours("a", "b").alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [(0, 2), (-1, -26), (0, 1)]


@pytest.mark.parametrize("value, places, expected", [(0.125, 2, 0.13), (-0.125, 2, -0.13), (2.5, 0, 3.0), (1.005, 2, 1.0), (0.1234565, 6, 0.123457)])
def test_round_half_away_from_zero(spark, value, places, expected):
    assert _one(spark, round_half_away(F.col("v"), places), value, "v double") == pytest.approx(expected)


def test_surrogate_key_marks_null(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    import hashlib

    assert keys[0] == hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()
    assert keys[1] == hashlib.md5(b"a-").hexdigest()


def test_parsers_reject_a_trailing_line_break(spark):
    row = spark.createDataFrame([("123\n", "1.5\n", "2025-03-04 05:06:07\n", "2025-03-04T05:06:07.5Z\n", "2025-03-04\n")], "a string, b string, t string, z string, d string")
    got = row.select(parse_text_id("a"), parse_decimal_text("b"), parse_text_ts("t"), parse_text_ts("z"), parse_iso_date("d")).first()
    assert list(got) == [None] * 5
