"""Text parsing of the feed: numbers, labels and wall-clock times, on rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.parse import hour_of_day, parse_label, parse_number, time_format_class


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t"))).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("41.64", 41.64), (" 45.10 ", 45.1), ("1.2e3", 1200.0), ("-5", -5.0), ("0", 0.0),
    ("0.00", 0.0), ("10000", 10000.0), (".5", 0.5), ("5.", 5.0), ("+7", 7.0),
    ("abc", None), ("N/A", None), ("NaN", None), ("Infinity", None), ("12,480.00", None),
    ("", None), (None, None), ("1.5d", None), ("1e999", None), ("0x10", None),
])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("0", 0), ("1", 1), ("0.0", 0), ("1.0", 1), ("", None), (None, None), ("yes", None),
])
def test_parse_label(spark, text, expected):
    assert _one(spark, parse_label, text) == expected


@pytest.mark.parametrize("text,hour,shape", [
    ("31/01/2020 00:00", 0, "day_first"),
    ("31/01/2020 22:05", 22, "day_first"),
    ("2020-01-31 23:59:00", 23, "iso"),
    ("31/02/2020 03:05", None, "invalid"),
    ("29/02/2024 03:05", 3, "day_first"),
    ("29/02/2025 03:05", None, "invalid"),
    ("1/2/2020 3:05", None, "unpadded"),
    ("31/01/2020 24:00", None, "invalid"),
    ("0000-00-00 00:00:00", None, "invalid"),
    ("pending", None, "invalid"),
    ("", None, "invalid"),
    (None, None, "null"),
    ("31/01/2020 10:00\n", None, "invalid"),
])
def test_wall_clock_hour_and_shape(spark, text, hour, shape):
    assert _one(spark, hour_of_day, text) == hour
    assert _one(spark, time_format_class, text) == shape


def test_hour_ignores_session_time_zone(spark):
    """Wall-clock text keeps its hour whatever the session zone, even on a DST change day."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one(spark, hour_of_day, "09/03/2025 02:30") == 2
        assert _one(spark, hour_of_day, "2025-03-09 02:30:00") == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("text,number,label,hour", [
    ("abc", None, None, None), ("1.2e3", 1200.0, 1200, None), ("31/02/2020 03:05", None, None, None),
    ("1.0", 1.0, 1, None), ("2020-01-31 23:59:00", None, None, 23),
])
def test_parsing_is_the_same_without_ansi(spark, text, number, label, hour):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _one(spark, parse_number, text) == number
        assert _one(spark, parse_label, text) == label
        assert _one(spark, hour_of_day, text) == hour
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
