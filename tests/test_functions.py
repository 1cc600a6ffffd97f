"""Parsing rules for the apps' free-text fields, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.functions import (
    distance_km,
    duration_min,
    is_cancelled,
    list_ids,
    nullify_no_value,
    padded_day_name,
    seconds_between,
    token_id,
    wall_clock_time,
    week_label,
    weekday_sunday0,
)


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0]["out"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("12.4km", 12.4),
        ("12.4 km", 12.4),
        ("12", 12.0),
        ("12.4 kms", 12.4),
        ("12.4KM", None),
        ("n/a", None),
        ("null", None),
        ("", None),
        (None, None),
        ("1e3km", None),
        ("Infinity", None),
    ],
)
def test_distance(spark, text, want):
    assert one(spark, distance_km, text) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("25 minutes", 25),
        ("25mins", 25),
        ("25 minute", 25),
        ("25min", 25),
        ("25", 25),
        ("0", 0),
        ("7.5 min", None),
        ("null", None),
        ("", None),
        (None, None),
        ("99999999999", None),
    ],
)
def test_duration(spark, text, want):
    assert one(spark, duration_min, text) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("2021-01-05 00:10:00", dt.datetime(2021, 1, 5, 0, 10)),
        ("pending", None),
        ("soon", None),
        ("2021-02-30 10:00:00", None),
        ("2021-1-5 10:00:00", None),
        ("2021-01-05 10:00:00 ", None),
        ("2021", None),
        ("null", None),
        ("", None),
    ],
)
def test_pickup_time(spark, text, want):
    assert one(spark, wall_clock_time, text) == want


def test_pickup_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; a wall-clock value keeps it.
        got = one(spark, wall_clock_time, "2021-03-14 02:30:00")
        df = spark.createDataFrame([("2021-03-14 01:30:00", "2021-03-14 03:30:00")], "a string, b string")
        secs = df.select(seconds_between(wall_clock_time("a"), wall_clock_time("b"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2021, 3, 14, 2, 30)
    assert secs == 7200.0


@pytest.mark.parametrize(
    "text,want",
    [(None, False), ("", False), ("null", False), ("NULL", True), (" ", True), ("Customer Cancellation", True)],
)
def test_cancelled(spark, text, want):
    assert one(spark, is_cancelled, text) is want


@pytest.mark.parametrize(
    "text,want",
    [("3, 1", [3, 1]), ("1,2", []), ("4, x", [4]), ("null", []), ("", []), (None, []), ("2, 2", [2, 2]), ("NULL", [])],
)
def test_list_ids(spark, text, want):
    assert one(spark, list_ids, text) == want


def test_no_value_spellings_are_exact(spark):
    assert one(spark, nullify_no_value, "null") is None
    assert one(spark, nullify_no_value, "NULL") == "NULL"
    assert one(spark, nullify_no_value, " ") == " "


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 10),), (dt.datetime(2021, 1, 6, 10),)], "t timestamp_ntz")
    out = df.select(padded_day_name("t"), weekday_sunday0("t")).collect()
    assert [tuple(r) for r in out] == [("Sunday   ", 0), ("Wednesday", 3)]
    dates = spark.createDataFrame([(dt.date(2021, 1, 7),), (dt.date(2021, 1, 8),), (dt.date(2021, 12, 31),), (None,)], "d date")
    assert [r[0] for r in dates.select(week_label("d")).collect()] == ["Week01", "Week02", "Week53", "Week"]


def test_text_ending_in_a_newline_is_no_value_of_any_kind(spark):
    row = spark.range(1).select(
        distance_km(F.lit("12.4\n")), duration_min(F.lit("25\n")), wall_clock_time(F.lit("2021-01-01 10:00:00\n")), token_id(F.lit("3\n"))
    )
    assert tuple(row.first()) == (None, None, None, None)
