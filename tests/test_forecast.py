"""The order forecast: its shape, its errors on past weeks, and short histories."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ordermill import jobs
from ordermill.plans.forecast import expected_week, forecast_errors, order_forecasts
from ordermill.sources import schemas

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_past_weeks_are_forecast_better_than_by_repeating(spark, folder):
    errors = jobs.order_forecast_errors(spark, data_dir(folder)).collect()
    assert len(errors) == 8
    assert sum(r.squared_error for r in errors) <= 0.65 * sum(r.repeat_squared_error for r in errors)


def test_the_coming_week_follows_the_last_order_day(spark):
    path = data_dir("sf0.001")
    last = spark.read.parquet(f"{path}/customer_orders.parquet").groupBy("order_id").agg({"order_time": "min"}).agg({"min(order_time)": "max"}).first()[0]
    rows = sorted(jobs.hourly_order_forecast(spark, path).collect())
    midnight = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(days=1)
    assert [r.hour_start for r in rows] == [midnight + dt.timedelta(hours=h) for h in range(168)]
    assert all(r.expected_orders >= 0 for r in rows)


def test_later_orders_do_not_change_an_earlier_forecast(spark):
    start = dt.datetime(2021, 3, 1)
    rows = [(k, 1, 1, None, None, start + dt.timedelta(hours=(k * 7) % 2_000)) for k in range(1_500)]
    lines = spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS)
    whole = order_forecasts(lines)
    cut = whole.where("weeks_back = 2").agg({"hour_start": "min"}).first()[0]
    early = order_forecasts(lines.where(lines.order_time < cut)).where("weeks_back = 0")
    got = sorted((r.hour_start, r.expected_orders) for r in whole.where("weeks_back = 2").collect())
    assert got == sorted((r.hour_start, r.expected_orders) for r in early.collect())


def test_short_and_empty_histories(spark):
    one = spark.createDataFrame([(1, 1, 1, None, None, dt.datetime(2021, 3, 1, 12, 5))] * 2, schemas.CUSTOMER_ORDERS)
    rows = order_forecasts(one).collect()
    assert len(rows) == 168 and sum(r.expected_orders for r in rows) == pytest.approx(1)
    assert forecast_errors(order_forecasts(one)).collect() == []
    assert order_forecasts(one.limit(0)).collect() == []


def test_a_steady_week_is_forecast_exactly():
    week = np.arange(168.0)
    assert np.allclose(expected_week(np.tile(week, 5)), week)
