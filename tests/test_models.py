"""Statistical reports checked against direct computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordermill import jobs
from ordermill.operators.prepare import clean_dispatch, order_headers
from ordermill.plans import models
from ordermill.sources import schemas
from ordermill.sources.tables import Tables

from conftest import data_dir


@pytest.fixture(scope="module")
def tb(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_duration_fit_matches_least_squares(spark, tb):
    d = clean_dispatch(tb.runner_orders).where("not cancelled and distance_km is not null and duration_min is not null")
    pts = np.array([(r[0], r[1]) for r in d.select("distance_km", "duration_min").collect()], dtype=float)
    slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
    r2 = np.corrcoef(pts[:, 0], pts[:, 1])[0, 1] ** 2
    got = jobs.delivery_duration_fit(spark, data_dir("sf0.01")).collect()[0]
    assert got["orders"] == len(pts)
    assert math.isclose(got["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(got["r2"], r2, rel_tol=1e-9)


def test_prep_time_correlation_matches_numpy(spark, tb):
    h = order_headers(tb.order_lines)
    d = clean_dispatch(tb.runner_orders).where("pickup_time is not null")
    rows = h.join(d, "order_id").select("pizza_ordered", "order_time", "pickup_time").collect()
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([(r[2] - r[1]).total_seconds() for r in rows])
    got = jobs.prep_time_size_correlation(spark, data_dir("sf0.01")).collect()[0]
    assert got["orders"] == len(rows)
    assert math.isclose(got["correlation"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)


def test_percentiles_land_near_their_ranks(spark, tb):
    d = clean_dispatch(tb.runner_orders).where("not cancelled and duration_min is not null")
    by_runner: dict = {}
    for r, m in d.select("runner_id", "duration_min").collect():
        by_runner.setdefault(r, []).append(m)
    got = {r["runner_id"]: r for r in jobs.delivery_minutes_percentiles(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(by_runner)
    for runner, values in by_runner.items():
        values.sort()
        n = len(values)
        assert got[runner]["deliveries"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            target = math.ceil(q * n)
            v = got[runner][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (runner, col)


def test_approx_unique_orders_within_two_percent(spark):
    folder = data_dir("sf0.01")
    exact = jobs.unique_orders(spark, folder).collect()[0][0]
    approx = jobs.approx_unique_orders(spark, folder).collect()[0][0]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_visit_days_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(jobs.customer_visit_days(spark, folder).collect())
    approx = dict(jobs.approx_customer_visit_days(spark, folder).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def auc(rows) -> float:
    """Chance that a cancelled order scores higher than a delivered one."""
    bad = np.array([r["cancel_probability"] for r in rows if r["cancelled"]])
    good = np.sort([r["cancel_probability"] for r in rows if not r["cancelled"]])
    return float((np.searchsorted(good, bad, "left") + np.searchsorted(good, bad, "right")).mean() / 2 / len(good))


def test_cancellation_scores_tell_held_out_orders_apart(spark):
    rows = jobs.cancellation_risk_scores(spark, data_dir("sf0.01")).collect()
    assert all(0.0 <= r["cancel_probability"] <= 1.0 for r in rows)
    assert len({r["order_id"] for r in rows}) == len(rows)
    assert auc([r for r in rows if not r["in_training"]]) > 0.6


def test_cancellation_model_learns_a_courier_effect(spark):
    # Made-up orders: couriers 0 to 9 cancel half of theirs, the others one in twenty.
    orders = spark.range(8_000).selectExpr(
        "id order_id", "id % 40 runner_id",
        "pmod(hash(id), 100) < if(id % 40 < 10, 50, 5) cancelled",
    )
    lines = orders.selectExpr("order_id", "1L customer_id", "1 pizza_id", "cast(null as string) exclusions",
                              "cast(null as string) extras", "timestamp_ntz '2021-01-01 12:00:00' order_time")
    context = spark.createDataFrame([], schemas.DISPATCH_CONTEXT)
    features = models.cancellation_features(lines, orders, context).checkpoint()
    fitted = models.cancellation_model(features.where("in_training")).stages[-1]
    assert fitted.coefficients[models.NUMBERS.index("runner_cancel_rate")] > 0
    held = [r for r in models.cancellation_risk_scores(lines, orders, context).collect() if not r["in_training"]]
    assert auc(held) > 0.7
