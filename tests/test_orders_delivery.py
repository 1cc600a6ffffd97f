"""Order volume and courier reports on the hand-made tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

import fixtures as fx
from ordermill.operators.prepare import clean_dispatch, delivered_lines, pickup_latency
from ordermill.plans import delivery, orders, profiles, quality
from ordermill.sources import schemas


@pytest.fixture(scope="module")
def t(spark):
    lines = fx.order_lines(spark)
    raw = fx.runner_orders(spark)
    return lines, raw, clean_dispatch(raw)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_counts(t):
    lines, _, d = t
    assert rows(orders.items_ordered(lines)) == [(7,)]
    assert rows(orders.unique_orders(lines)) == [(5,)]
    assert rows(orders.delivered_order_count(d)) == [(4,)]
    assert rows(orders.delivered_orders_by_runner(d)) == [(1, 2), (2, 1), (3, 1)]


def test_items_by_type(t):
    lines, _, d = t
    assert rows(orders.delivered_items_by_type(lines, d)) == [(1, 3), (2, 2)]
    assert rows(orders.dispatched_items_by_type(lines, d)) == [(1, 3), (2, 2), (None, 1)]


def test_customer_item_mix(t):
    lines, _, _ = t
    assert rows(orders.customer_item_mix(lines)) == [(11, 2, 2), (12, 1, 0), (13, 1, 1)]


def test_delivered_order_sizes_sorted(t):
    lines, _, d = t
    assert [tuple(r) for r in orders.delivered_order_sizes(lines, d).collect()] == [(2, 3), (1, 1), (3, 1), (6, 1)]
    assert rows(orders.largest_delivered_order(lines, d)) == [(2, 3)]


def test_changes(t):
    lines, _, d = t
    assert rows(orders.customer_change_counts(lines, d)) == [(11, 3, 1), (12, 0, 1)]
    assert rows(orders.delivered_with_both_changes(lines, d)) == [(1,)]


def test_change_columns_add_up_to_delivered_lines(t):
    lines, _, d = t
    total = sum(a + b for _, a, b in orders.customer_change_counts(lines, d).collect())
    assert total == sum(n for _, n in orders.delivered_items_by_type(lines, d).collect())


def test_volume_by_hour_and_weekday(t):
    lines, _, _ = t
    assert [tuple(r) for r in orders.volume_by_hour(lines).collect()] == [(23, 3), (12, 2), (18, 2)]
    assert rows(orders.volume_by_weekday(lines)) == [("Monday   ", 1, 4), ("Saturday ", 6, 2), ("Sunday   ", 0, 1)]
    assert rows(orders.volume_by_weekday_hour(lines)) == [(0, 18, 1), (1, 12, 1), (1, 23, 3), (6, 12, 1), (6, 18, 1)]
    assert rows(orders.orders_by_weekday(lines)) == [("Monday", 1, 2), ("Saturday", 6, 2), ("Sunday", 0, 1)]


def test_weekly_registrations_counts_from_new_year(spark):
    out = [tuple(r) for r in delivery.weekly_registrations(fx.runners(spark)).collect()]
    assert out == [("Week01", 3), ("Week02", 1), ("Week53", 1)]


def test_weekly_registrations_counts_rows_and_undated_couriers(spark):
    extra = spark.createDataFrame([(None, fx.D(2021, 1, 2)), (6, None), (6, None)], fx.schemas.RUNNERS)
    out = [tuple(r) for r in delivery.weekly_registrations(fx.runners(spark).unionAll(extra)).collect()]
    assert out == [("Week", 2), ("Week01", 4), ("Week02", 1), ("Week53", 1)]


def test_pickup_minutes(t):
    lines, _, d = t
    assert rows(delivery.avg_pickup_minutes(lines, d)) == [(1, 13.0), (2, 8.0), (None, None)]


def test_prep_time_by_order_size(t):
    lines, _, d = t
    out = [tuple(r) for r in delivery.prep_time_by_order_size(lines, d).collect()]
    assert out == [(1, 540.0), (3, 900.0), (None, None)]


def test_avg_distance_by_customer(t):
    lines, _, d = t
    assert rows(delivery.avg_distance_by_customer(lines, d)) == [(11, 8.75), (12, 14.0), (13, None), (None, None)]


def test_duration_range_speed_and_success(t):
    _, _, d = t
    assert rows(delivery.delivery_duration_range(d)) == [(30, 7, 23)]
    speed = [tuple(r) for r in delivery.delivery_speed(d).collect()]
    assert speed == [(1, 1, 20.0), (2, 1, 30.0), (3, 2, 120.0), (6, 3, None)]
    assert rows(delivery.delivery_success_rate(d)) == [(1, 2, 2, 1.0), (2, 1, 2, 0.5), (3, 1, 1, 1.0)]
    assert rows(delivery.delivery_success_rate(d, scale=100)) == [(1, 2, 2, 100.0), (2, 1, 2, 50.0), (3, 1, 1, 100.0)]


def test_zero_duration_gives_no_speed(spark):
    from ordermill.sources import schemas

    raw = spark.createDataFrame([(7, 1, "2021-01-03 18:10:00", "5km", "0", None)], schemas.RUNNER_ORDERS)
    assert rows(delivery.delivery_speed(clean_dispatch(raw))) == [(7, 1, None)]


def test_runner_scorecard(spark, t):
    lines, _, d = t
    out = {r["runner_id"]: r.asDict() for r in delivery.runner_scorecard(fx.runners(spark), d, lines).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert out[1]["orders"] == 2 and out[1]["delivered"] == 2 and out[1]["total_km"] == 17.5
    assert out[1]["avg_pickup_minutes"] == 12.5 and out[1]["avg_km_per_hour"] == 25.0
    assert out[2]["success_rate"] == 0.5 and out[4]["orders"] == 0 and out[4]["success_rate"] is None


def test_delivered_lines_and_latency(t):
    lines, _, d = t
    assert delivered_lines(lines, d).count() == 5
    lat = {r["order_id"]: r["time_taken_seconds"] for r in pickup_latency(d, lines).collect()}
    assert lat == {1: 600.0, 2: 900.0, 3: 480.0, 4: None, 6: None}


def test_resent_dispatch_rows_count_once(spark, t):
    lines, raw, _ = t
    d = clean_dispatch(raw.unionByName(raw))
    assert rows(orders.delivered_order_count(d)) == [(4,)]
    assert rows(orders.delivered_items_by_type(lines, d)) == [(1, 3), (2, 2)]


def test_daily_kpis_and_customer_summary(t):
    lines, _, d = t
    days = {r["order_date"].isoformat(): tuple(r)[1:6] for r in profiles.daily_delivery_kpis(lines, d).collect()}
    assert days == {
        "2021-01-03": (1, 1, 0, 1, 0),
        "2021-01-04": (2, 4, 0, 2, 0),
        "2021-01-09": (2, 2, 1, 0, 1),
    }
    cust = {r["customer_id"]: r.asDict() for r in profiles.customer_delivery_summary(lines, d).collect()}
    assert (cust[11]["orders"], cust[11]["pizzas"], cust[11]["delivered_orders"], cust[11]["changed_pizzas"]) == (2, 4, 2, 1)
    assert cust[11]["avg_km"] == 8.75 and cust[13]["delivered_orders"] == 0


def test_fulfilment_facts_cover_both_sides(t):
    lines, _, d = t
    facts = {r["order_id"]: r.asDict() for r in profiles.order_fulfilment_facts(lines, d).collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6]
    assert facts[5]["dispatched"] is False and facts[5]["runner_id"] is None
    assert facts[6]["pizzas"] == 0 and facts[6]["order_time"] is None and facts[6]["dispatched"]


def test_orphans(t):
    lines, raw, _ = t
    assert rows(quality.orphan_order_lines(lines, raw).select("order_id", "customer_id", "lines")) == [(5, 13, 1)]
    assert rows(quality.orphan_dispatch_rows(raw, lines)) == [(6, 3, False)]


def test_dispatch_quality_report(spark):
    from ordermill.sources import schemas

    raw = spark.createDataFrame(
        [
            (1, 1, "2021-01-03 18:10:00", "10km", "30 minutes", None),
            (1, 1, "2021-01-03 18:10:00", "10km", "30 minutes", None),  # re-sent copy
            (2, None, "pending", "12.4KM", "7.5 min", "Customer Cancellation"),  # unreadable measures
            (3, 9, "", "null", None, "null"),  # unknown courier, missing measures
        ],
        schemas.RUNNER_ORDERS,
    )
    lines = fx.order_lines(spark)
    got = {(f, i): n for f, i, n in quality.dispatch_quality_report(raw, fx.runners(spark), lines).collect()}
    assert got == {
        ("pickup_time", "missing"): 1,
        ("pickup_time", "unreadable"): 1,
        ("distance", "missing"): 1,
        ("distance", "unreadable"): 1,
        ("duration", "missing"): 1,
        ("duration", "unreadable"): 1,
        ("runner_id", "missing"): 1,
        ("runner_id", "unknown"): 1,
        ("order_id", "repeated_row"): 1,
        ("order_id", "no_lines"): 0,
    }


def test_trips_under_way_are_cut_at_full_hours(spark):
    trips = [
        (1, "2021-01-03 10:50:00", "20 minutes"),
        (2, "2021-01-03 11:10:00", "10"),  # leaves as the first one ends
        (3, "2021-01-03 10:55:00", "65mins"),  # ends on the hour
        (3, "2021-01-03 10:55:00", "65mins"),  # sent again
        (4, "2021-01-03 15:00:00", "0"),
        (5, "2021-01-03 15:00:00", "1441"),
        (6, "null", "20"),
    ]
    raw = spark.createDataFrame([(i, 1, at, "3km", d, "") for i, at, d in trips], schemas.RUNNER_ORDERS)
    hour = dt.datetime(2021, 1, 3, 10)
    assert rows(delivery.trips_under_way_by_hour(clean_dispatch(raw))) == [
        (hour, 2, 2, 15.0), (hour.replace(hour=11), 1, 2, 80.0)
    ]


def test_shifts_go_on_over_midnight_and_under_long_trips(spark):
    """Made-up trips: (courier, pickup, minutes)."""
    trips = [
        (1, "2021-01-01 22:00:00", 180), (1, "2021-01-01 22:10:00", 10), (1, "2021-01-02 00:30:00", 45), (1, "2021-01-02 02:15:00", 5),
        (1, "2021-01-02 03:20:01", 10), (2, "2021-01-01 22:00:00", 1440), (2, "2021-01-02 21:00:00", 30),
        (None, "2021-01-01 22:00:00", 10), (3, "null", 10), (3, "2021-01-01 22:00:00", 0), (3, "2021-01-01 22:00:00", 1441),
    ]
    rows = [(k, r, at, "3km", f"{m} minutes", "late" if k % 2 else None) for k, (r, at, m) in enumerate(trips)]
    dispatch = clean_dispatch(spark.createDataFrame(rows * 2, schemas.RUNNER_ORDERS))
    got = sorted((r.runner_id, str(r.shift_start), str(r.shift_end), r.trips, r.driving_minutes) for r in delivery.courier_shifts(dispatch).collect())
    assert got == [
        (1, "2021-01-01 22:00:00", "2021-01-02 02:20:00", 4, 200.0),
        (1, "2021-01-02 03:20:01", "2021-01-02 03:30:01", 1, 10.0),
        (2, "2021-01-01 22:00:00", "2021-01-02 22:00:00", 2, 1440.0),
    ]


@pytest.mark.parametrize("tasks", [None, 3])
def test_shifts_shuffle_trips_once_by_day_and_once_by_courier(spark, tasks):
    """Made-up trips: two begin in the same second, and one comes without a courier."""
    trips = [(0, 7, "22:00:00", 5), (1, 7, "22:00:00", 20), (2, 7, "22:30:00", 10), (3, None, "22:00:00", 5), (4, 7, "23:59:59", 10)]
    rows = [(i, r, f"2021-01-01 {at}", "3km", f"{m} minutes", None) for i, r, at, m in trips]
    shifts = delivery.courier_shifts(clean_dispatch(spark.createDataFrame(rows, schemas.RUNNER_ORDERS)), tasks=tasks)
    plan = shifts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(runner_id") == 2
    got = shifts.select("runner_id", "trips", "driving_minutes").orderBy("shift_start").collect()
    assert [tuple(r) for r in got] == [(7, 3, 30.0), (7, 1, 10.0)]
