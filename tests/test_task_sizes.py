"""Reports on many orders deal them to enough tasks, however well the rows compress."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.operators import prepare
from ordermill.plans import delivery, models, orders, quality

ORDERS = 4_000


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Few rows make a table large; its joins then shuffle both sides, as those of large tables do."""
    monkeypatch.setattr(prepare, "ORDER_ROWS_PER_TASK", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def runner_orders(spark):
    """Every fourth order is cancelled."""
    reason = F.when(F.col("id") % 4 == 0, "Customer Cancellation")
    pickup = F.date_format(F.timestamp_seconds(1_600_000_000 + F.col("id") * 600), "yyyy-MM-dd HH:mm:ss")
    return spark.range(ORDERS).select(
        F.col("id").alias("order_id"), (F.col("id") % 50).alias("runner_id"), pickup.alias("pickup_time"),
        F.lit("5km").alias("distance"), F.lit("10 minutes").alias("duration"), reason.alias("cancellation"),
    )


@pytest.fixture(scope="module")
def lines(spark):
    """One line for each order but every tenth; every third line is changed both ways."""
    change = F.when(F.col("id") % 3 == 0, "1")
    return spark.range(ORDERS).where("id % 10 > 0").select(
        F.col("id").alias("order_id"), (F.col("id") % 2).alias("customer_id"), F.lit(1).alias("pizza_id"),
        change.alias("exclusions"), change.alias("extras"), F.lit("2020-09-01 00:00:00").cast("timestamp_ntz").alias("order_time"),
    )


def most_in_a_task(df):
    return max(Counter(r[0] for r in df.select(F.spark_partition_id()).collect()).values())


def test_delivered_lines_by_customer(small_tasks, lines, runner_orders):
    dispatch = prepare.clean_dispatch(runner_orders)
    assert most_in_a_task(prepare.delivered_lines(lines, dispatch)) < 100
    done = [i for i in range(ORDERS) if i % 4 and i % 10]
    want = {c: (sum(i % 2 == c and i % 3 > 0 for i in done), sum(i % 2 == c and i % 3 == 0 for i in done)) for c in (0, 1)}
    got = orders.customer_change_counts(lines, dispatch).collect()
    assert {r.customer_id: (r.pizza_no_change, r.pizza_with_change) for r in got} == want


def test_delivered_lines_changed_both_ways(small_tasks, lines, runner_orders):
    dispatch = prepare.clean_dispatch(runner_orders)
    changed = prepare.delivered_lines(prepare.clean_order_lines(lines), dispatch).where("has_both")
    assert most_in_a_task(changed) < 50
    want = sum(i % 4 > 0 and i % 10 > 0 and i % 3 == 0 for i in range(ORDERS))
    assert [tuple(r) for r in orders.delivered_with_both_changes(lines, dispatch).collect()] == [(want,)]


def test_dispatched_orders_without_lines(small_tasks, lines, runner_orders):
    orphans = quality.orphan_dispatch_rows(runner_orders, lines)
    assert most_in_a_task(orphans) < 50
    assert {tuple(r) for r in orphans.collect()} == {(i, i % 50, i % 4 == 0) for i in range(0, ORDERS, 10)}


def test_courier_shifts(small_tasks, runner_orders):
    dispatch = prepare.clean_dispatch(runner_orders)
    tasks = prepare.order_tasks(runner_orders)
    # Trips of one courier begin 500 minutes apart, so each is a shift.
    shifts = delivery.courier_shifts(dispatch, tasks=tasks)
    assert most_in_a_task(shifts) < ORDERS / 4
    columns = ["runner_id", "shift_start", "shift_end", "trips", "driving_minutes"]
    got = {tuple(r) for r in shifts.select(columns).collect()}
    assert len(got) == ORDERS and got == {tuple(r) for r in delivery.courier_shifts(dispatch).select(columns).collect()}


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_cancellation_features_shuffle_each_table_once(spark, small_tasks, lines, runner_orders, monkeypatch, most_broadcast):
    monkeypatch.setattr(models, "MAX_BROADCAST_COURIERS", most_broadcast)
    context = spark.range(ORDERS).selectExpr("id order_id", "3 quoted_minutes", "1 waiting_orders", "'cash' payment", "true known_address")
    dispatch = prepare.clean_dispatch(runner_orders)
    features = models.cancellation_features(lines, dispatch, context, tasks=prepare.order_tasks(runner_orders))
    shuffles = features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(order_id")
    assert shuffles == 3  # lines, dispatch and context

    fold = {r[0]: r[1] for r in spark.range(ORDERS).select("id", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(10))).collect()}
    learned = [i for i in range(ORDERS) if fold[i] < 8]
    overall = sum(i % 4 == 0 for i in learned) / len(learned)
    got = {r.order_id: r for r in features.collect()}
    assert set(got) == {i for i in range(ORDERS) if i % 10}
    for i in range(1, ORDERS, 97):
        if i % 10:
            others = [k for k in learned if k % 50 == i % 50 and fold[k] != fold[i]]
            rate = (sum(k % 4 == 0 for k in others) + 20 * overall) / (len(others) + 20)
            assert got[i].runner_cancel_rate == pytest.approx(rate)
            assert (got[i].pizzas, got[i].changed, got[i].pizza_types, got[i].label) == (1, i % 3 == 0, 1, i % 4 == 0)
