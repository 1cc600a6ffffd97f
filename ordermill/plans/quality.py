"""Data-quality monitors for the ordering and courier apps, and orphan listings.

Each monitor is one pass of conditional counts over the raw rows, turned into
a fixed list of (field, issue, rows) rows.  Checks against another table
(unknown courier, order without lines) first reduce the raw rows to one count
per key with a map-side partial aggregate, and only those per-key counts meet
the other table: a hot courier or account adds one row per task to the
shuffle, not its share of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import (
    distance_km,
    duration_min,
    is_cancelled,
    is_digits,
    is_no_value,
    is_unreadable,
    list_tokens,
    wall_clock_time,
)
from ordermill.operators.lookup import lookup_map
from ordermill.operators.prepare import order_tasks, spread


def _long_form(wide: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one row of counts into (field, issue, rows), in ``checks`` order."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field).alias("field"),
                    F.lit(issue).alias("issue"),
                    F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("rows"),
                )
                for field, issue, col in checks
            ]
        )
    )
    return wide.select(stacked.alias("_c")).select("_c.field", "_c.issue", "_c.rows")


def _rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def _report(*parts: tuple[DataFrame, list[tuple[str, str, str]]]) -> DataFrame:
    """Stack the long forms of several single-row aggregates."""
    out = None
    for wide, checks in parts:
        part = _long_form(wide, checks)
        out = part if out is None else out.unionByName(part)
    return out


def dispatch_quality_report(runner_orders: DataFrame, runners: DataFrame, lines: DataFrame) -> DataFrame:
    """Ten counts of courier rows with a missing or unreadable measure, an unknown courier, a repeat, or no lines."""
    raw = runner_orders

    def counts(name: str, raw_col: str, parsed: Column) -> list[Column]:
        return [
            F.count_if(is_no_value(raw_col)).alias(f"{name}_missing"),
            F.count_if(is_unreadable(raw_col, parsed)).alias(f"{name}_unreadable"),
        ]

    fields = raw.agg(
        *counts("pickup", "pickup_time", wall_clock_time("pickup_time")),
        *counts("distance", "distance", distance_km("distance")),
        *counts("duration", "duration", duration_min("duration")),
        F.count_if(F.col("runner_id").isNull()).alias("runner_missing"),
    )
    per_runner = _rows_per_key(raw.where(F.col("runner_id").isNotNull()), "runner_id")
    unknown = per_runner.join(runners.select("runner_id"), "runner_id", "left_anti").agg(
        F.sum("_rows").alias("runner_unknown")
    )
    per_order = _rows_per_key(raw, "order_id")
    with_lines = lines.select("order_id").distinct().withColumn("_has_lines", F.lit(True))
    orders = per_order.join(with_lines, "order_id", "left").agg(
        F.sum(F.col("_rows") - 1).alias("order_repeated"),
        F.sum(F.when(F.col("_has_lines").isNull(), F.col("_rows"))).alias("order_no_lines"),
    )
    return _report(
        (
            fields,
            [
                ("pickup_time", "missing", "pickup_missing"),
                ("pickup_time", "unreadable", "pickup_unreadable"),
                ("distance", "missing", "distance_missing"),
                ("distance", "unreadable", "distance_unreadable"),
                ("duration", "missing", "duration_missing"),
                ("duration", "unreadable", "duration_unreadable"),
                ("runner_id", "missing", "runner_missing"),
            ],
        ),
        (unknown, [("runner_id", "unknown", "runner_unknown")]),
        (
            orders,
            [
                ("order_id", "repeated_row", "order_repeated"),
                ("order_id", "no_lines", "order_no_lines"),
            ],
        ),
    )


def order_line_quality_report(
    lines: DataFrame, runner_orders: DataFrame, toppings: DataFrame, names: DataFrame
) -> DataFrame:
    """Nine counts of order lines with an empty list, a bad token, an unknown topping or pizza, or no dispatch."""
    known_topping, known_pizza = F.col("_toppings"), F.col("_pizzas")
    looked_up = lines.withColumns({
        "_toppings": lookup_map(toppings, "topping_id", "topping_id"),
        "_pizzas": lookup_map(names, "pizza_id", "pizza_id"),
    })

    def list_checks(c: str) -> list[Column]:
        toks = list_tokens(c)
        bad = F.exists(toks, lambda t: ~is_digits(t))
        unknown = F.exists(
            toks,
            lambda t: is_digits(t)
            & F.coalesce(~F.map_contains_key(known_topping, t.try_cast("int")), F.lit(True)),
        )
        return [
            F.count_if(is_no_value(c)).alias(f"{c}_empty"),
            F.count_if(~is_no_value(c) & bad).alias(f"{c}_bad"),
            F.count_if(~is_no_value(c) & unknown).alias(f"{c}_unknown"),
        ]

    pid = F.col("pizza_id")
    fields = looked_up.agg(
        *list_checks("exclusions"),
        *list_checks("extras"),
        F.count_if(pid.isNull()).alias("pizza_missing"),
        F.count_if(pid.isNotNull() & ~F.map_contains_key(known_pizza, pid)).alias("pizza_unknown"),
    )
    dispatched = runner_orders.select("order_id").distinct()
    no_dispatch = (
        _rows_per_key(lines, "order_id")
        .join(dispatched, "order_id", "left_anti")
        .agg(F.sum("_rows").alias("order_no_dispatch"))
    )
    return _report(
        (
            fields,
            [
                ("exclusions", "empty", "exclusions_empty"),
                ("exclusions", "bad_token", "exclusions_bad"),
                ("exclusions", "unknown_topping", "exclusions_unknown"),
                ("extras", "empty", "extras_empty"),
                ("extras", "bad_token", "extras_bad"),
                ("extras", "unknown_topping", "extras_unknown"),
                ("pizza_id", "missing", "pizza_missing"),
                ("pizza_id", "unknown", "pizza_unknown"),
            ],
        ),
        (no_dispatch, [("order_id", "no_dispatch", "order_no_dispatch")]),
    )


def orphan_order_lines(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders placed that never got a dispatch row: smallest customer, line count, first time."""
    headers = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("lines"),
        F.min("order_time").alias("first_order_time"),
    )
    return headers.join(runner_orders.select("order_id").distinct(), "order_id", "left_anti")


def orphan_dispatch_rows(runner_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Dispatched orders with no order lines, with their courier and cancellation flag."""
    sent = runner_orders.select("order_id", "runner_id", is_cancelled("cancellation").alias("cancelled"))
    dispatched = spread(sent, order_tasks(runner_orders), "order_id").dropDuplicates(["order_id"])
    return dispatched.join(lines.select("order_id").distinct(), "order_id", "left_anti")

