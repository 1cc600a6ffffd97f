"""Order volume reports over the ordering app's lines and the typed dispatch table.

``lines`` is the raw ``customer_orders`` table (one row per pizza, identical rows
are separate pizzas).  ``dispatch`` is the output of
:func:`ordermill.operators.prepare.clean_dispatch`: one typed row per order, so a
re-sent courier row is never counted twice.  An order is delivered when its
dispatch row is not cancelled; an order without a dispatch row is not delivered.

Joins between lines and dispatch are on order_id.  Both tables grow with the
data, so they meet in a sort-merge join whose dispatch side is already
partitioned by order_id from its de-duplication.  One order may still hold a
large share of all lines, so raw lines only ever sit on the side of an inner
join (adaptive execution splits a skewed partition there); where dispatch is
the preserved side of an outer join, lines are first aggregated per order.
Per-customer and per-hour counts are plain aggregates with a map-side partial
step, which is what keeps the large corporate account from landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import day_name, padded_day_name, weekday_sunday0
from ordermill.operators.prepare import clean_order_lines, delivered_lines, delivered_orders, order_headers
from ordermill.operators.ranking import top_rows

# Pizza types reported side by side in the customer mix, by id.
MIX_TYPES = {1: "meatlovers", 2: "vegetarian"}


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of order lines with a pizza, cancelled and undispatched orders included."""
    return lines.agg(F.count("pizza_id").alias("no_of_pizzas"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct order ids among the order lines."""
    return lines.agg(F.count_distinct("order_id").alias("unique_orders"))


def delivered_order_count(dispatch: DataFrame) -> DataFrame:
    """Number of delivered orders, including orders that have no lines."""
    return dispatch.agg(F.count_if(~F.col("cancelled")).alias("delivered_orders"))


def delivered_orders_by_runner(dispatch: DataFrame) -> DataFrame:
    """Delivered orders per courier seen in dispatch (NULL courier is one group; 0 allowed)."""
    return dispatch.groupBy("runner_id").agg(F.count_if(~F.col("cancelled")).alias("delivered_orders"))


def delivered_items_by_type(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza_id, counted from the order lines."""
    return delivered_lines(lines, dispatch).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("no_of_pizzas"))


def dispatched_items_by_type(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza_id counted from dispatch; a delivered order without lines adds one to NULL.

    Lines are first counted per (order, pizza type), a partial aggregate that
    shrinks even a huge order to a few rows before it meets the outer join,
    whose preserved dispatch side is the only one adaptive execution can split.
    """
    delivered = delivered_orders(dispatch).select("order_id")
    per_type = lines.groupBy("order_id", "pizza_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        delivered.join(per_type, "order_id", "left")
        .groupBy("pizza_id")
        .agg(F.sum(F.coalesce("_lines", F.lit(1))).cast("bigint").alias("delivered_orders"))
    )


def customer_item_mix(lines: DataFrame, types: dict[int, str] | None = None) -> DataFrame:
    """Lines per customer for each pizza type in ``types`` (id to column name), zero-filled."""
    types = MIX_TYPES if types is None else types
    return lines.groupBy("customer_id").agg(
        *[F.count_if(F.col("pizza_id") == pid).alias(name) for pid, name in types.items()]
    )


def _delivered_sizes(lines: DataFrame, dispatch: DataFrame, how: str) -> DataFrame:
    sizes = order_headers(lines).select("order_id", "pizza_ordered")
    return delivered_orders(dispatch).select("order_id").join(sizes, "order_id", how)


def delivered_order_sizes(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Lines per delivered order (1 for an order without lines), largest first."""
    return (
        _delivered_sizes(lines, dispatch, "left")
        .select("order_id", F.coalesce("pizza_ordered", F.lit(1)).cast("bigint").alias("pizzas_delivered"))
        .orderBy(F.desc("pizzas_delivered"), F.asc("order_id"))
    )


def largest_delivered_order(lines: DataFrame, dispatch: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with the most lines; ties go to the smaller order_id."""
    sizes = _delivered_sizes(lines, dispatch, "inner").select(
        "order_id", F.col("pizza_ordered").alias("pizzas_delivered")
    )
    return top_rows(sizes, [F.desc("pizzas_delivered"), F.asc("order_id")], k)


def customer_change_counts(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Per customer, delivered lines without and with a topping change."""
    cleaned = clean_order_lines(lines)
    return (
        delivered_lines(cleaned, dispatch)
        .groupBy("customer_id")
        .agg(
            F.count_if(~F.col("has_change")).alias("pizza_no_change"),
            F.count_if(F.col("has_change")).alias("pizza_with_change"),
        )
    )


def delivered_with_both_changes(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Number of delivered lines with both exclusions and extras."""
    cleaned = clean_order_lines(lines)
    return delivered_lines(cleaned, dispatch).agg(F.count_if(F.col("has_both")).alias("pizza_delivered"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day of order_time; busiest first, empty hours absent."""
    return (
        lines.groupBy(F.hour("order_time").alias("hod"))
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
        .orderBy(F.desc("pizza_ordered"), F.asc("hod"))
    )


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per weekday: padded English name, Sunday-0 number and count; busiest first."""
    return (
        lines.groupBy(
            padded_day_name("order_time").alias("dow"),
            weekday_sunday0("order_time").alias("dow2"),
        )
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
        .orderBy(F.desc("pizza_ordered"), F.asc("dow2"))
    )


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday of their earliest line time."""
    return (
        order_headers(lines)
        .groupBy(day_name("order_time").alias("day_name"), weekday_sunday0("order_time").alias("dow2"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.asc("dow2"))
    )


def volume_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Lines per weekday and hour of day, for staffing the kitchen and couriers."""
    return (
        lines.groupBy(
            weekday_sunday0("order_time").alias("dow2"),
            F.hour("order_time").alias("hod"),
        )
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
        .orderBy(F.asc("dow2"), F.asc("hod"))
    )
