"""Preparation operators shared by the delivery and ingredient reports.

Each one is a table-level transform made of built-in expressions.  The raw
text is parsed once here, so reports work on typed columns:

* ``clean_order_lines``  - the no-value spellings of the two topping lists become NULL.
* ``spread``             - rows dealt to a number of tasks, which ``order_tasks`` takes from the size of a table.
* ``clean_dispatch``     - one typed row per dispatched order.
* ``order_headers``      - order lines rolled up to one row per order.
* ``delivered_lines``    - the lines of delivered orders with their courier.
* ``topping_tokens``     - one row per token of a topping list.
* ``with_topping_names`` - id lists turned into name lists, one row per line.
* ``pickup_latency``     - seconds from order to pickup per dispatched order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import (
    distance_km,
    duration_min,
    is_cancelled,
    list_tokens,
    nullify_no_value,
    seconds_between,
    token_id,
    wall_clock_time,
)
from ordermill.operators.lookup import lookup_map, resolve_tokens

# Rows keyed by order that a task groups or joins at once.
ORDER_ROWS_PER_TASK = 1_000_000


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with NULL for every no-value list, plus ``has_change`` and ``has_both``.

    Any other text is kept exactly, junk included, and counts as a change.
    """
    exc = nullify_no_value("exclusions")
    ext = nullify_no_value("extras")
    return lines.select(
        "order_id",
        "customer_id",
        "pizza_id",
        exc.alias("exclusions"),
        ext.alias("extras"),
        "order_time",
        (exc.isNotNull() | ext.isNotNull()).alias("has_change"),
        (exc.isNotNull() & ext.isNotNull()).alias("has_both"),
    )


def typed_dispatch_rows(runner_orders: DataFrame) -> DataFrame:
    """The courier app's rows with typed measures, repeats kept."""
    return runner_orders.select(
        "order_id",
        "runner_id",
        wall_clock_time("pickup_time").alias("pickup_time"),
        distance_km("distance").alias("distance_km"),
        duration_min("duration").alias("duration_min"),
        is_cancelled("cancellation").alias("cancelled"),
    )


def order_tasks(rows: DataFrame) -> int | None:
    """How many tasks to deal ``rows`` of a stored table to; None leaves a small table to adaptive execution.

    Adaptive execution merges partitions by their compressed size.  Order ids
    compress so well that a merged task would hold tens of millions of orders, and
    the memory of its hash maps and sorts would grow with the table.  Counting
    reads only the files' footers.
    """
    spark = rows.sparkSession
    tasks = -(-rows.count() // ORDER_ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys`` into ``tasks`` partitions, which are never merged; unchanged for None."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def clean_dispatch(runner_orders: DataFrame) -> DataFrame:
    """One typed dispatch row per order_id.

    Rows that share an order_id are re-sends of one dispatch, so one is kept.
    The result is hash-partitioned by order_id, which the joins on order_id
    downstream reuse.
    """
    rows = spread(typed_dispatch_rows(runner_orders), order_tasks(runner_orders), "order_id")
    return rows.dropDuplicates(["order_id"])


def delivered_orders(dispatch: DataFrame) -> DataFrame:
    """Typed dispatch rows that were not cancelled."""
    return dispatch.where(~F.col("cancelled"))


def order_headers(lines: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per ``by`` key of the order lines: ``pizza_ordered`` (lines) and the earliest ``order_time``."""
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pizza_ordered"),
        F.min("order_time").alias("order_time"),
    )


def delivered_lines(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Order lines of delivered orders with the courier's ``runner_id``.

    ``dispatch`` is the typed, one-row-per-order table, so a re-sent dispatch row
    never repeats a line.
    """
    delivered = delivered_orders(dispatch).select("order_id", "runner_id")
    return lines.join(delivered, "order_id", "inner")


def topping_tokens(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """One row per token of the ``column`` list: ``keep`` columns, ``pos`` from 0, ``token``, ``topping_id``.

    The list is split on exactly ', '; the no-value spellings give no rows.
    ``topping_id`` is NULL for a token that is not ASCII digits only.
    """
    return df.select(*keep, F.posexplode(list_tokens(column)).alias("pos", "token")).withColumn(
        "topping_id", token_id("token")
    )


def with_topping_names(
    df: DataFrame, toppings: DataFrame, columns: Sequence[str] = ("exclusions", "extras")
) -> DataFrame:
    """``df`` with an array ``<column>_names`` per list: the names of its resolving ids, in order.

    The toppings table becomes one map value, so each row is resolved in place
    with no join and no shuffle.
    """
    named = df.withColumn("_toppings", lookup_map(toppings, "topping_id", "topping_name"))
    return named.withColumns(
        {f"{c}_names": resolve_tokens(list_tokens(c), F.col("_toppings")) for c in columns}
    ).drop("_toppings")


def pickup_latency(dispatch: DataFrame, lines: DataFrame) -> DataFrame:
    """Per dispatched order: courier, pickup, earliest order time, pizzas and signed seconds to pickup.

    Orders without lines keep NULL order time and size.  Both sides arrive
    hash-partitioned by order_id, so the join adds no shuffle of its own.
    """
    headers = order_headers(lines)
    return dispatch.select("order_id", "runner_id", "pickup_time").join(headers, "order_id", "left").select(
        "order_id",
        "runner_id",
        "pickup_time",
        "order_time",
        "pizza_ordered",
        seconds_between("order_time", "pickup_time").alias("time_taken_seconds"),
    )
