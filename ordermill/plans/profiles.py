"""Wide profile and fact tables for the delivery side.

Each table starts from an aggregate of the order lines at the (customer, order)
or order grain, which turns up to sixty lines into one row before anything is
joined.  The join with the typed dispatch table is then order-to-order on
order_id, where no key is hot; the final per-customer or per-day roll-up is again
a partial aggregate, which absorbs the large corporate account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import nullify_no_value


def _dispatch_outcome(dispatch: DataFrame) -> DataFrame:
    return dispatch.select(
        "order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancelled",
        F.lit(True).alias("_dispatched"),
    )


def customer_delivery_summary(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """One row per ordering customer: orders, pizzas, delivered orders, changed pizzas, first/last time, mean km."""
    changed = nullify_no_value("exclusions").isNotNull() | nullify_no_value("extras").isNotNull()
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(changed).alias("changed"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"),
    )
    joined = per_order.join(dispatch.select("order_id", "cancelled", "distance_km"), "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.count_if(F.col("cancelled") == F.lit(False)).alias("delivered_orders"),
        F.sum("changed").cast("bigint").alias("changed_pizzas"),
        F.min("first_time").alias("first_order_time"),
        F.max("last_time").alias("last_order_time"),
        F.avg("distance_km").alias("avg_km"),
    )


def daily_delivery_kpis(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Per day of the orders' earliest line: orders, pizzas, undispatched, delivered, cancelled, mean trip."""
    headers = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time")
    )
    joined = headers.join(_dispatch_outcome(dispatch), "order_id", "left")
    delivered = F.col("cancelled") == F.lit(False)
    return (
        joined.groupBy(F.to_date("order_time").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("pizzas").cast("bigint").alias("pizzas"),
            F.count_if(F.col("_dispatched").isNull()).alias("undispatched_orders"),
            F.count_if(delivered).alias("delivered_orders"),
            F.count_if(F.col("cancelled")).alias("cancelled_orders"),
            F.avg(F.when(delivered, F.col("distance_km"))).alias("avg_distance_km"),
            F.avg(F.when(delivered, F.col("duration_min"))).alias("avg_duration_min"),
        )
        .orderBy("order_date")
    )


def order_fulfilment_facts(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """One row per order seen in lines or dispatch: line summary and typed dispatch outcome."""
    headers = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("pizzas"),
        F.min("order_time").alias("order_time"),
    )
    joined = headers.join(_dispatch_outcome(dispatch), "order_id", "full")
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce("pizzas", F.lit(0)).cast("bigint").alias("pizzas"),
        "order_time",
        F.coalesce("_dispatched", F.lit(False)).alias("dispatched"),
        "runner_id",
        "cancelled",
        "pickup_time",
        "distance_km",
        "duration_min",
    )
