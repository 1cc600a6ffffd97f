"""Courier and delivery reports over the typed dispatch table.

``dispatch`` is the output of :func:`ordermill.operators.prepare.clean_dispatch`
(one typed row per order) and ``lines`` the raw order lines.  These reports do
not filter on cancellation unless they say so: a cancelled order usually drops
out only because its measures are NULL.

The three fleet couriers carry a large share of all dispatches; every
per-courier figure is an aggregate (sums, counts, means, and mergeable
quantile sketches), so each task pre-aggregates its share of a hot courier
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.functions import seconds_between, week_label
from ordermill.operators.intervals import joined_spans
from ordermill.operators.prepare import delivered_orders, order_headers, pickup_latency, spread

# Relative rank error of the per-courier quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10_000

# Longer trips are typing errors.
MAX_TRIP_MINUTES = 1_440
HOUR_SECONDS = 3_600
# A longer break between two trips ends a courier's shift.
SHIFT_BREAK_MINUTES = 60


def weekly_registrations(runners: DataFrame) -> DataFrame:
    """Couriers signed up per 7-day block from 1 January ('Week01'...'Week53'), years merged."""
    return (
        runners.groupBy(week_label("registration_date").alias("registration_week"))
        .agg(F.count(F.lit(1)).alias("runners_registered"))
        .orderBy("registration_week")
    )


def avg_pickup_minutes(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Mean minutes from order time to pickup per courier, rounded half away from zero.

    Each distinct (order_id, order_time) pair of the lines counts once, so an
    order whose lines carry two times counts twice; pairs without a dispatch row
    form the NULL courier group.
    """
    pairs = lines.select("order_id", "order_time").distinct()
    timed = pairs.join(dispatch.select("order_id", "runner_id", "pickup_time"), "order_id", "left")
    secs = seconds_between("order_time", "pickup_time")
    return timed.groupBy("runner_id").agg(F.round(F.avg(secs) / 60).alias("avg_minutes"))


def prep_time_by_order_size(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Mean seconds from an order's earliest line to pickup, per number of pizzas; NULL size last."""
    return (
        pickup_latency(dispatch, lines)
        .groupBy("pizza_ordered")
        .agg(F.avg("time_taken_seconds").alias("avg_seconds"))
        .orderBy(F.asc_nulls_last("pizza_ordered"))
    )


def avg_distance_by_customer(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Mean distance per customer with each dispatched order weighted once; orders without lines form NULL."""
    order_customers = lines.select("order_id", "customer_id").distinct()
    return (
        dispatch.select("order_id", "distance_km")
        .join(order_customers, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.avg("distance_km").alias("avg_km"))
    )


def delivery_duration_range(dispatch: DataFrame) -> DataFrame:
    """Longest and shortest delivery minutes over all dispatched orders, and their difference."""
    return dispatch.agg(
        F.max("duration_min").alias("longest_delivery"),
        F.min("duration_min").alias("shortest_delivery"),
        (F.max("duration_min") - F.min("duration_min")).alias("difference"),
    )


def _speed(distance: Column, minutes: Column) -> Column:
    """km per hour as distance / (minutes / 60); NULL for a zero or missing duration."""
    return F.when(minutes != 0, distance / (minutes / F.lit(60.0)))


def delivery_speed(dispatch: DataFrame) -> DataFrame:
    """Speed in km per hour of every delivered order, by courier then order."""
    return (
        delivered_orders(dispatch)
        .select("order_id", "runner_id", _speed(F.col("distance_km"), F.col("duration_min")).alias("km_per_hour"))
        .orderBy(F.asc_nulls_last("runner_id"), F.asc("order_id"))
    )


def delivery_success_rate(dispatch: DataFrame, scale: float = 1.0) -> DataFrame:
    """Delivered share of each courier's dispatched orders; a fraction unless ``scale`` is 100."""
    successful = F.count_if(~F.col("cancelled"))
    return dispatch.groupBy("runner_id").agg(
        successful.alias("successful"),
        F.count(F.lit(1)).alias("orders"),
        (successful / F.count(F.lit(1)) * F.lit(float(scale))).alias("percent_successful"),
    )


def delivery_minutes_percentiles(dispatch: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivered minutes per courier, with exact counts."""
    timed = delivered_orders(dispatch).where(F.col("duration_min").isNotNull())
    return timed.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("duration_min", 0.5, accuracy).alias("p50_minutes"),
        F.percentile_approx("duration_min", 0.9, accuracy).alias("p90_minutes"),
    )


def runner_scorecard(runners: DataFrame, dispatch: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per known courier: volume, success, distance, speed and mean pickup delay.

    Couriers come from the courier list and from dispatch; the per-courier
    figures are one aggregate over dispatch joined once with the order headers,
    both keyed by order_id, then joined to the courier list.
    """
    delivered = ~F.col("cancelled")
    per_order = dispatch.join(order_headers(lines), "order_id", "left").withColumn(
        "time_taken_seconds", seconds_between("order_time", "pickup_time")
    )
    speed = F.when(
        delivered & (F.col("duration_min") != 0), F.col("distance_km") * 60 / F.col("duration_min")
    )
    figures = (
        per_order.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(delivered).alias("delivered"),
            F.sum(F.when(delivered, F.col("distance_km"))).alias("total_km"),
            F.avg(speed).alias("avg_km_per_hour"),
            F.avg(F.col("time_taken_seconds") / 60).alias("avg_pickup_minutes"),
        )
    )
    known = runners.where(F.col("runner_id").isNotNull()).select(
        "runner_id", "registration_date", F.lit(True).alias("_known")
    )
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    done = F.coalesce("delivered", F.lit(0)).cast("bigint")
    return figures.join(known, "runner_id", "full").select(
        "runner_id",
        F.coalesce("_known", F.lit(False)).alias("registered"),
        "registration_date",
        orders.alias("orders"),
        done.alias("delivered"),
        F.when(orders > 0, done / orders).alias("success_rate"),
        "total_km",
        "avg_km_per_hour",
        "avg_pickup_minutes",
    )


def trips_under_way_by_hour(dispatch: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: trips started, most trips at one instant, and minutes driven.

    Each trip is cut at the full hours it crosses.  Departures and arrivals of the
    same second are netted first, so however many trips an hour has, its running
    count goes over at most 3,601 rows.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start = seconds_between(epoch, "pickup_time").cast("bigint")
    trips = dispatch.where(F.col("pickup_time").isNotNull() & F.col("duration_min").between(1, MAX_TRIP_MINUTES)).select(
        start.alias("start"), (start + F.col("duration_min") * 60).alias("end")
    )
    first, last = (F.floor(F.col(c) / HOUR_SECONDS) for c in ("start", "end"))
    # A trip that ends on the hour gets an empty piece there, dropped below.
    pieces = (
        trips.withColumn("hour", F.explode(F.sequence(first, last)))
        .withColumn("from", F.greatest("start", F.col("hour") * HOUR_SECONDS))
        .withColumn("to", F.least("end", (F.col("hour") + 1) * HOUR_SECONDS))
        .where("from < to")
    )

    def change(at: str, trips: int, started: Column, driven: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(trips).alias("trips"), started.cast("bigint").alias("started"),
                        driven.cast("bigint").alias("driven"))

    none = F.lit(0)
    departed = change("from", 1, F.col("from") == F.col("start"), F.col("to") - F.col("from"))
    changes = (
        pieces.select("hour", F.inline(F.array(departed, change("to", -1, none, none))))
        .groupBy("hour", "at").agg(*(F.sum(c).alias(c) for c in ("trips", "started", "driven")))
        .withColumn("running", F.sum("trips").over(W.partitionBy("hour").orderBy("at")))
    )
    return changes.groupBy("hour").agg(
        F.sum("started").alias("trips_started"), F.max("running").alias("peak_trips"), (F.sum("driven") / 60).alias("busy_minutes")
    ).select(
        F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"),
        "trips_started", "peak_trips", "busy_minutes",
    )


def courier_shifts(dispatch: DataFrame, break_minutes: int = SHIFT_BREAK_MINUTES, tasks: int | None = None) -> DataFrame:
    """Trips of each courier joined into shifts, with the trips and the minutes driven in each.

    A shift goes on while the next trip begins at most ``break_minutes`` after the latest
    end so far.  Cancelled trips that were picked up count.

    The fleet couriers stand for many drivers, so their trips are never ordered as a
    whole: those of each day are joined where they overlap.  That leaves at most one span
    per minute for the last step.
    With ``tasks`` (see :func:`ordermill.operators.prepare.order_tasks`) every step runs in so many.
    """
    spans = dispatch.where(
        F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull() & F.col("duration_min").between(1, MAX_TRIP_MINUTES)
    ).select(
        "runner_id", F.to_date("pickup_time").alias("day"), F.col("pickup_time").alias("start"),
        (F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration_min"))).alias("end"),
    )
    none, trips = F.make_dt_interval(), F.sum("trips")
    by_day = joined_spans(spread(spans, tasks, "runner_id", "day"), ["runner_id", "day"], none, trips=F.count(F.lit(1)))
    driving = joined_spans(spread(by_day, tasks, "runner_id"), ["runner_id"], none, trips=trips)
    shifts = joined_spans(
        driving, ["runner_id"], F.make_dt_interval(mins=F.lit(break_minutes)), trips=trips, seconds=F.sum(seconds_between("start", "end"))
    )
    return shifts.select(
        "runner_id", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "trips",
        (F.col("seconds") / 60).alias("driving_minutes"),
    )
