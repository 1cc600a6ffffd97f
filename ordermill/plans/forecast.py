"""Hourly forecasts of the coming week's orders, and how well past weeks were forecast.

Order lines shrink to one count per hour, some 9,000 a year however many orders
there are, so the model itself runs in one small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import seconds_between
from ordermill.operators.prepare import order_headers

WEEK_HOURS = 168
# Past weeks that are forecast again from the orders before them.
WEEKS_CHECKED = 8
# How much a week's share of the hours counts compared with the week after it.
SHARE_MEMORY = 0.98
# The same for the level of weekly orders.  Busy businesses do best with a short memory and
# small ones with a long one, so the memory with the smallest past errors is used.
LEVEL_MEMORIES = np.array([0.0, 0.3, 0.5, 0.65, 0.75, 0.85])
ERROR_MEMORY = 0.95

FORECAST_SCHEMA = "weeks_back int, hour long, expected_orders double, orders double, week_before double"


def expected_level(totals: np.ndarray) -> float:
    """Orders expected in the week after ``totals`` (orders per week, oldest first), by exponential smoothing."""
    levels, errors = np.full(len(LEVEL_MEMORIES), totals[0]), np.zeros(len(LEVEL_MEMORIES))
    for total in totals[1:]:
        errors = ERROR_MEMORY * errors + (total - levels) ** 2
        levels = LEVEL_MEMORIES * levels + (1 - LEVEL_MEMORIES) * total
    return float(levels[np.argmin(errors)])


def expected_week(hourly: np.ndarray) -> np.ndarray:
    """Orders expected in each hour of the week after ``hourly``: the level, split by each hour's usual share.

    Only whole weeks count, back from the end; a history shorter than a week is taken as a week.
    """
    weeks = max(len(hourly) // WEEK_HOURS, 1)
    known = np.zeros(weeks * WEEK_HOURS)
    recent = hourly[-len(known):]
    known[len(known) - len(recent):] = recent
    known = known.reshape(weeks, WEEK_HOURS)
    usual = SHARE_MEMORY ** np.arange(weeks)[::-1] @ known
    return expected_level(known.sum(axis=1)) * usual / max(usual.sum(), 1e-12)


def forecast_weeks(counts: pd.DataFrame) -> pd.DataFrame:
    """The coming week and the past ones, each forecast from the hours before it; ``counts`` has ``hour`` and ``orders``."""
    first, end = int(counts["hour"].min()), (int(counts["hour"].max()) // 24 + 1) * 24
    hourly = np.zeros(end - first)
    hourly[counts["hour"].to_numpy() - first] = counts["orders"]
    weeks = []
    for back in range(WEEKS_CHECKED + 1):
        start = len(hourly) - back * WEEK_HOURS
        if start < (WEEK_HOURS if back else 1):
            break
        actual = hourly[start : start + WEEK_HOURS] if back else np.full(WEEK_HOURS, np.nan)
        before = np.zeros(WEEK_HOURS)
        before[-min(start, WEEK_HOURS):] = hourly[max(start - WEEK_HOURS, 0) : start]
        weeks.append(pd.DataFrame({
            "weeks_back": np.int32(back), "hour": first + start + np.arange(WEEK_HOURS), "expected_orders": expected_week(hourly[:start]),
            "orders": actual, "week_before": before,
        }))
    return pd.concat(weeks)


def order_forecasts(lines: DataFrame) -> DataFrame:
    """Orders expected in every hour of the week after the last order's day, and of the eight weeks before it.

    ``weeks_back`` is 0 for the coming week.  Past weeks also have the actual ``orders``
    of the hour, and ``week_before`` those of the same hour a week earlier.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.floor(seconds_between(epoch, "order_time") / 3_600)
    counts = order_headers(lines).where("order_time is not null").groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    return counts.groupBy().applyInPandas(forecast_weeks, FORECAST_SCHEMA).select(
        "weeks_back", F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"),
        "expected_orders", F.nanvl("orders", F.lit(None).cast("double")).alias("orders"), "week_before",
    )


def coming_week(forecasts: DataFrame) -> DataFrame:
    """The coming week's hours and the orders expected in each."""
    return forecasts.where("weeks_back = 0").select("hour_start", "expected_orders")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per past week: its orders, those expected, and the mean squared error per hour, also of repeating the week before."""

    def error(guess: str):
        return F.avg((F.col("orders") - F.col(guess)) ** 2)

    return forecasts.where("weeks_back > 0").groupBy("weeks_back").agg(
        F.min("hour_start").alias("week_start"), F.sum("orders").cast("bigint").alias("orders"),
        F.sum("expected_orders").alias("expected_orders"), error("expected_orders").alias("squared_error"),
        error("week_before").alias("repeat_squared_error"),
    ).drop("weeks_back")
