"""Picking one row per group, or one row overall, by an explicit order, and splitting rows into equal shares.

``first_per_group`` is an aggregate, not a window: each task keeps only its
best candidate per key before the shuffle (partial aggregation), so a key that
holds a third of all rows costs one struct per task instead of one sorted
partition in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.operators.lookup import lookup_map


def nulls_last(c: Column | str) -> list[Column]:
    """Sort keys that order ``c`` ascending with NULL after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def newest_first(c: Column | str) -> list[Column]:
    """Sort keys that order a DATE ``c`` descending with NULL last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -F.unix_date(c)]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys``: the ``values`` of the row that sorts first by ``order``.

    ``order`` holds ascending sort keys; put ``x.isNull()`` before ``x`` to send NULL
    last and negate a number to sort it descending.  Ties left by ``order`` are
    broken by ``values`` themselves, so the result is deterministic.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*order_fields, *[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` (a top-k report; planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


# Distinct values are ranked in ranges of 2 to this power, so no task sorts all of them.
RANGE_BITS = 16


def share_bounds(df: DataFrame, measures: dict[str, Column], shares: int) -> Column:
    """Per measure, the values that split the rows of ``df`` into ``shares`` equal parts, as one map value.

    ``measures`` are whole numbers without NULL.  Bound k is the smallest value
    that at least k / ``shares`` of the rows don't exceed, so the number of bounds
    below a value says how many whole shares of the rows lie strictly below it.
    """
    entries = F.array(*(F.struct(F.lit(n).alias("measure"), c.cast("bigint").alias("value")) for n, c in measures.items()))
    counts = (
        df.select(F.inline(entries)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("range", F.shiftright("value", RANGE_BITS))
    )
    before = W.partitionBy("measure").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = counts.groupBy("measure", "range").agg(F.sum("n").alias("held")).select(
        "measure", "range",
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("lower"),
        F.sum("held").over(W.partitionBy("measure")).alias("total"),
    )
    up_to = F.col("lower") + F.sum("n").over(W.partitionBy("measure", "range").orderBy("value"))
    ranked = counts.join(ranges, ["measure", "range"]).withColumn("up_to", up_to)
    bounds = F.array(*(
        F.min(F.when(F.col("up_to") * shares >= F.col("total") * k, F.col("value"))) for k in range(1, shares)
    ))
    return lookup_map(ranked.groupBy("measure").agg(bounds.alias("bounds")), "measure", "bounds")
