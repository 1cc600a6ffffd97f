"""Joining time spans that overlap or follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def joined_spans(spans: DataFrame, keys: Sequence[str], gap: Column, **totals: Column) -> DataFrame:
    """One row per run of spans of the same ``keys``: its ``start``, its latest ``end`` and the given aggregates.

    A span (from ``start`` to ``end``) continues the run if it begins at most ``gap``, an interval,
    after the latest end so far.  All spans of a key are ordered in one task.
    """
    by_start = W.partitionBy(*keys).orderBy("start", "end")
    so_far = F.max("end").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    first = F.when(F.col("start") <= so_far + gap, 0).otherwise(1)
    return (
        spans.withColumn("_first", first)
        .withColumn("_run", F.sum("_first").over(by_start.rowsBetween(W.unboundedPreceding, W.currentRow)))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *(c.alias(n) for n, c in totals.items()))
        .drop("_run")
    )
