"""How the filters of a corpus interact: what each removes, in every order that they could run in.

A document's failures form one bit mask, so a corpus part shrinks to one count
per mask, whatever its size.  A Gray code then visits every subset of filters
by switching one filter on or off at a time.  Each mask keeps the number of its
failures among the filters that are on; a mask whose number leaves or reaches
zero leaves or rejoins the survivors.  The survivors of all subsets answer every
question about an order: a step removes the difference between two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import durable

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = "[#$%&*|]"
SPACES = " \t\n\x0b\f\r"
# Parts handled at once by a task; each gives 600 rows.
PARTS_AT_ONCE = 200

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)


def text_failures(text: Column, words: Column) -> list[Column]:
    """The filters that look at one text alone: too short, repetitive, too many capitals, markup characters."""
    n_words = F.when(F.btrim(text, F.lit(SPACES)) == "", 0).otherwise(F.size(words))
    return [
        n_words < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < n_words * MIN_DISTINCT_PERCENT,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * MAX_CAPITAL_PERCENT,
        text.rlike(MARKUP),
    ]


def _bits(failures: list[Column]) -> Column:
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source) and ``mask`` of failed filters, and how many are labelled ``good`` and ``toxic``.

    The last filter fails texts that a smaller id has too.  Only the smallest id of each
    text meets the documents again, by id, so a text copied a million times is never one group.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.split(F.btrim(text, F.lit(SPACES)), f"[{SPACES}]+").alias("words"),
    )
    rows = durable(split.select(
        "doc_id", "part", _bits(text_failures(F.col("text"), F.col("words"))).alias("mask"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        rows.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
        .join(marked, "doc_id", "left")
        .withColumn("mask", F.col("mask") + F.when(copy, 1 << (len(FILTERS) - 1)).otherwise(0))
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def survivors_of_subsets(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters, by a Gray-code walk.

    ``cells`` and the result have the axes (part, mask or subset, measure).
    """
    subsets = cells.shape[1]
    masks = np.arange(subsets)
    failing = np.zeros(subsets, dtype=np.int64)
    alive = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = alive
    active = 0
    for step in range(1, subsets):
        bit = step & -step
        hit = masks[(masks & bit) != 0]
        active ^= bit
        if active & bit:
            alive = alive - cells[:, hit[failing[hit] == 0]].sum(axis=1)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + cells[:, hit[failing[hit] == 0]].sum(axis=1)
        states[:, active] = alive
    return states


def _shapley(docs: np.ndarray, n: int) -> np.ndarray:
    """Per part and filter, the documents it removes summed over all orders: each subset before it counts once per order."""
    total = np.zeros((len(docs), n), dtype=np.int64)
    for k in range(n):
        for before in range(1 << n):
            if not before >> k & 1:
                size = before.bit_count()
                orders = factorial(size) * factorial(n - 1 - size)
                total[:, k] += orders * (docs[:, before] - docs[:, before | 1 << k])
    return total


def audit_orders(parts: list[str], cells: np.ndarray) -> pd.DataFrame:
    """One row per part, order and step from the counts per failure mask."""
    states, n = survivors_of_subsets(cells), len(FILTERS)
    docs, every = states[:, :, 0], (1 << n) - 1
    shapley = _shapley(docs, n)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            lost = states[:, before] - states[:, after]
            failing = docs[:, 0] - docs[:, 1 << k]
            unique = docs[:, every ^ 1 << k] - docs[:, every]
            steps.append(pd.DataFrame({
                "part": parts, "filter_order": "".join(FILTERS[i] for i in order), "step": np.int32(step),
                "kept": docs[:, after], "removed": lost[:, 0], "redundant": failing - lost[:, 0],
                "unique_fails": unique, "good_lost": lost[:, 1], "toxic_lost": lost[:, 2], "shapley": shapley[:, k],
            }))
            before = after
    return pd.concat(steps, ignore_index=True)


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), PARTS_AT_ONCE):
            some = batch.iloc[at : at + PARTS_AT_ONCE]
            cells = np.zeros((len(some), 1 << len(FILTERS), 3), dtype=np.int64)
            for row, found in enumerate(some["cells"]):
                for cell in found:
                    cells[row, cell["mask"]] = cell["docs"], cell["good"], cell["toxic"]
            yield audit_orders(list(some["part"]), cells)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from every source, in all 120 orders: one row per part, order and step.

    The filters fail texts of under 200 words (A), with under half of the words
    distinct (B), with over 2% capitals (C), with markup characters (D), and texts
    that a smaller id has too (E).  ``labels`` tells how many good and toxic
    documents a step loses.  ``shapley`` is what the filter removes, summed over all orders.

    NULL texts are empty, and empty texts are copies of each other.  NULL sources
    are one part named ''.  Rows that repeat an id are no copies of each other, and
    rows without an id never count as copies.  Other columns are ignored.  An empty table gives no rows.
    """
    cell = F.struct("mask", "docs", "good", "toxic")
    parts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(cell).alias("cells"))
    return parts.mapInPandas(_audit, AUDIT_SCHEMA)
