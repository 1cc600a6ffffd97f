"""Ingest jobs: declared-schema reads, validation, quarantine and publication.

Every loader reads its raw table with the declared schema (a mismatch fails the
job before any row is read), splits the rows into accepted and quarantined with
the reason named, and publishes both as snapshots (:mod:`ordermill.sources.sinks`).
The published tables then cut the lineage for every report built on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import distance_km, duration_min, is_unreadable, list_tokens, token_id, wall_clock_time
from ordermill.operators.prepare import clean_dispatch, clean_order_lines
from ordermill.sources.sinks import publish, read_published


class DuplicateKey(ValueError):
    """A catalogue key that must be unique appears more than once."""


class UnreadableRows(ValueError):
    """A strict load found present values that do not read."""


@dataclass(frozen=True)
class Split:
    """Accepted rows and quarantined rows (the latter with a ``reason`` column)."""

    accepted: DataFrame
    rejected: DataFrame


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failed checks, NULL when none failed."""
    named = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.nullif(named, F.lit(""))


def split_restaurant_sales(sales: DataFrame) -> Split:
    """Reject till sales with a NULL card, date or product; accept the rest unchanged, repeats kept."""
    reason = _reasons([(c, F.col(c).isNull()) for c in ("customer_id", "order_date", "product_id")])
    tagged = sales.withColumn("reason", reason)
    return Split(
        accepted=tagged.where(F.col("reason").isNull()).drop("reason"),
        rejected=tagged.where(F.col("reason").isNotNull()),
    )


def unreadable_dispatch_rows(runner_orders: DataFrame) -> DataFrame:
    """Courier rows with a present but unreadable pickup, distance or duration, the fields named in ``reason``."""
    reason = _reasons(
        [
            ("pickup_time", is_unreadable("pickup_time", wall_clock_time("pickup_time"))),
            ("distance", is_unreadable("distance", distance_km("distance"))),
            ("duration", is_unreadable("duration", duration_min("duration"))),
        ]
    )
    return runner_orders.withColumn("reason", reason).where(F.col("reason").isNotNull())


def load_restaurant_sales(sales: DataFrame, table_dir: str) -> DataFrame:
    """Publish the accepted sales to ``table_dir`` and the rejected ones to ``<table_dir>_quarantine``."""
    split = split_restaurant_sales(sales)
    publish(split.rejected, f"{table_dir}_quarantine")
    publish(split.accepted, table_dir)
    return read_published(sales.sparkSession, table_dir)


def load_dispatch(runner_orders: DataFrame, table_dir: str, strict: bool = False) -> DataFrame:
    """Publish the typed one-row-per-order dispatch table; quarantine rows with unreadable measures.

    With ``strict`` the load stops before publishing anything when any row has
    an unreadable pickup, distance or duration.
    """
    bad = unreadable_dispatch_rows(runner_orders)
    if strict:
        sample = bad.select("order_id", "reason").limit(5).collect()
        if sample:
            raise UnreadableRows(f"unreadable courier fields, for example {[tuple(r) for r in sample]}")
    publish(bad, f"{table_dir}_quarantine")
    publish(clean_dispatch(runner_orders), table_dir)
    return read_published(runner_orders.sparkSession, table_dir)


def load_order_lines(lines: DataFrame, table_dir: str) -> DataFrame:
    """Publish the cleaned order lines with their change flags."""
    publish(clean_order_lines(lines), table_dir)
    return read_published(lines.sparkSession, table_dir)


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Raise :class:`DuplicateKey` when a key of a lookup table repeats."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise DuplicateKey(f"{table}.{key} repeats: {[r[0] for r in repeated]}")


def pizza_catalog(names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per recipe token: pizza, its name, position, topping id (NULL unless digits) and name."""
    tokens = recipes.select("pizza_id", F.posexplode(list_tokens("toppings")).alias("pos", "token"))
    return (
        tokens.withColumn("topping_id", token_id("token"))
        .join(toppings.select("topping_id", "topping_name"), "topping_id", "left")
        .join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
        .select("pizza_id", "pizza_name", F.col("pos").cast("int").alias("pos"), "topping_id", "topping_name")
    )


def catalog_issues(names: DataFrame, recipes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Problems of the catalogue: recipe ids naming no topping, pizzas without recipe, recipes without name."""
    no_topping = catalog.where(F.col("topping_name").isNull()).select(
        F.lit("recipe_topping_unknown").alias("issue"), "pizza_id", "pos", "topping_id"
    )
    no_recipe = names.join(recipes, "pizza_id", "left_anti").select(
        F.lit("pizza_without_recipe").alias("issue"), "pizza_id",
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("int").alias("topping_id"),
    )
    no_name = recipes.join(names, "pizza_id", "left_anti").select(
        F.lit("recipe_without_pizza_name").alias("issue"), "pizza_id",
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("int").alias("topping_id"),
    )
    return no_topping.unionByName(no_recipe).unionByName(no_name)


def load_pizza_catalog(names: DataFrame, recipes: DataFrame, toppings: DataFrame, table_dir: str) -> DataFrame:
    """Validate the catalogue keys, publish its issues and the resolved catalogue; return the catalogue."""
    require_unique(names, "pizza_id", "pizza_names")
    require_unique(recipes, "pizza_id", "pizza_recipes")
    require_unique(toppings, "topping_id", "pizza_toppings")
    catalog = pizza_catalog(names, recipes, toppings)
    publish(catalog_issues(names, recipes, catalog), f"{table_dir}_issues")
    publish(catalog, table_dir)
    return read_published(names.sparkSession, table_dir)
