"""Runnable jobs: one function per report or pipeline step, each taking (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<table>.parquet``.  Report
jobs return a lazy DataFrame.  Jobs whose work is to publish a table (loaders,
merges, streams, refreshes) write it under the warehouse folder
(:func:`ordermill.session.warehouse_dir`, which defaults to a folder inside the
cluster's shared ``spark.checkpoint.dir``) and return the published table.
Published tables live in a sub-folder keyed by the input folder, so jobs over
different inputs never merge into each other's tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import prepare
from ordermill.plans import cards, delivery, forecast, ingredients, loyalty, models, orders, profiles, quality, visits
from ordermill.session import warehouse_dir
from ordermill.sources import loaders, merge
from ordermill.sources.sinks import publish, read_published
from ordermill.sources.tables import Tables, table_path
from ordermill.streaming import jobs as streams


def output_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    """Folder of a published table built from the raw tables of ``data_dir``."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{table}/{key}"


def _dispatch(t: Tables) -> DataFrame:
    return prepare.clean_dispatch(t.runner_orders)


# Loyalty reports.


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.customer_spend(t.sales, t.menu)


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_visit_days(Tables(spark, data_dir).sales)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_purchase(t.sales, t.menu)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.product_popularity(t.sales, t.menu)


def most_purchased_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.most_purchased_product(t.sales, t.menu)


def favourite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.favourite_product(t.sales, t.menu)


def first_purchase_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_purchase_after_join(t.sales, t.menu, t.members)


def first_purchase_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_purchase_as_member(t.sales, t.menu, t.members)


def last_purchase_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.last_purchase_before_join(t.sales, t.menu, t.members)


def pre_membership_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.pre_membership_spend(t.sales, t.menu, t.members)


def pre_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.pre_membership_totals(t.sales, t.menu, t.members)


def points_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.points_by_product(t.sales, t.menu)


def points_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.points_by_customer(t.sales, t.menu)


def member_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.member_promo_points(t.sales, t.menu, t.members)


def member_points_with_prejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.member_points_with_prejoin(t.sales, t.menu, t.members)


def customer_loyalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loyalty profile table and publish it as the new version of the summary table."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, data_dir, "customer_loyalty_summary")
    publish(loyalty.customer_loyalty_summary(t.sales, t.menu, t.members), out)
    return read_published(spark, out)


def approx_customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_customer_visit_days(Tables(spark, data_dir).sales)


def restaurant_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table and publish it; a rerun publishes an identical snapshot."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, data_dir, "restaurant_sales_facts")
    publish(visits.restaurant_sales_facts(t.sales, t.menu, t.members), out)
    return read_published(spark, out)


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return visits.member_cohort_retention(t.sales, t.members, t.menu)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return visits.products_bought_together(t.sales, t.menu)


def products_bought_later(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return visits.products_bought_later(t.sales, t.menu)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return visits.customer_rfm_scores(t.sales, t.menu)


def return_visit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.return_visit_curve(Tables(spark, data_dir).sales)


def mistyped_member_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cards.mistyped_member_cards(t.sales, t.members)


def customers_shared_by_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sketch of each month's customers and compare the months from these alone."""
    out = output_dir(spark, data_dir, "monthly_customers")
    publish(visits.monthly_customers(Tables(spark, data_dir).sales), out)
    return visits.customers_shared_by_months(read_published(spark, out))


def load_restaurant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loaders.load_restaurant_sales(t.sales, output_dir(spark, data_dir, "clean_sales"))


def merge_member_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.merge_member_enrollments(t.members, output_dir(spark, data_dir, "members"))


# Order metrics.


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_ordered(Tables(spark, data_dir).order_lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unique_orders(Tables(spark, data_dir).order_lines)


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_unique_orders(Tables(spark, data_dir).order_lines)


def delivered_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_order_count(_dispatch(Tables(spark, data_dir)))


def delivered_orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_orders_by_runner(_dispatch(Tables(spark, data_dir)))


def delivered_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_items_by_type(t.order_lines, _dispatch(t))


def dispatched_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.dispatched_items_by_type(t.order_lines, _dispatch(t))


def customer_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_item_mix(Tables(spark, data_dir).order_lines)


def delivered_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_order_sizes(t.order_lines, _dispatch(t))


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.largest_delivered_order(t.order_lines, _dispatch(t))


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.customer_change_counts(t.order_lines, _dispatch(t))


def delivered_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_with_both_changes(t.order_lines, _dispatch(t))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_hour(Tables(spark, data_dir).order_lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_weekday(Tables(spark, data_dir).order_lines)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_by_weekday(Tables(spark, data_dir).order_lines)


def volume_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_weekday_hour(Tables(spark, data_dir).order_lines)


def daily_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.daily_delivery_kpis(t.order_lines, _dispatch(t))


def customer_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.customer_delivery_summary(t.order_lines, _dispatch(t))


def order_fulfilment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table and publish it; a rerun publishes an identical snapshot."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, data_dir, "order_fulfilment_facts")
    publish(profiles.order_fulfilment_facts(t.order_lines, _dispatch(t)), out)
    return read_published(spark, out)


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecasts of the coming and the past weeks, and the errors of the past ones."""
    out = output_dir(spark, data_dir, "order_forecasts")
    publish(forecast.order_forecasts(Tables(spark, data_dir).order_lines), out)
    forecasts = read_published(spark, out)
    publish(forecast.forecast_errors(forecasts), output_dir(spark, data_dir, "order_forecast_errors"))
    return forecasts


def hourly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected in each hour of the coming week; the errors on past weeks are published beside them."""
    return forecast.coming_week(_forecasts(spark, data_dir))


def order_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the past eight weeks would have been forecast from the orders before them."""
    _forecasts(spark, data_dir)
    return read_published(spark, output_dir(spark, data_dir, "order_forecast_errors"))


# Preparation steps.


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loaders.load_order_lines(t.order_lines, output_dir(spark, data_dir, "order_lines"))


def clean_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loaders.load_dispatch(t.runner_orders, output_dir(spark, data_dir, "dispatch"))


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.order_headers(Tables(spark, data_dir).order_lines)


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.delivered_lines(t.order_lines, _dispatch(t))


def pickup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.pickup_latency(_dispatch(t), t.order_lines)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_order_lines(t.order_lines, t.runner_orders)


def orphan_dispatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_dispatch_rows(t.runner_orders, t.order_lines)


def order_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.order_line_quality_report(t.order_lines, t.runner_orders, t.toppings, t.pizza_names)


def dispatch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.dispatch_quality_report(t.runner_orders, t.runners, t.order_lines)


def merge_dispatch_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.merge_dispatch_updates(t.runner_orders, output_dir(spark, data_dir, "dispatch_merged"))


# Courier and delivery reports.


def weekly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.weekly_registrations(Tables(spark, data_dir).runners)


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.avg_pickup_minutes(t.order_lines, _dispatch(t))


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.prep_time_by_order_size(t.order_lines, _dispatch(t))


def avg_distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.avg_distance_by_customer(t.order_lines, _dispatch(t))


def delivery_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_duration_range(_dispatch(Tables(spark, data_dir)))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_speed(_dispatch(Tables(spark, data_dir)))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_success_rate(_dispatch(Tables(spark, data_dir)))


def delivery_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_minutes_percentiles(_dispatch(Tables(spark, data_dir)))


def trips_under_way_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.trips_under_way_by_hour(_dispatch(Tables(spark, data_dir)))


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.courier_shifts(_dispatch(t), tasks=prepare.order_tasks(t.runner_orders))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.runner_scorecard(t.runners, _dispatch(t), t.order_lines)


def prep_time_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.prep_time_size_correlation(t.order_lines, _dispatch(t))


def delivery_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.delivery_duration_fit(_dispatch(Tables(spark, data_dir)))


def cancellation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tasks = prepare.order_tasks(t.runner_orders)
    return models.cancellation_risk_scores(t.order_lines, _dispatch(t), t.dispatch_context, tasks=tasks)


# Ingredient reports.


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.recipe_ingredients(t.pizza_recipes, t.toppings)


def top_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.top_extras(t.order_lines, t.toppings)


def top_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.top_exclusions(t.order_lines, t.toppings)


def order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.order_line_labels(t.order_lines, t.pizza_names, t.toppings)


def order_line_topping_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.order_line_topping_ids(Tables(spark, data_dir).order_lines)


def order_line_topping_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.order_line_topping_names(t.order_lines, t.toppings)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingredients.ingredient_usage(t.order_lines, _dispatch(t), t.pizza_recipes, t.toppings)


def load_pizza_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loaders.load_pizza_catalog(
        t.pizza_names, t.pizza_recipes, t.toppings, output_dir(spark, data_dir, "pizza_catalog")
    )


# Streams: each runs until the input available now is processed, then returns its result table.


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_hourly_volume")
    streams.stream_hourly_volume(spark, table_path(data_dir, "customer_orders"), out)
    return streams.read_result(spark, out)


def stream_delivered_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_delivered_by_runner")
    streams.stream_delivered_by_runner(spark, table_path(data_dir, "runner_orders"), out)
    return streams.read_result(spark, out)


def stream_dispatch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_dispatch")
    streams.stream_dispatch_upsert(spark, table_path(data_dir, "runner_orders"), out)
    return streams.read_dispatch(spark, out)


def stream_member_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = output_dir(spark, data_dir, "stream_member_promo_points")
    streams.stream_member_promo_points(spark, table_path(data_dir, "restaurant_sales"), t.menu, t.members, out)
    return streams.read_result(spark, out)


def stream_overdue_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_order_pickups")
    streams.stream_order_pickups(spark, table_path(data_dir, "customer_orders"), table_path(data_dir, "runner_orders"), out)
    return streams.read_overdue_pickups(spark, out)


def stream_order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = output_dir(spark, data_dir, "stream_order_line_labels")
    streams.stream_order_line_labels(spark, table_path(data_dir, "customer_orders"), t.pizza_names, t.toppings, out)
    return spark.read.parquet(out)


# Refresh entry points: publish every report of one side in a single run.


# Reports written at the same time by a refresh; each is its own Spark job, and
# running a few together keeps the cluster busy while small jobs finish.
REFRESH_PARALLELISM = 4


def _report_tasks(rows: DataFrame) -> int:
    """Tasks for the reports on ``rows``: by their number, and the session's own count for a small table."""
    return prepare.order_tasks(rows) or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _grouped(rows: DataFrame, tasks: int, *keys: str) -> Iterator[DataFrame]:
    """``rows`` shuffled by the first of ``keys`` and sorted by all of them once, and kept while reports are written.

    Spark knows the order of the kept rows, so reports group and join them by that key
    without another shuffle.  What doesn't fit in memory stays on the executors' disks.
    All rows of a key are in one task.  Tables that meet in joins need the same number of ``tasks``.
    """
    kept = rows.repartition(tasks, keys[0]).sortWithinPartitions(*keys).persist()
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def _publish_all(spark: SparkSession, data_dir: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Publish every report (several Spark jobs at once) and list name, snapshot path and row count."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        path = publish(df, output_dir(spark, data_dir, name))
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=REFRESH_PARALLELISM) as pool:
        rows = list(pool.map(write, reports.items()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def loyalty_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the loyalty tables, publish the clean sales, then every loyalty report.

    A repeated menu product or loyalty card stops the run before anything is
    published.  The reports count all raw sales, those without a card, date or
    product included, just as the single report jobs do.  Returns one row per
    published report: name, snapshot path, rows.
    """
    t = Tables(spark, data_dir)
    sales, menu, members = t.sales, t.menu, t.members
    loaders.require_unique(menu, "product_id", "menu")
    loaders.require_unique(members, "customer_id", "loyalty_members")
    loaders.load_restaurant_sales(sales, output_dir(spark, data_dir, "clean_sales"))
    with _grouped(sales, _report_tasks(sales), "customer_id", "order_date") as sales:
        reports = {
            "customer_spend": loyalty.customer_spend(sales, menu),
            "customer_visit_days": loyalty.customer_visit_days(sales),
            "first_purchase": loyalty.first_purchase(sales, menu),
            "product_popularity": loyalty.product_popularity(sales, menu),
            "most_purchased_product": loyalty.most_purchased_product(sales, menu),
            "approx_customer_visit_days": models.approx_customer_visit_days(sales),
            "favourite_product": loyalty.favourite_product(sales, menu),
            "first_purchase_after_join": loyalty.first_purchase_after_join(sales, menu, members),
            "first_purchase_as_member": loyalty.first_purchase_as_member(sales, menu, members),
            "last_purchase_before_join": loyalty.last_purchase_before_join(sales, menu, members),
            "pre_membership_spend": loyalty.pre_membership_spend(sales, menu, members),
            "pre_membership_totals": loyalty.pre_membership_totals(sales, menu, members),
            "points_by_product": loyalty.points_by_product(sales, menu),
            "points_by_customer": loyalty.points_by_customer(sales, menu),
            "member_promo_points": loyalty.member_promo_points(sales, menu, members),
            "member_points_with_prejoin": loyalty.member_points_with_prejoin(sales, menu, members),
            "customer_loyalty_summary": loyalty.customer_loyalty_summary(sales, menu, members),
            "restaurant_sales_facts": visits.restaurant_sales_facts(sales, menu, members),
            "member_cohort_retention": visits.member_cohort_retention(sales, members, menu),
            "products_bought_together": visits.products_bought_together(sales, menu),
            "products_bought_later": visits.products_bought_later(sales, menu),
            "customer_rfm_scores": visits.customer_rfm_scores(sales, menu),
            "return_visit_curve": visits.return_visit_curve(sales),
            "mistyped_member_cards": cards.mistyped_member_cards(sales, members),
        }
        return _publish_all(spark, data_dir, reports)


def delivery_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines and dispatch rows once, publish them, then every delivery and ingredient report.

    The typed dispatch table and the cleaned lines are published first and the
    reports read them back, so the raw text is parsed once per run.
    """
    t = Tables(spark, data_dir)
    lines = loaders.load_order_lines(t.order_lines, output_dir(spark, data_dir, "order_lines"))
    dispatch = loaders.load_dispatch(t.runner_orders, output_dir(spark, data_dir, "dispatch"))
    tasks = _report_tasks(lines)
    raw_lines = lines.drop("has_change", "has_both")
    with _grouped(raw_lines, tasks, "order_id") as raw_lines, _grouped(dispatch, tasks, "order_id") as dispatch:
        reports = {
            "items_ordered": orders.items_ordered(raw_lines),
            "unique_orders": orders.unique_orders(raw_lines),
            "approx_unique_orders": models.approx_unique_orders(raw_lines),
            "delivered_order_count": orders.delivered_order_count(dispatch),
            "dispatched_items_by_type": orders.dispatched_items_by_type(raw_lines, dispatch),
            "largest_delivered_order": orders.largest_delivered_order(raw_lines, dispatch),
            "delivered_with_both_changes": orders.delivered_with_both_changes(raw_lines, dispatch),
            "orders_by_weekday": orders.orders_by_weekday(raw_lines),
            "volume_by_weekday_hour": orders.volume_by_weekday_hour(raw_lines),
            "order_fulfilment_facts": profiles.order_fulfilment_facts(raw_lines, dispatch),
            "delivery_minutes_percentiles": delivery.delivery_minutes_percentiles(dispatch),
            "delivery_duration_fit": models.delivery_duration_fit(dispatch),
            "prep_time_size_correlation": models.prep_time_size_correlation(raw_lines, dispatch),
            "order_line_topping_names": ingredients.order_line_topping_names(t.order_lines, t.toppings),
            "delivered_orders_by_runner": orders.delivered_orders_by_runner(dispatch),
            "delivered_items_by_type": orders.delivered_items_by_type(raw_lines, dispatch),
            "customer_item_mix": orders.customer_item_mix(raw_lines),
            "delivered_order_sizes": orders.delivered_order_sizes(raw_lines, dispatch),
            "customer_change_counts": orders.customer_change_counts(raw_lines, dispatch),
            "volume_by_hour": orders.volume_by_hour(raw_lines),
            "volume_by_weekday": orders.volume_by_weekday(raw_lines),
            "weekly_registrations": delivery.weekly_registrations(t.runners),
            "avg_pickup_minutes": delivery.avg_pickup_minutes(raw_lines, dispatch),
            "prep_time_by_order_size": delivery.prep_time_by_order_size(raw_lines, dispatch),
            "avg_distance_by_customer": delivery.avg_distance_by_customer(raw_lines, dispatch),
            "delivery_duration_range": delivery.delivery_duration_range(dispatch),
            "delivery_speed": delivery.delivery_speed(dispatch),
            "delivery_success_rate": delivery.delivery_success_rate(dispatch),
            "runner_scorecard": delivery.runner_scorecard(t.runners, dispatch, raw_lines),
            "trips_under_way_by_hour": delivery.trips_under_way_by_hour(dispatch),
            "courier_shifts": delivery.courier_shifts(dispatch, tasks=prepare.order_tasks(dispatch)),
            "hourly_order_forecast": forecast.coming_week(forecast.order_forecasts(raw_lines)),
            "recipe_ingredients": ingredients.recipe_ingredients(t.pizza_recipes, t.toppings),
            "top_extras": ingredients.top_extras(raw_lines, t.toppings),
            "top_exclusions": ingredients.top_exclusions(raw_lines, t.toppings),
            "order_line_labels": ingredients.order_line_labels(raw_lines, t.pizza_names, t.toppings),
            "ingredient_usage": ingredients.ingredient_usage(raw_lines, dispatch, t.pizza_recipes, t.toppings),
            "daily_delivery_kpis": profiles.daily_delivery_kpis(raw_lines, dispatch),
            "customer_delivery_summary": profiles.customer_delivery_summary(raw_lines, dispatch),
        }
        return _publish_all(spark, data_dir, reports)
