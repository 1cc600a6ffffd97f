"""Physical plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.operators.prepare import clean_dispatch
from ordermill.plans import loyalty, profiles, visits
from ordermill.plans.oracle import oracle_queries
from ordermill.sources.tables import Tables

from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Reports whose job publishes its result; their plans are checked on the frame before publishing.
BEFORE_PUBLISHING = {
    "customers_shared_by_months": lambda t: visits.customers_shared_by_months(visits.monthly_customers(t.sales)),
    "customer_loyalty_summary": lambda t: loyalty.customer_loyalty_summary(t.sales, t.menu, t.members),
    "restaurant_sales_facts": lambda t: visits.restaurant_sales_facts(t.sales, t.menu, t.members),
    "order_fulfilment_facts": lambda t: profiles.order_fulfilment_facts(t.order_lines, clean_dispatch(t.runner_orders)),
}


def report_frame(spark, name: str):
    """The report's frame over the smallest sample; skips loaders, merges and streams."""
    if name in BEFORE_PUBLISHING:
        return BEFORE_PUBLISHING[name](Tables(spark, data_dir("sf0.001")))
    if name.startswith(("stream_", "load_", "merge_", "clean_")):
        pytest.skip("publishes a table; its plan is a scan of the published snapshot")
    return getattr(jobs, name)(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_no_python_evaluation_in_reports(spark, name):
    plan = plan_of(report_frame(spark, name))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# Raw tables in which one key (an order, a card, a re-sent dispatch) may hold a large share of rows.
SKEWABLE_TABLES = ("customer_orders", "restaurant_sales", "runner_orders")


def _reaches_raw_table(node) -> bool:
    """True when ``node`` reads a skewable raw table without an aggregate in between."""
    kind = node.getClass().getSimpleName()
    if kind == "Aggregate":
        return False
    if kind == "LogicalRelation":
        paths = node.relation().location().rootPaths().toString()
        return any(t in paths for t in SKEWABLE_TABLES)
    kids = node.children()
    return any(_reaches_raw_table(kids.apply(i)) for i in range(kids.size()))


def _outer_joins_over_raw_rows(node) -> list[str]:
    """Outer, semi and anti joins whose right (or outer-left) side reads raw rows, a side adaptive execution cannot split."""
    found = []
    if node.getClass().getSimpleName() == "Join":
        how = node.joinType().toString()
        if how in ("LeftOuter", "FullOuter", "LeftSemi", "LeftAnti") and _reaches_raw_table(node.right()):
            found.append(how)
        if how in ("RightOuter", "FullOuter") and _reaches_raw_table(node.left()):
            found.append(how)
    kids = node.children()
    for i in range(kids.size()):
        found += _outer_joins_over_raw_rows(kids.apply(i))
    return found


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_raw_rows_are_aggregated_before_unsplittable_join_sides(spark, name):
    plan = report_frame(spark, name)._jdf.queryExecution().optimizedPlan()
    assert _outer_joins_over_raw_rows(plan) == []


def test_labels_never_shuffle_the_order_lines(spark):
    """The only exchanges gather the two lookup tables, inside subqueries."""
    df = jobs.order_line_labels(spark, data_dir("sf0.001"))
    node = df._jdf.queryExecution().sparkPlan()
    kinds = []
    while node.children().size():
        assert node.children().size() == 1
        kinds.append(node.nodeName())
        node = node.children().apply(0)
    assert set(kinds) <= {"Project", "Filter", "ColumnarToRow"} and "parquet" in node.nodeName()


def test_one_row_per_group_reports_use_aggregates_not_windows(spark):
    for name in ("first_purchase", "favourite_product", "last_purchase_before_join", "first_purchase_after_join"):
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "Window" not in plan, name
        assert "partial_min" in plan, name


def test_cutoff_filter_reaches_the_sales_scan(spark):
    df = jobs.member_promo_points(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_date), LessThanOrEqual(order_date,2021-01-31)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.volume_by_hour(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in plan


MEMBER_REPORTS = (
    loyalty.first_purchase_after_join, loyalty.first_purchase_as_member, loyalty.last_purchase_before_join,
    loyalty.pre_membership_spend, loyalty.pre_membership_totals, loyalty.member_promo_points, loyalty.member_points_with_prejoin,
)


@pytest.mark.parametrize("report", MEMBER_REPORTS, ids=lambda r: r.__name__)
def test_a_busy_card_is_split_in_the_only_shuffle_of_the_sales(spark, report):
    """One made-up card holds most sales; members are kept too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    card = F.when(F.col("id") % 10 < 7, "busy").otherwise(F.col("id").cast("string"))
    sales = spark.range(0, 300_000, 1, 8).select(
        card.alias("customer_id"), F.date_add(F.lit("2021-01-10").cast("date"), F.hash("id") % 9).alias("order_date"),
        F.pmod(F.hash("id"), F.lit(5)).cast("long").alias("product_id"),
    )
    menu = spark.range(5).select(F.col("id").alias("product_id"), F.col("id").cast("string").alias("product_name"), F.col("id").cast("int").alias("price"))
    member = F.when(F.col("id") == 0, "busy").otherwise(F.col("id").cast("string"))
    members = spark.range(60_000).select(member.alias("customer_id"), F.lit("2021-01-10").cast("date").alias("join_date"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = report(sales, F.broadcast(menu), members)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_sales_facts_move_each_sale_once(spark):
    """Made-up sales: busy days, and sales without a card or date.  The other shuffle is the member list's."""
    day = F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int") % 7 * 3)
    sales = spark.range(210).select(
        F.when(F.col("id") % 10 > 0, F.col("id") % 2).cast("string").alias("customer_id"),
        F.when(F.col("id") % 11 > 0, day).alias("order_date"), (F.col("id") % 3).alias("product_id"),
    )
    menu = spark.createDataFrame([(0, "tea", 2), (1, "rice", 5)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([("1", dt.date(2021, 1, 7))], "customer_id string, join_date date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = visits.restaurant_sales_facts(sales, F.broadcast(menu), members)
        assert plan_of(facts).count("Exchange hashpartitioning") == 2
        got = sorted(map(repr, map(tuple, facts.collect())))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = []
    for i in range(210):
        card, k = str(i % 2) if i % 10 else None, i % 7
        date = dt.date(2021, 1, 1) + dt.timedelta(3 * k) if i % 11 else None
        known = card is not None and date is not None
        want.append((
            card, date, i % 3, *{0: ("tea", 2), 1: ("rice", 5)}.get(i % 3, (None, None)), known and card == "1" and k >= 2,
            k + 1 if known else None, date - dt.timedelta(3) if known and k else None,
        ))
    assert got == sorted(map(repr, want))
