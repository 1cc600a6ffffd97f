"""Every table that a refresh publishes equals the report of the same name."""

from __future__ import annotations

import pytest

from ordermill import jobs
from ordermill.operators import prepare
from ordermill.plans import loyalty, visits
from ordermill.sources.loaders import DuplicateKey

from compare import assert_same_rows
from conftest import data_dir


@pytest.mark.parametrize("refresh, reports", [(jobs.loyalty_reports_refresh, 24), (jobs.delivery_reports_refresh, 39)])
def test_published_tables_equal_the_reports(spark, refresh, reports):
    folder = data_dir("sf0.001")
    published = refresh(spark, folder).collect()
    assert len(published) == reports
    for name, path, rows in published:
        got, want = spark.read.parquet(path), getattr(jobs, name)(spark, folder)
        assert got.columns == want.columns and got.count() == rows
        assert_same_rows(got.collect(), want.collect(), name)


def test_a_repeated_card_stops_the_refresh(spark, tmp_path):
    for name in ("restaurant_sales", "menu", "loyalty_members"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table = table.union(table.limit(1)) if name == "loyalty_members" else table
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(DuplicateKey):
        jobs.loyalty_reports_refresh(spark, str(tmp_path))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_on_grouped_sales_do_not_shuffle_them(spark):
    sales = spark.range(900).selectExpr("string(id % 70) customer_id", "date_add(date'2021-01-01', int(id % 9)) order_date", "id % 3 product_id")
    with jobs._grouped(sales, 5, "customer_id", "order_date") as kept:
        report = loyalty.customer_visit_days(kept)
        assert "Exchange" not in plan_of(report).split("InMemoryTableScan")[0]
        assert_same_rows(report.collect(), loyalty.customer_visit_days(sales).collect(), "customer_visit_days")


def test_product_pairs_read_the_visits_once(spark):
    sales = spark.range(60).selectExpr("string(id % 7) customer_id", "date'2021-01-01' order_date", "id % 3 product_id")
    menu = spark.range(3).selectExpr("id product_id", "concat('p', id) product_name", "1 price")
    pairs = visits.products_bought_together(sales, menu)
    assert plan_of(pairs).count("partial_collect_set") == 1
    assert {tuple(r)[:2] + tuple(r)[4:] for r in pairs.collect()} == {(a, b, 7, 7, 7, 1.0) for a, b in ((0, 1), (0, 2), (1, 2))}


def test_grouped_lines_and_dispatch_join_without_a_shuffle(spark):
    lines = spark.range(900).selectExpr("id % 300 order_id", "id line")
    dispatch = spark.range(200).selectExpr("id order_id", "id % 9 runner_id", "id % 4 = 0 cancelled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with jobs._grouped(lines, 5, "order_id") as kept, jobs._grouped(dispatch, 5, "order_id") as sent:
            joined = prepare.delivered_lines(kept, sent)
            assert "Exchange" not in plan_of(joined).split("InMemoryTableScan")[0]
            assert joined.count() == 450
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
