"""Loyalty reports on the hand-made tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from ordermill.plans import loyalty, models, visits
from ordermill.sources import schemas


@pytest.fixture(scope="module")
def tables(spark):
    return fx.sales(spark), fx.menu(spark), fx.members(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_spend(tables):
    s, m, _ = tables
    assert rows(loyalty.customer_spend(s, m)) == [("A", 54), ("B", 40), ("C", 5), ("E", None)]


def test_visit_days(tables):
    s, _, _ = tables
    assert rows(loyalty.customer_visit_days(s)) == [("A", 5), ("B", 4), ("C", 1), ("E", 1)]


def test_first_purchase_breaks_date_ties_by_name_and_keeps_unknown_products(tables):
    s, m, _ = tables
    assert rows(loyalty.first_purchase(s, m)) == [("A", "gyoza"), ("B", "sushi"), ("C", "gyoza"), ("E", None)]


def test_product_popularity_is_sorted(tables):
    s, m, _ = tables
    out = [tuple(r) for r in loyalty.product_popularity(s, m).collect()]
    assert out == [("udon", 5), ("gyoza", 4), ("sushi", 3)]


def test_most_purchased_product(tables):
    s, m, _ = tables
    assert rows(loyalty.most_purchased_product(s, m)) == [("udon", 5)]


def test_favourite_product_tie_goes_to_smaller_name(tables):
    s, m, _ = tables
    assert rows(loyalty.favourite_product(s, m)) == [("A", "udon"), ("B", "gyoza"), ("C", "gyoza")]


def test_first_purchase_after_join_skips_join_day(tables):
    s, m, mb = tables
    assert rows(loyalty.first_purchase_after_join(s, m, mb)) == [("A", "udon"), ("B", "udon")]


def test_first_purchase_as_member_counts_join_day(tables):
    s, m, mb = tables
    assert rows(loyalty.first_purchase_as_member(s, m, mb)) == [("A", "sushi"), ("B", "udon")]


def test_last_purchase_before_join(tables):
    s, m, mb = tables
    assert rows(loyalty.last_purchase_before_join(s, m, mb)) == [("A", "gyoza"), ("B", "gyoza")]


def test_pre_membership_spend_and_totals(tables):
    s, m, mb = tables
    assert rows(loyalty.pre_membership_spend(s, m, mb)) == [
        ("A", "gyoza", 5, 1),
        ("A", "udon", 11, 1),
        ("B", "gyoza", 10, 2),
        ("B", "sushi", 8, 1),
    ]
    assert rows(loyalty.pre_membership_totals(s, m, mb)) == [("A", 16, 2), ("B", 18, 3)]


def test_points(tables):
    s, m, _ = tables
    assert rows(loyalty.points_by_product(s, m)) == [
        ("A", "gyoza", 50),
        ("A", "sushi", 320),
        ("A", "udon", 330),
        ("B", "gyoza", 100),
        ("B", "sushi", 160),
        ("B", "udon", 220),
        ("C", "gyoza", 50),
    ]
    out = [tuple(r) for r in loyalty.points_by_customer(s, m).collect()]
    assert out == [("A", 700), ("B", 480), ("C", 50)]


def test_points_by_product_summed_per_customer_equals_points_by_customer(tables):
    s, m, _ = tables
    per_product = {}
    for c, _, p in loyalty.points_by_product(s, m).collect():
        per_product[c] = per_product.get(c, 0) + p
    assert per_product == dict(loyalty.points_by_customer(s, m).collect())


def test_member_promo_points(tables):
    s, m, mb = tables
    assert rows(loyalty.member_promo_points(s, m, mb)) == [("A", 650), ("B", 220)]


def test_member_points_with_prejoin_counts_earlier_sales_at_normal_rate(tables):
    s, m, mb = tables
    # A: 650 plus udon 110 and gyoza 50 before joining; B: 220 plus sushi 160 and gyoza 100.
    assert rows(loyalty.member_points_with_prejoin(s, m, mb)) == [("A", 810), ("B", 480)]


def test_loyalty_summary_covers_buyers_and_members(tables):
    s, m, mb = tables
    out = {r["customer_id"]: r.asDict() for r in loyalty.customer_loyalty_summary(s, m, mb).collect()}
    assert sorted(out) == ["A", "B", "C", "D", "E"]
    assert out["D"]["is_member"] and out["D"]["items"] == 0 and out["D"]["total_spent"] is None
    assert out["E"]["total_spent"] is None and out["E"]["favourite_product"] is None and out["E"]["items"] == 1
    assert (out["A"]["total_spent"], out["A"]["points"], out["A"]["favourite_product"]) == (54, 700, "udon")
    assert out["B"]["visit_days"] == 4 and out["B"]["first_order_date"].isoformat() == "2021-01-05"


def test_undated_sales_count_only_when_nothing_is_dated(spark):
    from ordermill.sources import schemas

    rows_in = [("X", None, 2), ("X", fx.D(2021, 1, 9), 3), ("Y", None, 1), ("Y", None, 2)]
    s = spark.createDataFrame(rows_in, schemas.RESTAURANT_SALES)
    got = rows(loyalty.first_purchase(s, fx.menu(spark)))
    assert got == [("X", "gyoza"), ("Y", "sushi")]
    assert rows(loyalty.customer_visit_days(s)) == [("X", 1), ("Y", 0)]


def test_approx_visit_days_close_to_exact(spark, tables):
    s, _, _ = tables
    approx = dict(models.approx_customer_visit_days(s).collect())
    exact = dict(loyalty.customer_visit_days(s).collect())
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_products_bought_together_counts_visits(tables):
    s, m, _ = tables
    assert [tuple(r) for r in visits.products_bought_together(s, m).collect()] == [
        (2, 3, "udon", "gyoza", 1, 5, 3, pytest.approx(10 / 15))
    ]
    assert visits.products_bought_together(s.limit(0), m).count() == 0


def test_products_bought_later_need_a_later_day(spark):
    """Made-up sales: X buys 1, then 2 twice; Y buys both on one day; Z buys 2, then 1 and a product off the menu."""
    days = [dt.date(2021, 1, d) for d in (1, 2, 3)]
    sales = [("X", days[0], 1), ("X", days[1], 2), ("X", days[2], 2), ("Y", days[0], 1), ("Y", days[0], 2),
             ("Z", days[0], 2), ("Z", days[1], 1), ("Z", days[2], 9), (None, days[0], 1), (None, days[1], 2), ("Y", None, 2)]
    s = spark.createDataFrame(sales, schemas.RESTAURANT_SALES)
    m = spark.createDataFrame([(1, "sushi", 10), (2, "udon", 5)], schemas.MENU)
    assert sorted((*r[:2], *r[4:8]) for r in visits.products_bought_later(s, m).collect()) == [
        (1, 2, 1, 3, 3, pytest.approx(1 / 3)), (2, 1, 1, 3, 3, pytest.approx(1 / 3)), (2, 2, 1, 3, 3, pytest.approx(1 / 3))
    ]
    assert visits.products_bought_later(s.limit(0), m).count() == 0


def test_customer_scores_count_the_customers_below(tables):
    s, m, _ = tables
    scores = [(r[0], *r[2:]) for r in rows(visits.customer_rfm_scores(s, m))]
    assert scores == [("A", 5, 54, 3, 4, 4), ("B", 4, 40, 4, 3, 3), ("C", 1, 5, 1, 1, 2), ("E", 1, 0, 2, 1, 1)]
    assert visits.customer_rfm_scores(s.limit(0), m).count() == 0


def test_scores_of_many_customers_match_their_ranks(spark, tables):
    """Totals spread over several value ranges, refunds (negative prices) included."""
    prices = [(k, f"p{k}", (k * 7919 % 400_000) - 100_000) for k in range(503)]
    sales = [(f"c{k}", dt.date(2021, 1, 1 + k % 28), k) for k in range(503)]
    found = visits.customer_rfm_scores(
        spark.createDataFrame(sales, schemas.RESTAURANT_SALES), spark.createDataFrame(prices, schemas.MENU)
    ).collect()
    totals = [r.total_spent for r in found]
    assert all(r.monetary_score == 1 + 5 * sum(t < r.total_spent for t in totals) // 503 for r in found)


def test_large_months_are_compared_within_a_few_percent(spark):
    """Made-up customers: 60,000 buy in January, 40,000 in February, 20,000 in both."""
    day = F.when(F.col("id") < 60_000, F.lit("2021-01-05")).otherwise(F.lit("2021-02-05")).cast("date")
    sales = spark.range(100_000).select(
        F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") - 20_000).cast("string").alias("customer_id"), day.alias("order_date")
    )
    row = visits.customers_shared_by_months(visits.monthly_customers(sales)).first()
    for got, want in zip(row[2:], (60_000, 40_000, 20_000)):
        assert abs(got - want) <= 0.05 * want
