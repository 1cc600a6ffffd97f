"""Ingredient reports on the hand-made tables, and a brute-force check of topping usage."""

from __future__ import annotations

import collections

import pytest

import fixtures as fx
from ordermill.operators.prepare import clean_dispatch
from ordermill.plans import quality
from ordermill.sources import schemas
from ordermill.sources.loaders import DuplicateKey, catalog_issues, load_pizza_catalog, pizza_catalog


@pytest.fixture(scope="module")
def t(spark):
    return fx.order_lines(spark), fx.toppings(spark), fx.pizza_names(spark), fx.recipes(spark)


def _usage_by_hand(lines, runner_orders, recipes, toppings):
    """Topping uses computed row by row in plain Python, following the rules literally."""
    known = {r["topping_id"]: r["topping_name"] for r in toppings}
    recipe = {r["pizza_id"]: r["toppings"] for r in recipes}
    delivered = {
        r["order_id"] for r in runner_orders if r["cancellation"] is None or r["cancellation"] in ("", "null")
    }

    def ids(text):
        if text is None or text in ("", "null"):
            return []
        return [int(x) for x in text.split(", ") if x.isascii() and x.isdigit() and int(x) in known]

    uses = collections.Counter()
    for line in lines:
        if line["order_id"] not in delivered:
            continue
        excluded = set(ids(line["exclusions"]))
        for i in ids(recipe.get(line["pizza_id"])):
            if i not in excluded:
                uses[i] += 1
        for i in ids(line["extras"]):
            uses[i] += 1
    return {(i, known[i], n) for i, n in uses.items()}


def test_catalog_and_its_issues(spark, t):
    _, tops, names, rec = t
    cat = sorted(tuple(r) for r in pizza_catalog(names, rec, tops).collect())
    assert (2, "Vegetarian", 2, 99, None) in cat and (3, None, 0, None, None) not in cat
    assert len(cat) == 7
    issues = sorted(tuple(r) for r in catalog_issues(names, rec, pizza_catalog(names, rec, tops)).collect())
    assert issues == [("recipe_topping_unknown", 2, 2, 99), ("recipe_without_pizza_name", 3, None, None)]


def test_catalog_rejects_repeated_keys(spark, t, tmp_path):
    _, tops, names, rec = t
    with pytest.raises(DuplicateKey):
        load_pizza_catalog(names, rec, tops.unionByName(tops), str(tmp_path / "catalog"))


def test_order_line_quality_report(spark, t):
    lines, tops, names, _ = t
    junk = spark.createDataFrame(
        # made-up junk lists for the test
        [(5, 13, 7, "1,2", "4, x", None), (5, 13, None, "NULL", "99", None)],
        schemas.CUSTOMER_ORDERS,
    )
    got = {
        (f, i): n
        for f, i, n in quality.order_line_quality_report(
            lines.unionByName(junk), fx.runner_orders(spark), tops, names
        ).collect()
    }
    assert got == {
        ("exclusions", "empty"): 5,
        ("exclusions", "bad_token"): 2,
        ("exclusions", "unknown_topping"): 0,
        ("extras", "empty"): 4,
        ("extras", "bad_token"): 1,
        ("extras", "unknown_topping"): 2,
        ("pizza_id", "missing"): 1,
        ("pizza_id", "unknown"): 1,
        ("order_id", "no_dispatch"): 3,
    }
