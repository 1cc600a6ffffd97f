"""Small hand-made tables with one row per edge case (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import schemas

D = dt.date
T = dt.datetime


def menu(spark: SparkSession) -> DataFrame:
    # mochi is never sold
    rows = [(1, "sushi", 8), (2, "udon", 11), (3, "gyoza", 5), (4, "mochi", 3)]
    return spark.createDataFrame(rows, schemas.MENU)


def members(spark: SparkSession) -> DataFrame:
    # D joins but buys nothing
    rows = [("A", D(2021, 1, 10)), ("B", D(2021, 1, 28)), ("D", D(2021, 1, 5))]
    return spark.createDataFrame(rows, schemas.LOYALTY_MEMBERS)


def sales(spark: SparkSession) -> DataFrame:
    rows = [
        ("A", D(2021, 1, 2), 2),  # tie on date
        ("A", D(2021, 1, 2), 3),  # tie on date
        ("A", D(2021, 1, 10), 1),  # join day; bonuses do not stack
        ("A", D(2021, 1, 16), 2),  # last promotion day
        ("A", D(2021, 1, 17), 2),  # first day after the promotion
        ("A", D(2021, 1, 20), 1),  # bonus product after the promotion
        ("B", D(2021, 1, 5), 1),  # before joining
        ("B", D(2021, 1, 27), 3),  # identical rows are two purchases
        ("B", D(2021, 1, 27), 3),
        ("B", D(2021, 1, 31), 2),  # cutoff day
        ("B", D(2021, 2, 1), 2),  # in the promotion, past the cutoff
        ("C", D(2021, 1, 3), 3),  # not a member
        ("E", D(2021, 1, 4), 9),  # product not on the menu
    ]
    return spark.createDataFrame(rows, schemas.RESTAURANT_SALES)


def pizza_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], schemas.PIZZA_NAMES)


def toppings(spark: SparkSession) -> DataFrame:
    rows = [(1, "Bacon"), (2, "Beef"), (3, "Cheese"), (4, "Mushroom"), (5, "Peppers")]
    return spark.createDataFrame(rows, schemas.PIZZA_TOPPINGS)


def recipes(spark: SparkSession) -> DataFrame:
    # 99 is not a topping; pizza 3's recipe is empty
    return spark.createDataFrame([(1, "3, 1, 2"), (2, "3, 4, 99, 5"), (3, "")], schemas.PIZZA_RECIPES)


def runners(spark: SparkSession) -> DataFrame:
    rows = [(1, D(2021, 1, 1)), (2, D(2021, 1, 7)), (3, D(2021, 1, 8)), (4, D(2021, 12, 31)), (5, D(2022, 1, 2))]
    return spark.createDataFrame(rows, schemas.RUNNERS)


def order_lines(spark: SparkSession) -> DataFrame:
    rows = [
        (1, 11, 1, "", "", T(2021, 1, 3, 18, 0)),  # a Sunday
        (2, 11, 1, "3, 1", "4, 5", T(2021, 1, 4, 23, 55)),  # both lists, list order kept
        (2, 11, 2, "null", None, T(2021, 1, 4, 23, 55)),  # identical rows are two pizzas
        (2, 11, 2, "null", None, T(2021, 1, 4, 23, 55)),
        (3, 12, 1, "3", "null", T(2021, 1, 4, 12, 0)),  # one list
        (4, 13, 2, None, "4", T(2021, 1, 9, 18, 30)),  # cancelled
        (5, 13, 1, "", "99", T(2021, 1, 9, 12, 10)),  # never dispatched; unknown topping
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMER_ORDERS)


def runner_orders(spark: SparkSession) -> DataFrame:
    rows = [
        (1, 1, "2021-01-03 18:10:00", "10km", "30 minutes", ""),
        (2, 1, "2021-01-05 00:10:00", "7.5 km", "15mins", None),  # crosses midnight
        (3, 2, "2021-01-04 12:08:00", "14", "7", "null"),  # no units
        (4, 2, "null", "null", "null", "changed mind"),  # cancelled
        (6, 3, "", "", "", ""),  # delivered, no lines, no measures
    ]
    return spark.createDataFrame(rows, schemas.RUNNER_ORDERS)
