"""Restaurant loyalty reports over till sales, the menu and the member list.

Inputs are the raw tables: ``sales`` (one row per item bought, identical rows are
separate purchases), ``menu`` (one row per product_id) and ``members`` (one row
per card).  Customer ids are opaque text compared exactly as stored.

Design notes for large histories:

* The menu has a fixed size, so its join is planned as a broadcast by Spark's
  own size check; the sales table is never shuffled for it.
* Every per-customer figure is an aggregate with a map-side partial step, so the
  catering account that holds a large share of all sales never lands whole in
  one task.  "First", "last" and "favourite" items use ``first_per_group``
  (a min over a struct) instead of a window for the same reason.
* Member reports join sales to members on customer_id; both grow with the data,
  so that join shuffles on the card.  It is the only shuffle of the sales, and
  adaptive execution can split a busy card in it (see ``_member_sales``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import first_per_group, newest_first, nulls_last, top_rows

# Parameters of the points scheme: 10 points per unit of price, doubled for the
# bonus product (id 1, named 'sushi') and during the first week of membership,
# counted up to the end of January 2021.
POINTS_PER_UNIT = 10
MULTIPLIER = 2
BONUS_PRODUCT_ID = 1
BONUS_PRODUCT_NAME = "sushi"
PROMO_DAYS = 7
PROMO_CUTOFF = "2021-01-31"


def _priced(sales: DataFrame, menu: DataFrame, how: str = "inner") -> DataFrame:
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id", how)


def _enrolled(members: DataFrame) -> DataFrame:
    return members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")


def _member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame, cond: Column) -> DataFrame:
    """Priced sales of enrolled members that satisfy ``cond`` (over order_date and join_date).

    The card comes back as an expression, so Spark does not rely on the join's
    partitioning for what is grouped by card next.  Only then may adaptive execution
    split a busy card in the join; the groups are built per task first and shuffled small.
    """
    rows = _priced(sales, menu).join(_enrolled(members), "customer_id").where(cond)
    return rows.withColumn("customer_id", F.concat("customer_id", F.lit("")))


def _points(price: Column, doubled: Column, rate: int, multiplier: int) -> Column:
    price = price.cast("bigint")
    return F.when(doubled, price * (rate * multiplier)).otherwise(price * rate)


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases; NULL when none of them is priced."""
    return (
        _priced(sales, menu, "left")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL order dates per customer (0 when every date is NULL)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Menu name of each customer's earliest sale; undated sales count only for undated customers.

    A sale of a product missing from the menu stays a candidate with a NULL name.
    Ties on the date go to the smallest name, NULL last.
    """
    return first_per_group(
        _priced(sales, menu, "left"),
        ["customer_id"],
        [*nulls_last("order_date"), *nulls_last("product_name")],
        ["product_name"],
    )


def _name_counts(sales: DataFrame, menu: DataFrame, keys: list[str]) -> DataFrame:
    return _priced(sales, menu).groupBy(*keys, "product_name").agg(F.count(F.lit(1)).alias("n"))


def product_popularity(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per product name (names compared exactly), most popular first."""
    counts = _name_counts(sales, menu, []).withColumnRenamed("n", "most_popular")
    return counts.orderBy(F.desc("most_popular"), F.asc_nulls_last("product_name"))


def most_purchased_product(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased product names and their counts; ties go to the smaller name."""
    counts = _name_counts(sales, menu, []).withColumnRenamed("n", "times_purchased")
    return top_rows(counts, [F.desc("times_purchased"), F.asc_nulls_last("product_name")], k)


def favourite_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The product name each customer bought most often; ties go to the smaller name."""
    counts = _name_counts(sales, menu, ["customer_id"])
    return first_per_group(counts, ["customer_id"], [-F.col("n"), *nulls_last("product_name")], ["product_name"])


def first_purchase_after_join(
    sales: DataFrame, menu: DataFrame, members: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Each member's earliest priced sale after joining (on or after it with ``inclusive``)."""
    after = F.col("order_date") >= F.col("join_date") if inclusive else F.col("order_date") > F.col("join_date")
    rows = _member_sales(sales, menu, members, after)
    return first_per_group(rows, ["customer_id"], [F.col("order_date"), *nulls_last("product_name")], ["product_name"])


def first_purchase_as_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's earliest priced sale on or after the join day."""
    return first_purchase_after_join(sales, menu, members, inclusive=True)


def last_purchase_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's latest priced sale before the join day; ties go to the smaller name."""
    rows = _member_sales(sales, menu, members, F.col("order_date") < F.col("join_date"))
    return first_per_group(rows, ["customer_id"], [*newest_first("order_date"), *nulls_last("product_name")], ["product_name"])


def pre_membership_spend(
    sales: DataFrame, menu: DataFrame, members: DataFrame, by_product: bool = True
) -> DataFrame:
    """Amount and items bought before joining, per member and product name (or per member)."""
    rows = _member_sales(sales, menu, members, F.col("order_date") < F.col("join_date"))
    keys = ["customer_id", "product_name"] if by_product else ["customer_id"]
    return rows.groupBy(*keys).agg(
        F.sum("price").cast("bigint").alias("total_amount"),
        F.count(F.lit(1)).alias("total_items"),
    )


def pre_membership_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Amount and items bought before joining, per member over all products."""
    return pre_membership_spend(sales, menu, members, by_product=False)


def points_by_product(
    sales: DataFrame,
    menu: DataFrame,
    bonus_name: str = BONUS_PRODUCT_NAME,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = MULTIPLIER,
) -> DataFrame:
    """Points per customer and product name; the bonus product is matched by exact name."""
    pts = _points(F.col("price"), F.col("product_name") == bonus_name, rate, multiplier)
    return (
        _priced(sales, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.sum(pts).cast("bigint").alias("total_points"))
    )


def points_by_customer(
    sales: DataFrame,
    menu: DataFrame,
    bonus_id: int = BONUS_PRODUCT_ID,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = MULTIPLIER,
) -> DataFrame:
    """Points per customer, members or not, bonus product matched by id; highest first."""
    pts = _points(F.col("price"), F.col("product_id") == bonus_id, rate, multiplier)
    return (
        _priced(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum(pts).cast("bigint").alias("total_points"))
        .orderBy(F.desc_nulls_last("total_points"), F.asc_nulls_last("customer_id"))
    )


def member_promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: str | dt.date = PROMO_CUTOFF,
    promo_days: int = PROMO_DAYS,
    bonus_id: int = BONUS_PRODUCT_ID,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = MULTIPLIER,
    include_pre_join: bool = False,
) -> DataFrame:
    """Points per member up to ``cutoff``, doubled in the first ``promo_days`` days from joining.

    The promotion and the bonus product each double the rate; they do not stack.
    With ``include_pre_join`` purchases before joining count at the normal rate
    (doubled for the bonus product), giving the points held at the cutoff.
    """
    cut = F.lit(str(cutoff)).cast("date")
    od, jd = F.col("order_date"), F.col("join_date")
    in_promo = (od >= jd) & (od < F.date_add(jd, promo_days))
    counted = od <= cut if include_pre_join else (od >= jd) & (od <= cut)
    pts = _points(F.col("price"), in_promo | (F.col("product_id") == bonus_id), rate, multiplier)
    return (
        _member_sales(sales.where(F.col("order_date") <= cut), menu, members, counted)
        .groupBy("customer_id")
        .agg(F.sum(pts).cast("bigint").alias("points"))
    )


def member_points_with_prejoin(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Points each member holds at the cutoff, counting purchases before joining at the normal rate."""
    return member_promo_points(sales, menu, members, include_pre_join=True)


def customer_loyalty_summary(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_id: int = BONUS_PRODUCT_ID,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = MULTIPLIER,
) -> DataFrame:
    """One profile row per known card: membership, items, visits, dates, spend, points, favourite.

    All per-customer parts are aggregated on customer_id and joined on it, so
    they share one hash partitioning; only the member list is shuffled to meet them.
    """
    priced = _priced(sales.where(F.col("customer_id").isNotNull()), menu, "left")
    pts = _points(F.col("price"), F.col("product_id") == bonus_id, rate, multiplier)
    activity = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_date").alias("visit_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("price").cast("bigint").alias("total_spent"),
        F.sum(pts).cast("bigint").alias("points"),
    )
    favourite = favourite_product(sales.where(F.col("customer_id").isNotNull()), menu).withColumnRenamed(
        "product_name", "favourite_product"
    )
    enrolled = members.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "join_date", F.lit(True).alias("_member")
    )
    return (
        activity.join(favourite, "customer_id", "left")
        .join(enrolled, "customer_id", "full")
        .select(
            "customer_id",
            F.coalesce("_member", F.lit(False)).alias("is_member"),
            "join_date",
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
            "first_order_date",
            "last_order_date",
            "total_spent",
            "points",
            "favourite_product",
        )
    )
