"""Reports on the visits of restaurant customers: sales facts, retention, returns, product pairs and customer scores.

A visit is a distinct day on which a customer bought something.  Sales shrink to
one row per customer and day before anything is done per customer, so even an
account with a large share of all sales has no more rows than there are days.
The sales facts keep every sale, so they sort all sales of an account in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.operators.lookup import lookup_map
from ordermill.operators.prepare import order_tasks, spread
from ordermill.operators.ranking import share_bounds

# Sketches hold 2 to this power customers exactly; beyond, counts are off by about 1%.
SKETCH_BITS = 14
# Customers are scored from 1 to this on each measure.
TOP_SCORE = 5


def restaurant_sales_facts(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with its product, price, membership on that day, visit number and the visit before.

    Sales without a card or date belong to no visit and no member, and stay where
    they are.  The others are shuffled once, by card.  Spark sorts the sales of a card
    on disk where they don't fit in memory.
    """
    by_date = W.partitionBy("customer_id").orderBy(F.unix_date("order_date"))
    known = sales.where("customer_id is not null and order_date is not null")
    visits = (
        spread(known, order_tasks(sales), "customer_id")
        .withColumn("visit_no", F.dense_rank().over(by_date).cast("bigint"))
        .withColumn("previous_visit", F.max("order_date").over(by_date.rangeBetween(W.unboundedPreceding, -1)))
        .join(members.select("customer_id", "join_date"), "customer_id", "left")
        .withColumn("is_member", F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False)))
    )
    return (
        visits.unionByName(sales.where("customer_id is null or order_date is null"), allowMissingColumns=True)
        .join(menu, "product_id", "left")
        .select(
            "customer_id", "order_date", "product_id", "product_name", "price",
            F.coalesce("is_member", F.lit(False)).alias("is_member"), "visit_no", "previous_visit",
        )
    )


def member_cohort_retention(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per month of joining and months since: members who bought, their share of the cohort, and what they spent."""
    joined = members.where("join_date is not null").withColumn("cohort_month", F.trunc("join_date", "month"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_members"))
    days = (
        sales.where("order_date is not null").join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent"))
    )
    since = (F.year("order_date") - F.year("cohort_month")) * 12 + F.month("order_date") - F.month("cohort_month")
    active = (
        days.join(joined, "customer_id").where(F.col("order_date") >= F.col("join_date"))
        .groupBy("cohort_month", since.alias("months_since_join"), "customer_id").agg(F.sum("spent").alias("spent"))
        .groupBy("cohort_month", "months_since_join")
        .agg(F.count(F.lit(1)).alias("active_members"), F.sum("spent").cast("bigint").alias("total_spent"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.col("months_since_join").cast("int").alias("months_since_join"), "cohort_members", "active_members",
        (F.col("active_members") / F.col("cohort_members")).alias("retention"), "total_spent",
    )


def _and_all(products: Column | str) -> Column:
    """An array of product ids with a NULL in front, under which everything is counted."""
    return F.concat(F.array(F.lit(None).cast("bigint")), products)


def products_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu products bought on one visit, and how much more often than chance (``lift`` above 1).

    Visits that bought the same products are counted first.  Pairs are then built
    once per distinct set of products, whose size the menu bounds.
    """
    names = lookup_map(menu, "product_id", "product_name")
    sets = (
        sales.where("customer_id is not null and order_date is not null")
        .join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    )
    # A product paired with itself stands for all visits that bought it, and NULL with NULL for all visits.
    later = F.filter("products", lambda p: p >= F.col("product_a"))
    counts = (
        sets.select("products", "n", F.explode(_and_all("products")).alias("product_a"))
        .select("product_a", F.explode(F.when(F.col("product_a").isNull(), _and_all(F.array())).otherwise(later)).alias("product_b"), "n")
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
    )
    same = F.when(F.col("product_a") == F.col("product_b"), F.col("baskets"))
    return (
        counts.withColumns({
            "baskets_a": F.max(same).over(W.partitionBy("product_a")), "baskets_b": F.max(same).over(W.partitionBy("product_b")),
            "_all": F.max(F.when(F.col("product_a").isNull(), F.col("baskets"))).over(W.partitionBy()),
        })
        .where("product_a < product_b")
        .withColumn("_names", names)
        .select(
            "product_a", "product_b",
            F.col("_names")[F.col("product_a")].alias("name_a"), F.col("_names")[F.col("product_b")].alias("name_b"),
            "baskets", "baskets_a", "baskets_b", "_all",
        )
        .withColumn("lift", F.col("baskets").cast("double") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
        .drop("_all")
    )


def products_bought_later(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Customers who bought one menu product and, on a later day, another: which offer should follow which.

    A customer bought ``product_b`` after ``product_a`` exactly if the first day of a lies
    before the last day of b.  Two dates per customer and product therefore tell all
    sequences, however often the customer came.  ``followed_share`` is the share of the
    buyers of a who later bought b, and ``lift`` compares it with the buyers of b
    among all customers.  A product may follow itself.
    """
    names = lookup_map(menu, "product_id", "product_name")
    spans = (
        sales.where("customer_id is not null and order_date is not null")
        .join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    )
    buyers = spans.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # A customer's list has at most one entry per menu product.
    lists = spans.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "first_date", "last_date")).alias("bought"))
    later = F.filter("bought", lambda b: b["last_date"] > F.col("a.first_date"))
    pairs = (
        lists.select("bought", F.explode("bought").alias("a"))
        .select(F.col("a.product_id").alias("product_a"), F.explode(later).alias("b"))
        .groupBy("product_a", F.col("b.product_id").alias("product_b")).agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        pairs.withColumns({"_names": names, "_buyers": lookup_map(buyers, "product_id", "buyers"), "_all": lists.agg(F.count(F.lit(1))).scalar()})
        .select(
            "product_a", "product_b",
            F.col("_names")[F.col("product_a")].alias("name_a"), F.col("_names")[F.col("product_b")].alias("name_b"),
            "customers",
            F.col("_buyers")[F.col("product_a")].alias("customers_a"), F.col("_buyers")[F.col("product_b")].alias("customers_b"),
            "_all",
        )
        .withColumn("followed_share", F.col("customers") / F.col("customers_a"))
        .withColumn("lift", F.col("followed_share") * F.col("_all") / F.col("customers_b"))
        .drop("_all")
    )


def customer_rfm_scores(sales: DataFrame, menu: DataFrame, top: int = TOP_SCORE) -> DataFrame:
    """Every dated customer scored from 1 to ``top`` on how recently, how often and how much they bought.

    A score counts the whole shares of customers strictly below, so equal values
    get equal scores.  Products that the menu doesn't price add nothing.
    """
    customers = (
        sales.where("customer_id is not null").join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("order_date").alias("visit_days"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast("bigint").alias("total_spent"),
        )
        .where("last_order_date is not null")
    )
    measures = {
        "recency_score": F.unix_date("last_order_date"), "frequency_score": F.col("visit_days"),
        "monetary_score": F.col("total_spent"),
    }

    def score(name: str):
        passed = F.filter(F.col("_bounds")[name], lambda b: b < measures[name])
        return (F.size(passed) + 1).cast("int").alias(name)

    return customers.withColumn("_bounds", share_bounds(customers, measures, top)).select(
        "customer_id", "last_order_date", "visit_days", "total_spent", *(score(name) for name in measures)
    )


def return_visit_curve(sales: DataFrame) -> DataFrame:
    """Share of visits followed by another one within each number of days, where customers may still return.

    A last visit counts for as long as it has been followed, up to the newest visit of
    all (the Kaplan-Meier estimate).  The visits shrink to a row per number of
    days, and per date without a return, before anything is added up over all customers.
    """
    by_date = W.partitionBy("customer_id").orderBy("order_date")
    gap = F.date_diff("next_date", "order_date")
    ends = (
        sales.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct()
        .withColumn("next_date", F.lead("order_date").over(by_date))
        .groupBy(gap.alias("gap"), F.when(gap.isNull(), F.col("order_date")).alias("last_date")).agg(F.count(F.lit(1)).alias("visits"))
    )
    # The newest visit of all is somebody's last one.
    newest = F.max("last_date").over(W.partitionBy())
    followed = ends.withColumn("days", F.coalesce("gap", F.date_diff(newest, "last_date"))).groupBy("days").agg(
        F.sum("visits").alias("followed"),
        F.coalesce(F.sum(F.when(F.col("gap").isNotNull(), F.col("visits"))), F.lit(0)).alias("returned"),
    )
    up_to, from_here = (W.orderBy("days").rowsBetween(*r) for r in ((W.unboundedPreceding, 0), (0, W.unboundedFollowing)))
    return (
        followed.withColumn("at_risk", F.sum("followed").over(from_here))
        .where("returned > 0")
        .select(
            "days", "at_risk", "returned",
            (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to)).alias("returned_share"),
        )
    )


def monthly_customers(sales: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """The customers of each month as a sketch of bounded size, which can be compared without reading sales again."""
    return (
        sales.where("customer_id is not null and order_date is not null")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.theta_sketch_agg("customer_id", bits).alias("customers"))
    )


def customers_shared_by_months(monthly: DataFrame) -> DataFrame:
    """For any two months, how many customers bought in each and in both, from :func:`monthly_customers`."""
    last = monthly.agg(F.max("month")).scalar()
    month = F.expr("interval 1 month")
    earlier = monthly.withColumn("_last", last).where("month < _last").withColumn(
        "later_month", F.explode(F.sequence(F.add_months("month", 1), "_last", month))
    )
    later = monthly.select(F.col("month").alias("later_month"), F.col("customers").alias("later_customers"))
    shared = F.theta_intersection("customers", "later_customers")
    return earlier.join(later, "later_month").select(
        "month", "later_month", F.theta_sketch_estimate("customers").alias("customers"),
        F.theta_sketch_estimate("later_customers").alias("later_customers"), F.theta_sketch_estimate(shared).alias("shared_customers"),
    )
