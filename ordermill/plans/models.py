"""Statistical reports: sketches for very large histories, fits and a cancellation model.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
  across tasks, so no task ever holds all values of a hot key; a sketch stays
  a short list while its group has few values, so per-customer sketches are
  small for the many light customers.
* The correlation and the straight-line fit are single-pass moment aggregates.
* The cancellation model is Spark ML logistic regression trained on order
  features derived with DataFrame operations; scoring is a per-row transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import nullify_no_value, seconds_between, weekday_sunday0
from ordermill.operators.prepare import order_headers, spread

# Sketch sizes (log2 of the number of buckets).  Relative standard error is about
# 1.04 / sqrt(2 ** lg_k): 1.6% for visit days (asked to land within 5%) and 0.4%
# for orders (asked to land within 2%), both several standard errors inside.
VISIT_DAYS_LG_K = 12
UNIQUE_ORDERS_LG_K = 16


def approx_distinct(c, lg_k: int):
    """Estimated distinct non-NULL values of an int, bigint or string column; 0 when there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")


def approx_customer_visit_days(sales: DataFrame, lg_k: int = VISIT_DAYS_LG_K) -> DataFrame:
    """Estimated distinct non-NULL order dates per customer (0 when all are NULL)."""
    return sales.groupBy("customer_id").agg(approx_distinct(F.unix_date("order_date"), lg_k).alias("visit_days"))


def approx_unique_orders(lines: DataFrame, lg_k: int = UNIQUE_ORDERS_LG_K) -> DataFrame:
    """Estimated number of distinct order ids among the order lines."""
    return lines.agg(approx_distinct(F.col("order_id"), lg_k).alias("unique_orders"))


def prep_time_size_correlation(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Pearson correlation of pizzas per order and seconds from order to pickup.

    Over orders with lines and a readable pickup; NULL with fewer than two
    orders or when either side has no variance.
    """
    timed = (
        order_headers(lines)
        .join(dispatch.where(F.col("pickup_time").isNotNull()).select("order_id", "pickup_time"), "order_id")
        .select(
            F.col("pizza_ordered").cast("double").alias("x"),
            seconds_between("order_time", "pickup_time").alias("y"),
        )
    )
    stats = timed.agg(
        F.count(F.lit(1)).alias("orders"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("orders") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("orders", F.when(ok, F.col("_r")).alias("correlation"))


def delivery_duration_fit(dispatch: DataFrame) -> DataFrame:
    """Least-squares line duration_min = intercept + slope * distance_km over delivered orders, with r2."""
    pts = dispatch.where(
        ~F.col("cancelled") & F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull()
    ).select(F.col("distance_km").alias("x"), F.col("duration_min").cast("double").alias("y"))
    stats = pts.agg(
        F.count(F.lit(1)).alias("orders"),
        F.regr_intercept("y", "x").alias("_a"),
        F.regr_slope("y", "x").alias("_b"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    fit = (F.col("orders") >= 2) & (F.col("_vx") > 0)
    return stats.select(
        "orders",
        F.when(fit, F.col("_a")).alias("intercept"),
        F.when(fit, F.col("_b")).alias("slope"),
        F.when(fit & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )


# Orders fall into ten folds by a hash of their id; the model learns from the first eight.
FOLDS = 10
TRAINING_FOLDS = 8
# A courier's cancellation rate starts from the overall rate, weighted like this many orders.
PRIOR_ORDERS = 20
# The rates of so many couriers are sent to every task; those of a larger fleet are shuffled.
MAX_BROADCAST_COURIERS = 500_000


def courier_totals(dispatch: DataFrame) -> DataFrame:
    """Dispatched and cancelled orders of each courier per training fold; ``dispatch`` has a ``fold``."""
    folds = range(TRAINING_FOLDS)
    return dispatch.where(F.col("fold") < TRAINING_FOLDS).groupBy("runner_id").agg(
        F.array(*(F.count_if(F.col("fold") == k) for k in folds)).alias("fold_orders"),
        F.array(*(F.count_if((F.col("fold") == k) & F.col("cancelled")) for k in folds)).alias("fold_cancelled"),
    )


def courier_rates(dispatch: DataFrame) -> tuple[DataFrame, float]:
    """Cancellation rates of each courier, and the rate of one without orders in the training folds.

    Entry k of ``rates`` leaves out the orders of training fold k; the last entry
    leaves out none and serves the orders kept for testing.
    """
    totals = courier_totals(dispatch).checkpoint(eager=True)

    def total(counts: str):
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda s, x: s + x)

    couriers, cancelled, orders = totals.agg(
        F.count(F.lit(1)), F.sum(total("fold_cancelled")), F.sum(total("fold_orders"))
    ).first()
    overall = cancelled / orders if couriers else 0.0

    def others(counts: str, fold: int):
        return total(counts) - F.coalesce(F.get(counts, F.lit(fold)), F.lit(0))

    rates = totals.select("runner_id", F.array(*(
        (others("fold_cancelled", k) + overall * PRIOR_ORDERS) / (others("fold_orders", k) + PRIOR_ORDERS)
        for k in range(TRAINING_FOLDS + 1)
    )).alias("rates"))
    return F.broadcast(rates) if couriers <= MAX_BROADCAST_COURIERS else rates, overall


def cancellation_features(
    lines: DataFrame, dispatch: DataFrame, context: DataFrame, seed: int = 7, tasks: int | None = None
) -> DataFrame:
    """One row per dispatched order with lines: what is known when a courier is asked, and the label.

    The courier's cancellation rate comes from the training folds other than the
    order's own, so neither its own outcome nor that of an order kept for
    testing enters it.  The rates are worked out once per courier, not per
    order.  They rest on checkpointed totals: where they are too many to
    broadcast, a fleet courier's orders meet them in a join that Spark can split.
    ``tasks`` is the number of tasks that ``dispatch`` is dealt to.  Lines are then
    dealt in the same way, so one shuffle serves their counts and the join.
    """
    changed = nullify_no_value("exclusions").isNotNull() | nullify_no_value("extras").isNotNull()
    ordered = lines.select("order_id", "pizza_id", "order_time", changed.alias("changed"))
    per_order = spread(ordered, tasks, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if("changed").alias("changed"),
        F.count_distinct("pizza_id").alias("pizza_types"),
        F.min("order_time").alias("order_time"),
    )
    sent = dispatch.select("order_id", "runner_id", "cancelled").withColumn(
        "fold", F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(FOLDS)).cast("int")
    )
    rates, unknown = courier_rates(sent)
    rate = F.coalesce(F.get("rates", F.least("fold", F.lit(TRAINING_FOLDS))), F.lit(unknown))

    def number(c, missing: float = 0.0):
        return F.coalesce(c.cast("double"), F.lit(missing))

    pay = F.lower("payment")
    return (
        per_order.join(sent, "order_id", "inner")
        .join(context, "order_id", "left")
        .join(rates, "runner_id", "left")
        .select(
            "order_id",
            F.col("cancelled").cast("double").alias("label"),
            (F.col("fold") < TRAINING_FOLDS).alias("in_training"),
            *(F.col(c).cast("double").alias(c) for c in ("pizzas", "changed", "pizza_types")),
            F.hour("order_time").alias("hour"),
            weekday_sunday0("order_time").alias("weekday"),
            rate.alias("runner_cancel_rate"),
            number(F.col("quoted_minutes")).alias("quoted_minutes"),
            F.col("quoted_minutes").isNull().cast("double").alias("no_quote"),
            number(F.col("waiting_orders")).alias("waiting_orders"),
            F.col("waiting_orders").isNull().cast("double").alias("no_queue"),
            number(pay == "cash").alias("cash"),
            number(pay == "voucher").alias("voucher"),
            number(~F.col("known_address")).alias("new_address"),
        )
    )


NUMBERS = (
    "pizzas", "changed", "pizza_types", "runner_cancel_rate", "quoted_minutes", "no_quote", "waiting_orders", "no_queue",
    "cash", "voucher", "new_address",
)


def cancellation_model(train: DataFrame, max_iter: int = 25, reg: float = 0.01) -> PipelineModel:
    """Fit the logistic-regression pipeline on rows from :func:`cancellation_features`."""
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[*NUMBERS, "hour_vec", "weekday_vec"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    return pipeline.fit(train)


def cancellation_risk_scores(
    lines: DataFrame, dispatch: DataFrame, context: DataFrame, seed: int = 7, tasks: int | None = None
) -> DataFrame:
    """Probability of cancellation for every dispatched order with lines.

    The model is trained on a hash-selected 80% of orders and applied to all of
    them; ``in_training`` marks which rows it learned from, so accuracy can be
    judged on the others.  The features are written once to the checkpoint
    folder (a reliable checkpoint), so fitting and scoring do not recompute the
    joins behind them and a lost executor does not lose them.
    """
    feats = cancellation_features(lines, dispatch, context, seed, tasks).checkpoint(eager=True)
    model = cancellation_model(feats.where("in_training"))
    scored = model.transform(feats)
    return scored.select(
        "order_id",
        F.col("label").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        "in_training",
    )
