"""Structured Streaming jobs that keep report tables current as raw rows arrive.

Sources are Parquet files landing in a folder (or one file), read with the
declared schema.  Progress is kept in a checkpoint folder next to each result
table, so a stopped job resumes where it left off.

* Aggregating jobs run in update mode and merge each micro-batch's changed
  groups into a keyed snapshot table in ``foreachBatch``.  The snapshot number
  is the batch number plus one.  A batch replayed after a failure is merged again
  into the snapshot before it and replaces its first attempt: no row is lost or
  counted twice, and the stream's state is rebuilt with it.
* Late rows count whatever their delay, so the aggregations keep their state
  without a watermark.  That state holds one entry per group (hour or courier);
  de-duplicating re-sent dispatch rows holds one entry per order id.
  For large state use the RocksDB state store provider
  (``spark.sql.streaming.stateStore.providerClass``).
* Member points are sums, so each micro-batch adds its own and no state is kept.
* Overdue pickups need order lines and dispatch rows, which may arrive in any order
  and however late, so no watermark can expire either side of a join.  Both streams
  feed one aggregate per order instead, and only orders that changed are written.
* The label job appends to a Parquet file sink, whose commit log makes each
  input row yield exactly one label row across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions import list_tokens
from ordermill.operators.lookup import lookup_map, resolve_tokens
from ordermill.operators.prepare import typed_dispatch_rows
from ordermill.plans.ingredients import EXCLUDE_WORD, EXTRA_WORD, NAME_SEPARATOR
from ordermill.plans.loyalty import member_promo_points
from ordermill.sources.merge import add_totals, append_changes, dispatch_batch, read_current, upsert
from ordermill.sources.schemas import CUSTOMER_ORDERS, DISPATCH, RESTAURANT_SALES, RUNNER_ORDERS
from ordermill.sources.sinks import read_published

_HOUR = "1 hour"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``: a folder (searched recursively), or one file (watched by name)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _keyed_sink(table_dir: str, keys: list[str], schema: T.StructType):
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_dir, keys, schema, version=batch_id + 1)

    return merge


def _run(stream: DataFrame, checkpoint: str, sink, once: bool, output_mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("pizza_ordered", T.LongType()),
    ]
)


def hourly_volume_stream(lines: DataFrame) -> DataFrame:
    """Lines per hour-long window of order_time aligned to whole hours (a streaming aggregate)."""
    return (
        lines.groupBy(F.window("order_time", _HOUR).alias("w"))
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pizza_ordered")
    )


def stream_hourly_volume(spark: SparkSession, source: str, table_dir: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep hourly pizza counts current in the keyed table ``table_dir``."""
    stream = hourly_volume_stream(stream_source(spark, source, CUSTOMER_ORDERS, max_files))
    q = _run(stream, f"{table_dir}_checkpoint", _keyed_sink(table_dir, ["window_start"], HOURLY_SCHEMA), once)
    return _finish(q, once)


RUNNER_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("successful", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("percent_successful", T.DoubleType()),
    ]
)


def runner_counts_stream(runner_orders: DataFrame) -> DataFrame:
    """Distinct dispatched and delivered orders per courier from a stream of courier rows."""
    typed = dispatch_batch(runner_orders)
    return typed.groupBy("runner_id").agg(
        F.count_if(~F.col("cancelled")).alias("successful"),
        F.count(F.lit(1)).alias("orders"),
        (F.count_if(~F.col("cancelled")) / F.count(F.lit(1))).alias("percent_successful"),
    )


def stream_delivered_by_runner(spark: SparkSession, source: str, table_dir: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep each courier's dispatched and delivered order counts current in ``table_dir``."""
    stream = runner_counts_stream(stream_source(spark, source, RUNNER_ORDERS, max_files))
    q = _run(stream, f"{table_dir}_checkpoint", _keyed_sink(table_dir, ["runner_id"], RUNNER_COUNTS_SCHEMA), once)
    return _finish(q, once)


def stream_dispatch_upsert(spark: SparkSession, source: str, table_dir: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of courier rows into the typed dispatch table ``table_dir``, writing only its rows."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_changes(dispatch_batch(batch), table_dir, ["order_id"], DISPATCH, version=batch_id + 1)

    stream = stream_source(spark, source, RUNNER_ORDERS, max_files)
    q = _run(stream, f"{table_dir}_checkpoint", merge, once, output_mode="append")
    return _finish(q, once)


POINTS_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("points", T.LongType())])


def stream_member_promo_points(
    spark: SparkSession,
    source: str,
    menu: DataFrame,
    members: DataFrame,
    table_dir: str,
    once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the January member promotion points current in ``table_dir`` as sales arrive.

    Each micro-batch runs the batch report on its own sales, which totals them per
    card, day and product before they meet the members, and adds the points to the table.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        add_totals(member_promo_points(batch, menu, members), table_dir, ["customer_id"], POINTS_SCHEMA, version=batch_id + 1)

    stream = stream_source(spark, source, RESTAURANT_SALES, max_files)
    return _finish(_run(stream, f"{table_dir}_checkpoint", add, once, output_mode="append"), once)


# A pickup later than this after the order needs the kitchen's attention.
PICKUP_MINUTES = 30

ORDER_PICKUPS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_time", T.TimestampNTZType()),
        T.StructField("last_line_time", T.TimestampNTZType()),
        T.StructField("dispatched", T.BooleanType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
        T.StructField("cancelled", T.BooleanType()),
    ]
)


def order_pickups_stream(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """What is known of each order from both streams: its first and last line, and its dispatch, if any."""
    dispatch = typed_dispatch_rows(runner_orders).select("order_id", F.struct("runner_id", "pickup_time", "cancelled").alias("dispatch"))
    known = (
        lines.select("order_id", "order_time").unionByName(dispatch, allowMissingColumns=True).groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"), F.max("order_time").alias("last_line_time"), F.max("dispatch").alias("dispatch"))
    )
    return known.select("order_id", "order_time", "last_line_time", F.col("dispatch").isNotNull().alias("dispatched"), "dispatch.*")


def stream_order_pickups(
    spark: SparkSession, lines: str, runner_orders: str, table_dir: str, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep what is known of each order's pickup current in ``table_dir``; :func:`read_overdue_pickups` gives the alerts."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table_dir, ["order_id"], ORDER_PICKUPS_SCHEMA, version=batch_id + 1)

    stream = order_pickups_stream(
        stream_source(spark, lines, CUSTOMER_ORDERS, max_files), stream_source(spark, runner_orders, RUNNER_ORDERS, max_files)
    )
    return _finish(_run(stream, f"{table_dir}_checkpoint", merge, once), once)


def read_overdue_pickups(spark: SparkSession, table_dir: str, minutes: int = PICKUP_MINUTES) -> DataFrame:
    """Orders that no courier picked up within ``minutes``, as known now.

    The newest order line tells the time: orders whose minutes end after it are still
    waiting.  An alert is gone as soon as a late row shows a pickup in time or a cancellation.
    """
    orders = read_current(spark, table_dir, ["order_id"], ORDER_PICKUPS_SCHEMA)
    due = F.col("order_time") + F.make_dt_interval(mins=F.lit(minutes))
    in_time = F.coalesce(F.col("pickup_time") <= due, F.lit(False))
    return (
        orders.withColumn("_now", orders.agg(F.max("last_line_time")).scalar())
        .where((due <= F.col("_now")) & ~in_time & ~F.coalesce("cancelled", F.lit(False)))
        .select("order_id", "order_time", "dispatched", "runner_id", "pickup_time")
    )


def label_stream(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Kitchen labels of a stream of order lines; the pizza and topping tables are resolved as map values."""
    lines = lines.withColumns({
        "_pizzas": lookup_map(names, "pizza_id", "pizza_name"),
        "_toppings": lookup_map(toppings, "topping_id", "topping_name"),
    })

    def part(word: str, column: str):
        found = resolve_tokens(list_tokens(column), F.col("_toppings"))
        return F.when(F.size(found) > 0, F.concat(F.lit(f" - {word} "), F.array_join(found, NAME_SEPARATOR)))

    label = F.concat_ws(
        "",
        F.coalesce(F.try_element_at("_pizzas", F.col("pizza_id")), F.lit("")),
        part(EXCLUDE_WORD, "exclusions"),
        part(EXTRA_WORD, "extras"),
    )
    return lines.select("order_id", label.alias("pizza_ordered"))


def stream_order_line_labels(
    spark: SparkSession,
    source: str,
    names: DataFrame,
    toppings: DataFrame,
    sink_dir: str,
    once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append a kitchen label per arriving order line to the Parquet sink ``sink_dir``."""
    stream = label_stream(stream_source(spark, source, CUSTOMER_ORDERS, max_files), names, toppings)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", f"{sink_dir}_checkpoint")
        .outputMode("append")
    )
    q = (writer.trigger(availableNow=True) if once else writer).start()
    return _finish(q, once)


def read_dispatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current typed dispatch table written by :func:`stream_dispatch_upsert`."""
    return read_current(spark, table_dir, ["order_id"], DISPATCH)


def read_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current content of a keyed result table written by one of these jobs."""
    return read_published(spark, table_dir)
