"""Merges into keyed tables, one row per key.

``upsert`` rewrites the whole table as a new snapshot.  That suits results that
stay small, such as one row per hour or courier.

``add_totals`` does so too for a stream whose batches each bring a part of a sum.

``append_changes`` suits tables that grow with the business, such as dispatch
rows and members: a merge reads the batch before it at most and writes only its own
rows, ``read_current`` takes the newest row of each key, and now and then the
changes are folded into a full snapshot.

``upsert`` and ``append_changes`` write nothing when a merge is run again on the same input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.prepare import typed_dispatch_rows
from ordermill.operators.ranking import first_per_group
from ordermill.sources.loaders import unreadable_dispatch_rows
from ordermill.sources.schemas import DISPATCH, LOYALTY_MEMBERS
from ordermill.sources.sinks import (
    SNAPSHOT_OF_FILE,
    committed_paths,
    committed_versions,
    latest_path,
    latest_version,
    publish,
    read_published_or,
)

# After so many merges their rows are folded into a full snapshot.
CHANGES_PER_SNAPSHOT = 50


def _empty(df: DataFrame, schema) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


class StaleProgress(RuntimeError):
    """A stream's progress is older than the table it writes, as after starting it with a new checkpoint."""


def _require_newest(newest: int, version: int | None, table_dir: str) -> None:
    if version is not None and newest > version:
        raise StaleProgress(f"{table_dir} is newer than batch {version - 1}; start a new table or restore the checkpoint")


def _same_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Rows of ``stored`` with (semi) or without (anti) their key in ``batch``; NULL keys equal each other."""
    other = batch.select(*(F.col(k).alias(f"_{k}") for k in keys))
    return stored.join(other, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)), how)


def merged_snapshot(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``batch``, plus ``batch``; ``batch`` holds one row per key."""
    return _same_key(stored, batch, keys, "left_anti").unionByName(batch.select(*stored.columns))


def upsert(
    batch: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    schema,
    version: int | None = None,
) -> DataFrame:
    """Merge ``batch`` (one row per key) into the keyed table at ``table_dir`` and return the current table.

    With ``version`` (a stream's batch number plus one) the snapshot number is
    fixed.  A replayed batch is merged again into the snapshot before it, so the
    result replaces the first attempt.  A table with later snapshots belongs to
    another run of the stream and stops the merge.
    """
    spark = batch.sparkSession
    _require_newest(latest_version(spark, table_dir) or 0, version, table_dir)
    stored = read_published_or(spark, table_dir, _empty(batch, schema), below=version)
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if version is None and batch.exceptAll(_same_key(stored, batch, keys, "left_semi")).isEmpty():
        return stored
    publish(merged_snapshot(stored, batch, keys), table_dir, version, again=version is not None)
    return read_published_or(spark, table_dir, _empty(batch, schema))


def add_totals(batch: DataFrame, table_dir: str, keys: Sequence[str], schema, version: int) -> None:
    """Add the figures of a stream's ``batch`` to the totals per key at ``table_dir``; ``version`` works as for :func:`upsert`."""
    spark = batch.sparkSession
    _require_newest(latest_version(spark, table_dir) or 0, version, table_dir)
    rows = read_published_or(spark, table_dir, _empty(batch, schema), below=version).unionByName(batch)
    totals = rows.groupBy(*keys).agg(*(F.sum(f.name).alias(f.name) for f in schema.fields if f.name not in keys))
    publish(totals, table_dir, version, again=True)


def _changes_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_changes"


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], schema, below: int | None = None) -> DataFrame:
    """The newest row of each key: the last full snapshot and the changes after it (older than ``below`` when given)."""
    full = committed_paths(spark, table_dir)
    base = max(full, default=0)
    later = {v: p for v, p in committed_paths(spark, _changes_dir(table_dir)).items() if v > base and (below is None or v < below)}
    paths = [*([full[base]] if full else []), *later.values()]
    if not paths:
        return spark.createDataFrame([], schema)
    version = F.regexp_extract("_metadata.file_path", SNAPSHOT_OF_FILE, 1).cast("bigint")
    rows = spark.read.schema(schema).parquet(*paths).withColumn("_version", version)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(f.name for f in schema.fields)), "_version").alias("_row"))
    return newest.select("_row.*")


def append_changes(batch: DataFrame, table_dir: str, keys: Sequence[str], schema, version: int | None = None) -> DataFrame:
    """Merge ``batch`` (one row per key) by writing its rows only; return the current table.

    ``version`` works as for :func:`upsert`.
    """
    spark = batch.sparkSession
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    written, full = committed_versions(spark, _changes_dir(table_dir)), latest_version(spark, table_dir) or 0
    newest = max([full, *written])
    _require_newest(newest, version, table_dir)
    last = latest_path(spark, _changes_dir(table_dir)) if version is None else None
    # Every row of the newest batch is current, so a rerun is known without reading the table.
    if last and batch.exceptAll(spark.read.schema(schema).parquet(last)).isEmpty():
        return read_current(spark, table_dir, keys, schema)
    waiting = [v for v in written if v > full and v != version]
    if len(waiting) >= CHANGES_PER_SNAPSHOT:
        publish(read_current(spark, table_dir, keys, schema, below=version), table_dir, waiting[-1])
    publish(batch, _changes_dir(table_dir), newest + 1 if version is None else version, again=version is not None)
    return read_current(spark, table_dir, keys, schema)


def quarantine(rejected: DataFrame, table_dir: str) -> None:
    """Add the ``rejected`` rows that are not there yet to ``<table_dir>_quarantine``."""
    folder = f"{table_dir}_quarantine"
    stored = read_published_or(rejected.sparkSession, folder, _empty(rejected, rejected.schema))
    new = rejected.exceptAll(stored)
    if not new.isEmpty():
        publish(stored.unionByName(new), folder)


def dispatch_batch(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatch rows of a batch, one per order_id (re-sent rows are copies)."""
    return typed_dispatch_rows(runner_orders).dropDuplicates(["order_id"])


def merge_dispatch_updates(runner_orders: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Upsert courier rows into the typed dispatch table keyed by order_id; quarantine unreadable rows."""
    quarantine(unreadable_dispatch_rows(runner_orders), table_dir)
    return append_changes(dispatch_batch(runner_orders), table_dir, ["order_id"], DISPATCH, version)


def enrolment_batch(members: DataFrame) -> DataFrame:
    """One enrolment per card: rows with a NULL card are dropped; a repeated card keeps its earliest date."""
    return first_per_group(
        members.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        [F.col("join_date").isNull(), F.col("join_date")],
        ["join_date"],
    )


def merge_member_enrollments(members: DataFrame, table_dir: str) -> DataFrame:
    """Upsert enrolment rows into the member table keyed by customer_id; reject NULL cards."""
    quarantine(members.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("customer_id")), table_dir)
    return append_changes(enrolment_batch(members), table_dir, ["customer_id"], LOYALTY_MEMBERS)
