"""Declared-schema reads, published snapshots, loaders with quarantine, and merges."""

from __future__ import annotations

import datetime as dt

import pytest

import fixtures as fx
from ordermill import jobs
from ordermill.sources import merge, schemas
from ordermill.sources.loaders import UnreadableRows, load_dispatch, load_restaurant_sales, split_restaurant_sales
from ordermill.sources.merge import merge_dispatch_updates, merge_member_enrollments
from ordermill.sources.sinks import committed_versions, publish, read_published
from ordermill.sources.tables import SchemaMismatch, read_declared


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "sales.parquet")
    spark.createDataFrame([("A", "2021-01-01", 1)], "customer_id string, order_date string, product_id bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.RESTAURANT_SALES, "restaurant_sales")


DISPATCH_FACTS = [(1, 20, 0, "card", True), (2, None, 3, None, True)]


@pytest.mark.parametrize("lost", schemas.DISPATCH_CONTEXT.names)
def test_one_file_without_a_column_fails(spark, tmp_path, lost):
    path = tmp_path / "dispatch_context.parquet"
    whole = spark.createDataFrame(DISPATCH_FACTS, schemas.DISPATCH_CONTEXT)
    for k, part in enumerate((whole, whole, whole.drop(lost))):
        assert k < 2 or read_declared(spark, f"{path}/*", schemas.DISPATCH_CONTEXT).count() == 4
        part.coalesce(1).write.parquet(f"{path}/{k}")
    with pytest.raises(SchemaMismatch, match="missing in 1 files|differ from declared"):
        read_declared(spark, f"{path}/*", schemas.DISPATCH_CONTEXT)


@pytest.mark.parametrize("other", ["customer_id string, order_date date, product_id string", "customer_id string, order_date date, product_id bigint, till int"])
def test_one_file_with_foreign_columns_fails(spark, tmp_path, other):
    path = tmp_path / "sales.parquet"
    spark.createDataFrame([("A", dt.date(2021, 1, 1), 1)], schemas.RESTAURANT_SALES).coalesce(1).write.parquet(f"{path}/0")
    spark.createDataFrame([], other).coalesce(1).write.parquet(f"{path}/1")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{path}/*", schemas.RESTAURANT_SALES)


def test_a_bad_file_stops_a_loader_before_it_publishes(spark, tmp_path):
    lines = fx.order_lines(spark)
    # Spark reads both parts of a folder written in two appends as one table.
    lines.coalesce(1).write.parquet(str(tmp_path / "customer_orders.parquet"))
    lines.drop("extras").coalesce(1).write.mode("append").parquet(str(tmp_path / "customer_orders.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.clean_order_lines(spark, str(tmp_path))
    assert committed_versions(spark, jobs.output_dir(spark, str(tmp_path), "order_lines")) == []


def test_snapshots_replace_without_deleting(spark, tmp_path):
    table = str(tmp_path / "t")
    publish(spark.range(3), table)
    publish(spark.range(5), table)
    assert committed_versions(spark, table) == [1, 2]
    assert read_published(spark, table).count() == 5
    # A fixed version that is already committed is not written again.
    publish(spark.range(7), table, version=2)
    assert read_published(spark, table).count() == 5


def test_sales_loader_quarantines_rows_with_nulls(spark, tmp_path):
    rows = [("A", dt.date(2021, 1, 1), 1), ("A", dt.date(2021, 1, 1), 1), (None, dt.date(2021, 1, 1), 1), ("lc1", None, None)]
    sales = spark.createDataFrame(rows, schemas.RESTAURANT_SALES)
    split = split_restaurant_sales(sales)
    assert split.accepted.count() == 2
    assert sorted(r["reason"] for r in split.rejected.collect()) == ["customer_id", "order_date,product_id"]
    table = str(tmp_path / "clean_sales")
    first = sorted(tuple(r) for r in load_restaurant_sales(sales, table).collect())
    again = sorted(tuple(r) for r in load_restaurant_sales(sales, table).collect())
    assert first == again == [("A", dt.date(2021, 1, 1), 1)] * 2
    assert read_published(spark, table + "_quarantine").count() == 2


def test_dispatch_loader_quarantines_unreadable_measures(spark, tmp_path):
    raw = spark.createDataFrame(
        [(1, 1, "pending", "12.4KM", "25 min", None), (2, 1, "", "3km", "null", None)], schemas.RUNNER_ORDERS
    )
    table = str(tmp_path / "dispatch")
    assert load_dispatch(raw, table).count() == 2
    q = read_published(spark, table + "_quarantine").collect()
    assert [(r["order_id"], r["reason"]) for r in q] == [(1, "pickup_time,distance")]
    with pytest.raises(UnreadableRows):
        load_dispatch(raw, str(tmp_path / "strict"), strict=True)
    assert committed_versions(spark, str(tmp_path / "strict")) == []


def test_dispatch_merge_replaces_by_key_and_rerun_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "dispatch")
    raw = fx.runner_orders(spark)
    merge_dispatch_updates(raw.unionByName(raw), table)
    assert committed_versions(spark, f"{table}_changes") == [1]
    merge_dispatch_updates(raw, table)
    assert committed_versions(spark, f"{table}_changes") == [1]
    update = spark.createDataFrame([(4, 2, "2021-01-09 19:00:00", "3km", "10", "")], schemas.RUNNER_ORDERS)
    current = {r["order_id"]: r for r in merge_dispatch_updates(update, table).collect()}
    assert sorted(current) == [1, 2, 3, 4, 6]
    assert current[4]["cancelled"] is False and current[4]["duration_min"] == 10
    assert read_published(spark, f"{table}_changes").count() == 1  # only the batch's own row


def test_member_merge_rejects_null_cards(spark, tmp_path):
    table = str(tmp_path / "members")
    rows = [("A", dt.date(2021, 1, 10)), (None, dt.date(2021, 1, 1)), ("B", None)]
    m = spark.createDataFrame(rows, schemas.LOYALTY_MEMBERS)
    assert sorted(tuple(r) for r in merge_member_enrollments(m, table).collect()) == [("A", dt.date(2021, 1, 10)), ("B", None)]
    later = spark.createDataFrame([("B", dt.date(2021, 2, 1))], schemas.LOYALTY_MEMBERS)
    got = sorted(tuple(r) for r in merge_member_enrollments(later, table).collect())
    assert got == [("A", dt.date(2021, 1, 10)), ("B", dt.date(2021, 2, 1))]
    merge_member_enrollments(later, table)
    assert committed_versions(spark, f"{table}_changes") == [1, 2]
    assert read_published(spark, f"{table}_changes").count() == 1  # only the batch's own row


def test_an_earlier_batch_sent_again_counts_as_new(spark, tmp_path):
    table = str(tmp_path / "members")
    for day in (1, 2, 1):
        batch = spark.createDataFrame([("A", dt.date(2021, 1, day))], schemas.LOYALTY_MEMBERS)
        got = [r["join_date"].day for r in merge_member_enrollments(batch, table).collect()]
        assert got == [day]


def test_a_resent_row_that_turns_unreadable_is_quarantined(spark, tmp_path):
    table = str(tmp_path / "dispatch")

    def merge(distance):
        rows = spark.createDataFrame([(1, 1, "", distance, "", None)], schemas.RUNNER_ORDERS)
        merge_dispatch_updates(rows, table)

    merge(None)
    merge("n/a")
    merge("n/a")
    assert committed_versions(spark, f"{table}_changes") == [1]
    assert [(r["distance"], r["reason"]) for r in read_published(spark, f"{table}_quarantine").collect()] == [("n/a", "distance")]


def test_changes_fold_into_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "CHANGES_PER_SNAPSHOT", 2)
    table = str(tmp_path / "dispatch")
    want = {}
    for k in range(6):
        want |= {k: float(k), 0: float(k)}
        rows = [(i, 1, "", f"{k}km", "", None) for i in {k, 0}]
        got = merge_dispatch_updates(spark.createDataFrame(rows, schemas.RUNNER_ORDERS), table)
        assert {r["order_id"]: r["distance_km"] for r in got.collect()} == want
    assert committed_versions(spark, table) == [2, 4]
