"""Streaming jobs: results after all files are processed, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

import fixtures as fx
from ordermill.operators.prepare import clean_dispatch
from ordermill.plans import delivery, loyalty
from ordermill.sources import schemas
from ordermill.sources.merge import StaleProgress
from ordermill.sources.sinks import read_published
from ordermill.streaming import jobs as streams


def _land(df, folder, name):
    """Write ``df`` as one more Parquet file in the landing folder."""
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_hourly_volume_survives_a_restart(spark, tmp_path):
    land = str(tmp_path / "landing")
    out = str(tmp_path / "hourly")
    lines = fx.order_lines(spark)
    os.makedirs(land)
    _land(lines.where("order_id <= 2"), land, "part1")
    streams.stream_hourly_volume(spark, land, out)
    _land(lines.where("order_id > 2"), land, "part2")
    streams.stream_hourly_volume(spark, land, out)
    streams.stream_hourly_volume(spark, land, out)
    got = sorted((r["window_start"].isoformat(), r["window_end"].isoformat(), r["pizza_ordered"]) for r in read_published(spark, out).collect())
    assert got == [
        ("2021-01-03T18:00:00", "2021-01-03T19:00:00", 1),
        ("2021-01-04T12:00:00", "2021-01-04T13:00:00", 1),
        ("2021-01-04T23:00:00", "2021-01-05T00:00:00", 3),
        ("2021-01-09T12:00:00", "2021-01-09T13:00:00", 1),
        ("2021-01-09T18:00:00", "2021-01-09T19:00:00", 1),
    ]


def test_delivered_by_runner_counts_resent_rows_once_across_batches(spark, tmp_path):
    land = str(tmp_path / "landing")
    out = str(tmp_path / "runners")
    raw = fx.runner_orders(spark)
    os.makedirs(land)
    _land(raw, land, "part1")
    streams.stream_delivered_by_runner(spark, land, out)
    _land(raw.where("order_id in (2, 4)"), land, "part2")  # late re-sends
    streams.stream_delivered_by_runner(spark, land, out)
    want = _rows(delivery.delivery_success_rate(clean_dispatch(raw)))
    assert _rows(read_published(spark, out)) == want


def test_dispatch_upsert_stream_keeps_one_row_per_order(spark, tmp_path):
    land = str(tmp_path / "landing")
    out = str(tmp_path / "dispatch")
    raw = fx.runner_orders(spark)
    os.makedirs(land)
    _land(raw, land, "part1")
    _land(raw.where("order_id = 1"), land, "part2")
    streams.stream_dispatch_upsert(spark, land, out, max_files=1)
    assert _rows(streams.read_dispatch(spark, out)) == _rows(clean_dispatch(raw))


def test_member_promo_points_stream_equals_batch(spark, tmp_path):
    land = str(tmp_path / "landing")
    out = str(tmp_path / "points")
    sales, menu, members = fx.sales(spark), fx.menu(spark), fx.members(spark)
    os.makedirs(land)
    _land(sales.where("customer_id = 'A'"), land, "part1")
    streams.stream_member_promo_points(spark, land, menu, members, out)
    _land(sales.where("customer_id <> 'A'"), land, "part2")
    streams.stream_member_promo_points(spark, land, menu, members, out)
    assert _rows(read_published(spark, out)) == _rows(loyalty.member_promo_points(sales, menu, members))


def test_couriers_without_id_stay_one_row(spark, tmp_path):
    land, out = str(tmp_path / "landing"), str(tmp_path / "runners")
    os.makedirs(land)
    for k in (1, 2):
        rows = [(k, None, "", "", "", None), (k + 10, 5, "", "", "", "gone")]
        _land(spark.createDataFrame(rows, schemas.RUNNER_ORDERS), land, f"part{k}")
        streams.stream_delivered_by_runner(spark, land, out)
    assert _rows(read_published(spark, out)) == _rows(spark.createDataFrame([(None, 2, 2, 1.0), (5, 0, 2, 0.0)], streams.RUNNER_COUNTS_SCHEMA))


def _order(order_id, minute):
    return (order_id, 1, 1, None, None, dt.datetime(2021, 1, 1, 12, minute))


def _dispatch(order_id, pickup, cancellation=None):
    return (order_id, 7, f"2021-01-01 {pickup}:00" if pickup else "null", "3km", "10", cancellation)


def test_overdue_pickup_alerts_follow_late_rows(spark, tmp_path):
    lines, dispatch, out = (str(tmp_path / n) for n in ("lines", "dispatch", "pickups"))

    def alerts(new_lines=(), new_dispatch=()):
        for rows, schema, land in ((new_lines, schemas.CUSTOMER_ORDERS, lines), (new_dispatch, schemas.RUNNER_ORDERS, dispatch)):
            os.makedirs(land, exist_ok=True)
            if rows:
                _land(spark.createDataFrame(rows, schema), land, f"part{len(os.listdir(land))}")
        streams.stream_order_pickups(spark, lines, dispatch, out)
        return {r.order_id: r.dispatched for r in streams.read_overdue_pickups(spark, out).collect()}

    assert alerts([_order(k, 0) for k in (1, 2, 3, 4)]) == {}
    # The next order's time shows that half an hour has gone by.  Order 9 has no lines yet.
    assert alerts([_order(5, 30)], [_dispatch(1, "12:30"), _dispatch(2, "12:31"), _dispatch(9, None)]) == {2: True, 3: False, 4: False}
    # Late rows withdraw two alerts, and an earlier line of order 5 starts its half hour sooner.
    assert alerts([_order(5, 0)], [_dispatch(3, "11:59"), _dispatch(4, None, "closed"), _dispatch(2, "12:31")]) == {2: True, 5: False}
    assert alerts() == {2: True, 5: False}
    assert alerts([_order(9, 0)]) == {2: True, 5: False, 9: True}


def _stopped_before_commit(tmp_path, out: str, copy: str) -> str:
    """A copy of a table and its progress as they are when a job stops between writing a batch and recording it."""
    shutil.copytree(out, copy)
    commits = os.path.join(f"{out}_checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    shutil.copytree(f"{out}_checkpoint", f"{copy}_checkpoint",
                    ignore=lambda d, names: [n for n in names if d == commits and n in (last, f".{last}.crc")])
    return copy


@pytest.mark.parametrize("name", ["hourly", "runners", "points"])
def test_first_restart_after_a_crash_is_exact(spark, tmp_path, name):
    lines, raw, sales, menu, members = fx.order_lines(spark), fx.runner_orders(spark), fx.sales(spark), fx.menu(spark), fx.members(spark)
    source, key, run = {
        "hourly": (lines, "order_id", streams.stream_hourly_volume),
        "runners": (raw, "order_id", streams.stream_delivered_by_runner),
        "points": (sales, "product_id", lambda s, land, out: streams.stream_member_promo_points(s, land, menu, members, out)),
    }[name]
    land, out, whole = str(tmp_path / "landing"), str(tmp_path / name), str(tmp_path / "whole")
    os.makedirs(land)
    for k, part in enumerate((f"{key} <= 1", f"{key} = 2")):
        _land(source.where(part), land, f"part{k}")
        run(spark, land, out)
    copy = _stopped_before_commit(tmp_path, out, str(tmp_path / "copy"))
    _land(source.where(f"{key} > 2"), land, "part3")
    run(spark, land, copy)
    run(spark, land, whole)
    assert _rows(read_published(spark, copy)) == _rows(read_published(spark, whole))


def test_new_progress_over_an_old_table_stops(spark, tmp_path):
    land, out = str(tmp_path / "landing"), str(tmp_path / "hourly")
    os.makedirs(land)
    for k in (1, 2):
        _land(fx.order_lines(spark).where(f"order_id = {k}"), land, f"part{k}")
        streams.stream_hourly_volume(spark, land, out)
    shutil.copytree(out, str(tmp_path / "moved"))
    with pytest.raises(Exception, match=StaleProgress.__name__):
        streams.stream_hourly_volume(spark, land, str(tmp_path / "moved"))
