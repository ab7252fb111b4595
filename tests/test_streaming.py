"""Streams processed in several batches and restarted give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from rxchain.sources import feed
from rxchain.streaming import feed as feed_stream

from builders import LOADED, feed_lines, orders

D = dt.date


def _drop(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet("{}/{}".format(folder, name))


def test_batch_boundaries_and_replays_change_nothing(spark, tmp_path):
    # Feed lines made up for the test: two versions received at the same time.
    same = LOADED + dt.timedelta(days=1)
    lines = feed_lines(spark, {"row_id": 1, "order_qty": "700", "received_at": same},
                       {"row_id": 1, "order_qty": "900", "received_at": same})
    stored = orders(spark, {"row_id": 1, "order_qty": 5}, {"row_id": 2, "order_qty": 6})
    expected = sorted(map(tuple, feed.upsert_orders(stored, feed.parse_feed(lines)).collect()))
    for order in ((1, 2), (2, 1)):
        arrived, tables = (str(tmp_path / "{}{}".format(c, order[0])) for c in ("lines", "tables"))
        apply = feed_stream.keep_batch(arrived, str(tmp_path / "quarantine"))
        assert feed_stream.fold(spark, arrived, tables, stored).count() == 2
        for batch_id, line_id in [*enumerate(order), (1, order[1])]:
            apply(lines.where(lines.line_id == line_id), batch_id)
        assert sorted(map(tuple, feed_stream.fold(spark, arrived, tables, stored).collect())) == expected


def test_folds_after_each_batch_equal_one_merge(spark, tmp_path):
    # Feed lines made up for the test: late, equally late and undated versions,
    # one older than the stored row, and new rows.
    day = lambda n: LOADED + dt.timedelta(days=n)
    lines = feed_lines(spark, *[
        {"row_id": row, "order_qty": str(100 + i), "received_at": at}
        for i, (row, at) in enumerate([(1, day(2)), (1, day(2)), (1, day(1)), (2, day(-1)), (2, day(0)),
                                       (3, None), (3, day(1)), (3, None), (4, day(3)), (5, day(1))])])
    stored = orders(spark, {"row_id": 1, "order_qty": 5}, {"row_id": 1, "order_qty": 5}, {"row_id": 2, "order_qty": 6},
                    {"row_id": 5, "order_qty": 7, "loaded_at": None})
    expected = sorted(map(repr, feed.upsert_orders(stored, feed.parse_feed(lines)).collect()))
    for name, order in (("up", range(1, 11)), ("down", range(10, 0, -1))):
        arrived, tables = (str(tmp_path / (name + c)) for c in ("lines", "tables"))
        apply = feed_stream.keep_batch(arrived, str(tmp_path / (name + "quarantine")))
        for batch_id, line_id in enumerate(order):
            apply(lines.where(lines.line_id == line_id), batch_id)
            merged = feed_stream.fold(spark, arrived, tables, stored)
        assert sorted(map(repr, merged.collect())) == expected


def test_a_fold_that_stops_before_its_log_entry_changes_nothing(spark, tmp_path, monkeypatch):
    # Feed lines made up for the test.
    lines = feed_lines(spark, {"row_id": 1, "order_qty": "700", "received_at": LOADED + dt.timedelta(days=1)},
                       {"row_id": 2, "order_qty": "900", "received_at": LOADED + dt.timedelta(days=2)})
    stored = orders(spark, {"row_id": 1, "order_qty": 5})
    arrived, tables = str(tmp_path / "lines"), str(tmp_path / "tables")
    apply = feed_stream.keep_batch(arrived, str(tmp_path / "quarantine"))
    apply(lines.where(lines.line_id == 1), 0)
    feed_stream.fold(spark, arrived, tables, stored)
    before = feed_stream.last_fold(spark, tables)
    apply(lines.where(lines.line_id == 2), 1)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(spark), "createDataFrame", stop)
        feed_stream.fold(spark, arrived, tables, stored)
    assert feed_stream.last_fold(spark, tables) == before
    merged = feed_stream.fold(spark, arrived, tables, stored)
    assert sorted((r["row_id"], r["order_qty"]) for r in merged.collect()) == [(1, 700), (2, 900)]
