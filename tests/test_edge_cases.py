"""Hand-worked cases for the operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxchain.functions.columns import parse_date_text, parse_integer_text, safe_key
from rxchain.operators import cleaning, demand, quality, rules
from rxchain.sources import feed

from builders import LOADED, feed_lines, orders

D = dt.date


def test_demand_change_skips_empty_months(spark):
    df = orders(spark, {"order_date": D(2024, 1, 5), "order_qty": 100},
                {"order_date": D(2024, 1, 20), "order_qty": 50},
                {"order_date": D(2024, 2, 3), "order_qty": 200},
                {"order_date": D(2024, 4, 9), "order_qty": 80},
                {"order_date": None, "order_qty": 70})
    changes = [(r["month"], r["qty"], r["change"])
               for r in demand.demand_change(demand.monthly_demand(df)).orderBy("month").collect()]
    assert changes == [(D(2024, 1, 1), 150, None), (D(2024, 2, 1), 200, 50), (D(2024, 4, 1), 80, -120)]
    board = demand.product_dashboard(df).collect()[0]
    assert board["total_qty"] == 500 and board["peak_monthly_qty"] == 200
    assert board["avg_monthly_qty"] == pytest.approx(143.3333, abs=1e-3)
    assert (board["total_text"], board["avg_text"], board["peak_text"]) == ("500", "143", "200")


def test_dense_series_and_totals(spark):
    df = orders(spark, {"order_date": D(2024, 1, 5), "order_qty": 100},
                {"order_date": D(2024, 3, 5), "order_qty": 50, "name": "Amoxidrin"})
    monthly = demand.monthly_demand(df)
    observed = demand.dense_series(monthly).collect()
    assert len(observed) == 4 and sum(r["y"] for r in observed) == 150.0
    full = demand.dense_series(monthly, "full").collect()
    assert len(full) == 6
    totals = demand.monthly_totals(df).orderBy("month_end").collect()
    assert [r["month_end"] for r in totals] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]
    assert [r["order_qty"] for r in totals] == [100, 0, 50]


@pytest.mark.parametrize("quantities, spikes", [
    ([10] * 11 + [100], 1),
    ([10] * 10 + [100], 0),
    ([10] * 12, 0),
])
def test_spike_rule(spark, quantities, spikes):
    df = orders(spark, *[{"order_qty": q} for q in quantities])
    found = demand.demand_spikes(df).collect()
    assert len(found) == spikes
    if spikes:
        assert found[0]["threshold"] == pytest.approx(69.46, abs=0.01)


def test_forecast_calendar_labels(spark):
    rows = [{"order_date": D(2024, 1, 15)}] * 12 + [{"name": "Amoxidrin", "order_date": D(2024, 1, 31)}] * 12
    cal = demand.forecast_calendar(orders(spark, *rows)).where(F.col("step") == 1).collect()
    assert {r["name"]: r["ds"] for r in cal} == {"Feverol 500": D(2024, 1, 31), "Amoxidrin": D(2024, 2, 29)}


def test_seasonal_truncation_and_labels(spark):
    factors = spark.createDataFrame([("Feverol 500", 1, 1.4)], "name string, month int, factor double")
    df = orders(spark, {"order_qty": 1305, "order_date": D(2024, 1, 3)},
                {"order_qty": 1305, "order_date": D(2024, 2, 3)})
    got = {r["row_id"]: (r["lot_qty"], r["factor"], r["adjusted_qty"])
           for r in rules.seasonal_quantity(df, factors).collect()}
    assert got == {1: (1300, 1.4, 1819), 2: (1300, 1.0, 1300)}
    stock = orders(spark, *[{"current_stage": "Dis", "distributor_stock": s, "order_qty": 0}
                            for s in (99999, 100000, 300000, 300001)])
    labels = [r["status"] for r in rules.stock_status_labels(stock).orderBy("row_id").collect()]
    assert labels == ["Understock", "Optimal", "Optimal", "Overstock"]


def test_batches_keep_first_line(spark):
    df = orders(spark, {"batch_number": None}, {"batch_number": "B-2"},
                {"batch_number": "B-3", "name": None}, {"batch_number": "B-4", "expiry_date": D(2026, 1, 1)})
    got = {r["row_id"]: (r["assigned_batch"], r["changed"]) for r in rules.assign_batches(df).collect()}
    assert got == {1: (None, False), 2: (None, True), 3: ("B-3", False), 4: ("B-4", False)}


def test_safe_keys(spark):
    # Names made up for the test; the tab and trailing space collide.
    df = spark.createDataFrame([("Dolo 650",), ("Kalvix (SR) 75",), ("Éstrel\t",), ("Éstrel ",)], "name string")
    got = {r["name"]: r["safe_key"] for r in df.select("name", safe_key(F.col("name")).alias("safe_key")).collect()}
    assert got["Dolo 650"] == "Dolo_650" and got["Kalvix (SR) 75"] == "Kalvix__SR__75"
    orders_df = orders(spark, *[{"name": n} for n in got])
    collide = {r["name"]: r["collides"] for r in quality.product_safe_keys(orders_df).collect()}
    assert collide == {"Dolo 650": False, "Kalvix (SR) 75": False, "Éstrel\t": True, "Éstrel ": True}


@pytest.mark.parametrize("text, value", [
    ("1230", 1230), ("1230.0", 1230), (" 1230 ", 1230), ("\t-5\t", -5), ("1,230", None),
    ("n/a", None), ("NaN", None), ("12O0", None), ("1.5", None), ("", None),
    ("99999999999999999999", None),
])
def test_integer_text(spark, text, value):
    got = spark.range(1).select(parse_integer_text(F.lit(text)).alias("v")).collect()[0]["v"]
    assert got == value


@pytest.mark.parametrize("text, value", [
    ("2024-02-29", D(2024, 2, 29)), ("29/02/2024", D(2024, 2, 29)), (" 2024-01-05 ", D(2024, 1, 5)),
    ("2024-02-30", None), ("2023-13-01", None), ("0000-00-00", None), ("tbd", None), ("2024-1-5", None),
])
def test_date_text(spark, text, value):
    got = spark.range(1).select(parse_date_text(F.lit(text)).alias("v")).collect()[0]["v"]
    assert got == value


def test_feed_bad_fields_and_upsert(spark):
    # Feed lines made up for the test, including unreadable numbers and dates.
    lines = feed_lines(
        spark,
        {"row_id": 1, "order_qty": "1,230", "sale_date": "2024-02-30", "received_at": LOADED},
        {"row_id": 1, "order_qty": "700", "received_at": LOADED + dt.timedelta(days=1)},
        {"row_id": 2, "order_qty": " 800.0 ", "received_at": LOADED - dt.timedelta(days=1)},
        {"row_id": 3, "order_qty": "", "sales_qty": None, "received_at": LOADED})
    parsed = {r["line_id"]: r for r in feed.parse_feed(lines, keep_raw=True).collect()}
    assert parsed[1]["bad_fields"] == ["order_qty", "sale_date"]
    assert parsed[1]["raw_values"] == ["1,230", "2024-02-30"]
    assert parsed[3]["order_qty"] == 800
    assert parsed[4]["bad_fields"] == [] and parsed[4]["order_qty"] is None
    stored = orders(spark, {"row_id": 1, "order_qty": 5}, {"row_id": 2, "order_qty": 6},
                    {"row_id": 2, "order_qty": 6})
    merged = feed.upsert_orders(stored, feed.parse_feed(lines))
    got = {r["row_id"]: (r["order_qty"], r["loaded_at"]) for r in merged.collect()}
    assert got[1][0] == 700 and got[2][0] == 6 and got[3][0] is None
    again = feed.upsert_orders(merged, feed.parse_feed(lines))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_copies_and_late_rows(spark):
    df = orders(spark, {"row_id": 1}, {"row_id": 1}, {"row_id": 2}, {"row_id": 2, "order_qty": 9},
                {"row_id": 3, "order_date": D(2024, 12, 15)})
    dup = {r["row_id"]: (r["copies"], r["identical"]) for r in quality.duplicate_order_rows(df).collect()}
    assert dup == {1: (2, True), 2: (2, False)}
    late = {r["row_id"]: r["lag_days"] for r in quality.late_rows(df).collect()}
    assert late == {1: 357, 2: 357}


def test_coercion_helpers(spark):
    from rxchain.operators.cleaning import coerce_dates, coerce_numeric, select_available, trim_headers
    raw = spark.createDataFrame([(" 1230.0", "2024-01-05"), ("NaN", "2024-02-30"), ("1.5", "")],
                                "` qty ` string, day string")
    df = trim_headers(raw)
    assert df.columns == ["qty", "day"]
    got = coerce_dates(coerce_numeric(df, ["qty"]), ["day"]).collect()
    assert [r["qty"] for r in got] == [1230.0, None, 1.5]
    assert [r["day"] for r in got] == [D(2024, 1, 5), None, None]
    with pytest.raises(ValueError):
        select_available(df, ["qty", "missing"], required=["missing"])
    assert select_available(df, ["qty", "missing"]).columns == ["qty"]


def test_dashboard_parts_and_expiry(spark):
    df = orders(spark, {"order_date": D(2024, 1, 5), "order_qty": 100},
                {"order_date": D(2024, 2, 5), "order_qty": 300}, {"order_date": None, "order_qty": 70})
    figures = demand.product_dashboard(df).collect()[0]
    assert figures["total_qty"] == 470
    assert figures["avg_monthly_qty"] == 200.0
    assert figures["peak_monthly_qty"] == 300
    shelf = df.withColumn("shelf_life_days", F.lit(180))
    got = rules.expiry_from_shelf_life(shelf).where(F.col("row_id") == 1).collect()[0]
    assert got["expiry_date"] == D(2024, 7, 3)


@pytest.mark.parametrize("limit", [0, 100])
def test_only_repeated_lines_are_shuffled(spark, limit):
    # Made-up lines: one twice, one of a null id twice, and an id with two versions.
    lines = [{"row_id": 1}, {"row_id": 2}, {"row_id": 2}, {"row_id": None}, {"row_id": None}, {"row_id": 3, "order_qty": 5}, {"row_id": 3}, {"row_id": 0}]
    df = orders(spark, *lines)
    got = cleaning.distinct_wide_orders(df, limit)
    assert sorted(got.collect(), key=repr) == sorted(df.distinct().collect(), key=repr)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan) == (limit > 0)
