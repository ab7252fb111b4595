"""Round trips through the writers and the CSV readers."""

from __future__ import annotations

import datetime as dt

from rxchain.operators.demand import monthly_demand
from rxchain.sources.csv_files import read_locations_csv, read_orders_csv
from rxchain.sources.tables import ORDER_FIELD_NAMES
from rxchain.sources.writers import export_predictions, write_table

from builders import orders


def test_csv_round_trip_keeps_values_and_nulls(spark, tmp_path):
    df = orders(spark, {"description": 'Tablet, "film coated"\nsecond line', "sales_qty": None,
                        "order_date": None},
                {"name": "Kalvix (SR) 75 ", "days_to_expiry": -5,
                 "loaded_at": dt.datetime(2024, 1, 5, 10, 20, 30, 123456)})
    path = str(tmp_path / "orders_csv")
    write_table(df, path, fmt="csv")
    back = read_orders_csv(spark, path).select(df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.select(back.columns).collect()))


def test_display_headers_and_zero_fractions(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(" Name ,Quantity of Order,Order Date,Sales Quantity\n"
                    "Feverol 500,1230.0,2024-01-05,\n"
                    "Feverol 500,junk,2024-02-30,12\n")
    rows = read_orders_csv(spark, str(path)).collect()
    assert rows[0]["name"] == "Feverol 500" and rows[0]["order_qty"] == 1230
    assert rows[0]["order_date"] == dt.date(2024, 1, 5) and rows[0]["sales_qty"] is None
    assert len({r["row_id"] for r in rows}) == 2
    months = monthly_demand(read_orders_csv(spark, str(path))).collect()
    assert [(r["name"], r["qty"]) for r in months] == [("Feverol 500", 1230)]
    assert rows[1]["order_qty"] is None and rows[1]["order_date"] is None and rows[1]["sales_qty"] == 12


def test_locations_csv(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text("Location,Latitude,Longitude\nAldermere,8.6,74.5\n")
    rows = read_locations_csv(spark, str(path)).collect()
    assert rows[0]["location"] == "Aldermere" and rows[0]["latitude"] == 8.6


def test_parquet_round_trip(spark, tmp_path):
    df = orders(spark, {"sales_qty": None}, {"name": None})
    path = str(tmp_path / "orders_parquet")
    write_table(df, path)
    write_table(df, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, df.collect()))


def test_exported_predictions(spark, tmp_path):
    scored = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), dt.date(2024, 7, 3), 180, 176.5, 3.5), (2, None, dt.date(2024, 7, 3), None, 90.0, None)],
        "row_id long, order_date date, expiry_date date, shelf_life_days int, predicted_shelf_life_days double, "
        "prediction_error double")
    path = str(tmp_path / "predictions")
    export_predictions(scored, path)
    rows = spark.read.option("header", True).csv(path).orderBy("predicted_shelf_life_days").collect()
    assert [r.asDict() for r in rows] == [
        {"order_date": "2024-01-05", "expiry_date": "2024-07-03", "predicted_shelf_life_days": "176.5", "prediction_error": "3.5"},
        {"order_date": None, "expiry_date": "2024-07-03", "predicted_shelf_life_days": "90.0", "prediction_error": None}]
