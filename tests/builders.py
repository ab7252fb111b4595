"""Small order tables built inside tests, and comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from rxchain.sources.tables import FEED_SCHEMA, ORDERS_SCHEMA

TABLES = ["medicine_orders", "order_feed", "medicine_catalog", "seasonal_factors", "city_coords"]
LOADED = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)

DEFAULTS = {
    "medicine_id": "M-1000", "order_id": "O-0000000001", "name": "Feverol 500",
    "description": "Relieves fever.", "batch_number": "B-1000",
    "order_date": dt.date(2024, 1, 10), "order_qty": 1000, "current_stage": "Ret",
    "current_stage_location": "Aldermere", "days_in_stage": 5,
    "expiry_date": dt.date(2025, 1, 10), "days_to_expiry": 100,
    "retailer_location": "Aldermere", "distributor_location": "Corvanth",
    "manufacturer_location": "Dunmarrow", "rms_location": "Eskeridge",
    "distributor_stock": 0, "stock_status": None, "sales_qty": 500,
    "sale_date": dt.date(2024, 1, 20), "loaded_at": LOADED,
}


def orders(spark, *rows: dict):
    """Order lines with ``row_id`` 1, 2, ... unless given; unset fields default."""
    records = []
    for i, row in enumerate(rows, start=1):
        values = {"row_id": i, **DEFAULTS, **row}
        records.append(tuple(values[f.name] for f in ORDERS_SCHEMA.fields))
    return spark.createDataFrame(records, ORDERS_SCHEMA)


def feed_lines(spark, *rows: dict):
    """Raw feed lines; every order field defaults to the text of DEFAULTS."""
    records = []
    for i, row in enumerate(rows, start=1):
        base = {f.name: (None if DEFAULTS.get(f.name) is None else str(DEFAULTS[f.name]))
                for f in FEED_SCHEMA.fields[4:]}
        values = {"line_id": i, "file_name": "inbound/orders_20250101.csv", "received_at": LOADED,
                  "row_id": i, **base, **row}
        records.append(tuple(values[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(records, FEED_SCHEMA)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute("CREATE VIEW {t} AS SELECT * FROM read_parquet('{r}/{t}.parquet')".format(t=t, r=root))
    return con


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float("{:.9g}".format(value)) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame holds the same columns and rows as the SQL result."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    expected = rows_of(result.fetchall())
    actual = rows_of(df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
