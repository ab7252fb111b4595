"""Seasonal factors estimated from orders, beside the listed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.rules import DISTINCT_SQL


def estimated_factors(orders: DataFrame, listed: DataFrame) -> DataFrame:
    """Mean order quantity per product and calendar month, and its ratio to the
    product's median month.

    Unlike a mean, the median doesn't rise with a few strong months.  ``factor``
    is NULL where it is 0; months without a listed factor have 1.0.
    """
    lines = distinct_orders(orders.dropna(subset=["name", "order_date", "order_qty"]).select("row_id", "name", "order_date", "order_qty"))
    months = lines.groupBy("name", F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), (F.sum("order_qty") / F.count(F.lit(1))).alias("avg_qty"))
    # Twelve months at most per product.
    typical = months.groupBy("name").agg(F.median("avg_qty").alias("_typical"))
    table = listed.select("name", "month", F.col("factor").alias("_listed")).distinct()
    return months.join(typical, "name").join(table, ["name", "month"], "left").select(
        "name", "month", "lines", "avg_qty", (F.col("avg_qty") / F.nullif("_typical", F.lit(0.0))).alias("factor"),
        F.coalesce("_listed", F.lit(1.0)).alias("listed_factor"))


SEASONAL_FACTOR_SQL = """
WITH m AS (SELECT name, CAST(month(order_date) AS INTEGER) AS month, count(*) AS lines, avg(order_qty) AS avg_qty FROM {d} o
           WHERE name IS NOT NULL AND order_date IS NOT NULL AND order_qty IS NOT NULL GROUP BY ALL),
t AS (SELECT name, median(avg_qty) AS typical FROM m GROUP BY name),
f AS (SELECT DISTINCT name, month, factor FROM seasonal_factors)
SELECT m.name, m.month, m.lines, m.avg_qty, m.avg_qty / nullif(t.typical, 0) AS factor, coalesce(f.factor, 1.0) AS listed_factor
FROM m JOIN t USING (name) LEFT JOIN f ON f.name = m.name AND f.month = m.month
""".format(d=DISTINCT_SQL)
