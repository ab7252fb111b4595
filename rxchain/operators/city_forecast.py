"""Monthly demand per product and retailer city, a year ahead.

A city's own series is short of orders and noisy.  So the product's series is
forecast as a whole and divided by each city's share of recent demand, which
keeps the cities in agreement with the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import month_start, sum_or_zero
from rxchain.operators import holt_winters as hw
from rxchain.operators.cleaning import distinct_orders

HORIZON = 12
# Months of demand that decide a city's share.
SHARE_MONTHS = 24
MIN_MONTHS = 36


def city_months(orders: DataFrame) -> DataFrame:
    """``name``, ``retailer_location``, ``ds`` and ordered quantity ``qty``."""
    lines = distinct_orders(orders.where(F.col("name").isNotNull() & F.col("order_date").isNotNull()).select(
        "row_id", "name", "retailer_location", "order_date", "order_qty"))
    return lines.groupBy("name", "retailer_location", month_start(F.col("order_date")).alias("ds")).agg(
        sum_or_zero(F.col("order_qty")).alias("qty"))


def city_forecast(series: DataFrame, cities: DataFrame, horizon: int = HORIZON, share_months: int = SHARE_MONTHS,
                  min_months: int = MIN_MONTHS) -> DataFrame:
    """Forecasts of the last ``horizon`` months from those before, with the
    actual quantity, and of the next ones.

    ``series`` is the products' monthly series and ``cities`` the result of
    :func:`city_months`.  Products with fewer than ``min_months`` are left out.
    Without any recent demand, a product's cities share equally.
    """
    spans = series.groupBy("name").agg(F.max("ds").alias("_last"), F.count(F.lit(1)).alias("_months")).where(
        F.col("_months") >= min_months).select("name", "_last", F.add_months("_last", -horizon).alias("_cut"))
    known = series.join(spans, "name")
    forecast = lambda part: hw.holt_winters_forecast(hw.holt_winters_fit(part.select("name", "ds", "y")), horizon).select(
        "name", "step", "yhat")
    runs = forecast(known.where(F.col("ds") <= F.col("_cut"))).withColumn("is_future", F.lit(False)).unionByName(
        forecast(known).withColumn("is_future", F.lit(True)))
    recent = lambda end: sum_or_zero(F.when(
        (F.col("ds") <= end) & (F.col("ds") > F.add_months(end, -share_months)), F.col("qty")))
    shares = cities.join(spans, "name").groupBy("name", "retailer_location", "_last", "_cut").agg(
        recent(F.col("_cut")).alias("_before"), recent(F.col("_last")).alias("_now"))
    product = Window.partitionBy("name")
    share = lambda c: F.when(F.sum(c).over(product) > 0, F.col(c) / F.sum(c).over(product)).otherwise(
        1 / F.count(F.lit(1)).over(product))
    shares = shares.withColumns({"_before": share("_before"), "_now": share("_now")})
    future = F.col("is_future")
    found = shares.join(runs, "name").select(
        "name", "retailer_location", F.add_months(F.when(future, F.col("_last")).otherwise(F.col("_cut")), F.col("step")).alias("ds"),
        "is_future", (F.col("yhat") * F.when(future, F.col("_now")).otherwise(F.col("_before"))).alias("yhat"))
    actual = cities.select(F.col("name").alias("_name"), F.col("retailer_location").alias("_city"), F.col("ds").alias("_ds"), "qty")
    same = ((F.col("name") == F.col("_name")) & F.col("retailer_location").eqNullSafe(F.col("_city")) & (F.col("ds") == F.col("_ds")))
    return found.join(actual, same, "left").select(
        "name", "retailer_location", "ds", "is_future", F.when(~future, F.coalesce("qty", F.lit(0))).alias("actual"), "yhat")
