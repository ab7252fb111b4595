"""Flows through the supply chain: routes, lead times, places, expiring
stock, batch recall exposure and stage backlogs.

All are grouped aggregates over de-duplicated lines.  Distinct counts are
planned by Spark as a two-level aggregate, so a hot group (one city holding
a sixth of the lines) is pre-combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.functions.columns import month_start, sum_or_zero
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.dimensions import small_dimension

DISTINCT_SQL = ("(SELECT * FROM medicine_orders QUALIFY row_number() OVER "
                "(PARTITION BY row_id ORDER BY loaded_at) = 1)")


def route_flows(df: DataFrame) -> DataFrame:
    """Lines, quantity and products per distributor-to-retailer route."""
    lines = distinct_orders(
        df.where(F.col("distributor_location").isNotNull() & F.col("retailer_location").isNotNull())
        .select("row_id", "distributor_location", "retailer_location", "order_qty", "name"))
    return (lines.groupBy("distributor_location", "retailer_location")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero(F.col("order_qty")).alias("qty"),
                 F.count_distinct("name").alias("products")))


ROUTE_FLOWS_SQL = """
SELECT distributor_location, retailer_location, count(*) AS lines,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS qty, count(DISTINCT name) AS products
FROM {d} o WHERE distributor_location IS NOT NULL AND retailer_location IS NOT NULL GROUP BY ALL
""".format(d=DISTINCT_SQL)


def lead_time_by_route(df: DataFrame) -> DataFrame:
    """Average and longest order-to-sale lead time (floored at 0) per route."""
    lines = distinct_orders(
        df.where(F.col("order_date").isNotNull() & F.col("distributor_location").isNotNull()
                 & F.col("retailer_location").isNotNull())
        .select("row_id", "distributor_location", "retailer_location", "order_date", "sale_date"))
    gap = F.datediff(F.col("sale_date"), F.col("order_date"))
    lead = F.greatest(gap, F.lit(0))
    return (lines.groupBy("distributor_location", "retailer_location")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(lead).alias("avg_lead_time"),
                 F.max(lead).alias("max_lead_time"),
                 F.count_if(F.col("sale_date") < F.col("order_date")).alias("early_sales")))


LEAD_TIME_BY_ROUTE_SQL = """
SELECT distributor_location, retailer_location, count(*) AS lines,
       avg(greatest(sale_date - order_date, 0)) AS avg_lead_time,
       CAST(max(greatest(sale_date - order_date, 0)) AS INTEGER) AS max_lead_time,
       count(*) FILTER (WHERE sale_date < order_date) AS early_sales
FROM {d} o WHERE order_date IS NOT NULL AND distributor_location IS NOT NULL
  AND retailer_location IS NOT NULL GROUP BY ALL
""".format(d=DISTINCT_SQL)


def location_demand(df: DataFrame) -> DataFrame:
    """Lines, quantity and products per retailer location and order month."""
    lines = distinct_orders(df.where(F.col("order_date").isNotNull())
                            .select("row_id", "retailer_location", "order_date", "order_qty", "name"))
    return (lines.groupBy("retailer_location", month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("order_qty").alias("qty"),
                 F.count_distinct("name").alias("products")))


LOCATION_DEMAND_SQL = """
SELECT retailer_location, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(order_qty) AS BIGINT) AS qty, count(DISTINCT name) AS products
FROM {d} o WHERE order_date IS NOT NULL GROUP BY ALL
""".format(d=DISTINCT_SQL)


def near_expiry_stock(df: DataFrame, window: int = 90) -> DataFrame:
    """Distributor stock expiring within ``window`` days, per location and product."""
    lines = distinct_orders(
        df.where((F.col("current_stage") == "Dis") & F.col("days_to_expiry").between(0, window))
        .select("row_id", "distributor_location", "name", "distributor_stock", "expiry_date"))
    return (lines.groupBy("distributor_location", "name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("distributor_stock").alias("stock"),
                 F.min("expiry_date").alias("first_expiry")))


NEAR_EXPIRY_STOCK_SQL = """
SELECT distributor_location, name, count(*) AS lines, CAST(sum(distributor_stock) AS BIGINT) AS stock,
       min(expiry_date) AS first_expiry
FROM {d} o WHERE current_stage = 'Dis' AND days_to_expiry BETWEEN 0 AND 90 GROUP BY ALL
""".format(d=DISTINCT_SQL)


def batch_exposure(df: DataFrame) -> DataFrame:
    """Per (batch, product): lines, ordered, stocked and sold quantity,
    expiry range and how many retailers received it."""
    lines = distinct_orders(
        df.where(F.col("batch_number").isNotNull())
        .select("row_id", "batch_number", "name", "order_qty", "distributor_stock", "sales_qty",
                "expiry_date", "retailer_location"))
    return (lines.groupBy("batch_number", "name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_or_zero(F.col("order_qty")).alias("qty"),
                 sum_or_zero(F.col("distributor_stock")).alias("stock"),
                 sum_or_zero(F.col("sales_qty")).alias("sold"),
                 F.min("expiry_date").alias("first_expiry"),
                 F.max("expiry_date").alias("last_expiry"),
                 F.count_distinct("retailer_location").alias("retailers")))


BATCH_EXPOSURE_SQL = """
SELECT batch_number, name, count(*) AS lines,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS qty,
       CAST(coalesce(sum(distributor_stock), 0) AS BIGINT) AS stock,
       CAST(coalesce(sum(sales_qty), 0) AS BIGINT) AS sold,
       min(expiry_date) AS first_expiry, max(expiry_date) AS last_expiry,
       count(DISTINCT retailer_location) AS retailers
FROM {d} o WHERE batch_number IS NOT NULL GROUP BY ALL
""".format(d=DISTINCT_SQL)


def stage_backlog(df: DataFrame) -> DataFrame:
    """Lines, quantity and time in stage per stage and stage location."""
    lines = distinct_orders(df.select("row_id", "current_stage", "current_stage_location",
                                      "order_qty", "days_in_stage"))
    return (lines.groupBy("current_stage", "current_stage_location")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("order_qty").alias("qty"),
                 F.avg("days_in_stage").alias("avg_days_in_stage"),
                 F.max("days_in_stage").alias("max_days_in_stage")))


STAGE_BACKLOG_SQL = """
SELECT current_stage, current_stage_location, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS qty,
       avg(days_in_stage) AS avg_days_in_stage, max(days_in_stage) AS max_days_in_stage
FROM {d} o GROUP BY ALL
""".format(d=DISTINCT_SQL)


# Batch numbers recalled at present.
RECALLED = ("B-1924", "B-6692", "B-7201")


def batch_recall_trace(df: DataFrame, batches: Sequence[str] = RECALLED) -> DataFrame:
    """Every order line of the recalled batches, and where it is now.

    Batch numbers can be missing or wrong, while all lines of one product and
    expiry date are one batch.  So lines that share both with a listed line are
    traced too, with ``listed`` false, and lead no further.
    """
    lines = distinct_orders(df.select("row_id", "order_id", "name", "batch_number", "expiry_date", "current_stage",
                                      "current_stage_location", "distributor_location", "retailer_location",
                                      "order_qty", "distributor_stock", "sales_qty"))
    listed = F.coalesce(F.col("batch_number").isin(list(batches)), F.lit(False))
    recalled = small_dimension(df.where(listed & F.col("name").isNotNull()).select(
        F.col("name").alias("_name"), F.col("expiry_date").alias("_expiry")).distinct())
    same = (F.col("name") == F.col("_name")) & (F.col("expiry_date") == F.col("_expiry"))
    return lines.withColumn("listed", listed).join(recalled, same, "left").where(
        F.col("listed") | F.col("_name").isNotNull()).drop("_name", "_expiry")


BATCH_RECALL_TRACE_SQL = """
WITH o AS (SELECT *, coalesce(batch_number IN ({batches}), false) AS listed FROM {d} t)
SELECT row_id, order_id, name, batch_number, expiry_date, current_stage, current_stage_location, distributor_location,
       retailer_location, order_qty, distributor_stock, sales_qty, listed
FROM o WHERE listed OR EXISTS (SELECT 1 FROM o r WHERE r.listed AND r.name = o.name AND r.expiry_date = o.expiry_date)
""".format(d=DISTINCT_SQL, batches=", ".join("'{}'".format(b) for b in RECALLED))
