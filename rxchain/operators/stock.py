"""Distributor stock by expiry date: what will expire unsold, and which lot goes
to which waiting order line.

Stock of one distributor, product and expiry date is a lot.  Lots leave in the
order in which they expire.  Both reports place lots, sales and orders on a line
of running totals, so no loop over lots or lines is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import sum_or_zero
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.rules import AS_OF, DISTINCT_SQL

PLACE = ["distributor_location", "name"]
# Sections into which each distributor's stock of a product is cut, so that many
# orders for it are spread over as many tasks.
SECTIONS = 1024


def stock_lots(orders: DataFrame) -> DataFrame:
    """Stock per distributor, product and expiry date."""
    held = distinct_orders(orders.where((F.col("current_stage") == "Dis") & (F.col("distributor_stock") > 0)).select(
        "row_id", *PLACE, "expiry_date", "distributor_stock"))
    return held.groupBy(*PLACE, "expiry_date").agg(F.sum("distributor_stock").alias("stock"))


def expiry_waste(orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Units of each lot that expire unsold if the past year's sales go on.

    Up to its expiry, a lot and all earlier ones together sell no more than the
    yearly sales in proportion to the days left.  With running stock C and that
    limit L, the units unsold up to a lot are the largest C - L so far, so a
    lot's own waste is the growth of a running maximum.
    """
    day = F.to_date(F.lit(as_of))
    recent = F.col("sale_date").between(F.date_sub(day, 364), day) & (F.col("sales_qty") > 0)
    sales = distinct_orders(orders.where(recent).select("row_id", *PLACE, "sales_qty")).groupBy(
        *[F.col(c).alias("_" + c) for c in PLACE]).agg(F.sum("sales_qty").alias("_sold"))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in PLACE]
    lots = stock_lots(orders).join(sales, same[0] & same[1], "left").withColumn("year_sales", F.coalesce("_sold", F.lit(0)))
    earlier = Window.partitionBy(*PLACE).orderBy("expiry_date")
    days = F.greatest(F.datediff("expiry_date", day), F.lit(0)).cast("bigint")
    limited = lots.withColumns({"_limit": F.floor(F.col("year_sales") * days / F.lit(365).cast("decimal(3,0)")).cast("bigint"),
                                "_stock": F.sum("stock").over(earlier)})
    unsold = limited.withColumn("_unsold", F.greatest(F.lit(0), F.max(F.col("_stock") - F.col("_limit")).over(earlier)))
    waste = F.col("_unsold") - F.coalesce(F.lag("_unsold").over(earlier), F.lit(0))
    return unsold.select(*PLACE, "expiry_date", "stock", "year_sales", waste.alias("waste"))


def stock_allocation(orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Units that each waiting order line takes from each lot, and what is missing.

    Earlier orders go first (undated ones last, then by ``row_id``) and take from
    the lots that expire first.  Orders and lots of one distributor and product
    are intervals on one line, and a line takes what two intervals share.  Rows
    without a lot have a NULL ``expiry_date`` and hold the missing units.
    """
    lots = stock_lots(orders).where((F.col("expiry_date") > F.to_date(F.lit(as_of))) & F.col("name").isNotNull()
                                    & F.col("distributor_location").isNotNull())
    group = Window.partitionBy(*PLACE)
    lots = lots.withColumns({"_to": F.sum("stock").over(group.orderBy("expiry_date")), "_supply": F.sum("stock").over(group)})
    supply = lots.groupBy(*PLACE).agg(F.max("_supply").alias("_supply"))
    waiting = distinct_orders(orders.where(F.col("current_stage").isin("RMS", "Man", "Dis") & (F.col("order_qty") > 0)).select(
        "row_id", *PLACE, "retailer_location", "order_date", "order_qty"))
    waiting = waiting.withColumn("_day", F.coalesce("order_date", F.to_date(F.lit("9999-12-31"))))
    # A running total over days and one within each day: no task sorts all
    # orders of a product.
    days = waiting.groupBy(*PLACE, "_day").agg(F.sum("order_qty").alias("_qty"))
    days = days.withColumn("_before", F.sum("_qty").over(group.orderBy("_day")) - F.col("_qty")).join(supply, PLACE, "left").drop("_qty")
    within = Window.partitionBy(*PLACE, "_day").orderBy("row_id")
    placed = waiting.withColumn("_end", F.sum("order_qty").over(within)).join(days, [*PLACE, "_day"], "left").withColumns({
        "_supply": F.coalesce("_supply", F.lit(0)), "_end": F.col("_end") + F.coalesce("_before", F.lit(0))})
    placed = placed.withColumn("_start", F.col("_end") - F.col("order_qty"))
    section = lambda c: F.floor(c * SECTIONS / F.col("_supply").cast("decimal(20,0)")).cast("bigint")
    between = lambda start, end: F.sequence(section(start), section(end - 1))
    served = F.when(F.col("_start") < F.col("_supply"), between(F.col("_start"), F.least("_end", "_supply")))
    missing = F.when(F.col("_end") > F.col("_supply"), F.array(F.lit(-1).cast("bigint")))
    none = F.array().cast("array<bigint>")
    parts = placed.withColumn("_section", F.explode(F.concat(F.coalesce(served, none), F.coalesce(missing, none))))
    offers = lots.withColumn("_from", F.col("_to") - F.col("stock")).select(
        *PLACE, "expiry_date", "_from", "_to", section(F.col("_from")).alias("_first"),
        F.explode(between(F.col("_from"), F.col("_to"))).alias("_section"))
    shared = F.least("_end", "_to") - F.greatest("_start", "_from")
    # Two intervals may meet in several sections and count in the first of them.
    first = F.col("_section") == F.greatest(section(F.col("_start")), F.col("_first"))
    found = parts.join(offers, [*PLACE, "_section"], "left").withColumn("units", F.when(
        F.col("_section") < 0, F.col("_end") - F.greatest("_start", "_supply")).when(first, shared))
    return found.where("units > 0").select("row_id", *PLACE[::-1], "retailer_location", "expiry_date", "units")


EXPIRY_WASTE_SQL = """
WITH o AS {d},
l AS (SELECT distributor_location, name, expiry_date, CAST(sum(distributor_stock) AS BIGINT) AS stock
      FROM o WHERE current_stage = 'Dis' AND distributor_stock > 0 GROUP BY ALL),
y AS (SELECT l.*, CAST(coalesce((SELECT sum(sales_qty) FROM o WHERE sales_qty > 0 AND sale_date > DATE '2025-12-31' - 365
        AND sale_date <= DATE '2025-12-31' AND o.distributor_location IS NOT DISTINCT FROM l.distributor_location
        AND o.name IS NOT DISTINCT FROM l.name), 0) AS BIGINT) AS year_sales FROM l),
c AS (SELECT *, sum(stock) OVER w - year_sales * greatest(expiry_date - DATE '2025-12-31', 0) // 365 AS over_limit
      FROM y WINDOW w AS (PARTITION BY distributor_location, name ORDER BY expiry_date)),
u AS (SELECT *, greatest(0, max(over_limit) OVER (PARTITION BY distributor_location, name ORDER BY expiry_date)) AS unsold FROM c)
SELECT distributor_location, name, expiry_date, stock, year_sales,
       CAST(unsold - coalesce(lag(unsold) OVER (PARTITION BY distributor_location, name ORDER BY expiry_date), 0) AS BIGINT) AS waste
FROM u
""".format(d=DISTINCT_SQL)

STOCK_ALLOCATION_SQL = """
WITH o AS {d},
l AS (SELECT distributor_location, name, expiry_date, sum(distributor_stock) AS stock FROM o
      WHERE current_stage = 'Dis' AND distributor_stock > 0 AND expiry_date > DATE '2025-12-31' GROUP BY ALL),
s AS (SELECT *, sum(stock) OVER (PARTITION BY distributor_location, name ORDER BY expiry_date) AS upto FROM l),
w AS (SELECT *, CASE WHEN name IS NULL OR distributor_location IS NULL THEN order_qty ELSE sum(order_qty) OVER (
        PARTITION BY distributor_location, name ORDER BY order_date NULLS LAST, row_id) END AS done
      FROM o WHERE current_stage IN ('RMS', 'Man', 'Dis') AND order_qty > 0),
t AS (SELECT w.row_id, w.name, w.distributor_location, w.retailer_location, s.expiry_date,
             least(w.done, s.upto) - greatest(w.done - w.order_qty, s.upto - s.stock) AS units
      FROM w JOIN s ON s.name = w.name AND s.distributor_location = w.distributor_location
        AND s.upto > w.done - w.order_qty AND s.upto - s.stock < w.done),
m AS (SELECT w.row_id, w.name, w.distributor_location, w.retailer_location, CAST(NULL AS DATE) AS expiry_date,
             w.order_qty - coalesce((SELECT sum(units) FROM t WHERE t.row_id = w.row_id), 0) AS units FROM w)
SELECT row_id, name, distributor_location, retailer_location, expiry_date, CAST(units AS BIGINT) AS units
FROM (FROM t UNION ALL FROM m) a WHERE units > 0
""".format(d=DISTINCT_SQL)
