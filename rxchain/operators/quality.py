"""Load monitoring and data-quality reports on the order table.

These reports look at how lines arrived (copies, lateness, arrival days) and
at keys derived from product names.  Copy detection first finds repeated
``row_id`` values from the key column alone and compares whole rows only for
those ids, so the wide comparison touches a small fraction of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.functions.columns import arrival_date, safe_key, sum_or_zero
from rxchain.operators.cleaning import distinct_orders

DISTINCT_SQL = ("(SELECT * FROM medicine_orders QUALIFY row_number() OVER "
                "(PARTITION BY row_id ORDER BY loaded_at) = 1)")


def duplicate_order_rows(df: DataFrame) -> DataFrame:
    """Row ids present more than once, with copy count and whether all copies
    are equal in every column (NULLs equal)."""
    repeated = (df.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = df.join(repeated.select("row_id"), "row_id", "left_semi")
    versions = (rows.groupBy("row_id")
                .agg(F.count_distinct(F.struct(*[c for c in df.columns if c != "row_id"]))
                     .alias("_versions")))
    return (repeated.join(versions, "row_id")
            .select("row_id", "copies", (F.col("_versions") == 1).alias("identical")))


DUPLICATE_ORDER_ROWS_SQL = """
SELECT row_id, count(*) AS copies, count(DISTINCT m) = 1 AS identical
FROM (SELECT row_id, medicine_orders AS m FROM medicine_orders) t
GROUP BY row_id HAVING count(*) > 1
"""


def late_rows(df: DataFrame, late_days: int = 30) -> DataFrame:
    """Lines whose arrival (UTC day of ``loaded_at``) trails the order date
    by more than ``late_days`` days."""
    lag = F.datediff(arrival_date(F.col("loaded_at")), F.col("order_date"))
    lines = (df.where(F.col("order_date").isNotNull())
             .select("row_id", "name", "order_date", "loaded_at", lag.alias("lag_days"))
             .where(F.col("lag_days") > late_days))
    return distinct_orders(lines)


LATE_ROWS_SQL = """
SELECT row_id, name, order_date, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS INTEGER) AS lag_days
FROM {d} o WHERE order_date IS NOT NULL
  AND CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 30
""".format(d=DISTINCT_SQL)


def daily_arrivals(df: DataFrame) -> DataFrame:
    """Lines and quantity per product by UTC arrival day."""
    lines = distinct_orders(df.select("row_id", "name", "order_qty", "loaded_at"))
    return (lines.groupBy(arrival_date(F.col("loaded_at")).alias("arrival_day"), "name")
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("order_qty")).alias("qty")))


DAILY_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS arrival_day, name, count(*) AS lines,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS qty
FROM {d} o GROUP BY ALL
""".format(d=DISTINCT_SQL)


def product_safe_keys(df: DataFrame) -> DataFrame:
    """File-safe key per distinct product name and whether keys collide."""
    names = df.select("name").where(F.col("name").isNotNull()).distinct() \
        .withColumn("safe_key", safe_key(F.col("name")))
    shared = names.groupBy("safe_key").agg(F.count(F.lit(1)).alias("_names"))
    return (names.join(shared, "safe_key")
            .select("name", "safe_key", (F.col("_names") > 1).alias("collides")))


PRODUCT_SAFE_KEYS_SQL = """
WITH n AS (SELECT DISTINCT name, regexp_replace(name, '[^\\p{L}\\p{N}]', '_', 'g') AS safe_key
           FROM medicine_orders WHERE name IS NOT NULL)
SELECT name, safe_key, count(*) OVER (PARTITION BY safe_key) > 1 AS collides FROM n
"""


def run_manifest(eligible: DataFrame, root: str = "") -> DataFrame:
    """Saved model, series bundle and plot paths per product of the spike job."""
    key = safe_key(F.col("name"))
    return eligible.select(
        F.col("name").alias("medicine_name"),
        F.concat(F.lit(root + "models/spike/"), key, F.lit("_model.pkl")).alias("model_file"),
        F.concat(F.lit(root + "models/spike/"), key, F.lit("_data.pkl")).alias("data_file"),
        F.concat(F.lit(root + "plots/spike/"), key, F.lit("_spike_analysis.png")).alias("plot_file"))


RUN_MANIFEST_SQL = """
WITH e AS (SELECT name, regexp_replace(name, '[^\\p{L}\\p{N}]', '_', 'g') AS k FROM medicine_orders
           WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT row_id) >= 12)
SELECT name AS medicine_name, 'models/spike/' || k || '_model.pkl' AS model_file,
       'models/spike/' || k || '_data.pkl' AS data_file,
       'plots/spike/' || k || '_spike_analysis.png' AS plot_file
FROM e
"""
