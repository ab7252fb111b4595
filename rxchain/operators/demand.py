"""Demand aggregations: monthly series, changes, spikes and key figures.

All series are aggregated before any per-product step, so a product holding a
large share of the rows is reduced by map-side partial aggregation rather
than landing in one task.  Names are compared exactly (case, spaces and
accents make different products); rows with a NULL product are left out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import month_start, sum_or_zero, whole_number_text
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.dimensions import small_dimension

# DuckDB form of the order table with one row per row_id (copies are equal).
DISTINCT_ORDERS_SQL = (
    "SELECT * FROM medicine_orders "
    "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1")


def product_list(df: DataFrame) -> DataFrame:
    """Distinct non-NULL product names in ascending code-point order."""
    return (df.select("name").where(F.col("name").isNotNull())
            .distinct().orderBy("name"))


PRODUCT_LIST_SQL = """
SELECT DISTINCT name FROM medicine_orders WHERE name IS NOT NULL ORDER BY name
"""


def _monthly(df: DataFrame, date_col: str) -> DataFrame:
    lines = (df.where(F.col("name").isNotNull() & F.col(date_col).isNotNull())
             .select("row_id", "name", date_col, "order_qty"))
    return (distinct_orders(lines)
            .groupBy("name", month_start(F.col(date_col)).alias("month"))
            .agg(sum_or_zero(F.col("order_qty")).alias("qty")))


def monthly_demand(df: DataFrame) -> DataFrame:
    """Ordered quantity per product and order month; empty months absent."""
    return _monthly(df, "order_date")


MONTHLY_DEMAND_SQL = """
WITH o AS ({distinct})
SELECT name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS qty
FROM o WHERE name IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
""".format(distinct=DISTINCT_ORDERS_SQL)


def monthly_expiring(df: DataFrame) -> DataFrame:
    """Ordered quantity per product and expiry month; feeds the expiry forecast."""
    return _monthly(df, "expiry_date")


MONTHLY_EXPIRING_SQL = MONTHLY_DEMAND_SQL.replace("order_date", "expiry_date")


def history_until_cutoff(df: DataFrame, cutoff: str = "2024-06-30") -> DataFrame:
    """Monthly demand up to the month holding ``cutoff`` (whole month kept).

    The extra filter on ``order_date`` reaches the Parquet scan, so months
    after the cutoff are never read; the month filter states the rule.
    """
    cut = F.to_date(F.lit(cutoff))
    early = df.where(F.col("order_date") <= F.last_day(cut))
    return monthly_demand(early).where(F.col("month") <= cut)


HISTORICAL_DEMAND_SQL = """
SELECT * FROM ({monthly}) m WHERE month <= DATE '2024-06-30'
""".format(monthly=MONTHLY_DEMAND_SQL)


def demand_change(monthly: DataFrame) -> DataFrame:
    """Change from the product's previous observed month; NULL for the first."""
    w = Window.partitionBy("name").orderBy("month")
    return monthly.withColumn("change", F.col("qty") - F.lag("qty").over(w))


DEMAND_CHANGE_SQL = """
SELECT name, month, qty,
       qty - lag(qty) OVER (PARTITION BY name ORDER BY month) AS change
FROM ({monthly}) m
""".format(monthly=MONTHLY_DEMAND_SQL)


def demand_matrix(monthly: DataFrame, products: list[str] | None = None) -> DataFrame:
    """Month-by-product table, one column per product, gaps filled with 0.

    Without ``products`` the distinct names are looked up first (a category
    list, not data); pass them to keep the plan to one pass.  Of names that
    differ only in case, which tables take for one column, all but the first
    in code-point order get a suffix: ``_2``, ``_3`` and so on.
    """
    if products is None:
        products = [r["name"] for r in monthly.select("name").where("name is not null").distinct().collect()]
    products = sorted(products)
    out = monthly.groupBy("month").pivot("name", products).agg(F.sum("qty"))
    slots = ["c{}".format(i) for i in range(len(products))]
    filled = out.toDF("month", *slots).fillna(0, subset=slots)
    return filled.toDF("month", *column_names(products)).orderBy("month")


def column_names(products: list[str]) -> list[str]:
    """Product names made unique when case is ignored."""
    taken, names = {"month", *(p.lower() for p in products)}, []
    used = {"month"}
    for product in products:
        name, number = product, 2
        while name.lower() in used or (name != product and name.lower() in taken):
            name, number = "{}_{}".format(product, number), number + 1
        used.add(name.lower())
        names.append(name)
    return names


def dense_series(monthly: DataFrame, calendar: str = "observed") -> DataFrame:
    """Gap-filled long series ``(name, ds, y)`` for every product and month.

    ``calendar='observed'`` uses the months present for any product;
    ``'full'`` every month between the earliest and latest of them.  The
    calendar is a single small array computed by a scalar subquery and
    exploded per product, so no join multiplies data rows.
    """
    if calendar == "observed":
        months = monthly.agg(F.array_sort(F.collect_set("month"))).scalar()
    elif calendar == "full":
        months = monthly.agg(F.sequence(F.min("month"), F.max("month"),
                                        F.expr("interval 1 month"))).scalar()
    else:
        raise ValueError("calendar must be 'observed' or 'full'")
    grid = (monthly.select("name").distinct()
            .select("name", F.explode(months).alias("ds")))
    values = monthly.select("name", F.col("month").alias("ds"), F.col("qty"))
    return (grid.join(values, ["name", "ds"], "left")
            .select("name", "ds", F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("y")))


DENSE_SERIES_SQL = """
WITH m AS ({monthly}),
     cal AS (SELECT DISTINCT month FROM m),
     p AS (SELECT DISTINCT name FROM m)
SELECT p.name, cal.month AS ds, CAST(coalesce(m.qty, 0) AS DOUBLE) AS y
FROM p CROSS JOIN cal LEFT JOIN m ON m.name = p.name AND m.month = cal.month
""".format(monthly=MONTHLY_EXPIRING_SQL)


def monthly_totals(df: DataFrame, cols: tuple[str, ...] = ("order_qty", "distributor_stock", "sales_qty")) -> DataFrame:
    """Sums over all products per month end, on a gap-free calendar.

    Months come from the small monthly aggregate (a scalar subquery gives the
    calendar bounds), so the calendar never touches the data rows again.
    """
    lines = df.where(F.col("order_date").isNotNull()).select("row_id", "order_date", *cols)
    sums = (distinct_orders(lines)
            .groupBy(F.last_day("order_date").alias("month_end"))
            .agg(*[F.sum(c).alias(c) for c in cols]))
    bounds = sums.agg(F.sequence(F.trunc(F.min("month_end"), "month"),
                                 F.trunc(F.max("month_end"), "month"),
                                 F.expr("interval 1 month"))).scalar()
    calendar = sums.sparkSession.range(1).select(
        F.explode(bounds).alias("first_day")).select(F.last_day("first_day").alias("month_end"))
    return (calendar.join(sums, "month_end", "left")
            .select("month_end", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


MONTHLY_TOTALS_SQL = """
WITH o AS ({distinct}),
     s AS (SELECT last_day(order_date) AS month_end,
                  sum(order_qty) AS order_qty, sum(distributor_stock) AS distributor_stock,
                  sum(sales_qty) AS sales_qty
           FROM o WHERE order_date IS NOT NULL GROUP BY 1),
     cal AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
             FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(month_end)) AS TIMESTAMP),
                                                 CAST(date_trunc('month', max(month_end)) AS TIMESTAMP),
                                                 INTERVAL 1 MONTH)) AS d FROM s))
SELECT cal.month_end,
       CAST(coalesce(s.order_qty, 0) AS BIGINT) AS order_qty,
       CAST(coalesce(s.distributor_stock, 0) AS BIGINT) AS distributor_stock,
       CAST(coalesce(s.sales_qty, 0) AS BIGINT) AS sales_qty
FROM cal LEFT JOIN s ON s.month_end = cal.month_end
""".format(distinct=DISTINCT_ORDERS_SQL)


def eligible_series(df: DataFrame, min_rows: int = 12) -> DataFrame:
    """Products with at least ``min_rows`` distinct order lines."""
    lines = distinct_orders(df.where(F.col("name").isNotNull()).select("row_id", "name"))
    return (lines.groupBy("name").agg(F.count(F.lit(1)).alias("line_count"))
            .where(F.col("line_count") >= min_rows))


ELIGIBLE_SERIES_SQL = """
SELECT name, count(DISTINCT row_id) AS line_count FROM medicine_orders
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT row_id) >= 12
"""


def demand_spikes(df: DataFrame, k: float = 2.0, min_rows: int = 12) -> DataFrame:
    """Order lines above their product's mean plus ``k`` sample deviations.

    Statistics are one aggregate row per product, materialised once and
    broadcast to the lines after a size check, instead of a window or a
    shuffle join that would put a whole product (a tenth of all lines for the
    largest) into one task.
    """
    lines = distinct_orders(
        df.where(F.col("name").isNotNull() & F.col("order_qty").isNotNull())
        .select("row_id", "name", "order_date", "order_qty"))
    stats = (lines.groupBy("name")
             .agg(F.count(F.lit(1)).alias("n"),
                  (F.avg("order_qty") + F.lit(k) * F.stddev_samp("order_qty")).alias("threshold"))
             .where(F.col("n") >= min_rows)
             .select("name", "threshold")
             .persist(StorageLevel.MEMORY_AND_DISK))
    return (lines.join(small_dimension(stats), "name")
            .where(F.col("order_qty") > F.col("threshold"))
            .select("row_id", "name", "order_date", "order_qty", "threshold"))


DEMAND_SPIKES_SQL = """
WITH o AS ({distinct}),
     l AS (SELECT * FROM o WHERE name IS NOT NULL AND order_qty IS NOT NULL),
     s AS (SELECT name, avg(order_qty) + 2 * stddev_samp(order_qty) AS threshold
           FROM l GROUP BY name HAVING count(*) >= 12)
SELECT l.row_id, l.name, l.order_date, l.order_qty, s.threshold
FROM l JOIN s USING (name) WHERE l.order_qty > s.threshold
""".format(distinct=DISTINCT_ORDERS_SQL)


def monthly_spike_counts(spikes: DataFrame) -> DataFrame:
    """Spike lines and their quantity per product and order month."""
    return (spikes.groupBy("name", month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("spikes"), F.sum("order_qty").alias("spike_qty")))


MONTHLY_SPIKE_COUNTS_SQL = """
SELECT name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS spikes, CAST(sum(order_qty) AS BIGINT) AS spike_qty
FROM ({spikes}) sp GROUP BY 1, 2
""".format(spikes=DEMAND_SPIKES_SQL)


def forecast_calendar(df: DataFrame, steps: int = 12, min_rows: int = 12) -> DataFrame:
    """Month ends labelling each eligible product's ``steps`` forecast steps.

    Step 1 is the end of the month holding the day after the last order date.
    """
    last = (df.where(F.col("name").isNotNull())
            .groupBy("name").agg(F.max("order_date").alias("last"))
            .where(F.col("last").isNotNull()))
    eligible = eligible_series(df, min_rows).select("name")
    first = F.date_add(F.col("last"), 1)
    return (last.join(eligible, "name")
            .select("name", "last", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
            .select("name", "step",
                    F.last_day(F.add_months(first, F.col("step") - 1)).alias("ds")))


FORECAST_CALENDAR_SQL = """
WITH e AS ({eligible}),
     l AS (SELECT name, max(order_date) AS last FROM medicine_orders
           WHERE name IS NOT NULL GROUP BY name HAVING max(order_date) IS NOT NULL)
SELECT l.name, CAST(h AS INTEGER) AS step,
       CAST(last_day(CAST(l.last + INTERVAL 1 DAY + to_months(CAST(h - 1 AS INTEGER)) AS DATE)) AS DATE) AS ds
FROM l JOIN e USING (name), range(1, 13) t(h)
""".format(eligible=ELIGIBLE_SERIES_SQL)


def product_dashboard(df: DataFrame) -> DataFrame:
    """Total, average and peak monthly quantity per product, with display text.

    One pass: per (product, month) sums, where undated lines form a month of
    their own that counts toward the total only.
    """
    lines = distinct_orders(df.where(F.col("name").isNotNull())
                            .select("row_id", "name", "order_date", "order_qty"))
    per_month = (lines.groupBy("name", month_start(F.col("order_date")).alias("month"))
                 .agg(sum_or_zero(F.col("order_qty")).alias("qty")))
    dated = F.col("month").isNotNull()
    figures = per_month.groupBy("name").agg(
        sum_or_zero(F.col("qty")).alias("total_qty"),
        F.avg(F.when(dated, F.col("qty"))).alias("avg_monthly_qty"),
        F.max(F.when(dated, F.col("qty"))).alias("peak_monthly_qty"))
    return figures.select(
        "name",
        F.col("total_qty").cast("bigint").alias("total_qty"),
        "avg_monthly_qty",
        F.col("peak_monthly_qty").cast("bigint").alias("peak_monthly_qty"),
        whole_number_text(F.col("total_qty")).alias("total_text"),
        whole_number_text(F.col("avg_monthly_qty")).alias("avg_text"),
        whole_number_text(F.col("peak_monthly_qty")).alias("peak_text"))


PRODUCT_DASHBOARD_SQL = """
WITH o AS ({distinct}),
     pm AS (SELECT name, date_trunc('month', order_date) AS month, coalesce(sum(order_qty), 0) AS qty
            FROM o WHERE name IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT name, CAST(sum(qty) AS BIGINT) AS total_qty,
                  avg(qty) FILTER (WHERE month IS NOT NULL) AS avg_monthly_qty,
                  CAST(max(qty) FILTER (WHERE month IS NOT NULL) AS BIGINT) AS peak_monthly_qty
           FROM pm GROUP BY name)
SELECT name, total_qty, avg_monthly_qty, peak_monthly_qty,
       format('{{:,}}', total_qty) AS total_text,
       CASE WHEN avg_monthly_qty IS NULL THEN NULL
            ELSE format('{{:,}}', CAST(round_even(avg_monthly_qty, 0) AS BIGINT)) END AS avg_text,
       CASE WHEN peak_monthly_qty IS NULL THEN NULL ELSE format('{{:,}}', peak_monthly_qty) END AS peak_text
FROM f
""".format(distinct=DISTINCT_ORDERS_SQL)


def product_order_history(df: DataFrame, product: str = "Feverol 500") -> DataFrame:
    """All order lines of one product with date and quantity (undated kept)."""
    lines = df.where(F.col("name") == F.lit(product)).select("row_id", "order_date", "order_qty")
    return distinct_orders(lines)


PRODUCT_ORDER_HISTORY_SQL = """
SELECT DISTINCT row_id, order_date, order_qty FROM medicine_orders WHERE name = 'Feverol 500'
"""
