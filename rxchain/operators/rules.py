"""Order rules: catalog identity, lot and seasonal quantity, batches, stage
locations, stage ageing, stage measures and stock labels, plus an audit that
checks every line against all of them.

Each rule is a projection over one order line, so a rule check is a single
narrow pass; only batch assignment needs a per-(product, expiry) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxchain.functions.columns import month_start, null_safe_equal
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.dimensions import small_dimension

# Business date that stage ageing is measured against.
AS_OF = "2025-12-31"

# Stock status bounds on distributor stock plus ordered quantity.
LOW_STOCK = 100000
HIGH_STOCK = 300000

# Current stage code and the location column of that stage.
STAGE_LOCATION_COLUMNS = [
    ("RMS", "rms_location"),
    ("Man", "manufacturer_location"),
    ("Dis", "distributor_location"),
    ("Ret", "retailer_location"),
]

DISTINCT_SQL = ("(SELECT * FROM medicine_orders QUALIFY row_number() OVER "
                "(PARTITION BY row_id ORDER BY loaded_at) = 1)")


def expected_id(position: Column) -> Column:
    """Medicine id of a catalog position: ``M-`` and 1000 + position."""
    return F.concat(F.lit("M-"), (F.lit(1000) + position).cast("string"))


def attach_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``position``, ``expected_id`` and ``catalog_description`` by exact name."""
    cat = small_dimension(catalog.select(
        F.col("name").alias("_cat_name"), "position",
        F.col("description").alias("catalog_description")))
    joined = df.join(cat, df["name"] == cat["_cat_name"], "left").drop("_cat_name")
    return joined.withColumn("expected_id", expected_id(F.col("position")))


def catalog_attach(df: DataFrame, catalog: DataFrame) -> DataFrame:
    lines = distinct_orders(df.select("row_id", "name"))
    return attach_catalog(lines, catalog).select(
        "row_id", "name", "position", "expected_id", "catalog_description")


CATALOG_ATTACH_SQL = """
SELECT o.row_id, o.name, c.position, 'M-' || CAST(1000 + c.position AS VARCHAR) AS expected_id,
       c.description AS catalog_description
FROM {d} o LEFT JOIN medicine_catalog c ON c.name = o.name
""".format(d=DISTINCT_SQL)


def round_to_lot(qty: Column, lot: int = 10) -> Column:
    """Round a quantity down to a multiple of the lot size."""
    return qty - F.pmod(qty, F.lit(lot))


def seasonal_adjust(df: DataFrame, factors: DataFrame, lot: int = 10) -> DataFrame:
    """Lot-rounded quantity times the (product, order month) seasonal factor.

    The product is taken in double precision and truncated toward zero.
    Months without a factor use 1.0.
    """
    table = small_dimension(factors.distinct().select(
        F.col("name").alias("_f_name"), F.col("month").alias("_f_month"),
        F.col("factor").alias("_factor")))
    joined = df.join(table, (df["name"] == table["_f_name"])
                     & (F.month(df["order_date"]) == table["_f_month"]), "left")
    lot_qty = round_to_lot(F.col("order_qty"), lot)
    factor = F.coalesce(F.col("_factor"), F.lit(1.0))
    return (joined.drop("_f_name", "_f_month")
            .withColumns({"lot_qty": lot_qty, "factor": factor})
            .withColumn("adjusted_qty", (F.col("lot_qty").cast("double") * F.col("factor")).cast("bigint"))
            .drop("_factor"))


def seasonal_quantity(df: DataFrame, factors: DataFrame, lot: int = 10) -> DataFrame:
    lines = distinct_orders(
        df.where(F.col("order_qty").isNotNull() & F.col("order_date").isNotNull())
        .select("row_id", "name", "order_date", "order_qty"))
    return seasonal_adjust(lines, factors, lot).select("row_id", "lot_qty", "factor", "adjusted_qty")


SEASONAL_QUANTITY_SQL = """
WITH o AS (SELECT * FROM {d} WHERE order_qty IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT DISTINCT name, month, factor FROM seasonal_factors)
SELECT o.row_id, CAST(10 * floor(o.order_qty / 10) AS BIGINT) AS lot_qty,
       coalesce(f.factor, 1.0) AS factor,
       CAST(trunc(CAST(10 * floor(o.order_qty / 10) AS DOUBLE) * coalesce(f.factor, 1.0)) AS BIGINT) AS adjusted_qty
FROM o LEFT JOIN f ON f.name = o.name AND f.month = month(o.order_date)
""".format(d=DISTINCT_SQL)


def expiry_from_shelf_life(df: DataFrame, shelf_life_col: str = "shelf_life_days") -> DataFrame:
    """Set ``expiry_date`` to the order date plus the shelf life in days."""
    return df.withColumn("expiry_date", F.date_add(F.col("order_date"), F.col(shelf_life_col).cast("int")))


def assign_batches(df: DataFrame) -> DataFrame:
    """Batch number of each (product, expiry date) group's first line.

    One aggregate per group (taking the batch at the smallest ``row_id``) is
    joined back to the lines; lines without a product keep their own batch.
    """
    lines = distinct_orders(df.select("row_id", "name", "expiry_date", "batch_number"))
    firsts = (lines.where(F.col("name").isNotNull())
              .groupBy("name", "expiry_date")
              .agg(F.min_by("batch_number", "row_id").alias("_first_batch"))
              .withColumnRenamed("name", "_g_name").withColumnRenamed("expiry_date", "_g_expiry"))
    joined = lines.join(firsts, (lines["name"] == firsts["_g_name"])
                        & (lines["expiry_date"] == firsts["_g_expiry"]), "left")
    assigned = F.when(F.col("name").isNull(), F.col("batch_number")).otherwise(F.col("_first_batch"))
    return joined.select(
        "row_id", "name", "expiry_date", "batch_number", assigned.alias("assigned_batch"),
        (~null_safe_equal(assigned, F.col("batch_number"))).alias("changed"))


ASSIGN_BATCHES_SQL = """
WITH o AS {d},
g AS (SELECT name, expiry_date, (list(batch_number ORDER BY row_id))[1] AS first_batch
      FROM o WHERE name IS NOT NULL GROUP BY ALL),
a AS (SELECT o.row_id, o.name, o.expiry_date, o.batch_number,
             CASE WHEN o.name IS NULL THEN o.batch_number ELSE g.first_batch END AS assigned_batch
      FROM o LEFT JOIN g ON g.name = o.name AND g.expiry_date = o.expiry_date)
SELECT *, assigned_batch IS DISTINCT FROM batch_number AS changed FROM a
""".format(d=DISTINCT_SQL)


def expected_stage_location() -> Column:
    """Location column matching the current stage; NULL for unknown stages."""
    expr = None
    for stage, column in STAGE_LOCATION_COLUMNS:
        cond = F.col("current_stage") == F.lit(stage)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr


def stage_location(df: DataFrame) -> DataFrame:
    lines = distinct_orders(df.select("row_id", "current_stage", "current_stage_location",
                                      *[c for _, c in STAGE_LOCATION_COLUMNS]))
    expected = expected_stage_location()
    return lines.select(
        "row_id", "current_stage", expected.alias("expected_location"), "current_stage_location",
        null_safe_equal(expected, F.col("current_stage_location")).alias("matches"))


STAGE_LOCATION_SQL = """
WITH o AS {d},
e AS (SELECT row_id, current_stage,
             CASE current_stage WHEN 'RMS' THEN rms_location WHEN 'Man' THEN manufacturer_location
                  WHEN 'Dis' THEN distributor_location WHEN 'Ret' THEN retailer_location END AS expected_location,
             current_stage_location FROM o)
SELECT *, expected_location IS NOT DISTINCT FROM current_stage_location AS matches FROM e
""".format(d=DISTINCT_SQL)


def stage_ageing(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Days in stage and days to expiry recomputed against ``as_of``."""
    day = F.to_date(F.lit(as_of))
    rms = F.col("current_stage") == F.lit("RMS")
    return df.withColumns({
        "days_in_stage": F.when(rms, F.datediff(day, F.col("order_date")))
        .otherwise(F.col("days_in_stage")),
        "days_to_expiry": F.when(rms, F.lit(None).cast("int"))
        .otherwise(F.datediff(F.col("expiry_date"), day)),
    })


def stage_ageing_report(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    lines = distinct_orders(df.select("row_id", "current_stage", "days_in_stage",
                                      "order_date", "expiry_date"))
    return stage_ageing(lines, as_of).select("row_id", "current_stage", "days_in_stage", "days_to_expiry")


STAGE_AGEING_SQL = """
SELECT row_id, current_stage,
       CAST(CASE WHEN current_stage = 'RMS' THEN DATE '2025-12-31' - order_date ELSE days_in_stage END AS INTEGER) AS days_in_stage,
       CAST(CASE WHEN current_stage = 'RMS' THEN NULL ELSE expiry_date - DATE '2025-12-31' END AS INTEGER) AS days_to_expiry
FROM {d} o
""".format(d=DISTINCT_SQL)


def stage_measures(df: DataFrame) -> DataFrame:
    """Stock only at the distributor (0 elsewhere), sales only at the retailer."""
    return df.withColumns({
        "distributor_stock": F.when(F.col("current_stage") == "Dis", F.col("distributor_stock"))
        .otherwise(F.lit(0).cast("bigint")),
        "sales_qty": F.when(F.col("current_stage") == "Ret", F.col("sales_qty")),
    })


def stage_measures_report(df: DataFrame) -> DataFrame:
    lines = distinct_orders(df.select("row_id", "current_stage", "distributor_stock", "sales_qty"))
    return stage_measures(lines)


STAGE_MEASURES_SQL = """
SELECT row_id, current_stage,
       CASE WHEN current_stage = 'Dis' THEN distributor_stock ELSE 0 END AS distributor_stock,
       CASE WHEN current_stage = 'Ret' THEN sales_qty END AS sales_qty
FROM {d} o
""".format(d=DISTINCT_SQL)


def stock_label(total: Column, low: int = LOW_STOCK, high: int = HIGH_STOCK) -> Column:
    """Understock below ``low``, Overstock above ``high``, else Optimal; NULL stays NULL."""
    return (F.when(total < low, F.lit("Understock"))
            .when(total > high, F.lit("Overstock"))
            .when(total.isNotNull(), F.lit("Optimal")))


def stock_status_labels(df: DataFrame, low: int = LOW_STOCK, high: int = HIGH_STOCK) -> DataFrame:
    """Distributor-stage lines labelled from stock plus ordered quantity."""
    lines = distinct_orders(df.where(F.col("current_stage") == "Dis")
                            .select("row_id", "distributor_stock", "order_qty", "stock_status",
                                    "distributor_location", "order_date"))
    total = F.col("distributor_stock") + F.col("order_qty")
    return lines.select("row_id", total.alias("total_stock"),
                        stock_label(total, low, high).alias("status"),
                        F.col("stock_status").alias("stored_status"),
                        "distributor_location", "order_date")


STOCK_STATUS_LABELS_SQL = """
SELECT row_id, distributor_stock + order_qty AS total_stock,
       CASE WHEN distributor_stock + order_qty < 100000 THEN 'Understock'
            WHEN distributor_stock + order_qty > 300000 THEN 'Overstock'
            WHEN distributor_stock + order_qty IS NOT NULL THEN 'Optimal' END AS status,
       stock_status AS stored_status
FROM {d} o WHERE current_stage = 'Dis'
""".format(d=DISTINCT_SQL)


def stock_status_summary(labels: DataFrame) -> DataFrame:
    """Label counts per distributor location and order month."""
    status = F.col("status")
    return (labels.groupBy("distributor_location", month_start(F.col("order_date")).alias("month"))
            .agg(F.count_if(status == "Understock").alias("understock"),
                 F.count_if(status == "Optimal").alias("optimal"),
                 F.count_if(status == "Overstock").alias("overstock"),
                 F.count_if(status.isNull()).alias("unlabelled")))


STOCK_STATUS_SUMMARY_SQL = """
WITH l AS (SELECT o.distributor_location, CAST(date_trunc('month', o.order_date) AS DATE) AS month, s.status
           FROM {d} o JOIN ({labels}) s USING (row_id))
SELECT distributor_location, month,
       count(*) FILTER (WHERE status = 'Understock') AS understock,
       count(*) FILTER (WHERE status = 'Optimal') AS optimal,
       count(*) FILTER (WHERE status = 'Overstock') AS overstock,
       count(*) FILTER (WHERE status IS NULL) AS unlabelled
FROM l GROUP BY ALL
""".format(d=DISTINCT_SQL, labels=STOCK_STATUS_LABELS_SQL)


def order_rule_audit(df: DataFrame, catalog: DataFrame, as_of: str = AS_OF,
                     low: int = LOW_STOCK, high: int = HIGH_STOCK) -> DataFrame:
    """One row per line with a flag per rule and the number of broken rules."""
    # Copies of a line have equal flags, so they are removed once only the
    # flags are left to shuffle.
    lines = attach_catalog(df, catalog)
    day = F.to_date(F.lit(as_of))
    stage = F.col("current_stage")
    rms, dis, ret = stage == "RMS", stage == "Dis", stage == "Ret"
    catalog_ok = (F.col("position").isNotNull()
                  & null_safe_equal(F.col("medicine_id"), F.col("expected_id"))
                  & null_safe_equal(F.col("description"), F.col("catalog_description")))
    location_ok = null_safe_equal(F.col("current_stage_location"), expected_stage_location())
    ageing_ok = F.when(
        rms, null_safe_equal(F.col("days_in_stage"), F.datediff(day, F.col("order_date")))
        & F.col("days_to_expiry").isNull()
    ).otherwise(
        F.coalesce(F.col("days_in_stage").between(1, 30), F.lit(False))
        & null_safe_equal(F.col("days_to_expiry"), F.datediff(F.col("expiry_date"), day)))
    measures_ok = ((dis | null_safe_equal(F.col("distributor_stock"), F.lit(0)))
                   & (ret | F.col("sales_qty").isNull()))
    label = stock_label(F.col("distributor_stock") + F.col("order_qty"), low, high)
    status_ok = F.when(dis, null_safe_equal(F.col("stock_status"), label)) \
        .otherwise(F.col("stock_status").isNull())
    flags = {"catalog_ok": catalog_ok, "location_ok": location_ok, "ageing_ok": ageing_ok,
             "measures_ok": measures_ok, "status_ok": status_ok}
    flagged = lines.select("row_id", *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()]).distinct()
    violations = sum((F.when(F.col(k), 0).otherwise(1) for k in flags), F.lit(0))
    return flagged.withColumn("violations", violations.cast("int"))


ORDER_RULE_AUDIT_SQL = """
WITH o AS (SELECT o.*, c.position, c.description AS cat_description
           FROM {d} o LEFT JOIN medicine_catalog c ON c.name = o.name),
f AS (SELECT row_id,
  coalesce(position IS NOT NULL
    AND medicine_id IS NOT DISTINCT FROM 'M-' || CAST(1000 + position AS VARCHAR)
    AND description IS NOT DISTINCT FROM cat_description, false) AS catalog_ok,
  current_stage_location IS NOT DISTINCT FROM (CASE current_stage WHEN 'RMS' THEN rms_location
    WHEN 'Man' THEN manufacturer_location WHEN 'Dis' THEN distributor_location
    WHEN 'Ret' THEN retailer_location END) AS location_ok,
  coalesce(CASE WHEN current_stage = 'RMS'
    THEN days_in_stage IS NOT DISTINCT FROM CAST(DATE '2025-12-31' - order_date AS INTEGER) AND days_to_expiry IS NULL
    ELSE coalesce(days_in_stage BETWEEN 1 AND 30, false)
         AND days_to_expiry IS NOT DISTINCT FROM CAST(expiry_date - DATE '2025-12-31' AS INTEGER) END, false) AS ageing_ok,
  coalesce((current_stage = 'Dis' OR distributor_stock IS NOT DISTINCT FROM 0)
    AND (current_stage = 'Ret' OR sales_qty IS NULL), false) AS measures_ok,
  coalesce(CASE WHEN current_stage = 'Dis' THEN stock_status IS NOT DISTINCT FROM
    (CASE WHEN distributor_stock + order_qty < 100000 THEN 'Understock'
          WHEN distributor_stock + order_qty > 300000 THEN 'Overstock'
          WHEN distributor_stock + order_qty IS NOT NULL THEN 'Optimal' END)
    ELSE stock_status IS NULL END, false) AS status_ok
FROM o)
SELECT *, CAST((NOT catalog_ok)::INT + (NOT location_ok)::INT + (NOT ageing_ok)::INT
               + (NOT measures_ok)::INT + (NOT status_ok)::INT AS INTEGER) AS violations
FROM f
""".format(d=DISTINCT_SQL)
