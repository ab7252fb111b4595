"""Headed CSV files of orders and city coordinates.

Order files may use the original display headers (``Quantity of Order``) or
this library's column names; headers are trimmed, mapped to column names and
every value is typed strictly: unreadable numbers and dates become NULL,
whole numbers written with a zero fraction (``1230.0``) stay exact.  A quoted
empty value is empty text; one without quotes is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxchain.functions.columns import parse_date_text, parse_integer_text
from rxchain.operators.cleaning import trim_headers
from rxchain.sources.tables import CITY_COORDS_SCHEMA, ORDER_FIELDS
from rxchain.sources.writers import write_table

# Display headers of the order and feature files and the column each names.
DISPLAY_HEADERS = {
    "Medicine ID": "medicine_id",
    "Order ID": "order_id",
    "Name": "name",
    "Description": "description",
    "Batch Number": "batch_number",
    "Order Date": "order_date",
    "Quantity of Order": "order_qty",
    "Current Stage": "current_stage",
    "Current Stage Location": "current_stage_location",
    "Days in Current Stage": "days_in_stage",
    "Expiry Date": "expiry_date",
    "Days to Expiry": "days_to_expiry",
    "Retailer Location": "retailer_location",
    "Distributor Location": "distributor_location",
    "Manufacturer Location": "manufacturer_location",
    "Raw Material Supplier Location": "rms_location",
    "Stock at Distributor": "distributor_stock",
    "Stock Status": "stock_status",
    "Sales Quantity": "sales_qty",
    "Sale Date": "sale_date",
    "Order Shortfall": "order_shortfall",
    "Expiry Risk Score": "expiry_risk_score",
    "Turn Over Ratio": "turnover_ratio",
    "Supply Chain Velocity": "supply_chain_velocity",
    "Stage Transition Time": "stage_transition_time",
    "Time to Critical": "time_to_critical",
    "Predicted Expiry Waste": "predicted_expiry_waste",
    "Anomaly Score": "anomaly_score",
    "Lead Time": "lead_time",
    "RMS ID": "rms_id",
    "Manufacturer ID": "manufacturer_id",
    "Distributor ID": "distributor_id",
    "Retailer ID": "retailer_id",
}

EXTRA_TYPES = {"row_id": T.LongType(), "loaded_at": T.TimestampType(),
               **dict.fromkeys(["order_shortfall", "expiry_risk_score", "turnover_ratio", "supply_chain_velocity",
                                "stage_transition_time", "time_to_critical", "predicted_expiry_waste",
                                "anomaly_score", "lead_time"], T.DoubleType())}


def _typed(name: str, dtype: T.DataType):
    text = F.col(name)
    if isinstance(dtype, T.DateType):
        return parse_date_text(text).alias(name)
    if isinstance(dtype, T.LongType):
        return parse_integer_text(text, "bigint").alias(name)
    if isinstance(dtype, T.IntegerType):
        return parse_integer_text(text, "int").alias(name)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(text).alias(name)
    if isinstance(dtype, T.DoubleType):
        return F.expr("try_cast(`{}` AS DOUBLE)".format(name)).alias(name)
    return text.alias(name)


# Texts may hold line breaks, so a task has to read a file as a whole.
ROWS_PER_FILE = 50_000


def write_orders_csv(df: DataFrame, path: str) -> None:
    """Write order lines as CSV under their display headers, replacing earlier
    output; columns without one keep their names."""
    headers = {column: header for header, column in DISPLAY_HEADERS.items()}
    write_table(df.toDF(*[headers.get(c, c) for c in df.columns]), path, fmt="csv", rows_per_file=ROWS_PER_FILE)


def numbered_by_file(df: DataFrame, file: str) -> DataFrame:
    """Replace the column ``file`` by ``row_id``, counted from 0 through all
    files in order of their paths.

    A task reads each file as a whole and in order, so a line's place follows
    from the first number that Spark gives to a line of its file, and the lines
    of all earlier files are counted.  That is one row per file, and the driver
    lists the files anyway, so the counts are broadcast and lines keep their order.
    """
    placed = df.withColumn("_at", F.monotonically_increasing_id())
    files = placed.groupBy(F.col(file).alias("_path")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_path")) - F.col("_lines")
    files = files.select("_path", (before - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(files), F.col(file) == F.col("_path")).select(
        (F.col("_at") + F.col("_shift")).alias("row_id"), *[c for c in df.columns if c != file])


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed order CSV files as typed order lines.

    Columns beyond the order fields (``row_id``, ``loaded_at``, feature
    columns) are kept: known ones typed, others as text.  A header repeated
    in the file is read once.  Files without ``row_id`` get ids by file order,
    the same at every use while the files stay.
    """
    # NUL stands for a missing value, so that quoted empty text stays apart.
    source = spark.read.options(header=True, escape='"', multiLine=True, nullValue="\0").csv(path)
    raw = trim_headers(source.select("*", F.col("_metadata.file_path").alias("_file")))
    names, keep = [], []
    for i, c in enumerate(raw.columns):
        base = c.strip()
        name = DISPLAY_HEADERS.get(base, base)
        if name in names:
            continue
        names.append(name)
        keep.append(i)
    raw = raw.select(*[raw.columns[i] for i in keep]).toDF(*names)
    types = {**dict(ORDER_FIELDS), **EXTRA_TYPES}
    typed = raw.select(*[_typed(c, types[c]) if c in types else F.col(c) for c in raw.columns])
    return typed.drop("_file") if "row_id" in names else numbered_by_file(typed, "_file")


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed ``Location, Latitude, Longitude`` CSV."""
    raw = trim_headers(spark.read.option("header", True).csv(path))
    renamed = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CITY_COORDS_SCHEMA.fields])
