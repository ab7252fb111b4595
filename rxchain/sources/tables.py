"""Declared schemas and Parquet readers for the order tables.

Every reader passes an explicit schema, so no job pays for schema inference
and a drifted file fails at the scan instead of deep inside a plan.  Tables
are addressed as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twenty order fields in table order, with their Spark types.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("medicine_id", T.StringType()),
    ("order_id", T.StringType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("batch_number", T.StringType()),
    ("order_date", T.DateType()),
    ("order_qty", T.LongType()),
    ("current_stage", T.StringType()),
    ("current_stage_location", T.StringType()),
    ("days_in_stage", T.IntegerType()),
    ("expiry_date", T.DateType()),
    ("days_to_expiry", T.IntegerType()),
    ("retailer_location", T.StringType()),
    ("distributor_location", T.StringType()),
    ("manufacturer_location", T.StringType()),
    ("rms_location", T.StringType()),
    ("distributor_stock", T.LongType()),
    ("stock_status", T.StringType()),
    ("sales_qty", T.LongType()),
    ("sale_date", T.DateType()),
]
ORDER_FIELD_NAMES = [name for name, _ in ORDER_FIELDS]

ORDERS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in ORDER_FIELDS]
    + [T.StructField("loaded_at", T.TimestampType())])

FEED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("received_at", T.TimestampType()),
     T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ORDER_FIELD_NAMES])

CATALOG_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

SEASONAL_FACTORS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("factor", T.DoubleType()),
])

CITY_COORDS_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Location role columns and the prefix of their ids, in supply-chain order.
LOCATION_ROLES = [
    ("rms", "rms_location", "RMS"),
    ("manufacturer", "manufacturer_location", "MAN"),
    ("distributor", "distributor_location", "DIS"),
    ("retailer", "retailer_location", "RET"),
]


def table_path(root: str, name: str) -> str:
    return "{}/{}.parquet".format(root.rstrip("/"), name)


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    """The typed order table ``medicine_orders``."""
    return spark.read.schema(ORDERS_SCHEMA).parquet(table_path(root, "medicine_orders"))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw text order feed ``order_feed``, every order field as text."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, "order_feed"))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(root, "medicine_catalog"))


def read_seasonal_factors(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SEASONAL_FACTORS_SCHEMA).parquet(
        table_path(root, "seasonal_factors"))


def read_city_coords(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CITY_COORDS_SCHEMA).parquet(table_path(root, "city_coords"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no write has finished yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
