"""Load monitoring and product-key reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import demand, quality
from rxchain.sources.tables import read_orders


def duplicate_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order lines delivered more than once."""
    return quality.duplicate_order_rows(read_orders(spark, root))


def late_rows(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Lines that arrived long after their order date."""
    return quality.late_rows(read_orders(spark, root), late_days)


def daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines and quantity per product and arrival day."""
    return quality.daily_arrivals(read_orders(spark, root))


def product_safe_keys(spark: SparkSession, root: str) -> DataFrame:
    """File-safe key per product and whether keys collide."""
    return quality.product_safe_keys(read_orders(spark, root))


def run_manifest(spark: SparkSession, root: str, out_root: str = "") -> DataFrame:
    """Output paths of the spike job per eligible product."""
    return quality.run_manifest(demand.eligible_series(read_orders(spark, root)), out_root)
