"""Feature table job and the order-rule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import features, rules, seasonality, spelling, stock
from rxchain.session import job_path
from rxchain.sources.tables import (read_catalog, read_city_coords, read_orders, read_seasonal_factors,
                                    table_path)
from rxchain.sources.writers import write_table


def feature_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table (one row per order line) and return it.

    The table replaces earlier output at ``out`` (default: ``feature_table``
    under the session's work folder); the returned frame reads the written
    files, so later steps start from the stored table, not the lineage.
    """
    path = out or job_path(spark, "feature_table", root)
    write_table(features.feature_table(read_orders(spark, root)), path)
    return spark.read.parquet(path)


def location_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of each role's locations, numbered by first appearance."""
    return features.location_ids(read_orders(spark, root))


def catalog_attach(spark: SparkSession, root: str) -> DataFrame:
    """Catalog position, expected id and description of each line."""
    return rules.catalog_attach(read_orders(spark, root), read_catalog(spark, root))


def seasonal_quantity(spark: SparkSession, root: str, lot: int = 10) -> DataFrame:
    """Lot-rounded and seasonally adjusted order quantities."""
    return rules.seasonal_quantity(read_orders(spark, root), read_seasonal_factors(spark, root), lot)


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch number of each (product, expiry) group's first line."""
    return rules.assign_batches(read_orders(spark, root))


def stage_location(spark: SparkSession, root: str) -> DataFrame:
    """Expected location of each line's stage against the stored one."""
    return rules.stage_location(read_orders(spark, root))


def stage_ageing(spark: SparkSession, root: str, as_of: str = rules.AS_OF) -> DataFrame:
    """Days in stage and days to expiry against the as-of date."""
    return rules.stage_ageing_report(read_orders(spark, root), as_of)


def stage_measures(spark: SparkSession, root: str) -> DataFrame:
    """Stock only at the distributor, sales only at the retailer."""
    return rules.stage_measures_report(read_orders(spark, root))


def stock_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stock label of each distributor-stage line."""
    return rules.stock_status_labels(read_orders(spark, root)).select(
        "row_id", "total_stock", "status", "stored_status")


def stock_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stock label counts per distributor location and order month."""
    return rules.stock_status_summary(rules.stock_status_labels(read_orders(spark, root)))


def order_rule_audit(spark: SparkSession, root: str, as_of: str = rules.AS_OF) -> DataFrame:
    """Rule flags of every order line."""
    return rules.order_rule_audit(read_orders(spark, root), read_catalog(spark, root), as_of)


def order_cleanse_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order table in listed spelling and return it.

    ``out`` becomes a folder that order jobs can take as their ``root``.
    """
    path = table_path(out or job_path(spark, "orders_cleansed", root), "medicine_orders")
    write_table(spelling.cleanse_orders(read_orders(spark, root), read_catalog(spark, root), read_city_coords(spark, root)), path)
    return spark.read.parquet(path)


def expiry_waste_job(spark: SparkSession, root: str, as_of: str = rules.AS_OF, out: str | None = None) -> DataFrame:
    """Write and return the distributor stock that will expire unsold."""
    path = out or job_path(spark, "expiry_waste", root)
    write_table(stock.expiry_waste(read_orders(spark, root), as_of), path)
    return spark.read.parquet(path)


def stock_allocation_job(spark: SparkSession, root: str, as_of: str = rules.AS_OF, out: str | None = None) -> DataFrame:
    """Write and return the lots that serve each waiting order line."""
    path = out or job_path(spark, "stock_allocation", root)
    write_table(stock.stock_allocation(read_orders(spark, root), as_of), path)
    return spark.read.parquet(path)


def seasonal_factor_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write estimated factors in the form of ``seasonal_factors`` and return
    them beside the listed ones."""
    found = seasonality.estimated_factors(read_orders(spark, root), read_seasonal_factors(spark, root))
    write_table(found.where("factor is not null").select("name", "month", "factor"), out or job_path(spark, "seasonal_factors", root))
    return found
