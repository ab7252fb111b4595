"""Demand reports: monthly series, changes, spikes, calendars, key figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import demand as ops, revisions
from rxchain.sources.tables import read_orders


def product_list(spark: SparkSession, root: str) -> DataFrame:
    """Product picker list: distinct product names, sorted."""
    return ops.product_list(read_orders(spark, root))


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Ordered quantity per product and order month."""
    return ops.monthly_demand(read_orders(spark, root))


def monthly_expiring(spark: SparkSession, root: str) -> DataFrame:
    """Ordered quantity per product and expiry month."""
    return ops.monthly_expiring(read_orders(spark, root))


def demand_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-product table of expiring quantity."""
    return ops.demand_matrix(ops.monthly_expiring(read_orders(spark, root)))


def dense_series(spark: SparkSession, root: str, date_column: str = "expiry_date",
                 calendar: str = "observed") -> DataFrame:
    """Gap-filled monthly series per product (forecaster input)."""
    orders = read_orders(spark, root)
    monthly = (ops.monthly_expiring(orders) if date_column == "expiry_date"
               else ops.monthly_demand(orders))
    return ops.dense_series(monthly, calendar)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-product totals per month end on a gap-free calendar."""
    return ops.monthly_totals(read_orders(spark, root))


def eligible_series(spark: SparkSession, root: str, min_rows: int = 12) -> DataFrame:
    """Products with enough order lines for a per-product model."""
    return ops.eligible_series(read_orders(spark, root), min_rows)


def demand_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each product's quantity."""
    return ops.demand_change(ops.monthly_demand(read_orders(spark, root)))


def demand_spikes(spark: SparkSession, root: str, k: float = 2.0,
                  min_rows: int = 12) -> DataFrame:
    """Order lines above mean plus k sample deviations of their product."""
    return ops.demand_spikes(read_orders(spark, root), k, min_rows)


def monthly_spike_counts(spark: SparkSession, root: str) -> DataFrame:
    """Spike lines and quantity per product and month."""
    return ops.monthly_spike_counts(ops.demand_spikes(read_orders(spark, root)))


def forecast_calendar(spark: SparkSession, root: str, steps: int = 12) -> DataFrame:
    """Month ends labelling each eligible product's forecast steps."""
    return ops.forecast_calendar(read_orders(spark, root), steps)


def historical_demand_job(spark: SparkSession, root: str,
                          cutoff: str = "2024-06-30") -> DataFrame:
    """Monthly demand per product up to the cutoff month."""
    return ops.history_until_cutoff(read_orders(spark, root), cutoff)


def product_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Key figures per product: total, average and peak monthly quantity."""
    return ops.product_dashboard(read_orders(spark, root))


def product_order_history(spark: SparkSession, root: str,
                          product: str = "Feverol 500") -> DataFrame:
    """Order lines of one product, as the dashboard history table."""
    return ops.product_order_history(read_orders(spark, root), product)


def demand_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand as it was known at the end of each later month."""
    return revisions.demand_revisions(read_orders(spark, root))
