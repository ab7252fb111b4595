"""Geography and flow reports: geocoding, heat map data, routes and stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import geo, logistics
from rxchain.operators.sites import distributor_sites
from rxchain.session import job_path
from rxchain.sources.tables import read_city_coords, read_orders
from rxchain.sources.writers import write_table


def geocoded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of each line's retailer and distributor city."""
    return geo.geocoded_orders(read_orders(spark, root), read_city_coords(spark, root))


def geo_heat_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the heat points table (two points per geocoded line) and return it."""
    path = out or job_path(spark, "heat_points", root)
    write_table(geo.heat_points(read_orders(spark, root), read_city_coords(spark, root)), path)
    return spark.read.parquet(path)


def heat_grid(spark: SparkSession, root: str, cell_deg: float = 1.0) -> DataFrame:
    """Point count and weight per grid cell of the heat map."""
    points = geo.heat_points(read_orders(spark, root), read_city_coords(spark, root))
    return geo.heat_grid(points, cell_deg)


def ungeocoded_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location values without coordinates, per role."""
    return geo.ungeocoded_locations(read_orders(spark, root), read_city_coords(spark, root))


def route_flows(spark: SparkSession, root: str) -> DataFrame:
    return logistics.route_flows(read_orders(spark, root))


def lead_time_by_route(spark: SparkSession, root: str) -> DataFrame:
    return logistics.lead_time_by_route(read_orders(spark, root))


def location_demand(spark: SparkSession, root: str) -> DataFrame:
    return logistics.location_demand(read_orders(spark, root))


def near_expiry_stock(spark: SparkSession, root: str, window: int = 90) -> DataFrame:
    return logistics.near_expiry_stock(read_orders(spark, root), window)


def batch_exposure(spark: SparkSession, root: str) -> DataFrame:
    return logistics.batch_exposure(read_orders(spark, root))


def stage_backlog(spark: SparkSession, root: str) -> DataFrame:
    return logistics.stage_backlog(read_orders(spark, root))


def batch_recall_trace(spark: SparkSession, root: str, batches: Sequence[str] = logistics.RECALLED) -> DataFrame:
    """Every order line of the recalled batches and where it is now."""
    return logistics.batch_recall_trace(read_orders(spark, root), batches)


def distributor_site_job(spark: SparkSession, root: str, sites: int = 5, out: str | None = None) -> DataFrame:
    """Write and return the plan that serves every retailer city from the best
    few distributor sites."""
    path = out or job_path(spark, "distributor_sites", root)
    write_table(distributor_sites(read_orders(spark, root), read_city_coords(spark, root), sites), path)
    return spark.read.parquet(path)
