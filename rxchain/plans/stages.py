"""Jobs on how order lines move through the supply chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.functions.columns import arrival_date
from rxchain.operators import stages
from rxchain.session import job_path
from rxchain.sources.feed import parse_feed
from rxchain.sources.tables import read_feed, read_orders
from rxchain.sources.writers import write_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return stages.stage_history(read_orders(spark, root), parse_feed(read_feed(spark, root)))


def stage_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return the stage history of every order line."""
    path = out or job_path(spark, "stage_history", root)
    write_table(_history(spark, root), path)
    return spark.read.parquet(path)


def stage_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Moves between supply-chain stages per month."""
    return stages.stage_transition_counts(_history(spark, root))


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long order lines stay at each stage.  Steps that were not left last
    until the latest arrival in either table."""
    arrivals = read_orders(spark, root).select(F.max("loaded_at").alias("at")).unionByName(
        read_feed(spark, root).select(F.max("received_at").alias("at")))
    until = arrivals.select(arrival_date(F.max("at")).alias("until"))
    return stages.stage_durations(_history(spark, root), until)


def order_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far each order has come."""
    return stages.order_progress(read_orders(spark, root))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """The undelivered order lines that need each city."""
    return stages.outage_impact(read_orders(spark, root))
