"""Order feed jobs: typed ingest with quarantine, latest versions, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import revisions
from rxchain.session import job_path
from rxchain.sources import feed
from rxchain.sources.csv_files import read_orders_csv, write_orders_csv
from rxchain.sources.tables import read_feed, read_orders
from rxchain.sources.writers import write_table


def order_feed_ingest(spark: SparkSession, root: str, out: str | None = None,
                      quarantine_out: str | None = None) -> DataFrame:
    """Type the feed, write typed lines and quarantined lines, return typed lines."""
    parsed = feed.parse_feed(read_feed(spark, root), keep_raw=True)
    typed_path = out or job_path(spark, "feed_lines", root)
    write_table(parsed.drop("raw_values"), typed_path)
    lines = spark.read.parquet(typed_path)
    # The quarantine keeps the raw text of faulty fields; parsing is one
    # projection, so a second narrow pass is cheaper than widening the table.
    write_table(feed.quarantine(feed.parse_feed(read_feed(spark, root), keep_raw=True)),
                quarantine_out or job_path(spark, "feed_quarantine", root))
    return lines


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with unreadable fields, with those fields' raw text."""
    return feed.quarantine(feed.parse_feed(read_feed(spark, root), keep_raw=True))


def feed_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest clean version of each order line in the feed."""
    return feed.latest_versions(feed.parse_feed(read_feed(spark, root)))


def order_feed_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the clean feed into the order table, write it and return it."""
    merged = feed.upsert_orders(read_orders(spark, root), feed.parse_feed(read_feed(spark, root)))
    path = out or job_path(spark, "orders_merged", root)
    write_table(merged, path)
    return spark.read.parquet(path)


def order_audit_trail_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return every change that later versions made to order lines."""
    trail = revisions.order_audit_trail(read_orders(spark, root), feed.parse_feed(read_feed(spark, root)))
    path = out or job_path(spark, "audit_trail", root)
    write_table(trail, path)
    return spark.read.parquet(path)


def order_file_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order table as a headed order file and return what loading it
    gives."""
    path = out or job_path(spark, "order_file", root)
    write_orders_csv(read_orders(spark, root), path)
    return read_orders_csv(spark, path)
