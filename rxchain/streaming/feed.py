"""Continuous upsert of the text order feed into the order table.

Every micro-batch of feed lines is parsed.  Its clean lines go to a folder named
by the batch, with the time and id that order them, and its unreadable lines to
a quarantine folder of the same kind.  A batch therefore costs only its own
lines, and one replayed after a failure replaces its own folder.

When a run of the stream ends, :func:`fold` merges the batches that are new
since the last fold into a new copy of the order table.  Rows keep the id of the
line they came from, so neither batch boundaries nor folds change the result.
A log of folds names the current copy.  It gets its entry after the copy is
complete: a fold that stops halfway leaves the current table as it was, and the
next one merges the same batches.  Earlier copies stay for their readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.sources.feed import merge_lines, parse_feed, quarantine, valid_lines, without_line_ids
from rxchain.sources.tables import read_if_written
from rxchain.streaming.sources import run_to_end


def batch_path(folder: str, batch_id: int) -> str:
    return "{}/batch={:012d}".format(folder.rstrip("/"), batch_id)


def keep_batch(lines: str, quarantine_root: str):
    """``foreachBatch`` function storing one batch of raw feed lines."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch, keep_raw=True)
        quarantine(parsed).write.mode("overwrite").parquet(batch_path(quarantine_root, batch_id))
        valid_lines(parsed).drop("raw_values").write.mode("overwrite").parquet(batch_path(lines, batch_id))
    return apply


def last_fold(spark: SparkSession, tables: str) -> tuple[int, str | None]:
    """The last batch merged into the order table, and where that table is."""
    log = read_if_written(spark, tables + "/log")
    if log is None:
        return -1, None
    newest = log.orderBy(F.desc("through_batch")).first()
    return newest["through_batch"], newest["path"]


def fold(spark: SparkSession, lines: str, tables: str, initial: DataFrame) -> DataFrame:
    """Merge the batches since the last fold and return the order table.

    The first fold starts from ``initial``, later ones from the table that the
    fold before wrote under ``tables``.  Call it while no batch is being
    written, as :func:`finish_upsert` does.
    """
    through, path = last_fold(spark, tables)
    table = without_line_ids(initial) if path is None else spark.read.parquet(path)
    arrived = read_if_written(spark, lines)
    fresh = None if arrived is None else arrived.where(F.col("batch") > through)
    newest = None if fresh is None else fresh.agg(F.max("batch")).first()[0]
    if newest is None:
        return table.drop("line_id").distinct()
    path = "{}/{}".format(tables, uuid.uuid4().hex)
    merge_lines(table, fresh.drop("batch")).write.parquet(path)
    entry = spark.createDataFrame([(newest, path)], "through_batch long, path string")
    entry.coalesce(1).write.mode("append").parquet(tables + "/log")
    return spark.read.parquet(path).drop("line_id")


def start_feed_upsert(feed: DataFrame, lines: str, quarantine_root: str, checkpoint: str,
                      available_now: bool = True):
    """Start storing the clean lines of the streamed feed under ``lines``."""
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_batch(lines, quarantine_root))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish_upsert(spark: SparkSession, query, lines: str, tables: str, initial: DataFrame) -> DataFrame:
    """Wait for the stream to end and fold its batches into the order table."""
    run_to_end(query)
    return fold(spark, lines, tables, initial)
