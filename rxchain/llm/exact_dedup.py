"""Exact duplicates, found by ever stronger keys.

Rows are grouped by text length, then by a hash of the text's beginning, then
by a hash of the whole text.  Each step reads only rows whose group had two or
more members in the step before, so the full text is hashed only where it may
have a copy.  Groups are counted with partial aggregation and joined back by
key, so a group of any size stays spread over the tasks.  The repeated keys
are broadcast while there are few enough; then no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents, small_side

PREFIX_CHARS = 256


def repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The key values that two or more rows have."""
    groups = rows.groupBy(*keys).count().where("count > 1").drop("count")
    return small_side(groups, "repeated_keys")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts with two or more rows: ``text_sha256``,
    ``keep_id`` (the largest id) and ``group_size``.

    A null text equals an empty one.  Rows without an id count, but never are
    the one that stays unless all are without.  An empty table has no groups.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("bytes", F.octet_length("text"))
    rows = rows.join(repeated(rows, ["bytes"]), "bytes", "left_semi")
    rows = rows.withColumn("head", F.xxhash64(F.substring("text", 1, PREFIX_CHARS)))
    rows = rows.join(repeated(rows, ["bytes", "head"]), ["bytes", "head"], "left_semi")
    return rows.groupBy(F.sha2("text", 256).alias("text_sha256")).agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the hash
    of its text."""
    docs = read_documents(spark, root).select("doc_id", "text")
    hashed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return hashed.join(small_side(duplicate_groups(docs), "duplicate_groups"), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
