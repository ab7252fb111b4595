"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
stage before kept.  :func:`run` stores every stage's result, so later stages
read files instead of repeating earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import fresh_name, read_documents, stored, stored_alone, tokenizer_path
from rxchain.llm.line_templates import drop_recurring_lines
from rxchain.llm.ngram_join import near_duplicates
from rxchain.llm.packing import pack_documents
from rxchain.llm.quality_rules import judge_documents
from rxchain.llm.repeated_strings import remove_repeats

NEAR_WORDS, NEAR_PERCENT = 5, 80


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules for texts and for hosts."""
    quality = fresh_name(docs, "quality")
    return judge_documents(docs).where(F.col(quality).kept).drop(quality)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return with_length(drop_recurring_lines(docs))


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a number for each row: the id if each row has its own, else
    a new number that is stored with the rows."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(key, F.col("doc_id"))
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline/row_keys")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates;
    of repeated rows one stays, and rows without an id come last."""
    key = fresh_name(docs, "row_key")
    docs = with_row_key(docs, key)
    groups = near_duplicates(docs, NEAR_WORDS, NEAR_PERCENT, id_col=key).select(F.col("id").alias(key), "component")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key)
    first = groups.join(docs.select(key, "doc_id"), key).groupBy("component").agg(F.min(order).alias("first"))
    kept = docs.join(first.select(F.col("first")[key].alias(key)), key, "left_semi").drop(key)
    # Texts without words are in no group, so only they can still repeat.
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.where(worded).unionByName(kept.where(~worded).distinct())


def without_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without long strings that occur elsewhere."""
    key, kept = (fresh_name(docs, c) for c in ("row_key", "kept"))
    keyed = with_row_key(docs, key)
    parts = remove_repeats(keyed, id_col=key, whole_characters=True).where(F.size("removed") > 0).select(
        F.col("id").alias(key), F.col("kept").alias(kept))
    text = F.when(F.col(kept).isNull(), F.col("text")).otherwise(F.decode(kept, "UTF-8"))
    return with_length(keyed.join(parts, key, "left").withColumn("text", text)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: one row per piece of a document."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each),
    ("repeated strings", without_repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored_alone(lambda: stage(spark, docs, root), "pipeline/" + name.replace(" ", "_"))
    return docs
