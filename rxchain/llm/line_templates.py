"""Lines that recur across documents, found as templates of a fixed-depth tree.

A line's way through the tree is its number of tokens, then its leading tokens.
Fields with a digit always count as variable.  Within a leaf, the tokens that
most lines share at their places are fixed and the others variable, if the fixed
ones are the majority of a line: ``Posted by <*> in <*>``.  A line also counts
for the template of its whole wording, such as ``Page <*> of <*>``.

Boilerplate appears in documents that otherwise differ, while the lines of a
copied document come with the rest of it.  So a template recurs when many
documents bring it beside text of their own.  A line is a document's own when
none of its parts is frequent, which an edited copy of a frequent line does not
pass.  Copies of a document therefore keep their text.  Everything is built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import fresh_name, let, read_documents, small_side, stored

MIN_DOCUMENTS = 10
MIN_NEW_SHARE = 0.5
# Share of a document's characters that must be its own.
MIN_OWN_SHARE = 0.1
LEADING_TOKENS = 2
# A template with variable words has at least so many fixed tokens.
MIN_FIXED = 3
PART_TOKENS = 5
PARTS = ("first", "middle", "last")
VARIABLE_FIELD = r"(?<!\S)[^\s\d]*+\d\S*"


def masked(line: Column) -> Column:
    """The line with every field that has a digit as ``<*>``."""
    return F.trim(F.when(line.rlike(r"\d"), F.regexp_replace(line, VARIABLE_FIELD, "<*>")).otherwise(line))


def parse(line: Column) -> Column:
    """Hashes of a line's wording, its leaf and its parts, and its length; null
    for a blank line.  Lines too short for a variable word have no leaf.

    Parts are up to ``PART_TOKENS`` tokens long and at most half of a line;
    lines of few tokens are one part."""
    tokens = lambda f: F.length(f) - F.length(F.replace(f, F.lit(" "), F.lit(""))) + 1
    cut = lambda f, n: F.call_function("substring_index", f, F.lit(" "), n)
    half = lambda n: F.when(n < 6, PART_TOKENS).otherwise(F.least(F.lit(PART_TOKENS), F.shiftright(n, 1)))
    hashes = lambda f, n, k: F.when(f != "", F.struct(
        F.xxhash64(f).alias("template"), F.xxhash64(cut(f, k)).alias("first"),
        F.when(n > MIN_FIXED, F.xxhash64(n, cut(f, F.lit(LEADING_TOKENS)))).alias("leaf"),
        F.xxhash64(cut(cut(f, 2 * k), -k)).alias("middle"), F.xxhash64(cut(f, -k)).alias("last"), F.length(f).alias("size")))
    return let(masked(line), lambda f: let(tokens(f), lambda n: hashes(f, n, half(n))))


def frequent(lines: DataFrame, columns: tuple, min_documents: int, name: str) -> DataFrame:
    """Hashes (``hash``) in any of ``columns`` that enough documents have."""
    hashes = lines.select("key", F.explode(F.array_distinct(F.array(*columns))).alias("hash"))
    return small_side(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_documents).select("hash"), name)


def word_templates(lines: DataFrame, texts: DataFrame, min_documents: int) -> DataFrame:
    """``key``, ``line`` and ``template`` of lines whose template with variable
    words is frequent; ``texts`` has ``key`` and the array ``lines``."""
    leaves = frequent(lines.where("leaf is not null"), ("leaf",), min_documents, "frequent_leaves")
    places = lines.select("key", "line", "leaf").join(leaves.withColumnRenamed("hash", "leaf"), "leaf")
    places = small_side(places.groupBy("key").agg(F.collect_set(F.struct("line", "leaf")).alias("places")), "leaf_places")
    found = texts.join(places, "key").select("key", F.explode(F.transform("places", lambda p: F.struct(
        p.line.alias("line"), p.leaf.alias("leaf"),
        F.transform(F.split(masked(F.get("lines", p.line)), " "), lambda t: F.xxhash64(t)).alias("tokens")))).alias("p"))
    found = stored(found.select("key", "p.*"), "leaf_lines")
    tokens = found.select("key", "line", "leaf", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token"))
    shared = tokens.groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("support")).where(
        F.col("support") >= min_documents)
    tokens = tokens.join(small_side(shared, "shared_tokens"), ["leaf", "place", "token"]).groupBy("key", "line", "leaf", "n").agg(
        F.sort_array(F.collect_set(F.struct("support", "place", "token")), False).alias("shared"))
    # The support that a majority of the line's tokens reaches.
    least = F.get("shared", F.greatest(F.lit(MIN_FIXED), F.shiftright("n", 1) + 1) - 1).support
    fixed = F.filter("shared", lambda t: t.support >= least)
    found = stored(tokens.where(least.isNotNull()).select("key", "line", F.xxhash64("leaf", fixed).alias("template")), "word_templates")
    known = frequent(found, ("template",), min_documents, "frequent_word_templates")
    return small_side(found.join(known.withColumnRenamed("hash", "template"), "template").select("key", "line", "template"),
                      "word_template_lines")


def document_groups(lines: DataFrame, known: DataFrame, worded: DataFrame) -> DataFrame:
    """``key``, ``group`` and ``new`` of each document.

    A document with enough lines that are not in ``worded`` and have no part in
    ``known`` is ``new`` and grouped by these lines, others by all of theirs: copies share the least
    hash, mostly also when each is edited elsewhere."""
    docs = lines.groupBy("key").agg(F.sum("size").alias("all"), F.min("template").alias("least"))
    for part in PARTS:
        lines = lines.join(known.withColumnRenamed("hash", part), part, "left_anti")
    lines = lines.join(worded, ["key", "line"], "left_anti")
    own = lines.groupBy("key").agg(F.min("template").alias("own"), F.sum("size").alias("size"))
    new = F.coalesce(F.col("size") >= MIN_OWN_SHARE * F.col("all"), F.lit(False))
    return docs.join(own, "key", "left").select("key", F.when(new, F.col("own")).otherwise(F.col("least")).alias("group"),
                                                new.alias("new"))


def recurring_templates(lines: DataFrame, worded: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates that at least ``min_documents`` groups of copies bring beside
    text of their own, and at least half of all groups that have them;
    ``lines`` has ``key``, ``line`` and the fields of :func:`parse`, ``worded``
    is from :func:`word_templates`."""
    known = frequent(lines, ("template", *PARTS), min_documents, "frequent_parts")
    found = lines.select("key", "template").join(known.withColumnRenamed("hash", "template"), "template")
    found = found.select("key", "template").unionByName(worded.select("key", "template"))
    found = found.join(document_groups(lines, known, worded), "key").groupBy("template", "group").agg(F.max("new").alias("new"))
    return found.groupBy("template").agg(F.count_if("new").alias("documents"), F.count(F.lit(1)).alias("groups")).where(
        (F.col("documents") >= min_documents) & (F.col("documents") >= MIN_NEW_SHARE * F.col("groups"))).select("template")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                         text_col: str = "text", dropped_col: str | None = None) -> DataFrame:
    """``docs`` with recurring lines removed from the text column.

    All rows and columns stay; a text of nothing but boilerplate becomes empty,
    and a null text stays null.  Repeated rows are treated alike.  With
    ``dropped_col``, a column of that name counts the removed lines.
    """
    key, gone = (fresh_name(docs, c) for c in ("text_key", "gone"))
    docs = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    lines = F.split(F.col(text_col), "\n")
    parsed = docs.select(F.col(key).alias("key"), F.posexplode(F.transform(lines, parse)).alias("line", "parsed"))
    parsed = stored(parsed.where("parsed is not null").select("key", "line", "parsed.*"), "line_templates")
    worded = word_templates(parsed, docs.select(F.col(key).alias("key"), lines.alias("lines")), min_documents)
    recurring = small_side(recurring_templates(parsed, worded, min_documents), "recurring_templates")
    hits = parsed.select("key", "line", "template").unionByName(worded).join(recurring, "template")
    hits = small_side(hits.groupBy(F.col("key").alias(key)).agg(F.collect_set("line").alias(gone)), "recurring_lines")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(F.col(gone), i))
    joined = docs.join(hits, key, "left")
    if dropped_col:
        joined = joined.withColumn(dropped_col, F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).drop(key, gone)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, and how many went."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return drop_recurring_lines(docs, dropped_col="n_dropped").select("doc_id", "n_dropped", "text")
