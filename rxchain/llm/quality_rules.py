"""Quality rules for documents and for the hosts they come from.

A document fails by itself when it has too few words or repeats too much of
its text.  Hosts are judged by the share of their documents that fail.  Few
documents say little about a host, so its share is shrunk towards the corpus
by a beta prior fitted to all hosts (method of moments).  Documents of a host
whose shrunk share passes a limit fail with it.  Everything is built-in column
expressions, and only one row per host is shuffled before the join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import WORD_BREAK, fresh_name, let, read_documents, small_side, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURES = 0.5
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows found twice or more."""
    def covered(places):
        # A window adds the words up to the next repeated window, five at most.
        steps = F.zip_with(places, F.slice(places, 2, F.size(places)),
                           lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows):
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        hits = lambda o: F.filter(o, lambda x, k: (x.h == F.get(o, k - 1).h) | (x.h == F.get(o, k + 1).h))
        found = lambda o: F.array_sort(F.transform(hits(o), lambda x: x.i))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(order, lambda o: let(found(o), covered)))

    def windows(w):
        places = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)]))

    return let(words, lambda w: F.when(F.size(w) <= WINDOW_WORDS, 0).otherwise(let(windows(w), repeats)))


def document_measures(text: Column) -> Column:
    """A struct of the counts that the document rules use."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[{}]".format(SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def fails_alone(measures: Column) -> Column:
    """Whether a document's own counts reject it."""
    return ((measures.n_words < MIN_WORDS)
            | (100 * measures.n_repeat_words > MAX_REPEAT_PERCENT * measures.n_words))


def host_verdicts(judged: DataFrame, host: str, failed: str,
                  max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``failure_rate`` after
    shrinking, and ``host_failed``.

    With a single host, or hosts that all fail alike, the prior weighs as much
    as one document.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    # Variance between hosts beyond what counting alone would give.
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_samp(rate).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("per_doc"))
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - noise * F.col("per_doc")
    weight = F.greatest(F.lit(1.0), F.coalesce(F.when(between > 0, noise / between - 1), F.lit(1.0)))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is a single row.
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n_docs", shrunk.alias("failure_rate"), (shrunk > max_failures).alias("host_failed"))


def measured_documents(docs: DataFrame, quality: str, text_col: str = "text") -> DataFrame:
    """Add the struct ``quality``: a document's counts and ``base_failed``."""
    return docs.withColumn(quality, let(document_measures(F.col(text_col)), lambda m: m.withField("base_failed", fails_alone(m))))


def judge_measured(measured: DataFrame, quality: str, host_col: str = "source") -> DataFrame:
    """Add ``kept`` to the struct ``quality`` by the rules for documents and
    hosts.  ``measured`` is read twice, so store it first if it is narrow."""
    host, failed = (fresh_name(measured, c) for c in ("host", "host_failed"))
    hosts = host_verdicts(measured.select(F.col(host_col), F.col(quality).base_failed.alias("failed")), host_col, "failed")
    # Only rejected hosts are joined; all others pass.
    rejected = small_side(hosts.where("host_failed").select(F.col("host").alias(host), F.lit(True).alias(failed)), "rejected_hosts")
    kept = ~F.col(quality).base_failed & F.col(failed).isNull()
    return measured.join(rejected, F.col(host_col).eqNullSafe(F.col(host)), "left").withColumn(
        quality, F.col(quality).withField("kept", kept)).drop(host, failed)


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Add ``quality``: the document's counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  A null host counts as one
    host.  Repeated rows are judged alike; an empty table stays empty.  When
    the table has a column ``quality``, the new one gets a leading underscore.
    """
    quality = fresh_name(docs, "quality")
    # Measuring again for the hosts takes less than a stored copy of all texts.
    return judge_measured(measured_documents(docs, quality, text_col), quality, host_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict of every document."""
    measured = measured_documents(read_documents(spark, root), "quality").select("doc_id", "source", "quality")
    return judge_measured(stored(measured, "document_measures"), "quality").select("doc_id", "quality.*")
