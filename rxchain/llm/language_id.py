"""Language identification by the nearest of several centroids per language.

Texts are TF-IDF vectors of hashed character n-grams, one to three long.  The
document frequencies come from all labelled texts.  Centroids come from a
bounded sample of each language, clustered by cosine, so that a language with
several kinds of text gets several centroids.  A text farther from every
centroid than a limit is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents
from rxchain.llm.token_ids import slices

FEATURES = 1 << 13
CENTROIDS = 4
# Bound on the labelled texts of each language that centroids are fitted to.
SAMPLE_TEXTS = 500
MIN_SIMILARITY = 0.2
UNKNOWN = "und"


def vectors(texts: pa.Array, step: int = 256):
    """Counts of the hashed n-grams in some texts at a time."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    for first in range(0, len(lower), step):
        codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in lower.slice(first, step).to_pylist()]
        sizes = [len(c) for c in codes]
        row = np.repeat(np.arange(len(codes)), sizes) * FEATURES
        code = np.concatenate([*codes, np.zeros(0, np.uint32)]).astype(np.uint64)
        counts, grams = np.zeros(len(codes) * FEATURES), np.zeros(len(code), np.uint64)
        for n in range(3):
            grams = (grams[:len(code) - n] * np.uint64(0x100000001B3)) + code[n:] + np.uint64(n + 1)
            whole = row[:len(grams)] == row[n:] if n else slice(None)
            feature = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(51)).astype(np.int64)
            counts += np.bincount((row[:len(grams)] + feature)[whole], minlength=len(counts))
        yield counts.reshape(len(codes), FEATURES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors with damped counts."""
    values = np.log1p(counts) * idf
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of unit vectors, started from far-apart ones."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(1))]])
    for _ in range(10):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature over all ``texts``."""
    def count(batches):
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in slices(batches, 0):
            for counts in vectors(batch.column(0)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])

    found = np.zeros(FEATURES + 1)
    for feature, n in texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        found[feature] = n
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def sample_texts(labelled: DataFrame) -> DataFrame:
    """About ``SAMPLE_TEXTS`` distinct texts of each language, picked by a hash;
    copies of a text count once."""
    text_hash = F.xxhash64("text")
    sizes = F.broadcast(labelled.select("lang", text_hash.alias("hash")).distinct().groupBy("lang").count())
    picked = F.pmod(text_hash, F.lit(1 << 20)) * F.col("count") < SAMPLE_TEXTS * (1 << 20)
    return labelled.join(sizes, "lang").where(picked).select("lang", "text").distinct()


def fit(labelled: DataFrame) -> dict:
    """Fit to ``text`` and ``lang``: idf weights, centroids and their labels."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    idf = document_frequencies(labelled)

    def centroids(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        found = cluster(np.vstack([weighted(c, idf) for c in vectors(texts)]), CENTROIDS)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(found), "centre": found.tolist()},
                        schema=pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float64()))]))

    sample = sample_texts(labelled)
    rows = sample.groupBy("lang").applyInArrow(centroids, "lang string, centre array<double>").collect()
    rows = sorted(rows, key=lambda r: r.lang)
    return {"idf": idf, "labels": [r.lang for r in rows], "centres": np.array([r.centre for r in rows]).reshape(-1, FEATURES)}


def predict(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text",
            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``id``, ``lang`` (of the nearest centroid), ``score`` (its cosine) and
    ``rejected`` (score below ``min_similarity``) for every row.

    A null text and one without a letter is ``und`` with score 0 and rejected,
    as is every text when nothing could be learned; ties go to the first label
    in alphabetic order; other columns are ignored.
    """
    def nearest(batches):
        labels = np.array([*model["labels"], UNKNOWN], object)
        for batch in slices(batches):
            texts = batch.column(1)
            scores = np.concatenate([weighted(c, model["idf"]) @ model["centres"].T for c in vectors(texts)])
            best = scores.argmax(1) if len(labels) > 1 else np.zeros(len(texts), int)
            score = scores.max(1, initial=0.0)
            lettered = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.where(lettered & (len(labels) > 1), best, len(labels) - 1)
            score = np.where(lettered, np.clip(score, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels[best], pa.string()), pa.array(score),
                                              pa.array(~lettered | (score < min_similarity))],
                                             names=["id", "lang", "score", "rejected"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        nearest, "id long, lang string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, root)
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                                       F.col("lang").alias("lang_pred"), "score", "rejected")
