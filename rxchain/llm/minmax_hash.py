"""Near duplicates by min-max hashing.

Every n-gram of a document is hashed once under each of a number of
permutations, and the document keeps the smallest and the largest value of
each.  Both agree between two documents with a probability equal to their
Jaccard similarity, so half the permutations give as many values as plain
minimum hashing, with a lower variance.  The values are cut into bands, and
documents that agree on a whole band are candidates.  Their full sets decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents
from rxchain.llm.word_sets import mixed, similar_documents

NGRAM_WORDS = 3
MIN_PERCENT = 85
# A band holds the smallest and the largest values under so many permutations.
BAND_PERMUTATIONS = 4
# Share of links at exactly the least similarity that no band may find.
MAX_MISSED = 1e-5


def band_count(percent: int, values: int, missed: float = MAX_MISSED) -> int:
    """Bands of ``values`` values each that find links at ``percent`` with a
    probability of ``1 - missed``."""
    return int(np.ceil(np.log(missed) / np.log1p(-(percent / 100) ** values))) if percent < 100 else 1


def band_keys(sets: list[np.ndarray], bands: int, permutations: int = BAND_PERMUTATIONS) -> np.ndarray:
    """One key for each band of each set."""
    grams = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    # Odd factors permute the 64-bit integers.
    factors = mixed(np.arange(1, bands * permutations + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((bands, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        values = grams * factor
        key = keys[i // permutations]
        key[:] = mixed(mixed(key + np.minimum.reduceat(values, starts)) + np.maximum.reduceat(values, starts))
    return mixed(keys + np.arange(bands, dtype=np.uint64)[:, None]).T


class SetCounts:
    """Counts the overlaps of some sets with all members at once."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, size: int, percent: int):
        self.members, self.size, self.percent = members, size, percent
        self.sizes = np.array([len(sets[i]) for i in members])
        self.grams = np.concatenate([sets[i] for i in members])

    def partners(self, queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and of the members that overlap them enough."""
        inside = np.zeros((self.size, len(queries)), np.uint8)
        for k, query in enumerate(queries):
            inside[query, k] = 1
        overlap = np.add.reduceat(inside[self.grams], np.cumsum(self.sizes) - self.sizes, axis=0, dtype=np.int32)
        both = self.sizes[:, None] + np.array([len(q) for q in queries])
        # 100 * overlap >= percent * union, with the union written by sizes.
        member, query = np.nonzero((100 + self.percent) * overlap.astype(np.int64) >= self.percent * both)
        return query, self.members[member]


def hashed_duplicates(docs: DataFrame, n: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose n-gram sets share ``percent`` of their union.

    Returns ``id``, ``n_grams`` and ``component``, the smallest id that links
    reach.  Texts without words, and null ones, have no n-grams and are linked
    with nothing.  Repeated rows are in one group; rows without an id count as
    id -1; an empty table stays empty; other columns are ignored.
    """
    bands = band_count(percent, 2 * BAND_PERMUTATIONS)

    def keys_of(sets):
        return [(keys, np.zeros(bands, np.int64)) for keys in band_keys(sets, bands)]

    return similar_documents(docs, n, percent, keys_of, SetCounts, id_col, text_col)


def documents_without_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group at 85 % of three-word n-grams; the first
    of each group is kept."""
    component = F.col("component")
    return hashed_duplicates(read_documents(spark, root)).select(
        F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"), component.alias("keep_id"))
