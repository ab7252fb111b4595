"""Documents whose sets of word n-grams are nearly equal, by prefix trees.

N-grams are hashed, and their hashes are the global order in which every set is
stored.  Linked sets differ in few n-grams, so when the order is cut into more
segments than that, they agree on whole segments.  For each segment, think of a
prefix tree whose order starts there: linked sets then share a path from the root
of several trees.  These paths are the keys by which sets become candidates.  Every
set may leave out some of those that many sets share, so a passage that many
documents share doesn't make them candidates.

Each group of candidates is put into one prefix tree.  A search walks it level
by level for several sets at once.  The overlap counted so far is shared by all
sets below a branch, and a branch is left when the lengths that remain cannot
reach the needed overlap.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents, stored
from rxchain.llm.word_sets import ODD, mixed, similar_documents

NGRAM_WORDS = 3
MIN_PERCENT = 90
# Keys count as frequent when so many sets share them.
FREQUENT = 15
# One segment more for so many that linked sets can differ in.
SPARE_PART = 6
# Classes of sizes are numbered in steps that leave room for a count of keys.
CLASS_STEP = 1 << 40


def segment_paths(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tree paths under which a set can meet a linked one, and for
    each its class of sizes with how many frequent keys the set may leave out there.

    Sizes of linked sets differ by a factor of ``100 / percent`` at most, so
    each set is filed with its own class of sizes and with the one below.
    """
    share, keys, parts = percent / 100, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    size_class = math.floor(math.log(len(grams)) / -math.log(share) + 1e-9) if percent < 100 else 0
    for c in (size_class, size_class - 1) if percent < 100 else ():
        top = share ** -(c + 1)
        differ = math.floor(top * (1 + 1 / share) * (1 - share) / (1 + share) + 1e-6)
        if not differ:
            continue
        spare = 1 + differ // SPARE_PART
        count = differ + 1 + spare
        bounds = np.searchsorted(grams, (np.arange(count + 1) * (((1 << 64) - 1) // count)).astype(np.uint64))
        bounds[-1] = len(grams)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams * ODD), dtype=np.uint64)])
        own = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + mixed(np.arange(count, dtype=np.uint64) + np.uint64((c + 2) << 32)))
        # Empty segments are the most frequent, so they are left out first.
        empty = np.flatnonzero(bounds[1:] == bounds[:-1])[:spare]
        keys.append(np.delete(own, empty))
        parts.append(np.full(count - len(empty), (c + 1) * CLASS_STEP + spare - len(empty)))
    return np.concatenate(keys), np.concatenate(parts)


def telling_keys(keys: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The keys that sets share, without frequent ones that they may leave out.

    Linked sets share more keys of a class than either may leave out.  All sets
    leave out frequent keys in the same order, so the last shared one stays.
    """
    sharing = Window.partitionBy("key")
    shared = stored(keys.select("*", F.count(F.lit(1)).over(sharing).alias("n"), F.min("node").over(sharing).alias("low"),
                                F.max("node").over(sharing).alias("high")).where("low < high").drop("low", "high"), "shared_keys")
    order = F.dense_rank().over(Window.partitionBy("node", "part").orderBy("key"))
    kept = shared.where(F.col("n") >= frequent).withColumn("order", order).where(F.col("order") > F.col("part") % CLASS_STEP)
    return shared.where(F.col("n") < frequent).select("key", "node").unionByName(kept.select("key", "node"))


class SetTree:
    """A prefix tree of different sorted sets, with unbranched paths as one
    edge.  The edges of each level lie in one flat array."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, size: int, percent: int):
        self.size, self.percent, self.levels = size, percent, []
        order = sorted(members.tolist(), key=lambda i: sets[i].astype(">i4").tobytes())
        # Sets below each node to come, with its parent and depth.
        below = self.branches(sets, order, 0, 0)
        while below:
            edges, nodes, level = [], [], below
            below = []
            for parent, order, depth in level:
                first, last = sets[order[0]], sets[order[-1]]
                common = min(len(first), len(last))
                differs = np.flatnonzero(first[depth:common] != last[depth:common])
                end = depth + int(differs[0]) if len(differs) else common
                sizes = [len(sets[i]) for i in order]
                ends_here = sizes[0] == end
                edges.append(first[depth:end])
                nodes.append((parent, end, min(sizes), max(sizes), order[0] if ends_here else -1, first[end - 1]))
                below += self.branches(sets, order[ends_here:], end, len(nodes) - 1)
            self.levels.append((np.concatenate(edges), np.cumsum([0, *map(len, edges)]), *np.array(nodes).T))

    @staticmethod
    def branches(sets: list[np.ndarray], order: list[int], depth: int, parent: int) -> list[tuple]:
        """``order``, sorted sets that agree up to ``depth``, by their next n-gram."""
        return [(parent, list(group), depth) for _, group in itertools.groupby(order, key=lambda i: sets[i][depth])]

    def partners(self, queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and of the members that overlap them enough."""
        share, sizes = self.percent, np.array([len(q) for q in queries])
        inside = np.zeros((self.size, len(queries)), np.uint8)
        for k, query in enumerate(queries):
            inside[query, k] = 1
        found, place, overlaps = [], np.zeros(1, int), np.zeros((1, len(queries)), int)
        for edges, bounds, parent, end, least, most, member, last in self.levels:
            live = np.flatnonzero(place[parent] >= 0)
            if not len(live):
                break
            lengths = (bounds[1:] - bounds[:-1])[live]
            starts = np.cumsum(lengths) - lengths
            at = np.arange(starts[-1] + lengths[-1]) + np.repeat(bounds[live] - starts, lengths)
            overlap = overlaps[place[parent[live]]] + np.add.reduceat(inside[edges[at]], starts, axis=0, dtype=np.int32)
            rest = sizes - np.stack([np.searchsorted(q, last[live], "right") for q in queries], 1)
            reach = overlap + np.minimum(rest, (most - end)[live, None])
            # 100 * overlap >= share * union, with the union written by sizes.
            open_ = (100 + share) * reach >= share * (sizes + least[live, None])
            enough = ((100 + share) * overlap >= share * (sizes + end[live, None])) & (member[live, None] >= 0)
            node, query = np.nonzero(enough)
            found.append((query, member[live[node]]))
            kept = open_.any(axis=1)
            place = np.full(len(parent), -1)
            place[live[kept]] = np.arange(np.count_nonzero(kept))
            overlaps = overlap[kept]
        return tuple(np.concatenate(part) for part in zip(*found))


def near_duplicates(docs: DataFrame, n: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents that links connect: two are linked when their
    n-gram sets share at least ``percent`` of their union.

    Returns ``id``, ``n_grams`` and ``component`` (its smallest id).  Texts
    without words, and null ones, have no n-grams and are linked with nothing.
    Repeated rows are in one component; rows without an id count as id -1; an
    empty table stays empty; other columns are ignored.
    """
    def keys_of(sets):
        return [segment_paths(s, percent) for s in sets]

    return similar_documents(docs, n, percent, keys_of, SetTree, id_col, text_col, telling_keys)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component at 90 % of three-word n-grams.  The
    first document of a component is the one to keep."""
    return near_duplicates(read_documents(spark, root)).select(
        F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("component").alias("keep_id"))
