"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.corpus import stored

# A round's edges are stored in one file for so many of them.
FILE_EDGES = 500_000


def stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of them: the larger ones
    (``upward``), or else the smaller ones and the node itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    near = both.join(least, "u")
    if upward:
        linked = near.where("v > u").select(F.col("v").alias("a"), F.least("m", "u").alias("b"))
    else:
        linked = near.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an
    edge to another one.

    ``edges`` has integer columns ``a`` and ``b``.  Alternating large and small
    stars end after a number of rounds logarithmic in the nodes; each round is
    stored, so lineage stays short.  No round has more edges than the one before,
    so their number tells how few files hold them, whatever the shuffle partitions.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component_edges")
    state, files = None, 1 + edges.count() // FILE_EDGES
    while True:
        edges = stored(stars(stars(edges, True), False).coalesce(files), "component_edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
