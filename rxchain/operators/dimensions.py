"""Small lookup tables joined onto the order table.

A lookup is broadcast only after its row count is checked against a bound;
beyond the bound the join is left to Spark (sort-merge, or a runtime
broadcast chosen by adaptive execution from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Column that spreads per-product groups over task slots.
SLOT = "_slot"

# Largest lookup (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def small_dimension(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup whose row count is at most ``limit``.

    Counting a lookup is a cheap scan; the result decides between a broadcast
    hash join and the shuffle join Spark would otherwise pick.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def spread_by_name(df: DataFrame, key: str = "name") -> GroupedData:
    """Group small, compute-heavy input by ``key`` over all task slots.

    Per-product model fits read a few kilobytes but spend real CPU per group.
    Adaptive execution merges small shuffle partitions, which would run every
    fit in one task.  A slot column derived from the key, with an explicit
    partition count, keeps the groups spread; grouping by (key, slot) is the
    same grouping as by key and reuses that partitioning.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    slotted = df.withColumn(SLOT, F.pmod(F.xxhash64(key), F.lit(slots)))
    return slotted.repartition(slots, SLOT).groupBy(key, SLOT)
