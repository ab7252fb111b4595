"""A set of 64-bit keys as a table of bits, of the same size for any input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27


class KeyTable:
    """Holds keys, and some others by chance: the more, the fuller it is."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyTable":
        """Collects the bits set by the column ``key``, never the keys themselves."""
        place = F.col("key").bitwiseAND(TABLE_BITS - 1)
        bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
        rows = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(TABLE_BITS // 64, np.uint64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def __contains__(self, other: "KeyTable") -> bool:
        return not np.any(other.words & ~self.words)

    def __or__(self, other: "KeyTable") -> "KeyTable":
        return KeyTable(self.words | other.words)

    def hold(self, keys: np.ndarray) -> np.ndarray:
        word = self.words[(keys >> np.uint64(6)) & np.uint64(len(self.words) - 1)]
        return (word >> (keys & np.uint64(63))) & np.uint64(1) == 1
