"""Removal of long byte strings that repeat anywhere in a corpus.

This is prefix doubling over a suffix array, run on ranges of suffixes.  A
range holds neighbouring start positions, ranked by the string that all of them
share.  Every round sorts the ranges by rank.  A range leaves as unique when no
other has its rank, and as repeated when all ranges of its rank agree on the
whole stretch that they cover.  What is left is cut into shorter ranges, whose
shared string reaches further, until it has the full length.

The first ranges are set by content: each start belongs to the place in its
string where a short substring has the smallest hash.  Equal strings choose
equal places, so one row stands for some 75 starts, and most leave in the first
round.  Ranges keep their text only from the second round on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import BROADCAST_ROWS, read_documents, small_side, stored

STRING_BYTES = 200
# Widths of the ranges of start positions in the rounds after the first.
WIDTHS = (16, 1)
# Ranking a chunk takes some 80 times its bytes.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
RANGES = "id long, key long, at long, n int, anchor int, rank long, whole long"


class RangeFinder:
    """Cuts texts into ranges of start positions of ``length``-byte strings."""

    def __init__(self, length: int):
        self.length = length
        self.core = max(1, length // 4)
        self.window = length - self.core + 1
        self.letters = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
        self.up = self.powers(BASE, CHUNK_BYTES + length + 1)
        self.down = self.powers(pow(BASE, -1, 1 << 64), CHUNK_BYTES + length + 1)

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    @staticmethod
    def mixed(values: np.ndarray) -> np.ndarray:
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Minimum of every window, from running minima of blocks."""
        w, n = self.window, len(values) - self.window + 1
        blocks = np.full(-(-len(values) // w) * w, np.uint64(2**64 - 1))
        blocks[:len(values)] = values
        blocks = blocks.reshape(-1, w)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        return np.minimum(behind[:n], ahead[w - 1:w - 1 + n])

    def ranges(self, data: np.ndarray, ends: np.ndarray):
        """First start, number of starts, anchor, rank and whole hash of each
        range in texts that end at ``ends`` of ``data``."""
        n = len(data) - self.length + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], out=sums[1:])
        hashes = self.mixed((sums[self.core:] - sums[:-self.core]) * self.down[:len(data) - self.core + 1])
        low = np.uint64((1 << 24) - 1)
        places = self.lowest((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low
        inside = np.arange(n) + self.length <= np.repeat(ends, np.diff(ends, prepend=0))[:n]
        first = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (inside[1:] != inside[:-1])]))
        last = np.append(first[1:], n)
        first, last = first[inside[first]], last[inside[first]]
        anchor = places[first].astype(np.int64)
        covered = (sums[last - 1 + self.length] - sums[first]) * self.down[first]
        shape = ((last - first) << 8 | (anchor - first)).astype(np.uint64)
        return first, last - first, anchor - first, hashes[anchor], self.mixed(covered + self.mixed(shape + np.uint64(1)))


def chunks(batches, length: int, size: int = CHUNK_BYTES):
    """Pieces of about ``size`` bytes: ``(rows, offsets, data, ends)``.  A long
    text is cut into pieces that overlap by all but one byte of a string."""
    rows, offsets, parts, total = [], [], [], 0
    for batch in batches:
        for i, text in enumerate(batch.column(2)):
            view = memoryview(text.as_buffer() or b"")
            for at in range(0, max(0, len(view) - length + 1), size):
                part = bytes(view[at:at + size + length - 1])
                if total and total + len(part) > size:
                    yield rows, offsets, parts
                    rows, offsets, parts, total = [], [], [], 0
                rows.append((batch.column(0)[i].as_py(), batch.column(1)[i].as_py()))
                offsets.append(at)
                parts.append(part)
                total += len(part)
    if parts:
        yield rows, offsets, parts


def first_ranges(texts: DataFrame, length: int) -> DataFrame:
    """The ranges of all start positions, with rank and whole hash."""
    def cut(batches):
        finder = RangeFinder(length)
        for rows, offsets, parts in chunks(batches, length):
            ends = np.cumsum([len(p) for p in parts])
            first, n, anchor, rank, whole = finder.ranges(np.frombuffer(b"".join(parts), np.uint8), ends)
            part = np.searchsorted(ends, first, "right")
            ids = np.array(rows, np.int64)[part]
            at = first - (ends - np.diff(ends, prepend=0))[part] + np.array(offsets)[part]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(at), pa.array(n.astype(np.int32)),
                 pa.array(anchor.astype(np.int32)), pa.array(rank.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["id", "key", "at", "n", "anchor", "rank", "whole"])

    return texts.mapInArrow(cut, RANGES)


def settle(ranges: DataFrame, known) -> DataFrame:
    """One row per rank that is unique or needs another round (``mixed``).

    ``known``: whether a range is one of several equal ones, which are repeated
    whatever their rank.
    """
    return ranges.groupBy("rank").agg(
        F.count(F.lit(1)).alias("rows"), F.min("whole").alias("low"), F.max("whole").alias("high"),
        F.first("id").alias("id"), F.first("key").alias("key"), F.first("at").alias("at"),
        F.first("n").alias("n"), F.max(known).alias("known")).where(
        "(rows = 1 and not known) or low <> high").select(
        "rank", (F.col("low") != F.col("high")).alias("mixed"), "id", "key", "at", "n")


def representatives(ranges: DataFrame, mixed: DataFrame, known, more: list[str]) -> DataFrame:
    """One range of each kind whose rank needs another round."""
    kept = ["id", "key", "at", "n", "anchor", *more]
    return ranges.join(mixed, "rank", "left_semi").groupBy("rank", "whole").agg(
        ((F.count(F.lit(1)) > 1) | F.max(known)).alias("known"), *[F.first(c).alias(c) for c in kept]).drop("rank", "whole")


def with_text(texts: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """Add to each range the bytes that its strings cover."""
    lists = ranges.groupBy("id", "key").agg(F.collect_list(F.struct("at", "n", "anchor", "known")).alias("ranges"))
    if ranges.count() <= BROADCAST_ROWS:
        lists = F.broadcast(lists)
    rows = texts.join(lists, ["id", "key"]).select("id", "key", "text", F.explode("ranges").alias("r"))
    return rows.select("id", "key", "r.*", F.substring("text", (F.col("r.at") + 1).cast("int"),
                                                       F.col("r.n") + (length - 1)).alias("bytes"))


def narrowed(ranges: DataFrame, width: int, length: int) -> DataFrame:
    """Cut ranges into aligned ones of ``width`` starts, ranked by the string
    that all starts of an aligned range share."""
    block_of = lambda start: F.floor(start / width).cast("int")
    blocks = F.sequence(block_of(-F.col("anchor")), block_of(F.col("n") - 1 - F.col("anchor")))
    rows = ranges.withColumn("block", F.explode(blocks)).withColumn("begin", F.col("block") * width + F.col("anchor"))
    first, last = F.greatest("begin", F.lit(0)), F.least(F.col("begin") + width, F.col("n"))
    rows = rows.withColumn("first", first).withColumn("n", last - first)
    shared = F.substring("bytes", F.col("begin") + width, F.lit(length - width + 1))
    covered = F.substring("bytes", F.col("first") + 1, F.col("n") + (length - 1))
    anchor = F.col("anchor") - F.col("first")
    return rows.select("id", "key", (F.col("at") + F.col("first")).alias("at"), "n", anchor.alias("anchor"), "known",
                       covered.alias("bytes"), F.xxhash64("block", shared).alias("rank"),
                       F.xxhash64(covered, anchor, "n").alias("whole"))


def unique_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of start positions whose strings occur nowhere else."""
    known = F.lit(False)
    ranges, more, found = first_ranges(texts, length), [], []
    for width in (*WIDTHS, 0):
        settled = stored(settle(ranges, known), "settled_ranges")
        found.append(settled.where(~F.col("mixed")).select("id", "key", "at", "n"))
        if not width:
            break
        mixed = small_side(settled.where("mixed").select("rank"), "mixed_ranks")
        ranges = representatives(ranges, mixed, known, more)
        if not more:
            ranges = with_text(texts, stored(ranges, "mixed_ranges"), length)
        ranges = narrowed(stored(ranges, "mixed_ranges"), width, length)
        known, more = F.col("known"), ["bytes"]
    return found[0].unionByName(found[1]).unionByName(found[2])


def kept_parts(length: int, whole_characters: bool):
    """A task function that removes repeated strings, given each text's unique
    ranges: yields the row's columns, the bytes kept and the spans removed."""
    def remove(batches):
        for batch in batches:
            texts, lists = batch.column("text"), batch.column("ranges")
            kept, spans = [], []
            for text, found in zip(texts, lists):
                view = text.as_buffer()
                data = np.frombuffer(view, np.uint8) if view is not None and view.size else np.zeros(0, np.uint8)
                starts = max(0, len(data) - length + 1)
                steps = np.zeros(len(data) + 1, np.int64)
                if found.is_valid and starts:
                    at, n = (found.values.field(c).to_numpy() for c in ("at", "n"))
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + n, -1)
                repeated = np.flatnonzero(np.cumsum(steps)[:starts] == 0)
                steps[:] = 0
                steps[repeated] = 1
                steps[repeated + length] -= 1
                gone = np.cumsum(steps)[:len(data)] > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                left = data[~gone].tobytes()
                kept.append(left.decode("utf-8", "ignore").encode("utf-8") if whole_characters else left)
                spans.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
            rest = [c for c in batch.schema.names if c not in ("text", "ranges")]
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).cast(pa.int64()),
                 pa.array(kept, pa.binary()), spans], names=[*rest, "n_bytes", "kept", "removed"])
    return remove


def remove_repeats(docs: DataFrame, length: int = STRING_BYTES, id_col: str = "doc_id",
                   text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes (199 to 255
    are practical) that also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the
    input.  Returns ``id``, ``key`` (a hash of id and text), ``n_bytes``,
    ``kept`` (the remaining bytes) and ``removed`` (spans).  A null or short
    text keeps all; repeated rows lose all if they are long enough, as each
    occurs elsewhere; an empty table stays empty; other columns are ignored.
    A string may end inside a character; ``whole_characters`` drops what is
    left of it, so that ``kept`` is valid text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.coalesce(F.col(text_col), F.lit("")).alias("t")).select(
        F.coalesce("row_id", F.lit(-1)).alias("id"), F.xxhash64("row_id", "t").alias("key"), F.encode("t", "UTF-8").alias("text"))
    unique = unique_ranges(texts, length).groupBy("id", "key").agg(F.collect_list(F.struct("at", "n")).alias("ranges"))
    return texts.join(unique, ["id", "key"], "left").select("id", "key", "text", "ranges").mapInArrow(
        kept_parts(length, whole_characters), "id long, key long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once repeated strings are removed."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.length)
    return remove_repeats(read_documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
