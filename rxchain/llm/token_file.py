"""A token file: concatenated ids with Elias-Fano coded document boundaries.

Documents are dealt to tasks by ascending id.  Each task writes blocks of
about a million ids.  A block holds its ids in 16 or 32 bits, and the documents'
ends and numbers as Elias-Fano sequences: low bits packed, high bits in unary,
and the place of every 256th one for selection.  An end takes about 2 + log2(mean
length) bits.  A chosen document is found by selecting among the numbers, and its
ids by selecting two ends, without a table of offsets.
Blocks are rows of a Parquet table, so Spark's writer commits them as one,
also when tasks are repeated, and any store that Spark reads can hold them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxchain.llm.corpus import new_folder, once_per_worker, read_documents, tokenizer_path
from rxchain.llm.token_ids import TextEncoder, slices

END_ID = 2
BLOCK_TOKENS = 1 << 20
SELECT_STEP = 256
# Elias-Fano sequences in a block.
SEQUENCE = "struct<n: int, low_bits: int, low: binary, high: binary, selected: binary>"
BLOCKS = ("part int, before long, n_tokens long, id_bytes int, ids binary, unnamed int, first_doc long, last_doc long, "
          "docs {0}, ends {0}".format(SEQUENCE))


class Boundaries:
    """An ascending sequence of integers in Elias-Fano form."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, selected: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.selected = np.frombuffer(selected, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> "Boundaries":
        values = values.astype(np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1 == 1)
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        high[ones] = True
        return cls(n, bits, low.tobytes(), np.packbits(high).tobytes(), ones[::SELECT_STEP].astype("<u4").tobytes())

    def row(self) -> dict:
        return {"n": self.n, "low_bits": self.low_bits, "low": self.low.tobytes(), "high": self.high.tobytes(),
                "selected": self.selected.tobytes()}

    def lows(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8:-(-b // 8)])[a % 8:a % 8 + b - a].reshape(last - first, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Value ``i``, reading the high bits from the last noted place on."""
        at, skip = int(self.selected[i // SELECT_STEP]), i % SELECT_STEP
        byte, span = at // 8, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + span])[at - 8 * byte:])
            if len(ones) > skip:
                return int((at + ones[skip] - i) << self.low_bits | self.lows(i, i + 1)[0])
            span *= 4

    def place(self, value: int) -> int:
        """Number of values below ``value``."""
        return bisect_left(range(self.n), value, key=self.__getitem__)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.n]
        return (ones - np.arange(self.n)) << self.low_bits | self.lows(0, self.n)


def write_token_file(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode texts and write their ids to the new folder ``path`` in
    ascending order of id, each text ended by ``end_id``.

    A null or empty text is its end id alone.  Rows with equal ids follow each
    other, ordered by a hash of their text; rows without an id come first.  An
    empty table gives a file without blocks; other columns are ignored.
    """
    get_encoder = once_per_worker(docs.sparkSession, TextEncoder, tokenizer)

    def encode(batches):
        encoder = get_encoder()
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, lengths = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype(kind)
            ends = np.cumsum(lengths + 1)
            first = 0
            while first < batch.num_rows:
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                end = int(ends[last - 1])
                named = batch.column(0)[first:last].drop_null().to_numpy()
                first_doc, last_doc = (int(named[0]), int(named[-1])) if len(named) else (None, None)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "n_tokens": end - begin, "id_bytes": kind.itemsize,
                    "ids": ids[begin:end].tobytes(), "unnamed": last - first - len(named), "first_doc": first_doc, "last_doc": last_doc,
                    "docs": Boundaries.of(named - (first_doc or 0)).row(), "ends": Boundaries.of(ends[first:last] - begin).row()}], schema=schema)
                before += end - begin
                first = last

    sequence = pa.struct([("n", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("selected", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
                        ("ids", pa.binary()), ("unnamed", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                        ("docs", sequence), ("ends", sequence)])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids before it in the
    whole file), ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    With ``wanted`` numbers, only blocks that can hold them are read, and only
    their ends and ids are decoded.  Unknown numbers give no row.
    """
    chosen = None if wanted is None else sorted(set(wanted))

    def places(row, docs):
        """Places of the documents to return among all of the block."""
        if chosen is None:
            return np.arange(row["unnamed"] + docs.n)
        inside = [d for d in chosen if row["first_doc"] <= d <= row["last_doc"]]
        return np.array([row["unnamed"] + i for d in inside for i in range(
            docs.place(d - row["first_doc"]), docs.place(d + 1 - row["first_doc"]))], int)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                docs, marks = Boundaries(**row["docs"]), Boundaries(**row["ends"])
                at = places(row, docs)
                if chosen is None:
                    ends, names = marks.all(), [None] * row["unnamed"] + (docs.all() + (row["first_doc"] or 0)).tolist()
                    starts = np.concatenate([[0], ends[:-1]])
                else:
                    ends, starts = (np.array([marks[i] if i >= 0 else 0 for i in at - back], np.int64) for back in (0, 1))
                    names = [docs[i - row["unnamed"]] + row["first_doc"] for i in at.tolist()]
                ids = np.frombuffer(row["ids"], "<u{}".format(row["id_bytes"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(np.full(len(ends), row["part"], np.int32)),
                     pa.array(starts + row["before"]), pa.array(ends - starts),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "part", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per writing task, which bounds both the window and the broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    if chosen is not None:
        blocks = blocks.where((F.col("last_doc") >= min(chosen, default=0)) & (F.col("first_doc") <= max(chosen, default=0)))
    docs = blocks.mapInArrow(decode, "doc_id long, part int, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write every document to a token file and read it back, with a checksum
    of each document's ids."""
    path = new_folder(spark, "token_file")
    write_token_file(read_documents(spark, root), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
