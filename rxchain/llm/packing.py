"""Packing documents into training sequences of balanced attention cost.

Attention within a document costs a linear and a quadratic part of its length.
Each task packs some megabytes of documents at a time: pieces of a whole sequence
stand alone, and the remaining ends go, longest first, to the sequence of
lowest cost that still has room for them.  Ends that fit nowhere whole are cut
to fill the gaps that are left, so no sequence holds padding.  What doesn't
fill a last whole sequence goes to shorter ones whose lengths are powers of
two.  Packing needs no shuffle, and memory is bounded by one such batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import once_per_worker, read_documents, tokenizer_path
from rxchain.llm.token_ids import TextEncoder, slices

SEQUENCE_TOKENS = 2048
END_ID = 1
# Cost of one token by itself, and of one pair of tokens in a document.
LINEAR_COST, PAIR_COST = 1.0, 1.0 / 1024
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that hold
    documents of ``lengths`` tokens gaplessly; ``size`` is a power of two."""
    whole, ends = lengths // size, lengths % size
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * size
    alone = np.stack([doc, start, np.full_like(doc, size), np.arange(len(doc)), np.zeros_like(doc)], 1)
    left = int(ends.sum())
    room = np.array([size] * (left // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1)
                                               if (left % size) >> b & 1], np.int64)
    filled, cost, pieces = np.zeros_like(room), np.zeros(len(room)), []

    def put(document, begin, tokens, to):
        pieces.append((document, begin, tokens, len(doc) + to, filled[to]))
        filled[to] += tokens
        room[to] -= tokens
        cost[to] += LINEAR_COST * tokens + PAIR_COST * tokens * tokens

    uncut = []
    for document in np.argsort(-ends, kind="stable")[:np.count_nonzero(ends)]:
        to = int(np.argmin(np.where(room >= ends[document], cost, np.inf)))
        if room[to] >= ends[document]:
            put(document, whole[document] * size, ends[document], to)
        else:
            uncut.append(document)
    gaps = iter(np.argsort(-room, kind="stable"))
    to = next(gaps, None)
    for document in uncut:
        begin = whole[document] * size
        while begin < lengths[document]:
            while room[to] == 0:
                to = next(gaps)
            tokens = min(room[to], lengths[document] - begin)
            put(document, begin, tokens, to)
            begin += tokens
    return np.concatenate([alone, np.array(pieces, np.int64).reshape(-1, 5)])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece with its ids as little-endian 32-bit integers.
    A null or empty text is its end id alone; repeated rows are packed each by
    itself; an empty table gives no pieces; other columns are ignored.
    """
    get_encoder = once_per_worker(docs.sparkSession, TextEncoder, tokenizer)

    def pack(batches):
        encoder = get_encoder()
        sequence = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            ids, lengths = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            lengths = lengths + 1
            doc, start, length, seq, offset = pack_lengths(lengths, size).T
            base = (np.cumsum(lengths) - lengths)[doc] + start
            data = memoryview(ids.tobytes())
            blobs = [data[4 * a:4 * b] for a, b in zip(base.tolist(), (base + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]),
                 pa.array(seq + sequence), pa.array(offset), pa.array(blobs, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(seq.max()) + 1

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into 2,048-token sequences, with a checksum of
    each piece's ids."""
    return pack_documents(read_documents(spark, root), tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
