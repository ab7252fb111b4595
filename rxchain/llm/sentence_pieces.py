"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and normaliser
settings are read here and rebuilt as a ``tokenizers`` pipeline: the normaliser
with the space marker, a unigram or BPE model and byte fallback, and a decoder.
Batches are encoded by several threads.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import once_per_worker, read_documents, tokenizer_path
from rxchain.llm.token_ids import slices

SPACE = "▁"
# Bytes of text encoded at a time; encodings take many times the text's size.
SLICE_BYTES = 2 << 20
UNIGRAM, BPE = 1, 2
# Types of pieces.
UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 2, 3, 4, 5, 6


def message(data: bytes) -> dict[int, list]:
    """Values of a protocol buffer message by field number."""
    found, at = {}, 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value, at = data[at:at + size], at + size
        found.setdefault(tag >> 3, []).append(value)
    return found


def read_model(path: str) -> dict:
    """Pieces ``(text, score, type)`` and the settings that encoding needs."""
    with open(path, "rb") as file:
        model = message(file.read())
    pieces = []
    for piece in map(message, model[1]):
        pieces.append((piece[1][0].decode("utf-8"), struct.unpack("<f", piece.get(2, [bytes(4)])[0])[0], piece.get(3, [1])[0]))
    trainer, normaliser = message(model[2][0]), message(model.get(3, [b""])[0])
    return {"pieces": pieces, "kind": trainer.get(3, [UNIGRAM])[0], "charsmap": normaliser.get(2, [b""])[0],
            "dummy_prefix": bool(normaliser.get(3, [1])[0]), "trim_spaces": bool(normaliser.get(4, [1])[0])}


def build_tokenizer(path: str):
    """The model at ``path`` as a ``tokenizers`` tokenizer."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers
    spec = read_model(path)
    pieces = spec["pieces"]
    ids = {text: i for i, (text, _, _) in enumerate(pieces)}
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = any(p[2] == BYTE for p in pieces)
    if spec["kind"] == UNIGRAM:
        model = models.Unigram([(t, s) for t, s, _ in pieces], unk_id=unknown, byte_fallback=fallback)
    elif spec["kind"] == BPE:
        # A piece may come from any two pieces; the better its score, the earlier.
        normal = {t for t, _, kind in pieces if kind not in (UNKNOWN, CONTROL, UNUSED, BYTE)}
        merges = [(-score, ids[t[:k]], ids[t[k:]], t[:k], t[k:]) for t, score, kind in pieces if t in normal
                  for k in range(1, len(t)) if t[:k] in normal and t[k:] in normal]
        model = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown][0],
                           fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(spec["charsmap"])] if spec["charsmap"] else []
    if spec["trim_spaces"]:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec["dummy_prefix"]:
        steps += [normalizers.Prepend(SPACE)]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in t.lstrip(SPACE) for t, _, _ in pieces):
        # No piece continues into a next word, so words can be encoded alone.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("{0}*[^{0}]+|{0}+$".format(SPACE)), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if spec["dummy_prefix"] else [])])
    return tokenizer


def encode_pieces(docs: DataFrame, model: str, threads: int = 2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (little-endian 32-bit integers), ``n_tokens`` and
    ``round_trip`` (decoding gives the text back) for every row.

    A null or empty text has no ids and round-trips as empty.  Repeated rows
    are encoded each; an empty table stays empty; other columns are ignored.
    """
    get_tokenizer = once_per_worker(docs.sparkSession, build_tokenizer, model)

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        tokenizer = get_tokenizer()
        for batch in slices(batches, size=SLICE_BYTES):
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            ids = [e.ids if t else [] for e, t in zip(tokenizer.encode_batch_fast(texts, add_special_tokens=False), texts)]
            back = tokenizer.decode_batch(ids, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary()),
                 pa.array(map(len, ids), pa.int64()), pa.array([a == b for a, b in zip(texts, back)])],
                names=["id", "ids", "n_tokens", "round_trip"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, ids binary, n_tokens long, round_trip boolean")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's pieces, and whether they decode
    to its text."""
    return encode_pieces(read_documents(spark, root), tokenizer_path("piece_bpe_32k.model")).select(
        F.col("id").alias("doc_id"), "n_tokens", F.crc32("ids").alias("ids_crc32"), "round_trip")
