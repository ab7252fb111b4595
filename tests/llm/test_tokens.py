"""Encoding, packing and the token file against the plain tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rxchain.llm.corpus import once_per_worker, tokenizer_path
from rxchain.llm.packing import pack_documents
from rxchain.llm.sentence_pieces import encode_pieces
from rxchain.llm.token_file import Boundaries, read_token_file, write_token_file
from rxchain.llm.token_ids import TextEncoder


def plain_ids(name: str, texts: list, end_id: int) -> list:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


def test_packing_keeps_every_id_without_padding(documents, texts):
    pieces = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), size=256).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert [ids[i] for i in range(len(texts))] == plain_ids("byte_bpe_50k.json", texts, 1)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_token_file_round_trip(spark, documents, texts, tmp_path):
    path = os.path.join(str(tmp_path), "tokens")
    write_token_file(documents, tokenizer_path("word_bpe_49k.json"), path)
    rows = sorted(read_token_file(spark, path).collect())
    expected = plain_ids("word_bpe_49k.json", texts, 2)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [0, *np.cumsum([len(e) for e in expected])[:-1].tolist()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_strings_of_special_tokens(name):
    texts = pa.array(["one<|endoftext|>two", "a <|endoftext|> <|startoftext|>", "<|EndOfText|>", "no such string", None])
    plain = Tokenizer.from_file(tokenizer_path(name))
    for plain_strings in (False, True):
        plain.encode_special_tokens = plain_strings
        ids, lengths = TextEncoder(tokenizer_path(name), plain_strings).encode(texts)
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(map(len, expected))


def test_chosen_documents(spark, texts, tmp_path):
    rows = [(7 * i - 300, t) for i, t in enumerate(texts)] + [(None, "x"), (None, "y"), (7, "twice"), (7, "twice"), (1 << 62, "far")]
    path = str(tmp_path / "tokens")
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tokenizer_path("word_bpe_49k.json"), path)
    everything = read_token_file(spark, path).collect()
    assert len(everything) == len(rows)
    wanted = {-300, 8, 7, 15, 1 << 62}
    found = read_token_file(spark, path, [*wanted, 7]).collect()
    assert sorted(found) == sorted(r for r in everything if r.doc_id in wanted) and len(found) == 6


def test_boundaries_select():
    values = np.cumsum(np.random.default_rng(2).integers(1, 3000, 1500))
    marks = Boundaries.of(values)
    assert marks.all().tolist() == [marks[i] for i in range(len(values))] == values.tolist()
    assert [marks.place(v) for v in (0, *values[::99], values[-1] + 1)] == np.searchsorted(values, [0, *values[::99], values[-1] + 1]).tolist()


def test_sentence_pieces_equal_the_original_library(documents, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = {r.id: r for r in encode_pieces(documents, path).collect()}
    assert [np.frombuffer(rows[i].ids, "<u4").tolist() for i in range(len(texts))] == [original.encode(t or "") for t in texts]
    assert all(r.round_trip for r in rows.values())


def test_workers_keep_what_they_built(spark):
    get = once_per_worker(spark, object)

    def look(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"worker": [os.getpid()], "built": [id(get())]})

    rows = spark.range(0, 64, 1, 32).mapInArrow(look, "worker long, built long").distinct().collect()
    assert len(rows) == len({row.worker for row in rows})
