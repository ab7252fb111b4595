"""The queries over a table of documents, and the whole pipeline, on a small
table with copies, shared passages, odd rows and an extra column."""

from __future__ import annotations

import hashlib
import re
import zlib
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rxchain.llm import (exact_dedup, integer_clusters, language_id, license_notices, line_templates, minmax_hash, ngram_join, packing,
                         phrase_mining, quality_rules, repeated_strings, sentence_pieces, token_file)
from rxchain.llm.corpus import tokenizer_path

QUERIES = [repeated_strings.without_repeats, token_file.token_file, packing.packed_documents, license_notices.document_licenses,
           quality_rules.document_quality, language_id.document_languages, sentence_pieces.document_pieces, exact_dedup.exact_duplicates,
           line_templates.documents_without_boilerplate, ngram_join.near_duplicate_documents, minmax_hash.documents_without_copies,
           phrase_mining.document_phrases, corpus_pipeline.run]


@pytest.fixture(scope="module")
def table(spark, texts, tmp_path_factory) -> tuple:
    root = str(tmp_path_factory.mktemp("documents"))
    # Made-up prose of 40 different words each, which every stage should keep.
    clean = {1000 + i: " ".join("{}{}".format(w, "".join("abcdefghij"[int(d)] for d in str(97 * i + k)))
                                for k, w in enumerate(["lorem", "ipsum", "dolor", "sit"] * 10)) for i in range(12)}
    rows = dict(enumerate(texts)) | clean
    langs = ["en", "fr", None]
    spark.createDataFrame([(i, t, langs[i % 3], "host{}".format(i % 3), len(t or ""), i) for i, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, key long").repartition(3).write.parquet(root + "/documents.parquet")
    return root, rows, clean


def rows_of(query, spark, root) -> dict:
    found = query(spark, root).collect()
    assert len(found) == len({r.doc_id for r in found})
    return {r.doc_id: r for r in found}


def test_kept_bytes(spark, table):
    root, rows, _ = table
    data = {i: (t or "").encode() for i, t in rows.items()}
    counts = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    found = rows_of(QUERIES[0], spark, root)
    for i, d in data.items():
        gone = sorted({j for k in range(len(d) - 199) if counts[d[k:k + 200]] > 1 for j in range(k, k + 200)})
        spans = sum(1 for a, b in zip([-2, *gone], gone) if b != a + 1)
        kept = bytes(b for j, b in enumerate(d) if j not in set(gone))
        assert tuple(found[i])[:5] == (i, len(d), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_token_file_and_packing(spark, table):
    root, rows, _ = table
    ids = lambda name, text, end: [*Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, end]
    crc = lambda part: zlib.crc32(array("I", part).tobytes())
    found, start = rows_of(token_file.token_file, spark, root), 0
    for i in sorted(rows):
        expected = ids("word_bpe_49k.json", rows[i], 2)
        assert tuple(found[i])[:4] == (i, start, len(expected), crc(expected))
        start += len(expected)
    pieces, sequences = packing.packed_documents(spark, root).collect(), Counter()
    whole = {i: ids("byte_bpe_50k.json", rows[i], 1) for i in rows}
    for p in pieces:
        assert (p.ids_crc32, p.doc_tokens) == (crc(whole[p.doc_id][p.start:p.start + p.length]), len(whole[p.doc_id]))
        sequences[p.sequence_id] += p.length
    assert sum(sequences.values()) == sum(map(len, whole.values())) and max(sequences.values()) <= 2048


def test_verdicts_on_documents(spark, table):
    root, rows, clean = table
    quality = rows_of(quality_rules.document_quality, spark, root)
    assert set(quality) == set(rows) and all(quality[i].n_words == 40 and not quality[i].base_failed for i in clean)
    languages = rows_of(language_id.document_languages, spark, root)
    assert set(languages) == set(rows)
    for i, r in languages.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in ("en", "fr", "und") and (re.search(r"[^\W\d_]", rows[i] or "") or r.lang_pred == "und")


def test_exact_copies(spark, table):
    root, rows, _ = table
    groups = Counter(t or "" for t in rows.values())
    last = {t or "": i for i, t in sorted(rows.items())}
    for i, r in rows_of(exact_dedup.exact_duplicates, spark, root).items():
        text = rows[i] or ""
        assert tuple(r)[:5] == (i, last[text], groups[text], last[text] == i, hashlib.sha256(text.encode()).hexdigest())


def test_near_copies(spark, table):
    root, rows, clean = table
    near = rows_of(ngram_join.near_duplicate_documents, spark, root)
    hashed = rows_of(minmax_hash.documents_without_copies, spark, root)
    assert set(near) == set(hashed) == set(rows)
    assert all(near[i].component_id == hashed[i].component_id == i and hashed[i].kept for i in clean)
    assert all(r.kept == (i == r.component_id) and hashed[r.component_id].component_id == r.component_id for i, r in hashed.items())


def test_pipeline_keeps_clean_documents(spark, table):
    root, rows, clean = table
    pieces = corpus_pipeline.run(spark, root).collect()
    assert set(clean) <= {p.doc_id for p in pieces}
    # Exact copies, which are many among the other texts, leave one document each.
    kept = Counter(rows[i] for i in {p.doc_id for p in pieces})
    assert max(kept.values()) == 1


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_documents(spark, tmp_path, query):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).count() == 0


def test_embeddings(spark, tmp_path):
    rows = [(i, [float((i * k) % 7) for k in range(64)]) for i in range(40)] + [(99, None), (100, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = integer_clusters.clustered_embeddings(spark, str(tmp_path)).collect()
    sums = Counter()
    for r in found:
        sums[r.cluster] += r.distance
    assert {r.vec_id for r in found} == set(range(40)) and all(
        (r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values())) and len(r.centroid_sha256) == 64 for r in found)
