"""Duplicate operators against brute force over all pairs or strings."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each, without_repeated_strings
from rxchain.llm import components, corpus, word_sets
from rxchain.llm.exact_dedup import duplicate_groups
from rxchain.llm.line_templates import drop_recurring_lines
from rxchain.llm.minmax_hash import SetCounts, band_count, band_keys, hashed_duplicates
from rxchain.llm.ngram_join import CLASS_STEP, SetTree, near_duplicates, telling_keys
from rxchain.llm.repeated_strings import remove_repeats
from rxchain.session import output_path


def test_repeated_strings(documents, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for d in data:
        gone = {j for i in range(len(d) - 199) if counts[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        expected.append(bytes(b for j, b in enumerate(d) if j not in gone))
    rows = {r.id: r for r in remove_repeats(documents).collect()}
    assert [bytes(rows[i].kept) for i in range(len(data))] == expected
    assert all(r.n_bytes == len(r.kept) + sum(s.length for s in r.removed) for r in rows.values())


@pytest.mark.parametrize("edges_per_file, files", [(500_000, 1), (20, 3)])
def test_components_are_stored_in_few_files(spark, monkeypatch, edges_per_file, files):
    monkeypatch.setattr(components, "FILE_EDGES", edges_per_file)
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    # Two chains, of the even and of the odd numbers.
    edges = spark.range(40).selectExpr("id AS a", "id + 2 AS b")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = components.connected_components(edges)
        assert {r.node: r.component for r in found.collect()} == {i: i % 2 for i in range(42)}
        assert len(found.inputFiles()) == files
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("operator, n, percent", [(near_duplicates, 3, 90), (near_duplicates, 5, 80), (hashed_duplicates, 3, 85),
                                                  (hashed_duplicates, 2, 100)])
def test_ngram_components(documents, texts, operator, n, percent, monkeypatch):
    # Blocks so small that the larger groups are cut into several.
    monkeypatch.setattr(word_sets, "BLOCK_SETS", 3)
    monkeypatch.setattr(word_sets, "SKETCH_SETS", 5)
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    rows = {r.id: (r.n_grams, r.component) for r in operator(documents, n, percent).collect()}
    assert rows == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def edited_sets(rng, count: int, edits: int, size: int) -> list:
    """Made-up sets that each differ from one common set in some members."""
    common = rng.integers(0, 1 << 63, size).astype(np.uint64)
    found = []
    for _ in range(count):
        own = common.copy()
        own[rng.choice(size, edits, replace=False)] = rng.integers(0, 1 << 63, edits).astype(np.uint64)
        found.append(np.unique(own))
    return found


@pytest.mark.parametrize("index", [SetTree, SetCounts])
@pytest.mark.parametrize("blocks", [1, 2])
def test_links_between_sets(index, blocks):
    rng = np.random.default_rng(4)
    sets = edited_sets(rng, 90, 9, 100) + edited_sets(rng, 40, 4, 100) + edited_sets(rng, 5, 1, 3)
    second = rng.random(len(sets)) < 0.5 if blocks == 2 else np.zeros(len(sets), bool)
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if (blocks == 1 or second[i] != second[j]) and 100 * shared >= 85 * (len(a) + len(b) - shared):
                group = [min(group[i], group[j]) if g == max(group[i], group[j]) else g for g in group]
    assert word_sets.connect(sets, second, 85, index).tolist() == group


@pytest.mark.parametrize("blocks", [1, 2])
def test_sketches_keep_links_and_part_other_sets(blocks):
    rng = np.random.default_rng(6)
    # Made-up sets: near copies of three sizes, and others that share a few n-grams.
    near = [edited_sets(rng, 12, size // 25, size) for size in (60, 1000, 1100)]
    sets = [s for group in near for s in group] + edited_sets(rng, 60, 950, 1000)
    second = np.arange(len(sets)) % 2 == 1 if blocks == 2 else np.zeros(len(sets), bool)
    found = word_sets.connect_sketches([word_sets.sketch(s) for s in sets], second, 80)
    assert [len(set(found[a:a + 12].tolist())) for a in (0, 12, 24)] == [1, 1, 1]
    large = word_sets.connect_sketches([word_sets.sketch(s) for s in sets[12:]], second[12:], 80)
    assert len(set(large.tolist())) == 62


def test_chained_candidates_are_not_one_group(spark, monkeypatch):
    monkeypatch.setattr(word_sets, "BLOCK_SETS", 3)
    # Twenty made-up sets of one candidate group, of which only the last two are similar.
    rng = np.random.default_rng(2)
    sets = edited_sets(rng, 18, 480, 500) + edited_sets(rng, 2, 5, 500)
    nodes = spark.createDataFrame([(i, len(s), i, bytearray(word_sets.sketch(s).tobytes())) for i, s in enumerate(sets)],
                                  "id long, n_grams long, node long, sketch binary")
    members = nodes.select("node", "id", "n_grams", F.lit(0).cast("long").alias("component"))
    assert {(r.node, r.component) for r in word_sets.divided(members, nodes, 80).collect()} == {(18, 18), (19, 18)}


@pytest.mark.parametrize("index", [SetTree, SetCounts])
@pytest.mark.parametrize("blocks", [1, 2])
def test_links_between_found_sets(index, blocks):
    # Made-up sets in a row, each linked with its neighbours only.
    row = [np.arange(5 * k, 5 * k + 100).astype(np.uint64) for k in range(4)]
    others = [np.arange(1000 * k, 1000 * k + 9).astype(np.uint64) for k in range(1, 41)]
    # Both ends are looked up first, and each finds one of the middle sets.
    sets = [row[0], row[3], *others, row[1], row[2]]
    second = np.zeros(len(sets), bool)
    second[[1, -2]] = blocks == 2
    assert np.flatnonzero(word_sets.connect(sets, second, 85, index) == 0).tolist() == [0, 1, 42, 43]


def test_frequent_keys_are_counted_in_all_sets(spark):
    # Key 1 and 2 are in 15 made-up sets, key 3 in 14 and each further one in a single set.
    rows = [(key, node, CLASS_STEP + 1) for key, count in ((1, 15), (2, 15), (3, 14)) for node in range(count)]
    rows += [(100 + node, node, CLASS_STEP + 1) for node in range(15)]
    found = telling_keys(spark.createDataFrame(rows, "key long, node long, part long").repartition(5)).collect()
    # Each set may leave out one frequent key, the first.
    assert Counter(r.key for r in found) == {2: 15, 3: 14}


def test_words_of_a_slice(texts):
    whole = pa.array([t or "" for t in texts])
    for first in (0, 3, 8, 64):
        part = whole.slice(first, 40)
        for found, expected in zip(word_sets.word_hashes(part), word_sets.word_hashes(pa.array(part.to_pylist()))):
            assert found.tolist() == expected.tolist()


def test_bands_meet_at_the_least_similarity():
    # A third of the bands and more agree in theory at 85 %; pairs differ by chance.
    rng, agree = np.random.default_rng(8), []
    for _ in range(60):
        common, own = rng.integers(0, 1 << 63, 170).astype(np.uint64), rng.integers(0, 1 << 63, 30).astype(np.uint64)
        a, b = band_keys([np.r_[common, own[:15]], np.r_[common, own[15:]]], band_count(85, 8))
        agree.append(np.mean(a == b))
    assert min(agree) > 0 and abs(np.mean(agree) - 0.85 ** 8) < 0.04


def test_exact_groups(documents, texts):
    groups = Counter(t or "" for t in texts)
    largest = {t or "": i for i, t in enumerate(texts)}
    rows = duplicate_groups(documents).collect()
    assert sorted((r.keep_id, r.group_size) for r in rows) == sorted((largest[t], n) for t, n in groups.items() if n > 1)


def test_recurring_lines(spark):
    rows = [(i, "own line w{0}w\nPage {1} of 9\nlast x{0}x y".format("abcdefghijklmnop"[i], i)) for i in range(16)]
    # Copies of one text keep their lines, however many there are.
    rows += [(100 + i, "first of a copy\nthe same words\nend") for i in range(40)] + [(999, None), (1000, "")]
    kept = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] == rows[i][1].replace("\nPage {} of 9".format(i), "") for i in range(16))
    assert all(kept[i] == text for i, text in rows[16:])


def own_lines(n: int) -> list:
    """Made-up lines without a word in common."""
    letters = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    return [" ".join("{}{}".format(w, letters(i)) for w in "klmnop") for i in range(n)]


@pytest.mark.parametrize("form", ["{}\nall about us\nwrite to us", "{}\nhome\nnews and more\nsign in\n{}", "{}\n\nread on\n\n{}"])
def test_recurring_blocks(spark, form):
    own = own_lines(24)
    rows = [(i, form.format(own[i], own[i + 12])) for i in range(12)]
    kept = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    block = {x for x in form.split("\n") if x not in ("", "{}")}
    assert kept == {i: "\n".join(x for x in text.split("\n") if x not in block) for i, text in rows}


def test_lines_with_variable_words(spark):
    own, names = own_lines(40), [x.split()[0] for x in own_lines(40)]
    line = lambda i: "Posted by {} in {}".format(names[i], ["News", "Sport", names[-i]][i % 3])
    rows = [(i, own[i] + "\n" + line(i)) for i in range(36)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, own[i]) for i in range(36)}


@pytest.mark.parametrize("edited", [False, True])
def test_footer_beside_many_copies(spark, edited):
    own, words = own_lines(80), own_lines(100)
    rows = [(i, own[i] + "\nwrite to us") for i in range(40)]
    # Made-up copies of one more text with the footer, edited in one word or not.
    copy = lambda i: [x.replace("m", words[i].split()[0]) if edited and k == i % 6 else x for k, x in enumerate(own[60:66])]
    rows += [(100 + i, "\n".join([*copy(i), "write to us"])) for i in range(100)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, text.replace("\nwrite to us", "")) for i, text in rows}


def test_edited_copies_keep_their_lines(spark):
    base = own_lines(4)
    # Each made-up copy has another word in one of its lines.
    rows = [(i, "\n".join(x.replace("m", word.split()[0]) if k == i % 4 else x for k, x in enumerate(base)))
            for i, word in enumerate(own_lines(60))]
    assert {(r.doc_id, r.text) for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == set(rows)


def test_stages_without_usable_ids(spark):
    schema = "doc_id long, text string, source string, n_chars long"
    text = " ".join(own_lines(12))
    rows = [(None, text, "a", 0), (None, text + " more", "b", 0), (None, "another text", "c", 0), (7, text + " yet", "d", 0)]
    found = one_of_each(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted(r.source for r in found) == ["c", "d"]
    # The same id and text three times, with different sources.
    rows = [(1, text, source, 0) for source in "abc"] + [(2, "short", "d", 0)]
    found = without_repeated_strings(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted((r.source, r.text) for r in found) == [("a", ""), ("b", ""), ("c", ""), ("d", "short")]


def test_empty_tables(documents):
    none = documents.limit(0)
    for operator in (remove_repeats, near_duplicates, hashed_duplicates, duplicate_groups, drop_recurring_lines):
        assert operator(none).count() == 0


def test_passing_tables_are_deleted(spark, monkeypatch):
    made = []
    monkeypatch.setattr(corpus, "new_folder", lambda spark, name: made.append(output_path(spark, name, uuid.uuid4().hex)) or made[-1])
    inner = lambda: corpus.stored(spark.range(5), "first").where("id > 1")
    outer = lambda: corpus.stored_alone(inner, "second").union(corpus.stored(spark.range(1), "third"))
    assert sorted(r.id for r in corpus.stored_alone(outer, "last").collect()) == [0, 2, 3, 4]
    assert [os.path.exists(p.removeprefix("file:")) for p in made] == [False, False, False, True]
