"""Quality rules, languages and licence notices."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rxchain.llm.language_id import fit, predict, sample_texts
from rxchain.llm.license_notices import find_notices, license_texts
from rxchain.llm.quality_rules import judge_documents


def measures(text: str) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_document_measures(spark, documents, texts):
    more = ["a b c d e " * 4, "a b c d e f a b c d e", "x\nx\n \n\nx # <b>", "a a a a a a a", "a b c d e"]
    docs = documents.unionByName(spark.createDataFrame(
        [(1000 + i, t, None, None, 0) for i, t in enumerate(more)], documents.schema))
    rows = {r.doc_id: r.quality for r in judge_documents(docs).collect()}
    for i, text in [*enumerate(texts), *enumerate(more, 1000)]:
        assert tuple(rows[i])[:5] == measures(text or ""), text
        assert rows[i].base_failed == (rows[i].n_words < 10 or 100 * rows[i].n_repeat_words > 20 * rows[i].n_words)


def test_bad_hosts_fail_their_documents(spark):
    good = " ".join("word{}".format(i) for i in range(30))
    rows = [(i, good if i % 20 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, "short" if i % 20 == 0 else good, "good") for i in range(200)] + [(5000, good, "new"), (5001, good, None)]
    kept = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("quality.kept")
    assert {r.source: r["count"] for r in kept.groupBy("source").count().collect()} == {"good": 190, "new": 1, None: 1}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up languages that share their letters but not their syllables.
    syllables = {"xa": ["tion", "the", "ing", "er"], "xb": ["ción", "que", "los", "ar"], "xc": ["sch", "ung", "der", "ein"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i in range(90) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs.where("doc_id < 60"))
    found = predict(docs.where("doc_id >= 60").withColumn("doc_id", F.xxhash64("lang")), model).groupBy("id", "lang").count()
    assert found.count() == 3 and {r["count"] for r in found.collect()} == {30}
    odd = predict(spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string"), model).collect()
    assert {(r.lang, r.score, r.rejected) for r in odd} == {("und", 0.0, True)}


def test_copies_count_once_in_the_sample(spark):
    rows = [("xa", "text {}".format(i)) for i in range(300)] + [("xa", "text 5")] * 400 + [("xb", "text 5")]
    found = sample_texts(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted((r.lang, r.text) for r in found) == sorted(set(rows))


def test_licence_notices(spark):
    rows = [(1, "text\nReleased under the MIT License."), (2, "licensed under the apache license version 2.0"),
            (3, "She lost her driving licence in the summer of that year."), (4, None), (5, ""),
            (6, "This work is licensed under the GNU General Public License, version 2.")]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.line, r.license) for r in found) == [(1, 1, "MIT"), (2, 0, "Apache-2.0"), (6, 0, "GPL-2.0")]


def test_notices_inside_longer_texts(spark):
    full = license_texts()
    header = full["Apache-2.0"][2].split(" ")
    commented = "\n".join("# " + " ".join(header[i:i + 9]) for i in range(0, len(header), 9))
    rows = [(1, "We wrote this tool for our own garden last year. Released under the MIT License. Enjoy it."),
            (2, "Copyright 2024 Example Press. All rights reserved."), (3, "import os\n" + commented + "\nprint(os.name)"),
            (4, full["MIT"][-1].replace("\n", " ")), (5, "Some notes first.\n\n" + full["GPL-3.0"][-1]),
            (6, "Licensed under the Apache License, Version 2.0 (the \"License\");"),
            (7, "Code: Licensed under the MIT License.\nText: Licensed under CC BY 4.0.")]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.line, r.license) for r in found) == [
        (1, 0, "MIT"), (2, 0, "all-rights-reserved"), (3, 1, "Apache-2.0"), (4, 0, "MIT"), (5, 2, "GPL-3.0"),
        (6, 0, "Apache-2.0"), (7, 0, "MIT"), (7, 1, "CC-BY-4.0")]


def test_each_full_text_names_its_licence(spark):
    texts = [(name, text) for name, found in license_texts().items() for text in found if len(text) > 900]
    rows = [(i, "Read this first.\n" + text + "\nThank you for reading.") for i, (_, text) in enumerate(texts)]
    found = {(r.id, r.license) for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("length(notice) > 800").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}


def test_best_template_by_comparing_all(spark):
    # Every short template with one word put in, inside made-up prose, must come back as the one that differs least.
    short = [(name, text) for name, found in license_texts().items() for text in found if 6 <= len(text.split()) < 60]
    rows = [(i, "Nothing else is said here. " + " ".join([*text.split()[:4], "really", *text.split()[4:]]) + "\nAnd that was all.")
            for i, (_, text) in enumerate(short)]
    found = {r.id: r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items()} == {i: name for i, (name, _) in enumerate(short)}
    assert all(r.changes == [" -> really"] for r in found.values())
