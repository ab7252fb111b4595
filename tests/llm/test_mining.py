"""Clusters and phrases against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from rxchain.llm import key_table
from rxchain.llm.integer_clusters import cluster
from rxchain.llm.phrase_mining import mine_phrases


def plain_clusters(rows: list, clusters: int, rounds: int, size: int) -> tuple:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda row: sha256("3:{}".format(row[0]).encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    assign = lambda: {i: min((far(v, c), k) for k, c in enumerate(centroids)) for i, v in kept}
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for i, v in kept if found[i][1] == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


@pytest.mark.parametrize("size, leading, count", [(6, 2, 300), (6, 6, 300), (4, 1, 5)])
def test_clusters(spark, size, leading, count):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 3, (5, size))
    rows = [(i, (middles[i % 5] + rng.normal(0, 1, size)).astype(np.float32).tolist()) for i in range(count)]
    # Equal vectors and ones on a coarse grid give ties.
    rows += [(1000 + i, [float(x) for x in rng.integers(-2, 3, size)]) for i in range(count // 2)]
    rows += [(5000, None), (5001, []), (5002, [1.0] * (size + 1)), (5003, [None] + [1.0] * (size - 1)),
             (5004, [math.inf] + [1.0] * (size - 1)), (5005, [math.nan] + [1.0] * (size - 1))]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    found, centroids = cluster(table, clusters=8, rounds=4, size=size, leading=leading)
    expected, middle = plain_clusters(rows, 8, 4, size)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == middle


def test_clusters_of_nothing(spark):
    found, centroids = cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(centroids) == 0


def plain_phrases(rows: list, min_count: int, top: int, longest: int = 3) -> list:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    result = []
    for (lang, *p), a in found.items():
        inside = lambda q: any(q[i:i + len(p)] == tuple(p) for i in range(len(q) - len(p) + 1))
        if any(q[0] == lang and len(q) > len(p) + 1 and inside(q[1:]) and 100 * n >= 50 * a for q, n in found.items()):
            continue
        cuts = [(1000000 * a * a // (counts[(lang, *p[:k])] * counts[(lang, *p[k:])]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        result.append((lang, -score, -a, " ".join(p).encode(), counts[(lang, *p[:k])], counts[(lang, *p[k:])]))
    ranks, ranked = Counter(), []
    for lang, score, a, phrase, l, r in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.mark.parametrize("share", [0.02, 0.25, 1.0])
def test_phrases(spark, texts, share):
    rng = random.Random(7)
    # Made-up sentences with set phrases between random words.
    fixed = ["New York City", "ice cream", "é à", "as well as", "the the the"]
    line = lambda: "".join(rng.choice(fixed + ["the", "a", "city", "of", "cream", "York"]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."])
                           for _ in range(rng.randint(0, 25)))
    rows = [(line(), rng.choice(["en", "fr", None])) for _ in range(250)] + [(t, "xx") for t in texts]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n long").repartition(3)
    found = [tuple(r) for r in mine_phrases(docs, min_count=6, top=15, sample_share=share).collect()]
    assert sorted(found) == plain_phrases(rows, 6, 15)


def test_phrases_with_a_crowded_table(spark, monkeypatch):
    monkeypatch.setattr(key_table, "TABLE_BITS", 64)
    rows = [("one two three four. two three", "en")] * 12 + [(None, None), ("", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, mine_phrases(docs).collect())) == plain_phrases(rows, 10, 2000)
    assert mine_phrases(docs.limit(0)).count() == 0
