"""Tests of the corpus operators on rows that the tests build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "io", "é")]


@pytest.fixture(scope="session")
def texts() -> list:
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = lambda n: [rng.choice(WORDS) for _ in range(n)]
    base = [words(rng.choice([4, 9, 30, 90, 400])) for _ in range(15)]
    passage = words(70)
    found = ["", None, " \n", "a B", "A b", "x" * 700, "ab" * 500, "1 2\t3  4\n\nit's <b>", "日本 語 🙂", " a", "a "]
    for _ in range(120):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 1 + len(text) // 25)):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        if rng.random() < 0.3:
            text[len(text) // 2:len(text) // 2] = passage
        found.append(" ".join(text))
    return found


@pytest.fixture
def documents(spark, texts):
    """The texts with an extra column whose name an operator might use."""
    rows = [(i, t, "en", "host{}".format(i % 3), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key long").repartition(3)
