"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """A documents table with ids from 0 in the order of ``texts``."""
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name in extra.split():
        df = df.selectExpr("*", f"'x' AS {name}")
    return df


@pytest.fixture
def words():
    """A function giving n made-up words from a seeded generator."""
    rng = random.Random(7)
    syllables = ["ba", "ke", "lo", "mi", "nu", "ra", "si", "to", "vé", "zu"]

    def make(n, vocabulary=400):
        pool = random.Random(1)
        known = ["".join(pool.choices(syllables, k=pool.randint(1, 4))) for _ in range(vocabulary)]
        return rng.choices(known, k=n)

    return make
