"""Periodic runs against a direct search over all periods."""

from __future__ import annotations

import hashlib
import random

import pytest

from staylens.llm.repetition import periodic_runs, repeated_stretches, repetition_summary
from tests.llm.conftest import DOCS, documents


def _slow_runs(words, min_words, min_periods):
    """Every maximal stretch of every period, kept if no smaller period fits it."""
    n, found = len(words), []
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            smaller = any(
                all(words[start + k] == words[start + k + q] for k in range(size - q)) for q in range(1, period)
            )
            if end > start and size >= max(min_words, min_periods * period) and not smaller:
                found.append((start, size, period))
            start = end + 1 if end == start else end
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_direct_search(min_words, min_periods):
    rng = random.Random(11)
    some = 0
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:] = [words[at:][i % min(period, len(words) - at)] for i in range(len(words) - at)]
        expected = _slow_runs(words, min_words, min_periods)
        some += len(expected)
        assert periodic_runs(words, min_words, min_periods) == expected
    assert some > 500


def test_two_periods_are_the_least():
    with pytest.raises(ValueError, match="two periods"):
        periodic_runs([1, 1], 2, 1)


def test_long_repetitions():
    assert periodic_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    rng = random.Random(2)
    part = [rng.randrange(500) for _ in range(4_000)]
    assert periodic_runs([-1, *part * 5, -2]) == [(1, 20_000, 4_000)]


def test_summary_and_odd_rows(spark):
    texts = ["x y x y x y x y end", "no no no no no no, a b a b a b a b", None, "", " \t\n", "once only", "A a A a A a"]
    docs = documents(spark, texts, "runs start")
    docs = docs.unionByName(docs.where("doc_id = 0")).unionByName(docs.where("doc_id = 5").withColumn("doc_id", docs.doc_id * None))
    rows = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in repetition_summary(docs).collect()}
    none = (None,) * 4
    # The first "no," differs from "no", so five equal words are too few; A and a differ, so "A a" needs four periods.
    assert rows == {(0, 1, 0, 8, 2, 4000), (1, 1, 6, 8, 2, 4000), *((i, 0, *none) for i in (2, 3, 4, 5, 6, None))}
    texts = {r.doc_id: r.text for r in repeated_stretches(docs).collect()}
    assert texts[0] == "x y end" and texts[2] == texts[4] == "" and texts[5] == "once only"
    summary = repetition_summary(docs.where("doc_id = 0")).first()
    assert summary.runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert summary.collapsed_sha256 == hashlib.sha256(b"x y end").hexdigest()
    assert repetition_summary(spark.createDataFrame([], DOCS)).collect() == []


def test_equal_exponents_take_the_earliest_run(spark):
    text = "a b a b a b a b | c c c c c c c c | d d d d d d d d"
    row = repetition_summary(documents(spark, [text])).first()
    assert (row.n_runs, row.start, row.period, row.exponent_milli) == (3, 9, 1, 8000)
