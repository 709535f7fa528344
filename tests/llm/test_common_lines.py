"""Removal of common lines against a count over all documents."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from staylens.llm.common_lines import LineRuns, documents_without_common_lines, without_common_lines
from tests.llm.conftest import DOCS, documents

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _slow(texts, least):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    kept = [[line for line in (t or "").split("\n") if found[key(line)] < least] for t in texts]
    return [((t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(k), "\n".join(k)) for t, k in zip(texts, kept)]


def test_lines_equal_a_count_over_all_documents(spark):
    rng = random.Random(6)
    pool = [f"Line {i}" for i in range(60)] + ["", "  ", "\r", "Été", "ÉTÉ", "été"]
    texts = [None, "", "\n\n", "Menu"]
    for _ in range(150):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice(pool) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(rng.choice([line, line.upper(), line + "\r"]) for line in lines))
    texts += [texts[20]] * 5
    for least in (2, 10, 18):
        expected = _slow(texts, least)
        rows = without_common_lines(documents(spark, texts, "key lines"), least).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == dict(enumerate(expected))
        assert 0 < sum(e[1] for e in expected) < sum(e[0] for e in expected)
    assert {r.lang for r in rows} == {"en"} and {r.key for r in rows} == {"x"}


def test_a_line_counts_once_per_document(spark):
    texts = ["again\nagain\nagain", *(f"notice\n{i}" for i in range(10))]
    rows = without_common_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0]} | {i + 1: str(i) for i in range(10)}


def test_ids_may_be_missing_or_repeated(spark):
    rows = [(None if i % 2 else 1, f"notice\n{i}") for i in range(12)]
    kept = without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((0 if i % 2 else 1, str(i)) for i in range(12))


def test_runs_are_compacted_and_keep_their_counts(spark):
    runs = LineRuns(spark, min_documents=9)
    for batch in range(18):
        lines = spark.createDataFrame([([1, 100 + batch],), ([2],) if batch % 2 else ([3, 1],)], "lines array<long>")
        runs.add(lines)
        assert all(len(level) < 4 for level in runs.levels)
    assert [len(level) for level in runs.levels] == [2, 0, 1]
    assert {r.line for r in runs.common().collect()} == {1, 2, 3}
    # Once line 1 was known to be common, later batches left it out.
    latest = spark.table(runs.levels[0][-1][0])
    assert latest.where(F.col("line") == 1).count() == 0 and latest.count() > 0
    names = list(runs.names)
    runs.close()
    assert not any(spark.catalog.tableExists(n) for n in names)


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    assert without_common_lines(empty).collect() == []
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert documents_without_common_lines(spark, str(tmp_path)).collect() == []
