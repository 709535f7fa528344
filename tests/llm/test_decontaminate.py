"""Benchmark hits against a search of every window in every document."""

from __future__ import annotations

import re

from staylens.llm import decontaminate
from tests.llm.conftest import DOCS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _slow_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow_hits(text, items, span=13):
    """Words, hit words and occurring item ids of one text, from every window of every item."""
    words = _slow_words(text)
    hit, found = set(), set()
    for name, item in items:
        own = _slow_words(item)
        need = min(span, len(own))
        for i in range(len(own) - need + 1 if own else 0):
            for j in range(len(words) - need + 1):
                if words[j : j + need] == own[i : i + need]:
                    hit |= set(range(j, j + need))
                    found.add(name)
    return len(words), len(hit), sorted(str(f) for f in found if f is not None)


def test_hits_equal_brute_force(spark, words):
    passages = [words(n) for n in (13, 14, 40, 40, 25, 5, 1, 12)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)]
    items += [(10, None), (11, "?!"), (2, items[2][1]), (None, " ".join(words(20))), (12, "la " * 30)]
    texts = [None, "", "...", " ".join(passages[5]), passages[6][0].upper(), "la " * 14, "la " * 12]
    for i in range(40):
        a, b = passages[i % 8], passages[(i + 3) % 8]
        cut = i % 9
        texts.append(", ".join([*words(i), *a[cut:], *words(i % 3), *b[: 10 + cut], *words(5)]).title())
    texts.append(" ".join([*words(9000), *passages[3], *words(9000)]))
    texts.append(items[-2][1])
    docs = documents(spark, texts, "item key row")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.benchmark_hits(docs, table).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}
    assert got == {i: slow_hits(t, items) for i, t in enumerate(texts)}


def test_empty_tables_and_repeated_ids(spark):
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontaminate.benchmark_hits(spark.createDataFrame([], DOCS), table).collect() == []
    docs = spark.createDataFrame([(None, "one two three"), (5, "One, two: three!"), (5, "one two")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_hit) for r in decontaminate.benchmark_hits(docs, table).collect()), key=str)
    assert got == [(5, 0), (5, 3), (None, 3)]
    none = decontaminate.benchmark_hits(docs, table.limit(0)).collect()
    assert [r.n_hit for r in none] == [0, 0, 0]
