"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from staylens.llm import simhash
from staylens.llm.graph import connected_components
from tests.llm.conftest import DOCS, documents


def _slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _slow_groups(ids, prints, distance):
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= distance:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_groups_equal_brute_force(spark, words, distance):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "two words", "A b c d"]
    for _ in range(25):
        base = words(300)
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(300)] = rng.choice(base)
            texts.append(" ".join(changed).title())
    prints = {i: _slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = _slow_groups(list(prints), prints, distance)
    assert len(set(expected.values())) < len(texts)
    rows = simhash.near_duplicates(documents(spark, texts, "fingerprint node"), 3, distance).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_links_of_planted_bit_flips(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for flips in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct().collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    assert {frozenset(r) for r in found} == expected


def test_long_chain_is_one_group(spark):
    chain = [(i, i + 1) for i in range(200)]
    rows = connected_components(spark.createDataFrame([*chain, (500, 400), (7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(201)} | {400: 400, 500: 400}


def test_groups_over_many_batches(spark):
    rng = random.Random(11)
    ids = rng.sample(range(-(10**6), 10**6), 900)
    edges = [(ids[i], ids[i + 1]) for i in range(300)]  # one chain in random order
    edges += [(ids[400], ids[i]) for i in range(401, 600)] * 2  # a hub, every edge twice
    edges += [(ids[rng.randrange(600, 900)], ids[rng.randrange(600, 900)]) for _ in range(150)]
    rng.shuffle(edges)
    group = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in group:
        before = dict(group)
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(group)
    assert {r.node: r.root for r in rows} == group


def test_empty_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []
    same = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "else")], "doc_id long, text string")
    groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(same).collect()]
    assert sorted(groups, key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]


def test_links_are_shuffled_at_any_size(spark):
    """A fingerprint becomes many index entries, so a table that looks small must not be sent to every executor."""
    plan = simhash.links(spark.createDataFrame([(1,), (2,)], "fingerprint long"))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
