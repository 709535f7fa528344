"""Shard choice: balance, gapless slots and which documents a changed weight moves."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from staylens.llm import common, sharding
from tests.llm.conftest import DOCS, documents


def _places(spark, tree, n=4000):
    rows = spark.range(n).select("id", sharding.assigned_shard(F.col("id"), tree).alias("s")).collect()
    return {r.id: r.s for r in rows}


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.balanced_tree(8)
    before, after = _places(spark, tree), _places(spark, sharding.add_shard(tree))
    assert all(after[i] in (s, 8) for i, s in before.items())
    assert 4000 / 9 * 0.8 < sum(s == 8 for s in after.values()) < 4000 / 9 * 1.2
    assert all(400 < n < 600 for n in Counter(before.values()).values())


def test_number_of_shards_decides_however_the_tree_came_about(spark):
    grown, new = sharding.add_shard(sharding.balanced_tree(8)), sharding.balanced_tree(9)
    assert grown == new and _places(spark, grown) == _places(spark, new)
    assert len({s[0] for s in sharding.add_shard(grown)}) == 4


def test_weight_change_moves_rows_only_through_its_subtree(spark):
    tree = sharding.balanced_tree(8)
    heavier = [(*s[:3], 3.0 if s[2] == 1 else s[3]) for s in tree]
    before, after = _places(spark, tree), _places(spark, heavier)
    region = {s[2]: s[0] for s in tree}
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(region[a] == region[1] for _, a in moved)
    share = Counter(after.values())
    assert abs(share[1] / 4000 - 0.3) < 0.04


def test_slots_are_gapless_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(common, "NUMBERED_PART_ROWS", 50)
    texts = [None, "", "é", *["same text"] * 40, *[f"text {i}" for i in range(400)]]
    rows = sharding.shard_documents(documents(spark, texts, "shard slot _part"), sharding.balanced_tree(8)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), sharding.balanced_tree(8)).collect() == []
    rows = sharding.shard_documents(spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string"), sharding.balanced_tree(3)).collect()
    assert len(rows) == 4 and len({r.shard for r in rows if r.doc_id is None}) == 1
