"""Assign documents to storage shards by a hierarchical weighted hash tree.

Storage is a tree of regions, racks and shards, each with a weight. A
document descends the tree: at every level each child draws a number from
the hash of the document's id and the child's name, scaled by the child's
weight, and the smallest draw wins. A child's draw depends on nothing but
its own name and weight, so a change of weights moves documents only into or
out of the subtrees whose weights changed.

All work is expressed in Spark SQL functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import numbered, read

# A shard: (region, rack, shard number, weight).
Shard = tuple[str, str, int, float]


def balanced_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards 0..n-1, dealt out to racks and regions in order."""
    per_region = racks_per_region * shards_per_rack
    return [
        (f"region-{s // per_region}", f"rack-{s % per_region // shards_per_rack}", s, 1.0) for s in range(shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a new region, named as the next one of a balanced tree.

    No existing region's weight changes, so documents move only into the new
    shard. A balanced tree of full regions grows into the balanced tree that
    has one shard more.
    """
    number = max((s[2] for s in tree), default=-1) + 1
    taken = {s[0] for s in tree}
    region = next(name for name in map("region-{}".format, itertools.count(len(taken))) if name not in taken)
    return [*tree, (region, "rack-0", number, weight)]


def assigned_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """Shard number for a key column, found by descending the tree."""
    if not tree or any(s[3] <= 0 for s in tree):
        raise ValueError("the tree needs shards, all with a weight above zero")

    def node(name: str, weight: float, **child: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *[c.alias(k) for k, c in child.items()])

    regions = []
    for region in dict.fromkeys(s[0] for s in tree):
        racks = []
        for rack in dict.fromkeys(s[1] for s in tree if s[0] == region):
            own = [s for s in tree if s[:2] == (region, rack)]
            leaves = F.array(*[node(f"{region}/{rack}/{s[2]}", s[3], shard=F.lit(s[2])) for s in own])
            racks.append(node(f"{region}/{rack}", sum(s[3] for s in own), below=leaves))
        regions.append(node(region, sum(s[3] for s in tree if s[0] == region), below=F.array(*racks)))

    def winner(children: Column, field: str) -> Column:
        def draw(child: Column) -> Column:
            unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"), child[field].alias("found"))

        return F.array_min(F.transform(children, draw))["found"]

    return winner(winner(winner(F.array(*regions), "below"), "below"), "shard")


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None) -> DataFrame:
    """Place every document in a shard of ``tree`` and give it a slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (0 upwards in each shard, without gaps) and grown_shard, the shard
    in the tree ``grown``, by default one shard more. Only doc_id decides the
    shard: repeated ids share it, and so do all null ids. A null text counts
    as empty. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).select(
        "*",
        assigned_shard(F.col("doc_id"), tree).alias("shard"),
        assigned_shard(F.col("doc_id"), grown or add_shard(tree)).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")


def documents_by_shard(spark: SparkSession, base: str) -> DataFrame:
    """Eight equal shards for the documents of a dataset folder; shard choice depends on doc_id alone."""
    placed = shard_documents(read(spark, base, "documents"), balanced_tree(8))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
