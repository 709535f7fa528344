"""Connected components of large sparse graphs as repeated joins."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import by_batch, store


def spanning_stars(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Fewest edges that connect what ``edges`` connect: each node to the smallest it reaches."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = parent[up]
            node = up
        return node

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(node, low) for node in parent if (low := root(node)) != node]


def _star_batches():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        stars = spanning_stars(list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())))
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in stars], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return work


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one edge and is no other edge's smaller end."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return roles.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an edge table: (node, root).

    ``edges`` has long columns ``a`` and ``b``. Each batch of edges is reduced
    to what it connects, which leaves few edges of a dense group. Every round
    then joins each node and its neighbours to the smallest of them, so a
    component's smallest node reaches further each time, until every component
    is a star around it. Self-loops and repeated edges are harmless; nodes
    without an edge to another node don't appear.

    Each node's smallest neighbour is stored before it is joined back, so
    both join inputs are fresh exchanges and a hub's rows can be split.
    """

    def reduced(found: DataFrame) -> DataFrame:
        # Stored first: the batches of many small shuffle partitions would hold too few edges to reduce.
        whole = store(found.where("a != b").select("a", "b"), "edges")
        return store(by_batch(whole, _star_batches, "a long, b long"), "edges")

    current = reduced(edges)
    while not _all_stars(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "lows")
        met = both.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = reduced(met.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
