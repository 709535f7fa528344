"""Approximate nearest neighbours: an NN-descent graph and greedy search on it.

Equal vectors are one node. A first neighbour graph compares nodes that fall
on the same side of random hyperplanes. NN-descent then improves it: in each
round the neighbours of every node are compared with each other, since a
neighbour's neighbour is likely a neighbour. A query walks the graph from a
start node, always expanding the nearest nodes seen so far, until none of its
nearest nodes is left to expand.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.common import by_batch, read, small_or_shuffled, store

# Neighbours kept for every node.
DEGREE = 32
# Nodes compared at once for the first graph, and how many such divisions it uses.
BLOCK = 512
DIVISIONS = 4
# Rows from which the hyperplanes' middles are taken.
SAMPLE = 10_000
# Nearest nodes that a search keeps, and how many it expands at a time.
BEAM = 96
EXPAND = 16
# Rounds end when fewer than this share of the graph's edges are new.
SETTLED = 0.02
SEED = 5


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be compared.

    Left out are null ids and vectors that are null, zero or hold null or
    non-finite components.
    """
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )


def nearest(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest distinct neighbours of every node."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    distinct = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= degree).drop("rank")


def _compare(ids: np.ndarray, points: np.ndarray, reach: np.ndarray, degree: int):
    """Pairs within groups: ids (group, place) with -1 as padding, points (group, place, dimension).

    Returns nodes, others and distances, ``degree`` nearest each, nearer than the node's reach.
    """
    # Summed from differences: products of whole vectors would cancel out between close ones.
    far = np.zeros((*ids.shape, ids.shape[1]))
    for component in np.ascontiguousarray(points.transpose(2, 0, 1)):
        apart = component[:, :, None] - component[:, None, :]
        apart *= apart
        far += apart
    far[(ids[:, :, None] == ids[:, None, :]) | (ids < 0)[:, None, :] | (ids < 0)[:, :, None]] = np.inf
    far = np.sqrt(far)
    degree = min(degree, ids.shape[1])
    others = np.argpartition(far, degree - 1, axis=2)[:, :, :degree]
    distance = np.take_along_axis(far, others, 2)
    group, place, rank = np.nonzero(distance < reach[:, :, None])
    return ids[group, place], ids[group, others[group, place, rank]], distance[group, place, rank]


def _group_batches(degree: int, kind: str):
    """Compare the members of each row's group with each other."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        members = batch.column("members")
        sizes = np.asarray(members.value_lengths())
        step = max(1, (1 << 15) // int(sizes.max()) ** 2)
        for at in range(0, len(sizes), step):
            flat, size = members[at : at + step].flatten(), sizes[at : at + step]
            place = np.arange(size.max()) < size[:, None]
            ids = np.full(place.shape, -1)
            ids[place] = flat.field("id")
            reach = np.zeros(place.shape)
            reach[place] = flat.field("reach")
            values = np.frombuffer(b"".join(flat.field("packed").to_pylist()), dtype=kind)
            points = np.zeros((*place.shape, len(values) // len(flat)))
            points[place] = values.reshape(len(flat), -1)
            found.append(_compare(ids, points, reach, degree))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "distance"])

    return work


def _packed_batches(kind: str):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1).astype(kind)
        return pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([v.tobytes() for v in values], pa.binary())], names=["node", "packed"]
        )

    return work


def packed_vectors(nodes: DataFrame) -> tuple[DataFrame, str]:
    """Vectors as bytes (node, packed) and the number type they are packed in.

    Rounds send every vector to all of its neighbours, so components take four
    bytes if that changes none of them, and eight otherwise.
    """
    # Beyond the range of four bytes a cast gives infinity, which also differs.
    longer = F.exists("vector", lambda x: x.cast("float").cast("double") != x)
    kind = "<f4" if nodes.where(longer).isEmpty() else "<f8"
    return store(by_batch(nodes.select("node", "vector"), _packed_batches, "node long, packed binary", kind), "node-vectors"), kind


def _compared(grouped: DataFrame, degree: int, kind: str) -> DataFrame:
    return by_batch(grouped.select("members"), _group_batches, "node long, other long, distance double", degree, kind)


def first_graph(nodes: DataFrame, packed: DataFrame, kind: str, degree: int = DEGREE) -> DataFrame:
    """Neighbours among nodes on the same side of random hyperplanes.

    Each division cuts the nodes by enough hyperplanes for blocks of about
    ``BLOCK`` nodes; larger blocks are split by hash, in each division
    differently, so that the parts of a close group are connected.
    """
    count = nodes.count()
    bits = max(0, math.ceil(math.log2(max(1, count) / BLOCK)))
    sample = np.array([r[0] for r in nodes.orderBy(F.xxhash64("node")).select("vector").limit(SAMPLE).collect()])
    planes = np.random.default_rng(SEED).normal(size=(DIVISIONS * bits, sample.shape[1]))
    middles = np.median(sample @ planes.T, axis=0)

    def side(plane: np.ndarray, middle: float) -> Column:
        product = F.aggregate(
            F.zip_with("vector", F.array(*map(F.lit, plane.tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
        )
        return F.when(product > float(middle), "1").otherwise("0")

    sides = [
        F.concat(F.lit(f"{d}:"), *[side(planes[d * bits + b], middles[d * bits + b]) for b in range(bits)])
        for d in range(DIVISIONS if bits else 1)
    ]
    dealt = store(nodes.select("node", F.explode(F.array(*sides)).alias("side")), "node-sides")
    sizes = store(dealt.groupBy("side").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts")), "side-sizes")
    member = F.struct(F.col("node").alias("id"), F.lit(float("inf")).alias("reach"), "packed")
    blocks = (
        dealt.join(small_or_shuffled(sizes, 40), "side").join(packed, "node")
        .groupBy("side", F.pmod(F.xxhash64("node", "side"), "parts").alias("part"))
        .agg(F.collect_list(member).alias("members"))
    )
    return store(nearest(_compared(blocks, degree, kind).withColumn("new", F.lit(True)), degree), "graph")


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Approximate nearest neighbours of every node: node, other, distance.

    ``nodes`` has a distinct long ``node`` and its ``vector``. Every round
    joins each node's neighbours, and half as many nodes that list it, with
    their vectors and compares them with each other.
    """
    packed, kind = packed_vectors(nodes)
    graph = first_graph(nodes, packed, kind, degree)
    edges = graph.count()
    fresh = edges
    while fresh > SETTLED * edges:
        back = graph.select(F.col("other").alias("hub"), F.col("node").alias("id"), "new")
        order = F.row_number().over(Window.partitionBy("hub").orderBy(F.desc("new"), F.xxhash64("id", "hub")))
        members = (
            graph.select(F.col("node").alias("hub"), F.col("other").alias("id"))
            .unionByName(back.withColumn("rank", order).where(F.col("rank") <= degree // 2).select("hub", "id"))
            .distinct()
        )
        reach = graph.groupBy(F.col("node").alias("id")).agg(
            F.when(F.count("*") < degree, float("inf")).otherwise(F.max("distance")).alias("reach")
        )
        points = store(
            packed.withColumnRenamed("node", "id")
            .join(reach, "id", "left").fillna(float("inf"), ["reach"]),
            "points",
        )
        groups = members.join(points, "id").groupBy("hub").agg(F.collect_list(F.struct("id", "reach", "packed")).alias("members"))
        better = _compared(groups, degree // 2, kind).withColumn("new", F.lit(True))
        graph = store(nearest(graph.withColumn("new", F.lit(False)).unionByName(better), degree), "graph")
        fresh = graph.where("new").count()
    return graph.drop("new")


def distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two double arrays."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def greedy_search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """Up to ``beam`` nearest nodes found for every query: query_id, node, distance.

    ``queries`` has query_id, vector and ``node``, the graph node to start from.
    """
    asked = queries.select("query_id", F.col("vector").alias("query"))
    start = queries.select("query_id", "node", F.col("vector").alias("query")).join(nodes, "node")
    seen = store(start.select("query_id", "node", distance("query", "vector").alias("distance"), F.lit(True).alias("open")), "search")
    links = graph.select("node", F.col("other").alias("next"))
    by_query = Window.partitionBy("query_id").orderBy("distance", "node")
    while not seen.where("open").isEmpty():
        expanded = seen.where("open").withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= EXPAND)
        reached = (
            expanded.join(links, "node").select("query_id", F.col("next").alias("node")).distinct()
            .join(seen, ["query_id", "node"], "left_anti")
            .join(nodes, "node").join(asked, "query_id")
            .select("query_id", "node", distance("query", "vector").alias("distance"), F.lit(True).alias("open"))
        )
        closed = seen.join(expanded.select("query_id", "node", F.lit(True).alias("done")), ["query_id", "node"], "left")
        both = closed.select("query_id", "node", "distance", (F.col("open") & F.col("done").isNull()).alias("open")).unionByName(reached)
        seen = store(both.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= beam).drop("rank"), "search")
    return seen.drop("open")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1,
    vec_id and score, the Euclidean distance, ties by vec_id. Rows that
    ``usable_vectors`` leaves out neither ask nor answer. Rows with equal
    vectors are one node and are listed one by one, so a vector shared by
    many rows costs no comparisons. Vectors of different lengths have no
    distance, so each length is searched on its own. Without usable rows the
    result is empty.
    """
    rows = store(usable_vectors(vectors), "vectors")
    lengths = rows.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()  # one row per length
    found = [_neighbours_of_one_length(rows.where(F.size("vector") == r.n), is_query, k) for r in lengths]
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return functools.reduce(DataFrame.unionByName, found) if found else empty


def _neighbours_of_one_length(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    named = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    nodes = store(named.select("node", "vector"), "nodes")
    # No more than k + 1 rows of a vector can be among a query's k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    listed = store(
        rows.withColumn("place", place).where(F.col("place") <= k + 1).join(nodes, "vector").select("node", "vec_id"), "members"
    )
    queries = store(rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").join(nodes, "vector"), "queries")
    found = greedy_search(nodes, neighbour_graph(nodes), queries, max(BEAM, 2 * k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        found.join(listed, "node")
        .where("vec_id != query_id")
        .select("query_id", "vec_id", F.col("distance").alias("score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding of a dataset folder."""
    return nearest_neighbours(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
