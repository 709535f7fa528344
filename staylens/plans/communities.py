"""Communities of hosts and guests connected through reviews.

The graph has a node per host of a current listing and per guest who
reviewed a current listing, and an edge between a guest and the host of
each listing they reviewed. Every guest is attached to some host, so every
connected component holds a host and is named after its smallest host id.

Components are found by min-label propagation over the host-guest edges
with pointer jumping: each round, guests take the smallest label of their
hosts, hosts the smallest label of their guests, and every host then jumps
to the label of the host its label names. Pointer jumping shortens long
chains quickly, so the number of rounds grows with the logarithm of the
component diameter in practice. Each round is a few joins and grouped
minimums with map-side combine. Labels are stored in the shared work folder
every round, so a lost executor only recomputes one round and the rows of a
label that most hosts share can be split when they join. Stored labels and
edges look small to the planner but aren't in memory, so no join may broadcast
them: the driver would hold every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.snapshots import distinct_reviews
from staylens.plans.common import load_current, stored
from staylens.sources.tables import read_reviews


def host_guest_edges(reviews: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct (guest, host) pairs through reviews of current listings.

    Reviews are reduced to distinct (listing, guest) pairs before the join,
    so a heavily reviewed listing contributes one row per guest.
    """
    pairs = reviews.select("listing_id", "reviewer_id").distinct()
    hosts = current.select(F.col("id").alias("listing_id"), "host_id")
    return pairs.join(hosts, "listing_id").select(F.col("reviewer_id").alias("guest"), F.col("host_id").alias("host")).distinct()


def host_components(hosts: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every host with the smallest host id of its component: (host, label).

    Labels only ever fall, so the rounds end when none changes.
    """
    labels = hosts.select(F.col("host_id").alias("host")).distinct().withColumn("label", F.col("host"))
    labels = stored(labels, "labels")
    while True:
        guest_min = edges.join(labels.hint("merge"), "host").groupBy("guest").agg(F.min("label").alias("glabel"))
        host_min = edges.join(guest_min.hint("merge"), "guest").groupBy("host").agg(F.min("glabel").alias("m"))
        hooked = stored(
            labels.join(host_min.hint("merge"), "host", "left").select("host", F.least("label", F.coalesce("m", "label")).alias("label")),
            "labels",
        )
        parent = hooked.select(F.col("host").alias("label"), F.col("label").alias("plabel"))
        jumped = hooked.join(parent.hint("merge"), "label", "left").select(
            "host", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        jumped = stored(jumped, "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "host").filter(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return jumped
        labels = jumped


def components(reviews: DataFrame, current: DataFrame) -> DataFrame:
    """One row per host and guest node with its component id and size.

    The edge table is read twice per round, so it is stored once rather than
    recomputed from the reviews each time.
    """
    edges = stored(host_guest_edges(reviews, current), "edges")
    hosts = host_components(current, edges)
    guests = edges.join(hosts.hint("merge"), "host").groupBy("guest").agg(F.min("label").alias("label"))
    nodes = hosts.select(F.lit("host").alias("node_type"), F.col("host").alias("node_id"), "label").unionByName(
        guests.select(F.lit("guest").alias("node_type"), F.col("guest").alias("node_id"), "label")
    )
    sizes = stored(nodes.groupBy("label").agg(F.count("*").alias("component_size")), "component-sizes")
    return nodes.join(sizes.hint("merge"), "label").select(
        "node_type", "node_id", F.col("label").alias("component_id"), "component_size"
    )


def guest_host_components(spark: SparkSession, base: str) -> DataFrame:
    """Hosts and guests grouped into communities connected through reviews of current listings."""
    reviews = distinct_reviews(read_reviews(spark, base), ("review_id", "listing_id", "reviewer_id"))
    return components(reviews, load_current(spark, base))
