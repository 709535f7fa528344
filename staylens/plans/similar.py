"""Listings that share guests, for recommendations.

The similarity of two listings is the number of guests they share over the
number of guests of either. The search for each listing's most similar ones is
exact without comparing all pairs:

1. Guests of few listings are joined with themselves, which gives every pair
   that shares one of them.
2. Pairs that share frequent guests only are searched with a bar to pass, the
   last place of the list found so far. A frequent guest's listings are kept in
   blocks, those with the fewest guests first. From a guest on, two listings
   share at most the guests that are at least as frequent, so a block whose
   best possible pair misses the bar is never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.dealing import tasks_for
from staylens.operators.ranking import top_k_per_group
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, load_reviews, stored

SIMILAR = 10
# A guest of more listings than this is frequent.
FREQUENT_LISTINGS = 64
BLOCK_LISTINGS = 256


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k most similar listings of each: (id, rank, similar_id, n_shared, n_both, similarity).

    ``pairs`` has id, similar_id, n_shared and n_both, the sum of both listings'
    guests. A pair may come several times; its greatest n_shared is right. Rows
    that were dealt out by id are not shuffled again.
    """
    one = pairs.groupBy("id", "similar_id").agg(F.max("n_shared").alias("n_shared"), F.max("n_both").alias("n_both"))
    scored = one.withColumn("similarity", _similarity(F.col("n_shared"), F.col("n_both")))
    order = [F.desc("similarity"), F.desc("n_shared"), F.asc("similar_id")]
    return top_k_per_group(scored, ["id"], order, k)


def _similarity(n_shared, n_both):
    return n_shared / (n_both - n_shared)


def most_similar(visits: DataFrame, k: int = SIMILAR, frequent: int = FREQUENT_LISTINGS, block: int = BLOCK_LISTINGS) -> DataFrame:
    """The k listings that share the most guests with each, relative to their size.

    ``visits`` has one row per listing ``id`` and ``guest``. ``frequent`` (at
    least k) and ``block`` change the work, not the result.
    """
    if frequent < k:
        raise ValueError("a frequent guest needs more listings than are ranked")
    visits = stored(visits, "visits")
    often = visits.groupBy("guest").agg(F.count("*").alias("n")).where(F.col("n") > frequent)
    marked = visits.join(stored(often, "frequent-guests"), "guest", "left")
    # Frequent guests of each listing, the most frequent last.
    regulars = F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "guest"))))
    listings = stored(marked.groupBy("id").agg(F.count("*").alias("size"), regulars["guest"].alias("regulars")), "guest-sets")

    rare = stored(marked.where("n is null").select("guest", "id"), "rare-visits")
    n = F.count("*")
    n_pairs = rare.groupBy("guest").agg((n * (n - 1) / 2).cast("long").alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    met = rare.repartition(tasks_for(n_pairs), "guest")
    shared = (
        met.join(met.withColumnRenamed("id", "other"), "guest").where("id < other")
        .repartition(tasks_for(n_pairs), "id", "other")
        .groupBy("id", "other").agg(F.count("*").alias("n_rare"))
    )
    sides = shared.join(listings, "id").join(
        listings.select(F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("regulars").alias("other_regulars")), "other"
    )
    n_shared = F.col("n_rare") + F.size(F.array_intersect("regulars", "other_regulars"))
    pairs = sides.select("id", "other", n_shared.alias("n_shared"), (F.col("size") + F.col("other_size")).alias("n_both"))
    both_ways = F.array(F.struct("id", F.col("other").alias("similar_id")), F.struct(F.col("other").alias("id"), F.col("id").alias("similar_id")))
    close = pairs.select(F.explode(both_ways).alias("p"), "n_shared", "n_both").select("p.id", "p.similar_id", "n_shared", "n_both")

    asking = listings.select("id", "size", "regulars", F.posexplode("regulars").alias("at", "guest"))
    asking = asking.withColumn("most", F.size("regulars") - F.col("at")).drop("at")
    members = asking.select("guest", F.struct("size", "id", "regulars").alias("member"))
    smallest = stored(top_k_per_group(members, ["guest"], [F.asc("member.size"), F.asc("member.id")], k + 1).drop("rank"), "smallest-sets")
    found = close.unionByName(_shared_regulars(asking.join(smallest, "guest"))).repartition(tasks_for(2 * n_pairs), "id")
    known = stored(_best(found, k), "known-similar")

    bar = known.where(F.col("rank") == k).select("id", F.struct(-F.col("similarity"), -F.col("n_shared"), "similar_id").alias("bar"))
    in_order = members.repartitionByRange("guest", "member.size", "member.id").sortWithinPartitions("guest", "member.size", "member.id")
    blocks = (
        in_order.withColumn("block", F.floor(F.monotonically_increasing_id() / block))
        .groupBy("guest", "block")
        .agg(F.min("member.size").alias("least"), F.min("member.id").alias("first_id"), F.collect_list("member").alias("members"))
    )
    most = F.col("most")
    best_possible = most / (F.col("size") + F.greatest(F.col("least") - most, F.lit(0)))
    opened = asking.join(stored(bar, "similarity-bars"), "id").join(stored(blocks, "guest-blocks"), "guest").where(
        F.struct(-best_possible, -most.cast("long"), "first_id") < F.col("bar")
    )
    more = _shared_regulars(opened.withColumn("member", F.explode("members")), "bar")
    passed = F.struct(-_similarity(F.col("n_shared"), F.col("n_both")), -F.col("n_shared"), "similar_id") < F.col("bar")
    found = known.select("id", "similar_id", "n_shared", "n_both").unionByName(more.where(passed).drop("bar"))
    return _best(found.repartition("id"), k).select("id", F.col("rank").cast("int"), "similar_id", "n_shared", "similarity")


def _shared_regulars(met: DataFrame, *more: str) -> DataFrame:
    """Pairs that meet at a frequent guest, each only at the least frequent one they share."""
    common = F.array_intersect("regulars", "member.regulars")
    return (
        met.where(F.col("id") != F.col("member.id"))
        .withColumn("common", common)
        .where(F.col("common")[0] == F.col("guest"))
        .select(
            "id",
            F.col("member.id").alias("similar_id"),
            F.size("common").cast("long").alias("n_shared"),
            (F.col("size") + F.col("member.size")).alias("n_both"),
            *more,
        )
    )


def similar_listings(spark: SparkSession, base: str) -> DataFrame:
    """For each current listing, the ten others that share the most of its guests.

    A guest counts once per listing, however often they came. Ties go to the
    listing that shares more guests, then to the smaller id.
    """
    current = load_current(spark, base).select("id")
    visits = load_reviews(spark, base).select(F.col("listing_id").alias("id"), F.col("reviewer_id").alias("guest")).distinct()
    return most_similar(visits.join(stored(current, "current-ids"), "id"))


SIMILAR_LISTINGS_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
visits AS (
  SELECT DISTINCT listing_id AS id, reviewer_id AS guest FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn FROM reviews
  ) WHERE rn = 1 AND listing_id IN (SELECT id FROM cur)
),
sizes AS (SELECT id, count(*) AS size FROM visits GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS similar_id, count(*) AS n_shared FROM visits a JOIN visits b ON a.guest = b.guest AND a.id <> b.id GROUP BY ALL
),
ranked AS (
  SELECT p.*, n_shared / (a.size + b.size - n_shared) AS similarity FROM pairs p
  JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = p.similar_id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, n_shared DESC, similar_id) AS rank, similar_id, n_shared, similarity
FROM ranked QUALIFY rank <= {SIMILAR}
"""
