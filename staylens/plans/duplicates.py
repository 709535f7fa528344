"""Places that are offered under several listing ids.

Two offers are the same place if they have one room type, lie within 200 m of
each other and share most of their words. An offer meets those in the cubes of
space within its reach by an equality join. What meets there is small: a place
and a few bits that stand for the offer's words. Only pairs whose bits allow
enough common words are then compared by the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.plans.common import stored
from staylens.plans.communities import host_components
from staylens.plans.comparables import great_circle_m, space_cube

NEAR_M = 200
LEAST_SHARED = 0.7
# Numbers of 64 bits that stand for an offer's words.
BIT_NUMBERS = 4


def offer_words(*texts: str) -> Column:
    """Distinct lower-cased runs of letters and digits of some text columns, in a fixed order."""
    text = F.lower(F.concat_ws(" ", *texts))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"))))


def word_bits(words: str) -> Column:
    """256 bits, as four numbers, in which each word sets one."""
    places = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(64 * BIT_NUMBERS)))
    return F.array(*[
        F.aggregate(
            F.filter(places, lambda p: F.floor(p / 64) == n),
            F.lit(0).cast("long"),
            lambda bits, p: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), (p % 64).cast("int"))),
        )
        for n in range(BIT_NUMBERS)
    ])


def matching_offers(offers: DataFrame, metres: float = NEAR_M, share: float = LEAST_SHARED) -> DataFrame:
    """Links between offers of the same place: (a, b), a < b.

    ``offers`` has unique ids, latitude, longitude, room_type, name and
    description. Offers alike in all but their id are compared once for all of
    them; a copy is linked to the first of its kind only.
    """
    kind = F.struct("latitude", "longitude", "room_type", offer_words("name", "description").alias("words"))
    alike = stored(offers.select("id", kind.alias("kind")).where(F.size("kind.words") > 0), "offers")
    kinds = stored(alike.groupBy("kind").agg(F.min("id").alias("id")).select("id", "kind.*"), "offer-kinds")
    reach = metres + 1.0  # a metre more than needed, for rounding
    cube = lambda moved: space_cube("latitude", "longitude", 2 * reach, moved)
    brief = stored(kinds.select("id", "latitude", "longitude", "room_type", F.size("words").alias("size"), word_bits("words").alias("bits")), "offer-bits")
    placed = brief.select("*", *[c.alias(a) for a, c in zip("xyz", cube(0.0))])
    around = brief.select(
        *[F.col(c).alias(c if c == "room_type" else f"b_{c}") for c in brief.columns],
        *[F.sequence(low, high).alias(a) for a, low, high in zip("xyz", cube(-reach), cube(reach))],
    )
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(axis))
    # Every bit that differs stands for a word that only one of both has.
    differing = sum(F.bit_count(F.col("bits")[n].bitwiseXOR(F.col("b_bits")[n])) for n in range(BIT_NUMBERS))
    maybe = differing <= (F.col("size") + F.col("b_size")) * ((1 - share) / (1 + share)) + 1e-6
    near = great_circle_m(*map(F.col, ("latitude", "longitude", "b_latitude", "b_longitude"))) <= metres
    # Stored columns look small to the planner but aren't in memory, so no side of these joins may be broadcast.
    met = placed.hint("merge").join(around, ["x", "y", "z", "room_type"]).where((F.col("id") < F.col("b_id")) & maybe & near)
    words = kinds.select("id", "words").hint("merge")
    pairs = met.select("id", "b_id").join(words, "id").join(words.withColumnsRenamed({"id": "b_id", "words": "b_words"}).hint("merge"), "b_id")
    shared = F.size(F.array_intersect("words", "b_words"))
    close = shared >= share * (F.size("words") + F.size("b_words") - shared)
    firsts = kinds.select(F.col("id").alias("a"), F.struct("latitude", "longitude", "room_type", "words").alias("kind"))
    copies = alike.hint("merge").join(firsts, "kind").where("a < id and kind.room_type is not null")
    return pairs.where(close).select(F.col("id").alias("a"), F.col("b_id").alias("b")).unionByName(copies.select("a", F.col("id").alias("b")))


def places(matches: DataFrame) -> DataFrame:
    """Offers that match another, directly or through others: (id, place_id, n_offers)."""
    pairs = stored(matches, "matching-offers")
    joined = F.explode(F.array("a", "b")).alias("host")
    edges = stored(pairs.select(F.struct("a", "b").alias("guest"), joined), "offer-links")
    labels = host_components(edges.select(F.col("host").alias("host_id")), edges)
    sizes = stored(labels.groupBy("label").agg(F.count("*").alias("n_offers")), "place-sizes")
    return labels.join(sizes.hint("merge"), "label").select(F.col("host").alias("id"), F.col("label").alias("place_id"), "n_offers")
