"""Amenities offered by current listings.

Amenity lists are parsed with built-in string expressions and exploded to
(listing, token) pairs; counts use map-side partial aggregation, so only one
row per token (and city) and partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import amenity_tokens, ratio
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current


def listing_tokens(current: DataFrame, *keep: str) -> DataFrame:
    """One row per (listing, distinct amenity token); listings without tokens drop."""
    return current.select("id", *keep, F.explode(F.array_distinct(amenity_tokens("amenities"))).alias("amenity"))


def listing_amenities(spark: SparkSession, base: str) -> DataFrame:
    """One row per current listing and distinct amenity token."""
    return listing_tokens(load_current(spark, base))


def amenity_frequency_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Listings offering each amenity per city, and their share of the city's listings."""
    current = load_current(spark, base)
    per_city = current.groupBy("city").agg(F.count("*").alias("_n_city"))
    counts = listing_tokens(current, "city").groupBy("city", "amenity").agg(F.count("*").alias("n_listings"))
    return counts.join(per_city, counts["city"].eqNullSafe(per_city["city"])).select(
        counts["city"], "amenity", "n_listings", ratio("n_listings", "_n_city").alias("share")
    )


def top_amenities(current: DataFrame, k: int = 20) -> DataFrame:
    """The k amenity tokens offered by most listings, ties broken by token.

    Counting is exact: per-token partial counts are combined on the map
    side, so the shuffle carries one row per token and partition; the ranking
    is a bounded take-ordered of the token table.
    """
    counts = listing_tokens(current).groupBy("amenity").agg(F.count("*").alias("n_listings"))
    return counts.orderBy(F.col("n_listings").desc(), F.col("amenity")).limit(k)


def approx_top_amenities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty most offered amenity tokens over current listings, with their listing counts."""
    return top_amenities(load_current(spark, base), k)


_TOKENS_SQL = """unnest(list_distinct(COALESCE(list_filter(string_split(regexp_replace(amenities, '[{}"]', '', 'g'), ','),
       lambda x: x <> ''), []::VARCHAR[])))"""

# DuckDB reference SQL over the raw tables, registered as views by name.
LISTING_AMENITIES_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT id, {_TOKENS_SQL} AS amenity FROM cur"""

AMENITY_FREQUENCY_BY_CITY_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
t AS (SELECT id, city, {_TOKENS_SQL} AS amenity FROM cur),
n AS (SELECT city, count(*) AS n_city FROM cur GROUP BY city)
SELECT t.city, amenity, count(*) AS n_listings, count(*) / any_value(n.n_city) AS share
FROM t JOIN n ON t.city IS NOT DISTINCT FROM n.city GROUP BY t.city, amenity"""
