"""Guests that cities share, answered from small stored summaries.

A summary is a distinct-count sketch of one city's guests in one month. Sketches
can be united over months and intersected between cities, so no question needs
the reviews again. Adding a review twice changes nothing in a united sketch:
new deliveries are simply appended, also after a stop in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import month_start
from staylens.plans.common import load_reviews, stored, stored_current
from staylens.session import scratch_folder

# 2^14 entries a sketch, at most 128 kB: counts up to that are exact, larger ones mostly within 1%.
LG_ENTRIES = 14

SUMMARY = "city string, month date, guests binary"


def add_guest_summaries(visits: DataFrame, folder: str) -> None:
    """Append summaries of (city, review_date, reviewer_id) rows to the store, one per city and month."""
    month = month_start("review_date").alias("month")
    summaries = visits.groupBy("city", month).agg(F.theta_sketch_agg("reviewer_id", LG_ENTRIES).alias("guests"))
    summaries.write.mode("append").parquet(folder)


def guests_in_common(summaries: DataFrame) -> DataFrame:
    """Estimated guests of either and of both of any two cities per year, from (city, month, guests) summaries.

    The pairs are those of the stored cities, not of guests; null comes before other names.
    """
    yearly = stored(summaries.groupBy(F.year("month").alias("year"), "city").agg(F.theta_union_agg("guests", LG_ENTRIES).alias("guests")), "yearly-guests")
    first, second = (yearly.select("year", F.col("city").alias(f"city_{s}"), F.col("guests").alias(s)) for s in "ab")
    ordered = F.col("city_b").isNotNull() & (F.col("city_a").isNull() | (F.col("city_a") < F.col("city_b")))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", LG_ENTRIES))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return first.join(second, "year").where(ordered).select(
        "year", "city_a", "city_b", either.alias("n_either"), F.least(both, either).alias("n_shared")
    )


def shared_guests(spark: SparkSession, base: str) -> DataFrame:
    """Guests that any two cities of current listings share in each year, through a store of monthly summaries."""
    cities = stored_current(spark, base, "city").withColumnRenamed("id", "listing_id")
    folder = scratch_folder(spark, "guest-summaries")
    add_guest_summaries(load_reviews(spark, base).join(cities, "listing_id"), folder)
    return guests_in_common(spark.read.schema(SUMMARY).parquet(folder))
