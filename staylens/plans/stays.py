"""Stays that were cancelled, can't be booked, can still be booked, or exceed what a city allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.functions import NIGHTS_PER_STAY, REVIEW_UPLIFT, booked, money
from staylens.operators.snapshots import distinct_reviews
from staylens.plans.common import (
    CURRENT_LISTINGS_SQL,
    DISTINCT_REVIEWS_SQL,
    cancellation_notes,
    load_current,
    money_sql,
    stored_current,
)
from staylens.sources.sinks import write_csv
from staylens.sources.tables import read_calendar, read_reviews

# Longest stay that is offered, in nights.
LONGEST_STAY = 30

# Nights a year that a listing may be let, and the days that make up a year.
NIGHT_LIMIT = 90
YEAR_DAYS = 365


def host_cancellations(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewed host, the reviews that are cancellation notes and their share of all.

    Reviews are counted per listing before they meet the listings, so a
    heavily reviewed listing joins as one row.
    """
    reviews = distinct_reviews(read_reviews(spark, base), ("review_id", "listing_id"))
    notes = cancellation_notes(spark, base).withColumn("note", F.lit(1))
    listings = (
        reviews.join(notes, "review_id", "left")
        .groupBy(F.col("listing_id").alias("id"))
        .agg(F.count("*").alias("n"), F.count("note").alias("notes"))
    )
    hosts = listings.join(stored_current(spark, base, "host_id"), "id").groupBy("host_id")
    return hosts.agg(F.sum("n").alias("n_reviews"), F.sum("notes").alias("n_cancellations")).withColumn(
        "cancellation_share", F.col("n_cancellations") / F.col("n_reviews")
    )


def unbookable_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of free nights between two booked ones that are shorter than the listing's minimum stay.

    A day is booked if any of its rows says so. The minimum stay is that of
    the gap's first day. A listing's window holds one row per calendar day.
    """
    booked = F.max(F.coalesce(F.col("available") == "f", F.lit(False)))
    days = read_calendar(spark, base).groupBy("listing_id", "cal_date").agg(
        booked.alias("booked"), F.max("minimum_nights").alias("minimum_nights")
    )
    by_day = Window.partitionBy("listing_id").orderBy("cal_date")

    def booked_beside(step: int) -> F.Column:
        beside = F.lag("cal_date", step).over(by_day) == F.date_sub("cal_date", step)
        return F.coalesce(beside & F.lag("booked", step).over(by_day), F.lit(False))

    free = days.select("*", booked_beside(1).alias("after"), booked_beside(-1).alias("before")).where("not booked")
    run = F.date_sub("cal_date", F.row_number().over(by_day))
    gaps = free.withColumn("run", run).groupBy("listing_id", "run").agg(
        F.min("cal_date").alias("first_day"),
        F.count("*").alias("n_nights"),
        F.min_by("minimum_nights", "cal_date").alias("minimum_nights"),
        F.max("after").alias("after"),
        F.max("before").alias("before"),
    )
    return gaps.where("after and before and n_nights < minimum_nights").select(
        "listing_id", "first_day", "n_nights", "minimum_nights"
    )


def stay_offers(spark: SparkSession, base: str) -> DataFrame:
    """Per city, arrival day and length of stay: the listings that can be booked and the cheapest total.

    A night is free if none of its rows is booked, and costs the lowest price
    among them. The minimum stay is that of the arrival day. Listings with an
    unpriced night count as bookable but have no total.

    Each arrival day carries the prices of at most ``LONGEST_STAY`` nights
    from there, so a listing's offers need no join of its days with each other.
    """
    unpriced = F.lit(float("inf"))
    nights = read_calendar(spark, base).groupBy("listing_id", "cal_date").agg(
        F.max(booked("available")).alias("booked"),
        F.coalesce(F.min(money("price")), unpriced).alias("price"),
        F.max("minimum_nights").alias("minimum_nights"),
    )
    by_day = Window.partitionBy("listing_id").orderBy("cal_date")
    stretch = F.date_sub("cal_date", F.row_number().over(by_day))
    from_arrival = Window.partitionBy("listing_id", "stretch").orderBy("cal_date").rowsBetween(0, LONGEST_STAY - 1)
    arrivals = nights.where("not booked").withColumn("stretch", stretch).select(
        "listing_id",
        F.col("cal_date").alias("arrival"),
        F.coalesce("minimum_nights", F.lit(1)).alias("minimum_nights"),
        F.collect_list("price").over(from_arrival).alias("prices"),
    )
    # The total of no nights comes first, so a total's position is its number of nights.
    totals = F.aggregate(
        "prices", F.array(F.lit(0.0)), lambda sums, price: F.array_append(sums, F.element_at(sums, -1) + price)
    )
    cities = load_current(spark, base).select(F.col("id").alias("listing_id"), "city")
    return (
        arrivals.join(cities, "listing_id")
        .select("listing_id", "city", "arrival", "minimum_nights", F.posexplode(totals).alias("nights", "total"))
        .where("nights >= greatest(minimum_nights, 1)")
        .withColumn("total", F.nullif("total", unpriced))
        .groupBy("city", "arrival", "nights")
        .agg(
            F.count("*").alias("n_listings"),
            F.min("total").alias("min_total"),
            F.min_by("listing_id", "total").alias("cheapest_id"),
        )
    )


def write_stay_offers(spark: SparkSession, base: str, path: str) -> None:
    """Write the offers as a comma-separated folder with a header."""
    write_csv(stay_offers(spark, base), path, header=True)


def night_limit_breaches(spark: SparkSession, base: str, limit: float = NIGHT_LIMIT) -> DataFrame:
    """Current listings let for more than ``limit`` nights within a year, by their reviews.

    A review stands for a stay of average length plus its share of unreviewed
    ones. Reviews are counted per listing and day first, so a heavily reviewed
    listing has one row a day in its window.
    """
    days = (
        distinct_reviews(read_reviews(spark, base), ("review_id", "listing_id", "review_date"))
        .groupBy("listing_id", "review_date")
        .agg(F.count("*").alias("reviews"))
    )
    year = Window.partitionBy("listing_id").orderBy(F.unix_date("review_date")).rangeBetween(1 - YEAR_DAYS, 0)
    # Rounded, so that a load equal to the limit doesn't exceed it by a rounding error.
    nights = F.round(F.sum("reviews").over(year) * F.lit(REVIEW_UPLIFT * NIGHTS_PER_STAY), 6)
    breaches = (
        days.withColumn("nights", nights)
        .where(F.col("nights") > limit)
        .groupBy(F.col("listing_id").alias("id"))
        .agg(
            F.min("review_date").alias("first_breach"),
            F.min_by("review_date", F.struct(-F.col("nights"), "review_date")).alias("peak_day"),
            F.max("nights").alias("peak_nights"),
        )
    )
    cities = load_current(spark, base).select("id", "city")
    return breaches.join(cities, "id").select("id", "city", "first_breach", "peak_day", "peak_nights")


HOST_CANCELLATIONS_SQL = f"""
WITH {CURRENT_LISTINGS_SQL}, {DISTINCT_REVIEWS_SQL},
notes AS (SELECT DISTINCT review_id FROM review_flags WHERE flag = 'auto_cancellation')
SELECT host_id, count(*) AS n_reviews, count(notes.review_id) AS n_cancellations,
  count(notes.review_id) / count(*) AS cancellation_share
FROM rev JOIN cur ON listing_id = id LEFT JOIN notes ON rev.review_id = notes.review_id
GROUP BY host_id
"""

UNBOOKABLE_GAPS_SQL = """
WITH days AS (
  SELECT listing_id, cal_date, coalesce(bool_or(available = 'f'), false) AS booked, max(minimum_nights) AS m
  FROM calendar GROUP BY ALL
),
starts AS (
  SELECT d.* FROM days d JOIN days p ON p.listing_id = d.listing_id AND p.cal_date = d.cal_date - 1
  WHERE p.booked AND NOT d.booked
),
ends AS (
  SELECT s.listing_id, s.cal_date, s.m, min(n.cal_date) AS stop
  FROM starts s JOIN days n ON n.listing_id = s.listing_id AND n.cal_date > s.cal_date AND n.booked GROUP BY ALL
)
SELECT e.listing_id, e.cal_date AS first_day, count(*) AS n_nights, e.m AS minimum_nights
FROM ends e JOIN days d ON d.listing_id = e.listing_id AND d.cal_date >= e.cal_date AND d.cal_date < e.stop
GROUP BY e.listing_id, e.cal_date, e.m, e.stop HAVING count(*) = e.stop - e.cal_date AND count(*) < e.m
"""

# Offers with every listing at the lowest total, any of which may be reported as the cheapest.
CHEAPEST_OFFERS_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
days AS (
  SELECT listing_id, cal_date, min({money_sql("price")}) AS price, coalesce(max(minimum_nights), 1) AS least
  FROM calendar GROUP BY ALL HAVING count(*) FILTER (available = 'f') = 0
),
stays AS (
  SELECT a.listing_id, a.cal_date AS arrival, n.nights, sum(d.price) AS total, count(d.price) AS priced
  FROM days a, range(1, 31) n(nights), days d
  WHERE n.nights >= a.least AND d.listing_id = a.listing_id
    AND d.cal_date >= a.cal_date AND d.cal_date < a.cal_date + n.nights::INT
  GROUP BY ALL HAVING count(*) = n.nights
),
offers AS (
  SELECT city, id, arrival, nights, CASE WHEN priced = nights THEN total END AS total,
    min(CASE WHEN priced = nights THEN total END) OVER (PARTITION BY city, arrival, nights) AS min_total
  FROM stays JOIN cur ON listing_id = id
)
SELECT city, arrival, nights::INT AS nights, count(*) AS n_listings, any_value(min_total) AS min_total,
  list(id) FILTER (abs(total - min_total) < 1e-6) AS cheapest_ids
FROM offers GROUP BY city, arrival, nights
"""

NIGHT_LIMIT_BREACHES_SQL = f"""
WITH {CURRENT_LISTINGS_SQL}, {DISTINCT_REVIEWS_SQL},
days AS (SELECT listing_id, review_date, count(*) AS n FROM rev GROUP BY ALL),
loads AS (
  SELECT listing_id, review_date, 39 * sum(n) OVER (
    PARTITION BY listing_id ORDER BY review_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) / 10 AS nights
  FROM days
)
SELECT id, any_value(city) AS city, min(review_date) AS first_breach,
  first(review_date ORDER BY nights DESC, review_date) AS peak_day, max(nights)::DOUBLE AS peak_nights
FROM loads JOIN cur ON listing_id = id WHERE nights > 90 GROUP BY id
"""
