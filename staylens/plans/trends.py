"""Activity over time: feed delay, hosts leaving, gaps in a listing's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import month_start, utc_date, utc_midnight_micros
from staylens.operators.snapshots import distinct_reviews
from staylens.plans.common import DISTINCT_REVIEWS_SQL
from staylens.plans.ingest import LATE_AFTER_DAYS
from staylens.sources.tables import read_listings, read_reviews

MICROS_PER_DAY = 86_400_000_000


def review_ingest_lag(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per review month: deliveries, approximate median and 95th percentile delay, and late share.

    Delay is the time from 00:00 UTC of the review day to ingestion, in
    days; a delivery is late after LATE_AFTER_DAYS days. Every delivery
    counts, re-deliveries included, since the feed is what is measured.
    """
    reviews = read_reviews(spark, base)
    lag = (F.unix_micros("ingested_at") - utc_midnight_micros("review_date")) / F.lit(float(MICROS_PER_DAY))
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        reviews.groupBy(month_start("review_date").alias("month"))
        .agg(
            F.count("*").alias("n_deliveries"),
            q.alias("_q"),
            F.avg((lag > LATE_AFTER_DAYS).cast("double")).alias("late_share"),
        )
        .select(
            "month",
            "n_deliveries",
            F.col("_q")[0].alias("median_lag_days"),
            F.col("_q")[1].alias("p95_lag_days"),
            "late_share",
        )
    )


def host_churn(spark: SparkSession, base: str) -> DataFrame:
    """Hosts with listings on one scrape day and none on the next, with their listing count before.

    Host presence per scrape day is aggregated first (one row per host and
    day); consecutive days come from the small table of scrape days.
    """
    listings = read_listings(spark, base).withColumn("day", utc_date("scraped_at"))
    present = listings.groupBy("host_id", "day").agg(F.count_distinct("id").alias("listings_before"))
    days = listings.select("day").distinct()
    pairs = days.withColumn("next_day", F.lead("day").over(Window.orderBy("day"))).filter(F.col("next_day").isNotNull())
    before = present.join(F.broadcast(pairs), "day")  # one row per scrape day
    after = present.select("host_id", F.col("day").alias("next_day"))
    return before.join(after, ["host_id", "next_day"], "left_anti").select(
        "host_id", F.col("next_day").alias("scrape_day"), "listings_before"
    )


def listing_review_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewed listing: review days, and the longest gap between consecutive review days.

    Reviews are first reduced to distinct (listing, review day) pairs, so a
    listing's window holds at most one row per calendar day however many
    reviews it has. The longest gap is the earliest one on ties; a listing
    reviewed on one day only has no gap.
    """
    reviews = distinct_reviews(read_reviews(spark, base), ("review_id", "listing_id", "review_date"))
    days = reviews.select("listing_id", "review_date").distinct()
    w = Window.partitionBy("listing_id").orderBy("review_date")
    gaps = days.withColumn("gap_start", F.lag("review_date").over(w)).withColumn(
        "gap_days", F.datediff("review_date", "gap_start")
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("listing_id"))
    ranked = gaps.withColumn("n_review_days", n).withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy("listing_id").orderBy(F.col("gap_days").desc_nulls_last(), "gap_start")),
    )
    return ranked.filter("_rn = 1").select(
        "listing_id",
        "n_review_days",
        F.col("gap_days").alias("longest_gap_days"),
        "gap_start",
        F.when(F.col("gap_start").isNotNull(), F.col("review_date")).alias("gap_end"),
    )


# DuckDB reference SQL over the raw tables, registered as views by name.
HOST_CHURN_SQL = """WITH l AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS day FROM listings),
present AS (SELECT host_id, day, count(DISTINCT id) AS listings_before FROM l GROUP BY 1, 2),
d AS (SELECT DISTINCT day FROM l),
pairs AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM d)
SELECT p.host_id, pairs.next_day AS scrape_day, p.listings_before
FROM present p JOIN pairs ON p.day = pairs.day
WHERE pairs.next_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.host_id = p.host_id AND q.day = pairs.next_day)"""

LISTING_REVIEW_GAPS_SQL = f"""WITH {DISTINCT_REVIEWS_SQL},
d AS (SELECT DISTINCT listing_id, review_date FROM rev),
g AS (SELECT listing_id, review_date, lag(review_date) OVER (PARTITION BY listing_id ORDER BY review_date) AS gap_start,
             count(*) OVER (PARTITION BY listing_id) AS n_review_days FROM d),
r AS (SELECT *, datediff('day', gap_start, review_date) AS gap_days,
             row_number() OVER (PARTITION BY listing_id ORDER BY datediff('day', gap_start, review_date) DESC NULLS LAST, gap_start) AS rn
      FROM g)
SELECT listing_id, n_review_days, CAST(gap_days AS INTEGER) AS longest_gap_days, gap_start,
       CASE WHEN gap_start IS NOT NULL THEN review_date END AS gap_end
FROM r WHERE rn = 1"""
