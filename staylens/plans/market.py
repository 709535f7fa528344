"""City market figures over current listings.

All figures of one city come from one grouped aggregation with partial
(map-side) aggregation, so a scan of the listings feeds every figure and only
one row per city and partition is shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import annual_nights, integer, money, number_or_zero
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, money_sql
from staylens.sources.sinks import plain_decimal, write_csv


def city_figures(current: DataFrame) -> DataFrame:
    """Every per-city market figure in one aggregation.

    spend_per_year is a product of two sums, estimated nights times the sum
    of prices: it scales with the number of listings and is kept as the
    project defines it; :func:`spend_by_listing` gives the per-listing sum.
    """
    price = money("price")
    rate = number_or_zero("reviews_per_month")
    agg = current.groupBy("city").agg(
        F.count("*").alias("n_listings"),
        F.avg(price).alias("avg_price"),
        F.avg(rate).alias("avg_reviews_per_month"),
        F.sum(rate).alias("_rate_sum"),
        F.sum(price).alias("_price_sum"),
    )
    nights = annual_nights(F.col("_rate_sum"))
    return agg.select(
        "city",
        "n_listings",
        "avg_price",
        "avg_reviews_per_month",
        nights.alias("nights_per_year"),
        (nights * F.col("_price_sum")).alias("spend_per_year"),
    )


def spend_by_listing(current: DataFrame) -> DataFrame:
    """Yearly spend per city summed listing by listing: nights x own price."""
    spend = annual_nights(number_or_zero("reviews_per_month")) * money("price")
    return current.groupBy("city").agg(F.coalesce(F.sum(spend), F.lit(0.0)).alias("spend_per_year"))


def listings_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Current listings per city, smallest count first."""
    return load_current(spark, base).groupBy("city").agg(F.count("*").alias("n_listings")).orderBy("n_listings", "city")


def avg_price_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Mean nightly price per city; $0.00 prices count, missing ones don't."""
    return city_figures(load_current(spark, base)).select("city", "avg_price")


def avg_price_by_room_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean nightly price per city and room type."""
    return load_current(spark, base).groupBy("city", "room_type").agg(F.avg(money("price")).alias("avg_price"))


def avg_reviews_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Mean monthly review rate per city, listings without a rate counted as 0."""
    return city_figures(load_current(spark, base)).select("city", "avg_reviews_per_month")


def est_nights_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated nights booked per year per city from review rates."""
    return city_figures(load_current(spark, base)).select("city", "nights_per_year")


def est_spend_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated yearly spend per city as estimated nights times summed price."""
    return city_figures(load_current(spark, base)).select("city", "spend_per_year")


def est_spend_per_listing(spark: SparkSession, base: str) -> DataFrame:
    """Estimated yearly spend per city, summing each listing's nights x price."""
    return spend_by_listing(load_current(spark, base))


def city_market_report(spark: SparkSession, base: str) -> DataFrame:
    """All per-city market figures in one table."""
    return city_figures(load_current(spark, base))


def price_by_accommodates(spark: SparkSession, base: str) -> DataFrame:
    """Listings and mean price per city and guest capacity."""
    return (
        load_current(spark, base)
        .groupBy("city", integer("accommodates").alias("accommodates"))
        .agg(F.count("*").alias("n_listings"), F.avg(money("price")).alias("avg_price"))
    )


def approx_price_quantiles_by_city(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per city.

    Each value is an actual price whose rank is within n / accuracy of the
    exact rank; the sketch merges partially before the shuffle.
    """
    price = money("price")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return (
        load_current(spark, base)
        .filter(price.isNotNull())
        .groupBy("city")
        .agg(q.alias("_q"))
        .select("city", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def write_market_report(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write each per-city figure as its own comma-separated result folder.

    Folders: n_listings, avg_price, avg_price_by_room_type, avg_reviews_per_month,
    nights_per_year and spend_per_year (rounded to cents, no exponent).
    The figures are computed once and cached for the writes.
    """
    figures = city_figures(load_current(spark, base)).cache()
    try:
        out = out_dir.rstrip("/")
        write_csv(figures.select("city", "n_listings"), os.path.join(out, "n_listings"))
        write_csv(figures.select("city", "avg_price"), os.path.join(out, "avg_price"))
        write_csv(figures.select("city", "avg_reviews_per_month"), os.path.join(out, "avg_reviews_per_month"))
        write_csv(figures.select("city", "nights_per_year"), os.path.join(out, "nights_per_year"))
        write_csv(figures.select("city", plain_decimal("spend_per_year")), os.path.join(out, "spend_per_year"))
        write_csv(avg_price_by_room_type(spark, base), os.path.join(out, "avg_price_by_room_type"))
    finally:
        figures.unpersist()


_PRICE = money_sql("price")
_RATE = "COALESCE(TRY_CAST(reviews_per_month AS DOUBLE), 0.0)"

# DuckDB reference SQL over the raw tables, registered as views by name.
LISTINGS_PER_CITY_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, count(*) AS n_listings FROM cur GROUP BY city ORDER BY n_listings, city NULLS FIRST"""

AVG_PRICE_BY_CITY_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, avg({_PRICE}) AS avg_price FROM cur GROUP BY city"""

AVG_PRICE_BY_ROOM_TYPE_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, room_type, avg({_PRICE}) AS avg_price FROM cur GROUP BY city, room_type"""

AVG_REVIEWS_PER_MONTH_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, avg({_RATE}) AS avg_reviews_per_month FROM cur GROUP BY city"""

EST_NIGHTS_PER_YEAR_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, sum({_RATE}) * 1.3 * 3 * 12 AS nights_per_year FROM cur GROUP BY city"""

EST_SPEND_PER_YEAR_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, sum({_RATE}) * 1.3 * 3 * 12 * sum({_PRICE}) AS spend_per_year FROM cur GROUP BY city"""

EST_SPEND_PER_LISTING_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, COALESCE(sum({_RATE} * 1.3 * 3 * 12 * {_PRICE}), 0.0) AS spend_per_year FROM cur GROUP BY city"""

CITY_MARKET_REPORT_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, count(*) AS n_listings, avg({_PRICE}) AS avg_price, avg({_RATE}) AS avg_reviews_per_month,
       sum({_RATE}) * 1.3 * 3 * 12 AS nights_per_year,
       sum({_RATE}) * 1.3 * 3 * 12 * sum({_PRICE}) AS spend_per_year
FROM cur GROUP BY city"""

PRICE_BY_ACCOMMODATES_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, TRY_CAST(accommodates AS INTEGER) AS accommodates, count(*) AS n_listings, avg({_PRICE}) AS avg_price
FROM cur GROUP BY ALL"""
