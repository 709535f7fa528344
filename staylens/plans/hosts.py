"""Hosts, calendar bookings and estimated income.

The calendar is aggregated to one row per listing before it meets the
listings, so the join is one-to-one on the listing id. Current listings come
out of their dedup hash-partitioned by id and the per-listing calendar
aggregate by listing_id, so the join needs no further exchange of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import DEFAULT_CITIES, booked, money, number_or_zero, ratio, truncated_percent
from staylens.operators.ranking import match_cities, top_k_per_group
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, money_sql
from staylens.sources.tables import read_calendar


def booked_days(calendar: DataFrame) -> DataFrame:
    """Per listing_id: booked calendar rows and all calendar rows, repeats counted."""
    return calendar.groupBy("listing_id").agg(
        F.count_if(booked("available")).alias("booked_days"),
        F.count(F.lit(1)).alias("calendar_days"),
    )


def income(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current listings with calendar rows: price x booked days.

    Inner match: a listing without calendar rows drops, one with only free
    days keeps booked_days 0. Income is null when the price is.
    """
    days = booked_days(calendar)
    price = money("price")
    return current.join(days, current["id"] == days["listing_id"]).select(
        "id", "city", "host_id", price.alias("price"), "booked_days", (price * F.col("booked_days")).alias("income")
    )


def booked_days_per_listing(spark: SparkSession, base: str) -> DataFrame:
    """Booked and total calendar days per listing id, unknown listings included."""
    return booked_days(read_calendar(spark, base))


def listing_income(spark: SparkSession, base: str) -> DataFrame:
    """Estimated income per current listing from its price and booked days."""
    return income(load_current(spark, base), read_calendar(spark, base))


def top_income_listings(
    spark: SparkSession, base: str, cities: Sequence[str] | None = DEFAULT_CITIES, k: int = 3
) -> DataFrame:
    """Per query city, the k current listings with the highest estimated income.

    Ties break on host_id as decimal text, then city, both descending.
    """
    inc = income(load_current(spark, base), read_calendar(spark, base)).filter(F.col("income").isNotNull())
    order = [F.col("income").desc(), F.col("host_id").cast("string").desc(), F.col("city").desc()]
    ranked = top_k_per_group(match_cities(inc, cities), ["city_query"], order, k)
    return ranked.select("city_query", F.col("rank").cast("int"), "city", "host_id", "income")


def top_income_hosts(
    spark: SparkSession, base: str, cities: Sequence[str] | None = DEFAULT_CITIES, k: int = 3
) -> DataFrame:
    """Per query city, the k hosts with the highest income summed over matching listings."""
    inc = income(load_current(spark, base), read_calendar(spark, base)).filter(F.col("income").isNotNull())
    per_host = match_cities(inc, cities).groupBy("city_query", "host_id").agg(F.sum("income").alias("income"))
    order = [F.col("income").desc(), F.col("host_id").cast("string").desc()]
    ranked = top_k_per_group(per_host, ["city_query"], order, k)
    return ranked.select("city_query", F.col("rank").cast("int"), "host_id", "income")


def host_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Per host: current listings, distinct cities, booked days and summed income.

    A listing without calendar rows counts 0 booked days.
    """
    current = load_current(spark, base)
    days = booked_days(read_calendar(spark, base))
    joined = current.join(days, current["id"] == days["listing_id"], "left")
    nights = F.coalesce(F.col("booked_days"), F.lit(0))
    return joined.groupBy("host_id").agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("city").alias("n_cities"),
        F.sum(nights).cast("bigint").alias("booked_days"),
        F.sum(money("price") * nights).alias("income"),
    )


def declared_counts(current: DataFrame) -> DataFrame:
    """One row per host: the declared listing count of its lowest-id listing.

    The count is read as a number, blank or unreadable as 0. ``min_by`` keeps
    a fixed-width buffer, so the aggregation stays a hash aggregate.
    """
    value = number_or_zero("host_listings_count")
    return current.groupBy("host_id").agg(F.min_by(value, F.col("id")).alias("host_listings_count"))


def distinct_hosts(spark: SparkSession, base: str) -> DataFrame:
    """One row per host of current listings with the declared count of its lowest-id listing."""
    return declared_counts(load_current(spark, base))


def join_booked_days(spark: SparkSession, base: str) -> DataFrame:
    """Current listings that have calendar rows, with their booked days (0 if none booked)."""
    return income(load_current(spark, base), read_calendar(spark, base)).drop("income")


def listings_per_host(spark: SparkSession, base: str) -> DataFrame:
    """Current listings, distinct hosts and listings per host."""
    return (
        load_current(spark, base)
        .agg(F.count("*").alias("n_listings"), F.count_distinct("host_id").alias("n_hosts"))
        .withColumn("avg_listings", ratio("n_listings", "n_hosts"))
    )


def multi_listing_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts whose self-declared listing count exceeds one."""
    return declared_counts(load_current(spark, base)).filter(F.col("host_listings_count") > 1)


def multi_listing_host_share(spark: SparkSession, base: str) -> DataFrame:
    """Hosts, hosts declaring more than one listing, and their truncated percentage."""
    hosts = declared_counts(load_current(spark, base))
    return hosts.agg(
        F.count("*").alias("n_hosts"), F.count_if(F.col("host_listings_count") > 1).alias("n_multi")
    ).withColumn("pct_multi", truncated_percent("n_multi", "n_hosts"))


def city_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Booked share of calendar days of each city's current listings."""
    current = load_current(spark, base).select("id", "city")
    days = booked_days(read_calendar(spark, base))
    joined = current.join(days, current["id"] == days["listing_id"])
    return (
        joined.groupBy("city")
        .agg(
            F.sum("calendar_days").cast("bigint").alias("calendar_days"),
            F.sum("booked_days").cast("bigint").alias("booked_days"),
        )
        .withColumn("occupancy", ratio("booked_days", "calendar_days"))
    )


def calendar_price_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Mean nightly calendar price per city and weekday (1 = Monday).

    Calendar rows are first reduced per listing and weekday (count, price
    sum and priced count), so the join to listings carries at most seven
    rows per listing.
    """
    cal = read_calendar(spark, base)
    price = money("price")
    per_listing = cal.groupBy("listing_id", (F.weekday("cal_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("s"), F.count(price).alias("c")
    )
    current = load_current(spark, base).select("id", "city")
    joined = current.join(per_listing, current["id"] == per_listing["listing_id"])
    return joined.groupBy("city", F.col("weekday").cast("int").alias("weekday")).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.try_divide(F.sum("s"), F.sum("c")).alias("avg_price")
    )


_PRICE = money_sql("price")
_BOOKED = "count(*) FILTER (WHERE available = 'f')"

# DuckDB reference SQL over the raw tables, registered as views by name.
BOOKED_DAYS_PER_LISTING_SQL = f"""SELECT listing_id, {_BOOKED} AS booked_days, count(*) AS calendar_days
FROM calendar GROUP BY listing_id"""

LISTING_INCOME_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
days AS (SELECT listing_id, {_BOOKED} AS booked_days FROM calendar GROUP BY listing_id)
SELECT id, city, host_id, {_PRICE} AS price, booked_days, {_PRICE} * booked_days AS income
FROM cur JOIN days ON id = listing_id"""

TOP_INCOME_LISTINGS_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
days AS (SELECT listing_id, {_BOOKED} AS booked_days FROM calendar GROUP BY listing_id),
inc AS (SELECT city, host_id, {_PRICE} * booked_days AS income FROM cur JOIN days ON id = listing_id),
q(city_query) AS (VALUES ('New York'), ('San Francisco'), ('Seattle')),
m AS (SELECT q.city_query, inc.* FROM inc JOIN q ON contains(inc.city, q.city_query) WHERE income IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_query
        ORDER BY income DESC, CAST(host_id AS VARCHAR) COLLATE "C" DESC, city COLLATE "C" DESC) AS rank FROM m)
SELECT city_query, CAST(rank AS INTEGER) AS rank, city, host_id, income FROM r WHERE rank <= 3"""

TOP_INCOME_HOSTS_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
days AS (SELECT listing_id, {_BOOKED} AS booked_days FROM calendar GROUP BY listing_id),
inc AS (SELECT city, host_id, {_PRICE} * booked_days AS income FROM cur JOIN days ON id = listing_id),
q(city_query) AS (VALUES ('New York'), ('San Francisco'), ('Seattle')),
h AS (SELECT q.city_query, host_id, sum(income) AS income FROM inc JOIN q ON contains(inc.city, q.city_query)
      WHERE income IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city_query
        ORDER BY income DESC, CAST(host_id AS VARCHAR) COLLATE "C" DESC) AS rank FROM h)
SELECT city_query, CAST(rank AS INTEGER) AS rank, host_id, income FROM r WHERE rank <= 3"""

HOST_PORTFOLIO_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
days AS (SELECT listing_id, {_BOOKED} AS booked_days FROM calendar GROUP BY listing_id)
SELECT host_id, count(*) AS n_listings, count(DISTINCT city) AS n_cities,
       CAST(sum(COALESCE(booked_days, 0)) AS BIGINT) AS booked_days,
       sum({_PRICE} * COALESCE(booked_days, 0)) AS income
FROM cur LEFT JOIN days ON id = listing_id GROUP BY host_id"""

LISTINGS_PER_HOST_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       count(*) / NULLIF(count(DISTINCT host_id), 0) AS avg_listings FROM cur"""

_HOSTS_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
hosts AS (SELECT host_id, arg_min(COALESCE(TRY_CAST(host_listings_count AS DOUBLE), 0.0), id) AS host_listings_count
          FROM cur GROUP BY host_id)"""

DISTINCT_HOSTS_SQL = f"""{_HOSTS_SQL}
SELECT host_id, host_listings_count FROM hosts"""

JOIN_BOOKED_DAYS_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
days AS (SELECT listing_id, {_BOOKED} AS booked_days FROM calendar GROUP BY listing_id)
SELECT id, city, host_id, {_PRICE} AS price, booked_days FROM cur JOIN days ON id = listing_id"""

MULTI_LISTING_HOSTS_SQL = f"""{_HOSTS_SQL}
SELECT host_id, host_listings_count FROM hosts WHERE host_listings_count > 1"""

MULTI_LISTING_HOST_SHARE_SQL = f"""{_HOSTS_SQL},
s AS (SELECT count(*) AS n_hosts, count(*) FILTER (WHERE host_listings_count > 1) AS n_multi FROM hosts)
SELECT n_hosts, n_multi, CAST((n_multi * 100) // NULLIF(n_hosts, 0) AS BIGINT) AS pct_multi FROM s"""

CITY_OCCUPANCY_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, count(*) AS calendar_days, {_BOOKED} AS booked_days, {_BOOKED} / count(*) AS occupancy
FROM cur JOIN calendar ON id = listing_id GROUP BY city"""

CALENDAR_PRICE_BY_WEEKDAY_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT city, CAST(isodow(cal_date) AS INTEGER) AS weekday, count(*) AS n_rows,
       avg({money_sql('calendar.price')}) AS avg_price
FROM cur JOIN calendar ON id = listing_id GROUP BY 1, 2"""
