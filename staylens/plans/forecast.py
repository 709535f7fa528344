"""Forecast of monthly reviews, which stand for bookings, per city.

A city's coming year is its last year, month by month, times its growth over
the year before. Cities with few reviews lean on what all cities do: their
growth and their months are mixed with the common ones. How much of the growth
carries on is chosen by how well it would have forecast an earlier year.
Ranges come from the errors of forecasts made the same way in earlier years, for
months with about as many reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import month_start
from staylens.plans.common import load_reviews, stored, stored_current
from staylens.sources.tables import read_reviews

YEAR = 12
# Years before the end of the history from which forecasts are tried out.
TRIALS = 4
# Reviews that a city needs for its own figures to weigh as much as the common ones.
PRIOR = 24.0
# Shares of the past growth that may carry on.
CARRIED = (0.0, 0.5, 1.0)
# The range leaves out a tenth of cases at either side.
TAILS = (0.1, 0.9)


def _months(c: str | Column) -> Column:
    """Months since year 0."""
    return F.year(c) * YEAR + F.month(c) - 1


def monthly_history(spark: SparkSession, base: str) -> DataFrame:
    """Per city the reviews of each month from its first to the last complete one: (city, last, counts).

    ``last`` numbers the last month, that before the latest review's. A city
    without a complete month has no row.
    """
    last = read_reviews(spark, base).agg(F.max(_months("review_date")) - 1).first()[0]
    cities = stored_current(spark, base, "city").select(F.col("id").alias("listing_id"), "city")
    per_listing = load_reviews(spark, base).groupBy("listing_id", _months("review_date").alias("month")).agg(F.count("*").alias("n"))
    counts = per_listing.join(cities, "listing_id").groupBy("city", "month").agg(F.sum("n").alias("n")).where(F.col("month") <= F.lit(last))
    listed = counts.groupBy("city").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"))
    every = F.transform(F.sequence("first", F.lit(last)), lambda m: F.coalesce(F.try_element_at("n", m), F.lit(0)))
    return listed.select("city", F.lit(last).alias("last"), every.alias("counts"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def trial_forecasts(history: DataFrame) -> DataFrame:
    """Forecasts from the end of the history and of each year before it.

    One row per city, ``back`` (years before the end), carried share of growth
    and month ahead ``at`` (from 0): forecast, and the ``actual`` and
    ``repeated`` (a year earlier) numbers. A city takes part from 24 months on.
    """
    length = F.size("counts") - F.col("back") * YEAR
    year = lambda start: F.slice("counts", length + start, YEAR)
    cities = (
        history.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(TRIALS)))).where(length >= 2 * YEAR)
        .select("city", "back", year(1 - YEAR).alias("recent"), year(1 - 2 * YEAR).alias("before"), F.when(F.col("back") > 0, year(1)).alias("actual"))
        .withColumns({"n_recent": _total(F.col("recent")), "n_before": _total(F.col("before"))})
    )
    rows = cities.select("*", F.posexplode("recent").alias("at", "repeated"))
    # All cities together, one row per trial and month of the year.
    common = rows.groupBy("back", "at").agg(F.sum("repeated").alias("of_month"), F.sum("n_recent").alias("of_recent"), F.sum("n_before").alias("of_before"))
    growth = (F.col("n_recent") + PRIOR * F.try_divide("of_recent", "of_before")) / (F.col("n_before") + PRIOR)
    share = (F.col("repeated") + PRIOR * F.try_divide("of_month", "of_recent")) / (F.col("n_recent") + PRIOR)
    carried = F.explode(F.array(*map(F.lit, CARRIED))).alias("carried")
    forecast = F.coalesce(F.col("n_recent") * share * F.pow(growth, F.col("carried")), F.lit(0.0))
    return (
        rows.join(F.broadcast(common), ["back", "at"])  # at most 60 rows
        .select("*", carried)
        .select("city", "back", "carried", "at", forecast.alias("forecast"), F.col("actual")[F.col("at")].alias("actual"), "repeated")
    )


def chosen_forecasts(trials: DataFrame) -> DataFrame:
    """Of each trial the forecasts with the share of growth that did best a year earlier, or half without one."""
    errors = trials.where("back > 0").groupBy("back", "carried").agg(F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("error"))
    best = errors.groupBy((F.col("back") - 1).alias("back")).agg(F.min_by("carried", "error").alias("best"))
    return trials.join(F.broadcast(best), "back", "left").where(F.col("carried") == F.coalesce("best", F.lit(0.5))).drop("best", "carried")


def _chosen(spark: SparkSession, base: str) -> DataFrame:
    return stored(chosen_forecasts(stored(trial_forecasts(stored(monthly_history(spark, base), "monthly-history")), "trial-forecasts")), "forecasts")


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Reviews expected in each of the next 12 months, with a range meant to hold in 80% of cases.

    Cities need 24 months of history. Without earlier forecasts to learn from,
    the range is that of counts that vary by chance alone.
    """
    rows = _chosen(spark, base)
    end = read_reviews(spark, base).agg(F.max("review_date")).first()[0]
    magnitude_of = F.floor(F.log2(F.col("forecast") + 1))
    past = rows.where("back > 0").select(magnitude_of.alias("magnitude"), ((F.col("actual") + 1) / (F.col("forecast") + 1)).alias("ratio"))
    spread = stored(past.groupBy("magnitude").agg(F.percentile("ratio", list(TAILS)).alias("spread")), "forecast-spread")
    largest = spread.agg(F.max("magnitude")).scalar()  # larger forecasts than ever take its spread
    expected = F.col("forecast")
    chance = 1.2816 * F.sqrt(expected)
    bound = lambda at, sign: F.coalesce((expected + 1) * F.col("spread")[at] - 1, expected + sign * chance)
    return (
        rows.where("back = 0").select("city", "at", "forecast", F.least(magnitude_of, largest).alias("magnitude"))
        .join(F.broadcast(spread), "magnitude", "left")  # one row per power of two
        .select(
            "city",
            F.add_months(month_start(F.lit(end)), F.col("at")).alias("month"),
            "forecast",
            F.greatest(F.lit(0.0), F.least(expected, bound(0, -1))).alias("lower"),
            F.greatest(expected, bound(1, 1)).alias("upper"),
        )
    )


def demand_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How forecasts of the earlier years did: one row per number of years held out.

    Summed absolute error over cities and months, next to that of repeating the
    year before, and the share of months in which fewer reviews came than forecast.
    """
    past = _chosen(spark, base).where("back > 0")
    return (
        past.groupBy(F.col("back").alias("years_held_out"))
        .agg(
            F.count_distinct(F.coalesce("city", F.lit("\0"))).alias("n_cities"),
            F.sum("actual").cast("bigint").alias("n_reviews"),
            F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("error"),
            F.sum(F.abs(F.col("actual") - F.col("repeated"))).cast("double").alias("error_of_repeating"),
            F.avg((F.col("actual") < F.col("forecast")).cast("double")).alias("share_below"),
        )
        .orderBy("years_held_out")
    )
