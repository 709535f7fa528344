"""How much each listings column changed from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import utc_date
from staylens.operators.snapshots import latest_per_key
from staylens.sources.tables import read_listings


def delivery_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per scrape day and column: missing values and drift against the scrape day before.

    ``missing_before`` and ``missing_after`` are shares of listings whose value
    is null or empty. ``drift`` is 0 for equal distributions and 1 if no value
    occurs in both deliveries; it is high by nature for columns that change
    with every scrape, and worth a look where it departs from earlier days.

    Values are compared by their digests, so long texts never travel. They are
    counted per day first; each count then meets that of the next day.
    """
    listings = read_listings(spark, base).withColumn("day", utc_date("scraped_at"))
    columns = [c for c in listings.columns if c not in ("id", "scraped_at", "day")]
    digests = [F.unhex(F.md5(F.col(c).cast("string").cast("binary"))).alias(c) for c in columns]
    deliveries = latest_per_key(listings.select("id", "day", "scraped_at", *digests), ["id", "day"], "scraped_at")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = deliveries.select("day", F.inline(values)).groupBy("day", "column_name", "value").agg(F.count("*").alias("n"))

    in_order = Window.orderBy("day")  # over one row per scrape day
    days = listings.groupBy("day").agg(F.count_distinct("id").alias("n_listings")).select(
        "*", F.lead("day").over(in_order).alias("next_day"), (F.row_number().over(in_order) == 1).alias("first")
    )

    def compared(day: str, before: F.Column, after: F.Column) -> F.Column:
        return F.struct(F.col(day).alias("scrape_day"), before.alias("before"), after.alias("after"))

    none, share = F.lit(0.0), F.col("n") / F.col("n_listings")
    sides = F.array_compact(
        F.array(
            F.when(~F.col("first"), compared("day", none, share)),
            F.when(F.col("next_day").isNotNull(), compared("next_day", share, none)),
        )
    )
    shares = (
        counts.join(F.broadcast(days), "day")
        .select("column_name", "value", F.inline(sides))
        .groupBy("scrape_day", "column_name", "value")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    missing = F.col("value").isNull() | (F.col("value") == F.unhex(F.md5(F.lit("").cast("binary"))))
    return shares.groupBy("scrape_day", "column_name").agg(
        F.sum(F.when(missing, F.col("before")).otherwise(0.0)).alias("missing_before"),
        F.sum(F.when(missing, F.col("after")).otherwise(0.0)).alias("missing_after"),
        (F.sum(F.abs(F.col("after") - F.col("before"))) / 2).alias("drift"),
    )


DELIVERY_DRIFT_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, scraped_at::DATE AS day, row_number() OVER (PARTITION BY id, scraped_at::DATE ORDER BY scraped_at DESC) AS rn
    FROM listings
  ) WHERE rn = 1
),
texts AS (SELECT day, COLUMNS(* EXCLUDE (id, scraped_at, day))::VARCHAR FROM latest),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))),
shares AS (
  SELECT day, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY day, column_name) AS share
  FROM cells GROUP BY day, column_name, value
),
pairs AS (SELECT day AS before, lead(day) OVER (ORDER BY day) AS after FROM (SELECT DISTINCT day FROM latest)),
sides AS (
  SELECT after AS scrape_day, column_name, value, share AS b, 0 AS a FROM shares JOIN pairs ON day = before WHERE after IS NOT NULL
  UNION ALL SELECT after, column_name, value, 0, share FROM shares JOIN pairs ON day = after
),
summed AS (SELECT scrape_day, column_name, value, sum(b) AS b, sum(a) AS a FROM sides GROUP BY ALL)
SELECT scrape_day, column_name, coalesce(sum(b) FILTER (value IS NULL OR value = ''), 0) AS missing_before,
  coalesce(sum(a) FILTER (value IS NULL OR value = ''), 0) AS missing_after, sum(abs(a - b)) / 2 AS drift
FROM summed GROUP BY ALL
"""
