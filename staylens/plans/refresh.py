"""Monthly refresh: stored listings and reviews that advance one delivery at a time.

The store has a folder per table and in it one per delivery day. A delivery only
reads the folders of earlier days and writes its own, so applying it again
writes the same content, and a run stopped anywhere is repeated from the first
day whose figures, which are written last, are incomplete.

- ``reviews``: ids of the reviews that the delivery brought for the first time
- ``counts``: distinct reviews per listing so far
- ``listings``: latest known state of every listing so far
- ``report``: the day's figures per city
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import money, utc_date
from staylens.operators.snapshots import distinct_reviews
from staylens.session import scratch_folder
from staylens.sources.sinks import write_table
from staylens.sources.tables import read_listings, read_reviews

LISTING_STATE = "id bigint, scraped_at timestamp, city string, price double, first_day date"


class MarketStore:
    """The stored tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, table: str, day: dt.date) -> str:
        return f"{self.folder}/{table}/delivery={day.isoformat()}"

    def days(self) -> list[dt.date]:
        """Days whose delivery is applied completely, in order."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.folder}/report/delivery=*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(dt.date.fromisoformat(f.getPath().getParent().getName().partition("=")[2]) for f in found)

    def _read(self, table: str, days: list[dt.date], schema: str) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(table, d) for d in days])

    def _write(self, table: str, day: dt.date, rows: DataFrame) -> None:
        write_table(rows, self._path(table, day))

    def apply(self, day: dt.date, listings: DataFrame, reviews: DataFrame) -> None:
        """Merge one day's listings and reviews into the store and write the day's figures.

        Deliveries are applied in order of their days; the latest one may be applied again.
        """
        earlier = [d for d in self.days() if d < day]
        latest = earlier[-1:]

        known = self._read("reviews", earlier, "review_id bigint")
        new = distinct_reviews(reviews, ("review_id", "listing_id")).join(known, "review_id", "left_anti")
        self._write("reviews", day, new)

        added = self._read("reviews", [day], "review_id bigint, listing_id bigint").groupBy("listing_id").agg(F.count("*").alias("n_reviews"))
        counts = self._read("counts", latest, "listing_id bigint, n_reviews bigint").unionByName(added)
        self._write("counts", day, counts.groupBy("listing_id").agg(F.sum("n_reviews").alias("n_reviews")))

        delivered = listings.select("id", "scraped_at", "city", money("price").alias("price"), F.lit(day).alias("first_day"))
        states = self._read("listings", latest, LISTING_STATE).unionByName(delivered)
        state = F.max_by(F.struct("scraped_at", "city", "price"), "scraped_at").alias("state")
        merged = states.groupBy("id").agg(state, F.min("first_day").alias("first_day")).select("id", "state.*", "first_day")
        self._write("listings", day, merged)

        counted = self._read("listings", [day], LISTING_STATE).join(
            self._read("counts", [day], "listing_id bigint, n_reviews bigint").withColumnRenamed("listing_id", "id"), "id", "left"
        )
        figures = counted.groupBy("city").agg(
            F.count("*").alias("n_listings"),
            F.count_if(F.col("first_day") == F.lit(day)).alias("n_new"),
            F.avg("price").alias("avg_price"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        )
        self._write("report", day, figures.select(F.lit(day).alias("scrape_day"), "*"))

    def report(self) -> DataFrame:
        """The figures of every day applied so far."""
        schema = "scrape_day date, city string, n_listings bigint, n_new bigint, avg_price double, n_reviews bigint"
        return self._read("report", self.days(), schema)


def refresh_market(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Apply the deliveries of a dataset folder that the store in ``folder`` lacks, and return its report.

    A delivery is one scrape day's listings and the reviews that arrived since
    the scrape day before, until the end of the day.
    """
    store, listings, reviews = MarketStore(spark, folder), read_listings(spark, base), read_reviews(spark, base)
    scraped, arrived = utc_date("scraped_at"), utc_date("ingested_at")
    days = [r.day for r in listings.select(scraped.alias("day")).distinct().orderBy("day").collect()]
    done = set(store.days())
    for before, day in zip([None, *days], days):
        if day not in done:
            since = reviews if before is None else reviews.where(arrived > F.lit(before))
            store.apply(day, listings.where(scraped == F.lit(day)), since.where(arrived <= F.lit(day)))
    return store.report()


def monthly_market_refresh(spark: SparkSession, base: str) -> DataFrame:
    """City figures after each monthly delivery of a dataset folder, from a store of its own."""
    return refresh_market(spark, base, scratch_folder(spark, "market-store"))


MONTHLY_MARKET_REFRESH_SQL = """
WITH days AS (SELECT DISTINCT CAST(scraped_at AS DATE) AS scrape_day FROM listings),
states AS (
  SELECT scrape_day, id, arg_max(struct_pack(city := city, price := price), scraped_at) AS s, min(CAST(scraped_at AS DATE)) AS first_day
  FROM days JOIN listings ON CAST(scraped_at AS DATE) <= scrape_day GROUP BY ALL
),
firsts AS (SELECT review_id, arg_min(listing_id, ingested_at) AS listing_id, CAST(min(ingested_at) AS DATE) AS day FROM reviews GROUP BY ALL),
counts AS (SELECT scrape_day, listing_id, count(*) AS n FROM days JOIN firsts ON day <= scrape_day GROUP BY ALL)
SELECT states.scrape_day, s.city AS city, count(*) AS n_listings, count(*) FILTER (first_day = states.scrape_day) AS n_new,
  avg(TRY_CAST(regexp_replace(s.price, '[$,]', '', 'g') AS DOUBLE)) AS avg_price, coalesce(sum(n), 0)::BIGINT AS n_reviews
FROM states LEFT JOIN counts ON counts.scrape_day = states.scrape_day AND listing_id = id GROUP BY ALL
"""
