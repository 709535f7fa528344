"""Deduplication of delivered snapshots and reviews.

Listings arrive as monthly scrapes (a listing repeats once per scrape and
some rows are delivered twice); reviews may be delivered again later. These
operators reduce them to one row per entity with one hash shuffle on the
entity key. Entity keys are near-unique, so no key holds a large share of
the rows and the shuffle stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import utc_date

REVIEW_CONTENT = ("review_id", "listing_id", "review_date", "reviewer_id", "reviewer_name", "comments")


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str, earliest: bool = False) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_col`` (least if ``earliest``).

    Rows tied on (key, order_col) must be identical, so any of them may be
    kept. ``row_number() == 1`` plans a partial per-key limit before the
    shuffle, so at most one row per key and input partition is exchanged.
    """
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_listings(listings: DataFrame) -> DataFrame:
    """Latest snapshot of every listing: one row per id, all columns kept."""
    return latest_per_key(listings, "id", "scraped_at")


def active_flag(listings: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` plus ``active``: its scrape day equals the table's last scrape day.

    The last scrape day is one value from a global aggregate, evaluated as a
    scalar subquery.
    """
    return current.withColumn("active", utc_date("scraped_at") == last_scrape_day(listings))


def last_scrape_day(listings: DataFrame):
    """Scalar column: the latest UTC scrape day of the table."""
    return listings.agg(F.max(utc_date("scraped_at"))).scalar()


FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)


def distinct_reviews(reviews: DataFrame, columns: tuple[str, ...] = REVIEW_CONTENT[:-1]) -> DataFrame:
    """One row per review id, keeping ``columns`` of its earliest delivery.

    Re-deliveries normally repeat the content, but a later delivery may fill
    or blank a field; taking the first arrival makes the choice
    deterministic and matches what a stream keeps. Deliveries equal in
    (review_id, ingested_at) are copies.

    When every kept column is fixed-width, ``min_by`` per review id runs as
    a hash aggregate with map-side partial aggregation; otherwise a per-id
    window with a partial limit before the shuffle does the same. Either
    way the shuffle is on the near-unique review id, so it stays balanced.
    """
    cols = list(columns)
    if "review_id" not in cols:
        raise ValueError("columns must include review_id")
    types = {f.name: f.dataType for f in reviews.schema.fields}
    rest = [c for c in cols if c != "review_id"]
    if all(isinstance(types[c], FIXED_WIDTH) for c in rest):
        firsts = [F.min_by(c, "ingested_at").alias(c) for c in rest]
        return reviews.groupBy("review_id").agg(*firsts).select(*cols) if rest else reviews.select("review_id").distinct()
    return latest_per_key(reviews.select(*cols, "ingested_at"), "review_id", "ingested_at", earliest=True).select(*cols)
