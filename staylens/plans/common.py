"""Shared inputs of the analyses: current listings and distinct reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.snapshots import current_listings, distinct_reviews
from staylens.session import scratch_folder
from staylens.sources.tables import REVIEW_FLAGS, read_listings, read_reviews, read_table

# DuckDB SQL for the same inputs, used as the reference for the analyses'
# own checks: latest snapshot per listing id, and money text as a number.
CURRENT_LISTINGS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn FROM listings
  ) WHERE rn = 1
)"""
DISTINCT_REVIEWS_SQL = """
rev AS (
  SELECT review_id, listing_id, review_date, reviewer_id, reviewer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn FROM reviews
  ) WHERE rn = 1
)"""


def money_sql(col: str) -> str:
    """DuckDB expression reading dollar text as a number."""
    return f"TRY_CAST(regexp_replace({col}, '[$,]', '', 'g') AS DOUBLE)"


def load_current(spark: SparkSession, base: str) -> DataFrame:
    """Current listings of a dataset folder: latest snapshot per id."""
    return current_listings(read_listings(spark, base))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts its lineage. It also lets adaptive execution split a hot key of
    a later join, which it does only if both sides come fresh from an
    exchange: a side already grouped by the key would skip its own, also
    after a checkpoint, but read from files it doesn't.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_current(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Chosen columns of current listings, stored so that a hot listing's reviews can be split when they join."""
    return stored(load_current(spark, base).select("id", *columns), "current-listings")


def load_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reviews of a dataset folder (without comments)."""
    return distinct_reviews(read_reviews(spark, base))


def cancellation_notes(spark: SparkSession, base: str) -> DataFrame:
    """Ids of reviews that are automated notes about a cancelled reservation, not stays."""
    flags = read_table(spark, base, REVIEW_FLAGS)
    return flags.where(F.col("flag") == "auto_cancellation").select("review_id").distinct()
