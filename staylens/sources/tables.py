"""Readers for the rental tables stored as Parquet, one file or folder per table.

A dataset folder holds ``listings``, ``calendar``, ``reviews``,
``neighbourhood_labels``, ``neighbourhoods`` and ``review_flags``, each as ``<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listings"
CALENDAR = "calendar"
REVIEWS = "reviews"
LABELS = "neighbourhood_labels"
NEIGHBOURHOODS = "neighbourhoods"
REVIEW_FLAGS = "review_flags"

TABLE_NAMES = (LISTINGS, CALENDAR, REVIEWS, LABELS, NEIGHBOURHOODS, REVIEW_FLAGS)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside dataset folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a dataset folder."""
    return spark.read.parquet(table_path(base, name))


def read_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing snapshots: one row per listing per scrape, raw text fields."""
    return read_table(spark, base, LISTINGS)


def read_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Availability calendar: one row per listing and day."""
    return read_table(spark, base, CALENDAR)


def read_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Delivered reviews, re-deliveries included."""
    return read_table(spark, base, REVIEWS)


def read_labels(spark: SparkSession, base: str) -> DataFrame:
    """Expected neighbourhood labels for some listings."""
    return read_table(spark, base, LABELS)


def read_neighbourhoods(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood features, one row per GeoJSON feature with its file position."""
    return read_table(spark, base, NEIGHBOURHOODS)
