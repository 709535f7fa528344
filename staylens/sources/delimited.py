"""Readers for tab-separated exports whose columns are known by position.

The raw exports carry one header line and no quoting: a field may begin
with ``"`` and must not swallow the following tab, so quoting is switched
off. Columns are bound by 0-based position and renamed, and typed columns
are read with ``try_cast`` so a malformed number becomes null rather than
failing the whole scan. Blank and missing fields both read as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default positions of the listings export columns (0-based).
LISTING_POSITIONS: Mapping[str, int] = {
    "accommodates": 1,
    "amenities": 2,
    "city": 15,
    "host_id": 28,
    "host_listings_count": 31,
    "id": 43,
    "latitude": 51,
    "longitude": 54,
    "name": 60,
    "picture_url": 64,
    "price": 65,
    "reviews_per_month": 80,
    "room_type": 81,
}

# Default positions of the calendar, reviews and label exports.
CALENDAR_POSITIONS: Mapping[str, int] = {"listing_id": 0, "cal_date": 1, "available": 2}
REVIEW_POSITIONS: Mapping[str, int] = {
    "listing_id": 0,
    "review_id": 1,
    "review_date": 2,
    "reviewer_id": 3,
    "reviewer_name": 4,
    "comments": 5,
}
LABEL_POSITIONS: Mapping[str, int] = {"listing_id": 0, "expected": 1}

# Spark types of the columns that are not kept as text.
COLUMN_TYPES: Mapping[str, str] = {
    "id": "bigint",
    "host_id": "bigint",
    "listing_id": "bigint",
    "review_id": "bigint",
    "reviewer_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "cal_date": "date",
    "review_date": "date",
}


def utc_text(text: Column) -> Column:
    """Timestamp text that names its zone, taking text without one as UTC."""
    return F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)$"), text).when(text.contains(":"), F.concat(text, F.lit("Z"))).otherwise(
        F.concat(text, F.lit(" 00:00:00Z"))
    )


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed, unquoted tab-separated file, as text."""
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def project_positions(raw: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by position, rename them and cast known typed columns.

    A position beyond the row width yields a null column, as a short row does.
    """
    cols = raw.columns
    out = []
    for name, pos in positions.items():
        c = F.col(f"`{cols[pos]}`") if pos < len(cols) else F.lit(None).cast("string")
        typ = COLUMN_TYPES.get(name)
        out.append((c.try_cast(typ) if typ else c).alias(name))
    return raw.select(*out)


def _read(spark: SparkSession, path: str, positions: Mapping[str, int]) -> DataFrame:
    return project_positions(read_tsv(spark, path), positions)


def read_listings_tsv(
    spark: SparkSession,
    path: str,
    scraped_at: str | None = None,
    positions: Mapping[str, int] = LISTING_POSITIONS,
) -> DataFrame:
    """Listings export as a snapshot table.

    ``scraped_at`` stamps every row with the snapshot time (ISO text, UTC);
    when omitted the load time is used.
    """
    df = _read(spark, path, positions)
    stamp = utc_text(F.lit(scraped_at)).cast("timestamp") if scraped_at else F.current_timestamp()
    return df.withColumn("scraped_at", stamp)


def read_calendar_tsv(spark: SparkSession, path: str, positions: Mapping[str, int] = CALENDAR_POSITIONS) -> DataFrame:
    """Calendar export: listing id, day and availability flag."""
    return _read(spark, path, positions)


def read_reviews_tsv(spark: SparkSession, path: str, positions: Mapping[str, int] = REVIEW_POSITIONS) -> DataFrame:
    """Reviews export: listing, review, reviewer and text."""
    return _read(spark, path, positions)


def read_labels_tsv(spark: SparkSession, path: str, positions: Mapping[str, int] = LABEL_POSITIONS) -> DataFrame:
    """Expected-neighbourhood export: listing id and label."""
    return _read(spark, path, positions)
