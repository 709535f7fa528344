"""Load raw exports into the dataset folder that every analysis reads.

An exports folder holds ``listings.tsv``, ``calendar.tsv``, ``reviews.tsv``,
``neighbourhood_labels.tsv`` and ``neighbourhoods.geojson``, each a file or a
folder of part files. Columns with a known position are taken from there, all
others by their header name.

    python -m staylens.sources.exports <exports folder> <dataset folder> [--delivered "2017-01-03 05:00:00"]
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import RECOMMENDED_CONF
from staylens.sources.delimited import (
    CALENDAR_POSITIONS,
    LABEL_POSITIONS,
    LISTING_POSITIONS,
    REVIEW_POSITIONS,
    read_tsv,
    utc_text,
)
from staylens.sources.geojson import read_geojson
from staylens.sources.sinks import write_table
from staylens.sources.tables import CALENDAR, LABELS, LISTINGS, NEIGHBOURHOODS, REVIEWS, read_table, table_path

# Columns and types of the tables that come as tab-separated text.
SCHEMAS: Mapping[str, str] = {
    LISTINGS: (
        "id bigint, scraped_at timestamp, host_id bigint, host_name string, host_listings_count string, name string, "
        "description string, city string, neighbourhood string, latitude double, longitude double, room_type string, "
        "accommodates string, amenities string, price string, reviews_per_month string, picture_url string"
    ),
    CALENDAR: "listing_id bigint, cal_date date, available string, price string, minimum_nights int",
    REVIEWS: (
        "review_id bigint, listing_id bigint, review_date date, reviewer_id bigint, reviewer_name string, "
        "comments string, ingested_at timestamp"
    ),
    LABELS: "listing_id bigint, expected string",
}
POSITIONS: Mapping[str, Mapping[str, int]] = {
    LISTINGS: LISTING_POSITIONS,
    CALENDAR: CALENDAR_POSITIONS,
    REVIEWS: REVIEW_POSITIONS,
    LABELS: LABEL_POSITIONS,
}


def _typed(text: Column, column: str, kind: str) -> Column:
    """``text`` as a value of type ``kind``; text that isn't one fails the load."""
    if kind == "string":
        return text
    value = (utc_text(text) if kind == "timestamp" else text).try_cast(kind)
    problem = F.raise_error(F.concat(F.lit(f"column {column} needs a {kind}, but holds: "), text)).cast(kind)
    return F.coalesce(value, F.when(text.isNotNull(), problem))


def typed_table(raw: DataFrame, name: str, delivered: str | None = None) -> DataFrame:
    """An export's text columns as table ``name``, with all of its columns and types.

    ``delivered`` (UTC) fills the delivery time of exports that don't carry
    one; it defaults to the time of loading. Other absent columns are null.
    """
    now = F.lit(delivered) if delivered else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    columns = []
    for field in SCHEMAS[name].split(", "):
        column, kind = field.split()
        place = POSITIONS[name].get(column)
        if place is not None and place < len(raw.columns):
            text = F.col(f"`{raw.columns[place]}`")
        elif place is None and column in raw.columns:
            text = F.col(column)
        else:
            text = now if kind == "timestamp" else F.lit(None).cast("string")
        columns.append(_typed(text, column, kind).alias(column))
    return raw.select(*columns)


def brief_value(text: Column) -> Column:
    """Bytes that are equal for equal texts only: the text itself, or its SHA-256 hash if that is no longer."""
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))


def loaded_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, missing values and distinct other values of every column of a dataset folder.

    Null and empty text both count as missing. Long texts and nested lists
    are compared by their SHA-256 hash, so they aren't shuffled themselves.
    """
    parts, no_value = [], F.lit("").cast("binary")
    for name in (*SCHEMAS, NEIGHBOURHOODS):
        table = read_table(spark, base, name)
        # Texts come from a select of their own, so that each value is converted once however often its text is used.
        texts = table.select(
            *[(F.to_json(f.name) if f.dataType.typeName() == "array" else F.col(f.name).cast("string")).alias(f.name) for f in table.schema]
        )
        values = texts.select(*[F.coalesce(brief_value(F.col(c)), no_value).alias(c) for c in table.columns])
        counts = values.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
        # An empty table still has its columns in the profile.
        columns = spark.range(1).select(F.explode(F.array(*map(F.lit, table.columns))).alias("column_name"))
        counts = counts.unionByName(columns.select("column_name", no_value.alias("value"), F.lit(0).cast("long").alias("n")))
        missing = F.col("value") == no_value
        parts.append(
            counts.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
                F.sum("n").alias("n_rows"),
                F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_missing"),
                F.count(F.when(~missing, 1)).alias("n_distinct"),
            )
        )
    profile = parts[0]
    for part in parts[1:]:
        profile = profile.unionByName(part)
    return profile


def load_exports(spark: SparkSession, exports: str, base: str, delivered: str | None = None) -> DataFrame:
    """Load an exports folder into dataset folder ``base`` and return the profile of what was loaded.

    Existing tables are never replaced: loading into a folder that has them
    fails. An unreadable number or date fails the load with its column and text.
    """
    exports = exports.rstrip("/")
    for name in SCHEMAS:
        table = typed_table(read_tsv(spark, f"{exports}/{name}.tsv"), name, delivered)
        write_table(table, table_path(base, name), mode="error")
    features = read_geojson(spark, f"{exports}/{NEIGHBOURHOODS}.geojson")
    write_table(features, table_path(base, NEIGHBOURHOODS), mode="error")
    return loaded_profile(spark, base)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("exports", help="folder holding the exports")
    parser.add_argument("base", help="new dataset folder")
    parser.add_argument("--delivered", help="delivery time (UTC) of exports that don't carry one")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("staylens-load-exports")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    load_exports(builder.getOrCreate(), args.exports, args.base, args.delivered).show(100, truncate=False)


if __name__ == "__main__":
    main()
