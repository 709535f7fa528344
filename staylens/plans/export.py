"""Exports and listing-level lookups: map export, city matching, shared coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import DEFAULT_CITIES, export_name
from staylens.operators import ranking
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current
from staylens.sources.sinks import write_csv


def map_export(spark: SparkSession, base: str) -> DataFrame:
    """Five display columns per current listing: name, lat, lon, raw price, picture URL.

    Commas in the name become spaces; the raw price text is kept as given.
    """
    return load_current(spark, base).select(
        export_name("name").alias("name"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("price"),
        F.col("picture_url"),
    )


def write_map_export(spark: SparkSession, base: str, path: str) -> None:
    """Write the map export as one comma-separated folder with a header row.

    Fields are quoted where needed, so every line has five fields even when
    the raw price holds a comma, and leading and trailing spaces are kept.
    """
    write_csv(map_export(spark, base), path, header=True)


def match_cities(spark: SparkSession, base: str, cities: Sequence[str] | None = DEFAULT_CITIES) -> DataFrame:
    """Current listings paired with each query city their city text contains."""
    return ranking.match_cities(load_current(spark, base).select("id", "city"), cities)


def colocated_listings(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates shared by two or more current listings, with the listing ids.

    Only the (coordinates, id) pairs are shuffled; a coordinate holding many
    listings is combined on the map side before its ids are gathered.
    """
    current = load_current(spark, base).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        current.groupBy("latitude", "longitude")
        .agg(F.count("*").alias("n_listings"), F.sort_array(F.collect_list("id")).alias("listing_ids"))
        .filter(F.col("n_listings") >= 2)
    )


# DuckDB reference SQL over the raw tables, registered as views by name.
MAP_EXPORT_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT replace(name, ',', ' ') AS name, latitude AS lat, longitude AS lon, price, picture_url FROM cur"""

MATCH_CITIES_SQL = f"""WITH {CURRENT_LISTINGS_SQL},
q(city_query) AS (VALUES ('New York'), ('San Francisco'), ('Seattle'))
SELECT id, city, q.city_query FROM cur JOIN q ON contains(cur.city, q.city_query)"""

COLOCATED_LISTINGS_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT latitude, longitude, count(*) AS n_listings, list_sort(list(id)) AS listing_ids FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""
