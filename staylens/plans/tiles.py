"""Current listings summarised into Web Mercator map tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import money
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, money_sql
from staylens.sources.sinks import write_csv

MIN_ZOOM, MAX_ZOOM = 8, 16


def map_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Listings, mean price and mean position per zoom level and tile.

    Listings are summed once into tiles of the finest level; those tiles,
    far fewer than the listings, then add up to every coarser level. Listings
    without usable coordinates or beyond the map's edge are left out.
    """
    latitude = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    price = money("price")
    finest = (
        load_current(spark, base)
        .where("not (latitude = 0 and longitude = 0)")
        .select("latitude", "longitude", price.alias("price"), across.alias("across"), down.alias("down"))
        .where("across >= 0 and across < 1 and down >= 0 and down < 1")
        .groupBy(*[F.floor(F.col(c) * (1 << MAX_ZOOM)).alias(n) for c, n in (("across", "fx"), ("down", "fy"))])
        .agg(
            F.count("*").alias("n"), F.count("price").alias("priced"), F.sum("price").alias("price"),
            F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"),
        )
    )
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(MIN_ZOOM), F.lit(MAX_ZOOM))))
    tile = [F.expr(f"shiftright({c}, {MAX_ZOOM} - zoom)").alias(n) for c, n in (("fx", "x"), ("fy", "y"))]
    return levels.groupBy("zoom", *tile).agg(
        F.sum("n").alias("n_listings"),
        F.try_divide(F.sum("price"), F.sum("priced")).alias("avg_price"),
        (F.sum("latitude") / F.sum("n")).alias("latitude"),
        (F.sum("longitude") / F.sum("n")).alias("longitude"),
    )


def write_map_tiles(spark: SparkSession, base: str, path: str) -> None:
    """Write the tiles as a comma-separated folder with a header."""
    write_csv(map_tiles(spark, base), path, header=True)


MAP_TILES_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
placed AS (
  SELECT {money_sql("price")} AS price, latitude, longitude, (longitude + 180) / 360 AS a,
    (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 AS d
  FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
)
SELECT zoom::INT AS zoom, floor(a * 2 ** zoom)::BIGINT AS x, floor(d * 2 ** zoom)::BIGINT AS y, count(*) AS n_listings,
  avg(price) AS avg_price, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM placed, range(8, 17) z(zoom) WHERE a >= 0 AND a < 1 AND d >= 0 AND d < 1 GROUP BY ALL
"""
