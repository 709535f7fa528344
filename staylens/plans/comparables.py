"""How a listing's price compares with similar listings close by."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import money
from staylens.operators.spatial import valid_point
from staylens.plans.common import CURRENT_LISTINGS_SQL, money_sql, stored_current

EARTH_RADIUS_M = 6_371_000
NEARBY_M = 500


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two points given in degrees, on a sphere."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    chord = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def space_cube(lat: str, lon: str, side: float, moved: float = 0.0) -> list[Column]:
    """The cube of space, ``side`` metres wide, that holds a point of the sphere, ``moved`` metres along each axis.

    Unlike cells of degrees, cubes are equally wide everywhere and know no
    date line. A straight line is shorter than the way over ground, so points
    within ``side`` of each other lie in the same or touching cubes.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor((EARTH_RADIUS_M * axis + moved) / side) for axis in axes]


def nearby_prices(listings: DataFrame, metres: float = NEARBY_M) -> DataFrame:
    """Prices asked around each place: kind, price, n.

    A ``kind`` is a coordinate with a room type and guest count. Listings of
    one kind share their surroundings, so kinds are joined, not listings, and
    a coordinate that many listings share costs no more than any other.
    """
    kinds = listings.groupBy("kind", "price").agg(F.count("*").alias("n"))
    side = metres + 1.0  # a metre more than needed, for rounding
    placed = kinds.select("kind", "price", "n", *[c.alias(a) for a, c in zip("xyz", space_cube("kind.latitude", "kind.longitude", side))])
    steps = F.array(*[F.struct(*[F.lit(s).alias(a) for a, s in zip("xyz", step)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    asking = placed.select("kind", "x", "y", "z").distinct().withColumn("step", F.explode(steps))
    asking = asking.select(F.col("kind").alias("around"), *[(F.col(a) + F.col(f"step.{a}")).alias(a) for a in "xyz"])
    near = great_circle_m(*[F.col(c) for c in ("around.latitude", "around.longitude", "kind.latitude", "kind.longitude")]) <= metres
    alike = F.col("around.room_type").eqNullSafe(F.col("kind.room_type")) & F.col("around.accommodates").eqNullSafe(
        F.col("kind.accommodates")
    )
    pairs = placed.where("price is not null").join(asking, ["x", "y", "z"]).where(alike & near)
    return pairs.groupBy(F.col("around").alias("kind"), "price").agg(F.sum("n").alias("n"))


def _middle_prices(prices: DataFrame) -> DataFrame:
    """Per kind the number of prices, the middle one in order and those beside it."""
    by_price = Window.partitionBy("kind").orderBy("price")
    ranked = prices.select(
        "kind", "price", F.sum("n").over(by_price).alias("upto"), F.sum("n").over(Window.partitionBy("kind")).alias("total")
    )
    middle = F.floor(F.col("total") / 2)
    return ranked.groupBy("kind", "total").agg(
        *[F.min(F.when(F.col("upto") > middle + step, F.col("price"))).alias(name) for name, step in (("below", -1), ("mid", 0), ("above", 1))]
    )


def comparable_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each current listing's price against the median of its comparables.

    Comparables are the other listings within 500 m with the same room type
    and guest count and a readable price. A listing without coordinates has
    none and is none. The median without the listing's own price follows from
    the middle prices of its surroundings, so no listing needs a list of its own.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    located = valid_point(lon, lat) & ~((lat == 0) & (lon == 0))
    current = stored_current(spark, base, "latitude", "longitude", "room_type", "accommodates", "price").select(
        "id", money("price").alias("price"),
        F.when(located, F.struct("latitude", "longitude", "room_type", "accommodates")).alias("kind"),
    )
    around = _middle_prices(nearby_prices(current.where("kind is not null")))
    own, below, mid, above = (F.col(c) for c in ("price", "below", "mid", "above"))
    odd = F.col("total") % 2 == 1
    without_own = (
        F.when(odd & (own < mid), (mid + above) / 2)
        .when(odd & (own == mid), (below + above) / 2)
        .when(odd, (below + mid) / 2)
        .when(own <= below, mid)
        .otherwise(below)
    )
    median = F.when(own.isNotNull(), without_own).when(odd, mid).otherwise((below + mid) / 2)
    n = F.coalesce(F.col("total") - own.isNotNull().cast("long"), F.lit(0).cast("long"))
    return (
        current.join(around, "kind", "left")
        .select("id", "price", n.alias("n_comparables"), F.when(n > 0, median).alias("median_price"))
        .withColumn("price_ratio", F.when(F.col("median_price") != 0, own / F.col("median_price")))
    )


COMPARABLE_PRICES_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
priced AS (
  SELECT id, {money_sql("price")} AS price, room_type, accommodates, radians(latitude) AS lat, radians(longitude) AS lon,
    coalesce(NOT (latitude = 0 AND longitude = 0), false) AS located
  FROM cur
),
pairs AS (
  SELECT a.id, b.price FROM priced a JOIN priced b
    ON a.id <> b.id AND a.located AND b.located AND b.price IS NOT NULL
    AND a.room_type IS NOT DISTINCT FROM b.room_type AND a.accommodates IS NOT DISTINCT FROM b.accommodates
  WHERE 2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
    + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= {NEARBY_M}
),
medians AS (SELECT id, count(*) AS n, median(price) AS m FROM pairs GROUP BY id)
SELECT p.id, p.price, coalesce(n, 0) AS n_comparables, m AS median_price, p.price / nullif(m, 0) AS price_ratio
FROM priced p LEFT JOIN medians USING (id)
"""
