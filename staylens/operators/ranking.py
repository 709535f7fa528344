"""City matching and top-k rankings.

Rankings keep exactly k rows per group even on ties: ties are broken by a
total order given by the caller. ``row_number() <= k`` over a window lets
Spark apply a per-partition group limit before the shuffle, so only k rows
per group and partition travel, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import DEFAULT_CITIES


def match_cities(df: DataFrame, cities: Sequence[str] | None = DEFAULT_CITIES, city_col: str = "city") -> DataFrame:
    """Pair rows with every query city their city text contains (case-sensitive).

    Adds ``city_query``; a row matching several query cities repeats, a row
    matching none (or with null city) drops. ``cities=None`` makes every
    city its own query. The match is a plain expression, no lambda.
    """
    if cities is None:
        return df.filter(F.col(city_col).isNotNull()).withColumn("city_query", F.col(city_col))
    hits = F.array_compact(F.array(*[F.when(F.col(city_col).contains(c), F.lit(c)) for c in cities]))
    return df.withColumn("city_query", F.explode(hits))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of each group under ``order``, numbered in ``rank`` (1..k)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows overall; planned as a bounded take-ordered, not a full sort."""
    return df.orderBy(*order).limit(k)


def order_cities(df: DataFrame, cities: Sequence[str] | None, col: str = "city_query") -> Column:
    """Sort key putting query cities in the order they were given."""
    if cities is None:
        return F.col(col)
    return F.array_position(F.array(*[F.lit(c) for c in cities]), F.col(col))
