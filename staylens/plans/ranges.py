"""How far a city's mean listing income can be trusted.

The mean is taken again over many resamples of the city's listings, each as
large as the city and drawn with replacement. Listings are dealt into blocks.
How many draws of a resample fall into each block is drawn first, from a seed
that all blocks of the city share; each block then draws its own part. So
the resamples are exact, and no task holds a whole city.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.common import stored
from staylens.plans.hosts import listing_income

RESAMPLES = 4000
BLOCK_LISTINGS = 500
TAILS = (0.05, 0.95)


def _drawn(incomes: pd.Series, sizes: pd.Series, blocks: pd.Series, cities: pd.Series) -> pd.Series:
    """Per block of a city: the sum of its draws in every resample."""
    out = []
    for values, counts, at, city in zip(incomes, sizes, blocks, cities):
        n, seed = int(sum(counts)), zlib.crc32(repr(city).encode())
        draws = np.random.default_rng(seed).multinomial(n, np.asarray(counts) / n, size=RESAMPLES)[:, at]
        own = np.random.default_rng([seed, at]).integers(0, len(values), draws.sum())
        resample = np.repeat(np.arange(RESAMPLES), draws)
        out.append(np.bincount(resample, weights=np.sort(values)[own], minlength=RESAMPLES))
    return pd.Series(out, dtype=object)


def mean_ranges(incomes: DataFrame) -> DataFrame:
    """Per city of (id, city, income): listings, mean income, and where the mean lies in 90% of resamples.

    The same listings give the same range, however they are distributed.
    """
    incomes = stored(incomes.select("id", F.struct("city").alias("place"), "income"), "incomes")
    n_blocks = F.ceil(F.count("*") / BLOCK_LISTINGS).alias("n_blocks")
    cities = stored(incomes.groupBy("place").agg(n_blocks, F.count("*").alias("n_listings"), F.avg("income").alias("avg_income")), "income-cities")
    dealt = incomes.join(cities.select("place", "n_blocks"), "place").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
    blocks = stored(dealt.groupBy("place", "block").agg(F.collect_list("income").alias("incomes")), "income-blocks")
    listed = F.array_sort(F.collect_list(F.struct("block", F.size("incomes").alias("size"))))
    sizes = blocks.groupBy("place").agg(listed.alias("blocks"))
    drawn = F.pandas_udf(_drawn, "array<double>")(
        "incomes", "blocks.size", (F.array_position("blocks.block", F.col("block")) - 1).cast("int"), "place.city"
    )
    totals = blocks.join(sizes, "place").select("place", F.posexplode(drawn).alias("resample", "total"))
    means = totals.groupBy("place", "resample").agg(F.sum("total").alias("total")).join(cities, "place")
    ranges = means.groupBy("place", "n_listings", "avg_income").agg(F.percentile(F.col("total") / F.col("n_listings"), list(TAILS)).alias("range"))
    return ranges.select("place.city", "n_listings", "avg_income", F.col("range")[0].alias("lower"), F.col("range")[1].alias("upper"))


def income_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Range of the mean income of each city's current listings with calendar rows and a readable price."""
    return mean_ranges(listing_income(spark, base).where("income is not null"))
