"""Months in which a listing's reviews lastingly rose or fell.

A listing's reviews per month are cut into runs of steady rate so that the
total misfit plus a price per cut is least. Each listing is one row with its
whole series, so the search needs no group of rows in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.common import load_reviews
from staylens.sources.tables import read_reviews

# A cut must improve the fit by so many times the logarithm of the series' length.
PRICE_PER_CUT = 3.0
TOLERANCE = 1e-6


def misfits(counts: np.ndarray) -> np.ndarray:
    """Misfit of months i to j - 1 as one run of steady rate, for every i < j; infinite elsewhere.

    It is -2 S ln(S / n) for S reviews in n months: twice the negative
    log-likelihood of a Poisson rate, without the terms that all cuts share.
    """
    upto = np.concatenate(([0.0], np.cumsum(counts, dtype=float)))
    total = upto[None, :] - upto[:, None]
    months = np.arange(len(upto))[None, :] - np.arange(len(upto))[:, None]
    rate = np.where((months > 0) & (total > 0), total / np.maximum(months, 1), 1.0)
    return np.where(months > 0, -2 * total * np.log(rate), np.inf)


def cuts(counts: np.ndarray) -> list[int]:
    """Where to cut a series: the first month of every run but the first.

    Of solutions that are equally good, the one with the fewest cuts is taken,
    then the one with the earliest first cut, second cut and so on.
    """
    length, price = len(counts), PRICE_PER_CUT * np.log(max(len(counts), 1))
    misfit = misfits(counts)
    # Least misfit of the months from i on with a given number of cuts, one more in each entry.
    rest = [misfit[:, length]]
    least = np.full(length + 1, np.inf)
    least[length] = -price
    for i in range(length - 1, -1, -1):
        least[i] = (misfit[i, i + 1 :] + price + least[i + 1 :]).min()
    while rest[-1][0] + (len(rest) - 1) * price > least[0] + TOLERANCE:
        rest.append((misfit + rest[-1][None, :]).min(axis=1))
    at, found, spare = 0, [], least[0] + TOLERANCE - (len(rest) - 1) * price
    for left in range(len(rest) - 2, -1, -1):
        good = misfit[at] + rest[left] <= spare
        cut = int(good.argmax())
        spare -= misfit[at, cut]
        found.append(cut)
        at = cut
    return found


def _breaks(series: pd.Series) -> pd.Series:
    out = []
    for counts in series:
        counts = np.asarray(counts)
        edges = [0, *cuts(counts), len(counts)]
        rates = [counts[a:b].sum() / (b - a) for a, b in zip(edges, edges[1:])]
        out.append([{"at": at, "rate_before": x, "rate_after": y} for at, x, y in zip(edges[1:], rates, rates[1:])])
    return pd.Series(out, dtype=object)


def activity_breaks(spark: SparkSession, base: str) -> DataFrame:
    """One row per break: listing_id, the month from which the new rate holds, and the monthly rates around it.

    A series runs from the listing's first review to the last complete month,
    months without reviews included. Listings without a complete month have none.
    """
    month = F.year("review_date") * 12 + F.month("review_date") - 1
    last = read_reviews(spark, base).agg(F.max(month) - 1).first()[0]
    monthly = load_reviews(spark, base).groupBy("listing_id", month.alias("month")).agg(F.count("*").alias("n")).where(F.col("month") <= F.lit(last))
    listed = monthly.groupBy("listing_id").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"))
    series = F.transform(F.sequence("first", F.lit(last)), lambda m: F.coalesce(F.try_element_at("n", m), F.lit(0)))
    found = F.pandas_udf(_breaks, "array<struct<at: int, rate_before: double, rate_after: double>>")(series)
    number = F.col("first") + F.col("b.at")
    return listed.select("listing_id", "first", F.explode(found).alias("b")).select(
        "listing_id",
        F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "b.rate_before",
        "b.rate_after",
    )
