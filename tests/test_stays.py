"""Stays that can be booked, and listings let for too many nights."""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.plans import stays
from tests.builders import listing, write_dataset
from tests.conftest import assert_same_rows, dataset, duck_for


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_offers_match_reference(spark, data):
    offers = {tuple(r[:3]): tuple(r[3:]) for r in stays.stay_offers(spark, dataset(data)).collect()}
    expected = duck_for(dataset(data)).sql(stays.CHEAPEST_OFFERS_SQL).fetchall()
    assert_same_rows([k + v[:2] for k, v in offers.items()], [r[:5] for r in expected])
    for *key, _, _, cheapest in expected:
        assert offers[tuple(key)][2] in (cheapest or [None])


def test_offers_respect_minimum_stay_gaps_and_missing_prices(spark, scratch):
    day = lambda d: dt.date(2017, 1, d)
    calendar = [
        (1, day(1), "t", "$10", 2), (1, day(2), "t", "$20", None), (1, day(3), "f", "$5", None),
        (2, day(1), "t", "$50", None), (2, day(2), None, "N/A", 0), (2, day(4), "t", "$1", None),
        (2, day(1), "t", "$40", None),  # a second row of one night: the lower price counts
    ]
    base = write_dataset(spark, scratch + "/data", listings=[listing(1), listing(2)], calendar=calendar)
    got = {(r.arrival.day, r.nights): tuple(r)[3:] for r in stays.stay_offers(spark, base).collect()}
    assert got == {
        (1, 1): (1, 40.0, 2),
        (1, 2): (2, 30.0, 1),
        (2, 1): (2, 20.0, 1),
        (4, 1): (1, 1.0, 2),
    }
    stays.write_stay_offers(spark, base, scratch + "/offers")
    assert spark.read.option("header", True).csv(scratch + "/offers").count() == 4


def test_night_limit_counts_one_year_back(spark, scratch):
    seen = dt.datetime(2017, 1, 1)
    dates = [dt.date(2015, 1, 1)] * 10 + [dt.date(2015, 12, 31)] * 1 + [dt.date(2016, 1, 1)] * 12
    reviews = [(i, 1, day, i, "Bo", "ok", seen) for i, day in enumerate(dates)]
    reviews.append((0, 1, dates[0], 0, "Bo", "ok", seen + dt.timedelta(days=9)))  # delivered again
    base = write_dataset(spark, scratch + "/data", listings=[listing(1)], reviews=reviews)
    breaches = lambda limit: [tuple(r) for r in stays.night_limit_breaches(spark, base, limit).collect()]
    # Ten reviews are 39 nights, which is no more than 39.
    assert breaches(39) == [(1, "Seattle", dt.date(2015, 12, 31), dt.date(2016, 1, 1), 50.7)]
    assert breaches(90) == []
