"""Demand forecasts, activity breaks and income ranges on made-up series."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from staylens.plans.breaks import activity_breaks, cuts
from staylens.plans.forecast import chosen_forecasts, demand_forecast, demand_forecast_accuracy, trial_forecasts
from staylens.plans.ranges import income_ranges, mean_ranges
from tests.builders import listing, write_dataset
from tests.conftest import dataset, duck_for

HISTORY = "city string, last int, counts array<long>"


def _review(number, day, listing_id=1):
    return (number, listing_id, day, number, "Ana", "made up", dt.datetime.combine(day, dt.time()))


def test_growth_and_season_carry_on(spark):
    season = [10, 20, 30, 40, 50, 60, 70, 60, 50, 40, 30, 20]
    counts = [1000 * n * 2**year for year in range(4) for n in season]
    rows = chosen_forecasts(trial_forecasts(spark.createDataFrame([("A", 0, counts), ("short", 0, [5] * 23)], HISTORY))).collect()
    assert {r.city for r in rows} == {"A"}
    for r in rows:
        if r.back <= 1:
            assert r.forecast == pytest.approx(1000 * season[r.at] * 2 ** (4 - r.back), rel=1e-6)


def test_forecast_rows_and_held_out_error(spark):
    base = dataset("sf0.01")
    rows = demand_forecast(spark, base).collect()
    last = duck_for(base).sql("SELECT date_trunc('month', max(review_date))::DATE FROM reviews").fetchall()[0][0]
    months = {r.month for r in rows}
    assert min(months) == last and len(months) == 12
    assert len({(r.city, r.month) for r in rows}) == len(rows) == 12 * len({r.city for r in rows})
    assert all(0 <= r.lower <= r.forecast <= r.upper for r in rows)
    for r in demand_forecast_accuracy(spark, base).collect():
        assert r.error <= r.error_of_repeating


def test_ranges_hold_in_about_four_of_five_months(spark, scratch):
    """Steady rates with chance alone: the last year is hidden from the forecast and then compared."""
    rng, listings, reviews, hidden = np.random.default_rng(3), [], [], {}
    for city, rate in enumerate((4, 9, 15, 25, 40), start=1):
        listings.append(listing(city, city=f"City {city}"))
        for month in range(72):
            day, n = dt.date(2010 + month // 12, month % 12 + 1, 1), int(rng.poisson(rate))
            if month >= 60:
                hidden[f"City {city}", day] = n
            else:
                reviews += [_review(len(reviews) + k, day, city) for k in range(n)]
    reviews.append(_review(10**9, dt.date(2015, 1, 1), 99))
    write_dataset(spark, scratch, listings=listings, reviews=reviews)
    rows = demand_forecast(spark, scratch).collect()
    inside = [r.lower <= hidden[r.city, r.month] <= r.upper for r in rows]
    assert len(inside) == 60 and 0.65 <= np.mean(inside) <= 0.97


def _slow_cuts(counts):
    """Every way to cut the series, best first."""
    n, found = len(counts), []
    for k in range(n):
        for chosen in itertools.combinations(range(1, n), k):
            runs = [counts[a:b] for a, b in zip((0, *chosen), (*chosen, n))]
            misfit = sum(-2 * sum(r) * np.log(sum(r) / len(r)) for r in runs if sum(r))
            found.append((misfit + 3 * np.log(n) * k, k, chosen))
    least = min(f[0] for f in found)
    return list(min(f[1:] for f in found if f[0] <= least + 1e-6)[1])


def test_cuts_equal_all_ways_to_cut():
    rng, some = np.random.default_rng(1), 0
    for turn in range(250):
        n = int(rng.integers(1, 11))
        counts = rng.poisson(rng.choice([0, 1, 5, 30], size=n) if turn % 2 else np.where(np.arange(n) < n // 2, 1, 20))
        assert cuts(counts) == _slow_cuts(counts.tolist())
        some += len(cuts(counts))
    assert some > 100
    assert cuts(np.array([0, 0, 0])) == cuts(np.array([7] * 60)) == []


def test_breaks_of_planted_series(spark, scratch):
    reviews = []
    for month in range(24):
        day = dt.date(2014 + month // 12, month % 12 + 1, 5)
        for listing_id, n in ((1, 2), (2, 1 if month < 10 else 12), (3, 9 if month < 12 else 0)):
            reviews += [_review(len(reviews) + k, day, listing_id) for k in range(n)]
    reviews.append(_review(10**6, dt.date(2016, 1, 2), 4))  # its only month isn't complete
    write_dataset(spark, scratch, reviews=reviews)
    rows = {tuple(r) for r in activity_breaks(spark, scratch).collect()}
    assert rows == {(2, dt.date(2014, 11, 1), 1.0, 12.0), (3, dt.date(2015, 1, 1), 9.0, 0.0)}


def test_mean_ranges_match_their_exact_distribution(spark):
    rng = np.random.default_rng(8)
    many = rng.gamma(2.0, 100.0, 3000)  # several blocks
    rows = [(i, "many", float(v)) for i, v in enumerate(many)] + [(9001, "one", 12.3), (9002, None, 0.0), (9003, None, 10.0)]
    found = {r.city: r for r in mean_ranges(spark.createDataFrame(rows, "id long, city string, income double")).collect()}
    assert (found["one"].lower, found["one"].avg_income, found["one"].upper) == (12.3, 12.3, 12.3)
    # Two listings: the mean is 0, 5 or 10 with chances 1/4, 1/2 and 1/4.
    assert (found[None].n_listings, found[None].lower, found[None].upper) == (2, 0.0, 10.0)
    error = many.std() / np.sqrt(len(many))
    assert found["many"].lower == pytest.approx(many.mean() - 1.645 * error, abs=0.15 * error)
    assert found["many"].upper == pytest.approx(many.mean() + 1.645 * error, abs=0.15 * error)


def test_income_ranges_have_a_row_per_city(spark):
    rows = income_ranges(spark, dataset("odd")).collect()
    assert len({r.city for r in rows}) == len(rows) > 3
    assert all(r.lower <= r.avg_income <= r.upper for r in rows)
