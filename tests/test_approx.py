"""Approximate analyses stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from staylens.plans import amenities, market, profiling
from staylens.plans.common import CURRENT_LISTINGS_SQL, DISTINCT_REVIEWS_SQL, money_sql
from tests.conftest import dataset, duck_for

DATASETS = ["sf0.01", "odd", "sf0.1"]


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", DATASETS)
def test_column_distinct_estimates(spark, data):
    base = dataset(data)
    exact = {r[0]: r[1] for r in profiling.column_distinct_counts(spark, base).collect()}
    est = {r[0]: r[1] for r in profiling.approx_column_distinct_counts(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[c], exact[c]) for c in exact), (est, exact)


@pytest.mark.parametrize("data", DATASETS)
def test_price_quantiles_have_allowed_ranks(spark, data):
    base = dataset(data)
    sql = f"""WITH {CURRENT_LISTINGS_SQL}
    SELECT city, list_sort(list({money_sql('price')})) FROM cur WHERE {money_sql('price')} IS NOT NULL GROUP BY city"""
    prices = {r[0]: r[1] for r in duck_for(base).sql(sql).fetchall()}
    got = {r[0]: r[1:] for r in market.approx_price_quantiles_by_city(spark, base).collect()}
    assert got.keys() == prices.keys()
    for city, values in prices.items():
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in zip((0.5, 0.9, 0.99), got[city]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (city, q, v)


@pytest.mark.parametrize("data", DATASETS)
def test_top_amenities(spark, data):
    base = dataset(data)
    sql = f"""WITH {CURRENT_LISTINGS_SQL}
    SELECT amenity, count(*) AS n FROM (
      SELECT id, unnest(list_distinct(list_filter(string_split(regexp_replace(amenities, '[{{}}"]', '', 'g'), ','),
             lambda x: x <> ''))) AS amenity FROM cur) GROUP BY amenity ORDER BY n DESC"""
    con = duck_for(base)
    exact = dict(con.sql(sql).fetchall())
    n_current = con.sql(f"WITH {CURRENT_LISTINGS_SQL} SELECT count(*) FROM cur").fetchall()[0][0]
    got = dict(tuple(r) for r in amenities.approx_top_amenities(spark, base).collect())
    assert len(got) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    for token, n in got.items():
        assert exact[token] >= twentieth - 0.01 * n_current
        assert abs(n - exact[token]) <= 0.01 * n_current


def test_reviews_sql_helper_is_one_row_per_id():
    con = duck_for(dataset("odd"))
    n, ids = con.sql(f"WITH {DISTINCT_REVIEWS_SQL} SELECT count(*), count(DISTINCT review_id) FROM rev").fetchall()[0]
    assert n == ids


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_review_ingest_lag(spark, data):
    from staylens.plans import trends

    base = dataset(data)
    sql = """SELECT CAST(date_trunc('month', review_date) AS DATE) AS month,
      list_sort(list(epoch_us(ingested_at) - epoch_us(timezone('UTC', CAST(review_date AS TIMESTAMP))))) AS lags
    FROM reviews GROUP BY 1"""
    exact = {r[0]: [v / 86_400_000_000 for v in r[1]] for r in duck_for(base).sql(sql).fetchall()}
    got = {r["month"]: r for r in trends.review_ingest_lag(spark, base).collect()}
    assert got.keys() == exact.keys()
    for month, lags in exact.items():
        row, n = got[month], len(lags)
        assert row["n_deliveries"] == n
        assert abs(row["late_share"] - sum(v > 7 for v in lags) / n) < 1e-12
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row["median_lag_days"]), (0.95, row["p95_lag_days"])):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-9]
            assert any(abs(r - math.ceil(q * n)) <= slack for r in ranks), (month, q)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_neighbourhood_calendar_price(spark, data):
    from staylens.plans import neighbourhoods

    base = dataset(data)
    sql = f"""{neighbourhoods.CONTAINS_SQL}
    SELECT COALESCE(a_name, '') AS neighbourhood, CAST(date_trunc('month', c.cal_date) AS DATE) AS month,
           list_sort(list({money_sql('c.price')})) AS prices
    FROM assigned a JOIN calendar c ON c.listing_id = a.id
    WHERE {money_sql('c.price')} IS NOT NULL GROUP BY 1, 2"""
    exact = {(r[0], r[1]): r[2] for r in duck_for(base).sql(sql).fetchall()}
    got = {(r[0], r[1]): r for r in neighbourhoods.neighbourhood_calendar_price(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, prices in exact.items():
        row, n = got[key], len(prices)
        assert row["n_priced_days"] == n
        assert math.isclose(row["avg_price"], sum(prices) / n, rel_tol=1e-9)
        ranks = [i + 1 for i, x in enumerate(prices) if x == row["median_price"]]
        assert any(abs(r - math.ceil(0.5 * n)) <= max(1, math.floor(0.01 * n)) for r in ranks), key
