"""Similar listings and shared guests against comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from staylens.plans import similar
from staylens.plans.similar import most_similar
from staylens.plans.sketches import SUMMARY, add_guest_summaries, guests_in_common, shared_guests
from tests.conftest import dataset, duck_for


def _slow(visits, k):
    guests = defaultdict(set)
    for listing_id, guest in visits:
        guests[listing_id].add(guest)
    out = set()
    for a, mine in guests.items():
        near = []
        for b, theirs in guests.items():
            if a != b and (n := len(mine & theirs)):
                near.append((-n / len(mine | theirs), -n, b))
        out |= {(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(sorted(near)[:k])}
    return out


@pytest.mark.parametrize("case", ["one guest everywhere", "several frequent guests", "equal sizes", "few listings"])
def test_ten_most_similar_equal_all_pairs(spark, case):
    rng, visits = random.Random(case), set()
    n = 8 if case == "few listings" else 150
    for listing_id in range(n):
        own = 3 if case == "equal sizes" else rng.randint(0, 6)
        visits |= {(listing_id, 1000 + 10 * listing_id + g) for g in range(own)}
        visits |= {(listing_id, rng.randrange(100, 160)) for _ in range(0 if case == "equal sizes" else 2)}
        if case in ("one guest everywhere", "equal sizes") and listing_id % 20:
            visits.add((listing_id, 1))
        if case == "several frequent guests":
            visits |= {(listing_id, g) for g in range(6) if rng.random() < 0.3 + 0.1 * g}
    rows = most_similar(spark.createDataFrame(sorted(visits), "id long, guest long"), k=5, frequent=20, block=7).collect()
    assert {tuple(r) for r in rows} == _slow(visits, 5) and len(rows) >= n


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    """Made-up visits with 1,900 pairs of listings that share a guest."""
    asked = []
    monkeypatch.setattr(similar, "tasks_for", lambda n_rows: asked.append(n_rows) or n_rows // 500 + 1)
    visits = {(listing_id, guest) for guest in range(10) for listing_id in range(guest, guest + 20)}
    rows = most_similar(spark.createDataFrame(sorted(visits), "id long, guest long"), k=5, frequent=20).collect()
    assert {tuple(r) for r in rows} == _slow(visits, 5)
    assert set(asked) == {1900, 3800}


def test_pairs_are_shuffled_once_to_be_ranked(spark, monkeypatch):
    plans, store = {}, similar.stored

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(similar, "stored", noted)
    monkeypatch.setattr(similar, "tasks_for", lambda n_rows: n_rows // 500 + 1)
    visits = {(listing_id, guest) for guest in range(10) for listing_id in range(guest, guest + 20)}
    rows = most_similar(spark.createDataFrame(sorted(visits), "id long, guest long"), k=5, frequent=20)
    for plan in (plans["known-similar"], rows._jdf.queryExecution().executedPlan().toString()):
        assert re.search(r"hashpartitioning\(id#\d+L, \d+\)", plan)
        assert not re.search(r"hashpartitioning\(id#\d+L, similar_id", plan)


def test_an_unknown_guest_counts_for_a_listing_but_is_never_shared(spark):
    visits = spark.createDataFrame([(1, 7), (2, 7), (1, None), (2, None), (3, None)], "id long, guest long")
    rows = most_similar(visits, k=1, frequent=1).collect()
    assert {tuple(r) for r in rows} == {(1, 1, 2, 1, 1 / 3), (2, 1, 1, 1, 1 / 3)}
    assert most_similar(visits.limit(0)).collect() == []


def test_a_frequent_guest_must_be_able_to_fill_the_list(spark):
    with pytest.raises(ValueError, match="frequent"):
        most_similar(spark.createDataFrame([(1, 1)], "id long, guest long"), k=5, frequent=4)


def test_shared_guests_lie_near_the_exact_numbers(spark):
    rows = shared_guests(spark, dataset("sf0.1")).collect()
    exact = duck_for(dataset("sf0.1")).sql("""
        WITH c AS (SELECT id, arg_max(struct_pack(c := city), scraped_at).c AS city FROM listings GROUP BY id),
        g AS (SELECT DISTINCT year(r.review_date) AS y, city, r.reviewer_id AS guest
          FROM (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id, ingested_at) r JOIN c ON c.id = r.listing_id),
        n AS (SELECT y, city, count(*) AS n FROM g GROUP BY ALL),
        s AS (SELECT a.y, a.city AS a, b.city AS b, count(*) AS n FROM g a JOIN g b ON a.y = b.y AND a.guest = b.guest GROUP BY ALL)
        SELECT a.y, a.city, b.city, a.n + b.n - coalesce(s.n, 0), coalesce(s.n, 0) FROM n a JOIN n b ON a.y = b.y
        LEFT JOIN s ON s.y = a.y AND s.a IS NOT DISTINCT FROM a.city AND s.b IS NOT DISTINCT FROM b.city
        WHERE b.city IS NOT NULL AND (a.city IS NULL OR a.city < b.city)""").fetchall()
    wanted = {row[:3]: row[3:] for row in exact}
    assert {tuple(r)[:3] for r in rows} == set(wanted) and len(rows) == len(wanted)
    for r in rows:
        either, both = wanted[r.year, r.city_a, r.city_b]
        assert max(abs(r.n_either - either), abs(r.n_shared - both)) <= max(1, 0.05 * either)
        assert 0 <= r.n_shared <= r.n_either


def test_months_are_added_without_the_earlier_ones(spark, scratch):
    def visits(*rows):
        return spark.createDataFrame([(c, dt.date(y, m, 1), g) for c, y, m, g in rows], "city string, review_date date, reviewer_id long")

    january = visits(("A", 2015, 1, 1), ("A", 2015, 1, 2), ("B", 2015, 1, 2))
    february = visits(("B", 2015, 2, 1), ("B", 2015, 2, 3), ("C", 2016, 2, 1))
    for batch in (january, february, february):  # the second delivery comes twice
        add_guest_summaries(batch, f"{scratch}/guests")
    found = guests_in_common(spark.read.schema(SUMMARY).parquet(f"{scratch}/guests")).collect()
    assert [tuple(r) for r in found] == [(2015, "A", "B", 3, 2)]
