"""Areas that neighbourhood features share, and places offered under several ids."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from staylens.operators.overlaps import common_area, overlapping_features
from staylens.plans import communities
from staylens.plans.common import stored
from staylens.plans.duplicates import matching_offers, places
from tests.builders import FEATURES_SCHEMA, feature, square

OFFERS = "id bigint, latitude double, longitude double, room_type string, name string, description string"


def _found(spark, *polygons):
    names = [c.split()[0] for c in FEATURES_SCHEMA.split(", ")]
    rows = [tuple(feature(i, f"n{i}", p)[c] for c in names) for i, p in enumerate(polygons)]
    found = overlapping_features(spark.createDataFrame(rows, FEATURES_SCHEMA)).collect()
    return {(r.feature_a, r.feature_b): (pytest.approx(r.share_a), pytest.approx(r.share_b)) for r in found}


def test_shares_of_squares(spark):
    found = _found(
        spark,
        [[square(0, 0, 2, 2)]],
        [[square(1, 1, 3, 3, clockwise=True)]],  # a quarter in common with the first
        [[square(2, 0, 4, 1)]],  # only touches the first two
        [[square(0.5, 0.5, 1, 1)]],  # wholly inside the first
        [[square(-1, -1, 5, 5), square(0, 0, 2, 2)]],  # all around the first, which lies in its hole
        [[square(0, 0, 0, 9)]],  # no area
        [[square(10, 10, 11, 11)], [square(2.5, 2.5, 3, 3)]],  # two islands, one of them inside the second
    )
    assert found == {
        (0, 1): (0.25, 0.25), (0, 3): (1 / 16, 1.0), (1, 4): (0.75, 3 / 32), (2, 4): (1.0, 2 / 32), (1, 6): (1 / 16, 0.2), (4, 6): (0.25 / 32, 0.2),
    }


def test_common_area_equals_counted_points():
    rng = np.random.default_rng(5)
    ring = lambda: (c := rng.uniform(0, 1, (7, 2)), np.hstack([c, np.roll(c, -1, axis=0)]))[1]  # crosses itself
    points = (np.arange(400) + 0.5) / 400
    px, py = (v.ravel() for v in np.meshgrid(points, points))

    def inside(edges):
        crossed = np.zeros(len(px), dtype=int)
        for x1, y1, x2, y2 in edges:
            between = (x1 > px) != (x2 > px)
            crossed += between & (y1 + (y2 - y1) * (px - x1) / (x2 - x1) > py)
        return crossed % 2 == 1

    for _ in range(5):
        a, b = ring(), ring()
        in_a, in_b = inside(a), inside(b)
        assert np.allclose(common_area(a, b), [in_a.mean(), in_b.mean(), (in_a & in_b).mean()], atol=0.004)


def test_places_equal_a_comparison_of_all_offers(spark):
    """Made-up offers: copies, near copies close by and further away, and offers without words."""
    rng, offers = random.Random(9), []
    pool = ["sunny", "flat", "Loft", "garden", "2", "quiet", "Été", "park", "view", "cosy", "big", "bed"]
    for i in range(160):
        lat, lon = 47.6 + rng.randrange(12) * 0.0009, -122.3 + rng.randrange(12) * 0.0012
        name = " ".join(rng.sample(pool, rng.randint(0, 5))) or None
        offers.append((i, lat, lon, rng.choice(["Private room", "Shared room"]), name, rng.choice([None, "Near the park!", "near THE park"])))
    offers += [(200 + i, *offers[i][1:]) for i in range(30)]
    words = [set(re.findall(r"\w+", f"{o[4] or ''} {o[5] or ''}".lower())) for o in offers]
    group = {o[0]: o[0] for o in offers}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    matched = set()
    for i, a in enumerate(offers):
        for j, b in enumerate(offers[:i]):
            lat1, lon1, lat2, lon2 = map(math.radians, (a[1], a[2], b[1], b[2]))
            chord = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
            near = 2 * 6_371_000 * math.asin(math.sqrt(chord)) <= 200
            if a[3] == b[3] and near and words[i] and len(words[i] & words[j]) >= 0.7 * len(words[i] | words[j]):
                matched |= {a[0], b[0]}
                low, high = sorted((root(a[0]), root(b[0])))
                group[high] = low
    expected = {i: root(i) for i in matched}
    rows = places(matching_offers(spark.createDataFrame(offers, OFFERS))).collect()
    assert {r.id: r.place_id for r in rows} == expected and 30 < len(expected) < len(offers)
    assert all(r.n_offers == list(expected.values()).count(r.place_id) for r in rows)


def test_no_offers(spark):
    assert places(matching_offers(spark.createDataFrame([], OFFERS))).collect() == []


def test_matching_never_holds_offers_in_the_driver(spark):
    """Made-up offers whose stored files are far smaller than the rows that they hold in memory."""
    offers = spark.range(50).selectExpr("id", "47.6D latitude", "-122.3D longitude", "'Shared room' room_type", "'flat' name", "concat('by door ', id) description")
    links = matching_offers(offers)
    assert links.collect() == []
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_places_are_never_held_in_the_driver(spark, monkeypatch):
    """Made-up links in chains: every step joins labels whose stored files are far smaller than their rows in memory."""
    plans = []

    def watched(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(communities, "stored", watched)
    found = places(spark.range(60).where("id % 6 < 5").selectExpr("id a", "id + 1 b"))
    assert sorted(found.collect()) == [(i, i - i % 6, 6) for i in range(60)]
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
