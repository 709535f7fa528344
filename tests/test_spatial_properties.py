"""Randomised containment checks: axis-aligned rectangles have a closed-form answer."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators import spatial
from staylens.plans import neighbourhoods
from tests.builders import square
from tests.conftest import dataset

# Coordinates on a 0.5-degree lattice for corners and a 0.25 offset for
# points, so no point ever lies on an edge or on a test segment through a corner.
corner = st.integers(min_value=-40, max_value=40).map(lambda v: v * 0.5)


@st.composite
def layout(draw):
    n = draw(st.integers(min_value=1, max_value=5))
    rects = []
    for _ in range(n):
        x0, y0 = draw(corner), draw(corner)
        w, h = draw(st.integers(1, 12)) * 0.5, draw(st.integers(1, 12)) * 0.5
        rects.append((x0, y0, x0 + w, y0 + h, draw(st.booleans())))
    pts = draw(st.lists(st.tuples(corner, corner), min_size=1, max_size=25))
    return rects, [(x + 0.25, y + 0.25) for x, y in pts]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(layout())
def test_random_rectangles(spark, case):
    rects, pts = case
    feats = spark.createDataFrame(
        [(i, f"n{i}", None, "MultiPolygon", [[square(x0, y0, x1, y1, cw)]], None) for i, (x0, y0, x1, y1, cw) in enumerate(rects)],
        "feature_idx bigint, neighbourhood string, neighbourhood_group string, geometry_type string, "
        "coordinates array<array<array<array<double>>>>, feature_note string",
    )
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id bigint, longitude double, latitude double")
    want = {
        (i, f)
        for i, (x, y) in enumerate(pts)
        for f, (x0, y0, x1, y1, _) in enumerate(rects)
        if x0 < x < x1 and y0 < y < y1
    }
    for kw in ({}, {"cell_size": 0.001}, {"broadcast_limit": 0, "cell_size": 0.7}):
        got = {tuple(r) for r in spatial.point_in_polygon_join(points, feats, **kw).collect()}
        assert got == want, kw
    winners = {r["id"]: r["feature_idx"] for r in spatial.assign_neighbourhood(points.repartition(3), feats).collect()}
    assert len(winners) == len(pts)
    for i in range(len(pts)):
        inside = [f for (p, f) in want if p == i]
        assert winners[i] == (max(inside) if inside else None)


def test_assignment_table_round_trip(spark, scratch):
    base = dataset("sf0.01")
    neighbourhoods.write_assignments(spark, base, scratch + "/assign")
    written = spark.read.parquet(scratch + "/assign")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(
        map(tuple, neighbourhoods.assign_neighbourhood(spark, base).collect()), key=repr
    )
