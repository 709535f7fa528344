"""Point-in-polygon operators on hand-built features with a closed-form answer.

The features are axis-aligned squares (with a hole, islands, an overlay)
and a concave, unclosed ring, so containment of points away from edges is
known without ray casting. Crossing counts are checked against a plain
Python loop over every edge.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staylens.operators import spatial
from tests.builders import FEATURES_SCHEMA, feature, square, write_dataset

L_SHAPE = [[0.0, 20.0], [10.0, 20.0], [10.0, 25.0], [5.0, 25.0], [5.0, 30.0], [0.0, 30.0]]  # not closed

FEATURES = [
    feature(0, "Holed", [[square(0, 0, 10, 10), square(4, 4, 6, 6, clockwise=True)]], group="West"),
    feature(1, "Islands", [[square(20, 0, 25, 5)], [square(30, 0, 35, 5, clockwise=True)]], group=None),
    feature(2, "Ell", [[L_SHAPE]], group="North"),
    feature(3, "Overlay", [[square(2, 2, 8, 8)]], group="West"),
]

POINTS = {
    1: (1.0, 1.0),
    2: (5.0, 5.0),
    3: (3.0, 3.0),
    4: (22.0, 2.0),
    5: (32.0, 2.0),
    6: (27.0, 2.0),
    7: (2.0, 22.0),
    8: (7.0, 27.0),
    9: (2.0, 28.0),
    10: (50.0, 50.0),
    11: (None, 3.0),
    12: (3.0, float("nan")),
    13: (9.5, 0.5),
    14: (4.5, 21.0),
}

EXPECTED = {(1, 0), (3, 0), (3, 3), (2, 3), (4, 1), (5, 1), (7, 2), (9, 2), (13, 0), (14, 2)}


@pytest.fixture(scope="module")
def geo(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("geo"))
    write_dataset(spark, folder, features=FEATURES)
    feats = spark.read.parquet(f"{folder}/neighbourhoods.parquet")
    pts = spark.createDataFrame(
        [(i, lon, lat) for i, (lon, lat) in POINTS.items()], "id bigint, longitude double, latitude double"
    )
    return pts, feats


def _edges():
    out = []
    for f in FEATURES:
        for p, poly in enumerate(f["coordinates"]):
            for r, ring in enumerate(poly):
                n = len(ring)
                for e in range(n):
                    out.append((f["feature_idx"], p, r, e, *ring[e], *ring[(e + 1) % n]))
    return out


def _side(ax, ay, bx, by, px, py):
    return (ax - bx) * (py - ay) - (ay - by) * (px - ax) >= 0


def _brute_crossings():
    """(id, feature) -> crossed edge positions, for points inside each feature's box."""
    edges = _edges()
    result = {}
    for f in FEATURES:
        xs = [v[0] for poly in f["coordinates"] for ring in poly for v in ring]
        ys = [v[1] for poly in f["coordinates"] for ring in poly for v in ring]
        ox, oy = max(xs) + 0.01, max(ys) + 0.01
        for i, (px, py) in POINTS.items():
            if px is None or py is None or math.isnan(px) or math.isnan(py):
                continue
            if not (min(xs) <= px <= max(xs) and min(ys) <= py <= max(ys)):
                continue
            hit = []
            for fi, p, r, e, x1, y1, x2, y2 in edges:
                if fi != f["feature_idx"]:
                    continue
                if _side(px, py, ox, oy, x1, y1) != _side(px, py, ox, oy, x2, y2) and _side(
                    x1, y1, x2, y2, px, py
                ) != _side(x1, y1, x2, y2, ox, oy):
                    hit.append((p, r, e))
            result[(i, f["feature_idx"])] = hit
    return result


def test_edges_close_every_ring(geo):
    _, feats = geo
    rows = {tuple(r) for r in spatial.polygon_edges(feats).collect()}
    assert rows == {tuple(e) for e in _edges()}
    ell = sorted(r for r in rows if r[0] == 2)
    assert len(ell) == 6 and ell[-1][4:] == (0.0, 30.0, 0.0, 20.0)


def test_bounds(geo):
    _, feats = geo
    got = {r[0]: tuple(r[1:]) for r in spatial.polygon_bounds(feats).collect()}
    assert got[1] == (20.0, 0.0, 35.0, 5.0) and got[2] == (0.0, 20.0, 10.0, 30.0)


def test_containment_matches_closed_form(geo):
    pts, feats = geo
    got = {tuple(r) for r in spatial.point_in_polygon_join(pts, feats).collect()}
    assert got == EXPECTED


@pytest.mark.parametrize("cell_size", [0.3, 2.5, 7.0, 100.0])
def test_grid_result_independent_of_cell_size(geo, cell_size):
    pts, feats = geo
    got = {tuple(r) for r in spatial.point_in_polygon_join(pts, feats, cell_size=cell_size).collect()}
    assert got == EXPECTED


def test_box_join_and_shuffled_joins_agree(geo):
    pts, feats = geo
    boxes = spatial.prepare_features(feats)
    in_box = pts.longitude.between(boxes.min_lon, boxes.max_lon) & pts.latitude.between(boxes.min_lat, boxes.max_lat)
    contained = pts.join(boxes, in_box).where(spatial.crossing_count() % 2 == 1).select("id", "feature_idx")
    assert {tuple(r) for r in contained.collect()} == EXPECTED
    shuffled = spatial.point_in_polygon_join(pts, feats, broadcast_limit=0)
    assert {tuple(r) for r in shuffled.collect()} == EXPECTED


def test_assignment_takes_last_feature_and_keeps_unmatched(geo):
    pts, feats = geo
    rows = {r["id"]: r for r in spatial.assign_neighbourhood(pts, feats).collect()}
    assert len(rows) == len(POINTS)
    assert rows[3]["feature_idx"] == 3 and rows[3]["neighbourhood"] == "Overlay"
    assert rows[4]["neighbourhood"] == "Islands" and rows[4]["neighbourhood_group"] is None
    for unmatched in (6, 8, 10, 11, 12):
        assert rows[unmatched]["feature_idx"] is None and rows[unmatched]["neighbourhood"] is None


def test_crossings_match_brute_force(geo):
    pts, feats = geo
    brute = _brute_crossings()
    counts = {(r[0], r[1]): r[2] for r in spatial.boundary_crossing_counts(pts, feats).collect()}
    assert counts == {k: len(v) for k, v in brute.items()}
    pairs = {tuple(r) for r in spatial.segment_crossing_join(pts, feats).collect()}
    assert pairs == {(i, f, *e) for (i, f), hits in brute.items() for e in hits}


def test_ray_through_a_vertex(geo):
    """Point 5's test segment passes exactly through the corner (35, 5) of its island."""
    brute = _brute_crossings()
    assert len(brute[(5, 1)]) % 2 == 1


def test_wide_features_use_coarser_grids(geo):
    pts, feats = geo
    index = spatial.build_index(feats, cell_size=0.001)
    assert index.cell_size == 0.001 and len(index.levels) > 1 and min(index.levels) > 0
    assert index.cells.count() <= feats.count() * (spatial.BOX_CELLS + 2) ** 2
    got = [tuple(r) for r in spatial.point_in_polygon_join(pts, feats, cell_size=0.001).collect()]
    assert len(got) == len(EXPECTED) and set(got) == EXPECTED
    fine, default = (spatial.assign_neighbourhood(pts, feats, **kw).collect() for kw in ({"cell_size": 0.001}, {}))
    assert sorted(map(repr, fine)) == sorted(map(repr, default))  # as text, since one longitude is NaN


def test_no_features_leaves_every_point_unassigned(spark, geo):
    pts, feats = geo
    empty = feats.limit(0)
    rows = spatial.assign_neighbourhood(pts, empty).collect()
    assert len(rows) == len(POINTS) and all(r["feature_idx"] is None for r in rows)


def test_fine_boundary_tests_few_edges_with_the_same_crossings(spark):
    """A star with 10,000 vertices: each point meets the edges of one sector, and crosses the same as among all."""
    n = 10_000
    turn = [2 * math.pi * i / n for i in range(n)]
    ring = [[(4 + math.cos(40 * a)) * math.cos(a), (4 + math.cos(40 * a)) * math.sin(a)] for a in turn]
    feats = spark.createDataFrame([tuple(feature(0, "Star", [[ring]]).values())], FEATURES_SCHEMA)
    points = [(i, 5 * math.cos(i), 5 * math.sin(i * 1.7)) for i in range(400)]
    points += [(400 + i, *ring[i * 25]) for i in range(400)]  # on the boundary itself
    pts = spark.createDataFrame(points, "id int, longitude double, latitude double")

    sectors = spatial.build_index(feats).sectors
    assert max(r.n for r in sectors.select(F.size("edges").alias("n")).collect()) < n / 50
    boxes = spatial.prepare_features(feats)
    in_box = pts.longitude.between(boxes.min_lon, boxes.max_lon) & pts.latitude.between(boxes.min_lat, boxes.max_lat)
    everywhere = pts.join(boxes, in_box).select("id", "feature_idx", spatial.crossing_count())
    got = spatial.boundary_crossing_counts(pts, feats)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, everywhere.collect()))
