"""Areas that two polygon features have in common."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.spatial import edge_array, polygon_bounds

# Features are compared if their boxes meet in a cell so many degrees wide.
CELL_DEGREES = 0.25
# Smaller parts of the smaller feature count as touching.
LEAST_SHARE = 0.0001
# Edges whose crossings are looked for at once.
EDGES_AT_ONCE = 256


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Longitudes at which any two of the (x1, y1, x2, y2) edges cross."""
    found = [np.empty(0)]
    x, y, dx, dy = edges[:, 0], edges[:, 1], edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]
    for at in range(0, len(edges), EDGES_AT_ONCE):
        ax, ay, adx, ady = (v[at : at + EDGES_AT_ONCE, None] for v in (x, y, dx, dy))
        turn = adx * dy - ady * dx
        with np.errstate(divide="ignore", invalid="ignore"):
            along = ((x - ax) * dy - (y - ay) * dx) / turn
            other = ((x - ax) * ady - (y - ay) * adx) / turn
            meet = (turn != 0) & (along > 0) & (along < 1) & (other > 0) & (other < 1)
            found.append((ax + along * adx)[meet])
    return np.concatenate(found)


def common_area(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Area of a, of b, and of both together, each given by its closed rings' edges.

    A point belongs to a feature if an odd number of its rings hold it. Between
    two neighbouring longitudes of vertices and crossings no edges cross, so
    every piece there is a trapezium, as high as at its middle.
    """
    edges = np.concatenate([a, b])
    of_a = np.arange(len(edges)) < len(a)
    stops = np.unique(np.concatenate([edges[:, 0], edges[:, 2], _crossings(edges)]))
    left, right = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    total = np.zeros(3)
    for start, stop in zip(stops, stops[1:]):
        middle = (start + stop) / 2
        here = (left < middle) & (right > middle)
        x1, y1, x2, y2 = edges[here].T
        height = y1 + (y2 - y1) * (middle - x1) / (x2 - x1)
        order = np.argsort(height)
        in_a, in_b = np.cumsum(of_a[here][order]) % 2 == 1, np.cumsum(~of_a[here][order]) % 2 == 1
        gaps = np.diff(height[order], append=0.0) * (stop - start)
        total += [gaps[in_a].sum(), gaps[in_b].sum(), gaps[in_a & in_b].sum()]
    return tuple(total)


def _areas(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    table = lambda edges: np.array([[e[c] for c in ("x1", "y1", "x2", "y2")] for e in edges], dtype=float).reshape(-1, 4)
    return pd.DataFrame([common_area(table(p), table(q)) for p, q in zip(a, b)], columns=["a", "b", "both"])


def overlapping_features(features: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of features whose areas overlap, and the common area's share of each.

    Returns feature_a < feature_b, share_a and share_b. Features that only
    touch, or have no area, are in no pair.
    """
    cells = lambda low, high: F.sequence(F.floor(F.col(low) / CELL_DEGREES), F.floor(F.col(high) / CELL_DEGREES))
    placed = (
        polygon_bounds(features).dropna()
        .select("feature_idx", F.explode(cells("min_lon", "max_lon")).alias("x"), "min_lat", "max_lat")
        .select("feature_idx", "x", F.explode(cells("min_lat", "max_lat")).alias("y"))
    )
    pairs = placed.join(placed.withColumnRenamed("feature_idx", "other"), ["x", "y"]).where("feature_idx < other").select("feature_idx", "other").distinct()
    edges = features.select("feature_idx", edge_array(F.col("coordinates")).alias("edges"))
    both = pairs.join(edges, "feature_idx").join(edges.select(F.col("feature_idx").alias("other"), F.col("edges").alias("other_edges")), "other")
    area = F.pandas_udf(_areas, "a double, b double, both double")("edges", "other_edges").alias("area")
    return (
        both.select(F.col("feature_idx").alias("feature_a"), F.col("other").alias("feature_b"), area)
        .where((F.least("area.a", "area.b") > 0) & (F.col("area.both") > least_share * F.least("area.a", "area.b")))
        .select("feature_a", "feature_b", (F.col("area.both") / F.col("area.a")).alias("share_a"), (F.col("area.both") / F.col("area.b")).alias("share_b"))
    )
