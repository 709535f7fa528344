"""Point-in-polygon assignment of listings to neighbourhood features.

Features are MultiPolygons stored as ``coordinates``: polygons -> rings ->
vertices -> ``[lon, lat]``, the first ring outer and later rings holes.
Coordinates are treated as planar (x = longitude, y = latitude).

Containment uses the even-odd rule on a test segment: a feature contains
point P when the segment from P to O = (feature's max longitude + 0.01,
max latitude + 0.01) crosses an odd number of the feature's edges. Every
ring contributes one edge per consecutive vertex pair plus a closing edge
from its last vertex back to its first, so open rings are closed and holes
and islands fall out of the parity. With

    side(a, b, p) = (a.x - b.x) * (p.y - a.y) - (a.y - b.y) * (p.x - a.x) >= 0

segment PO crosses edge AB iff side(P, O, A) != side(P, O, B) and
side(A, B, P) != side(A, B, O). Zero counts as the non-negative side, which
settles rays passing exactly through a vertex.

Execution plan. Each feature is prepared once: its bounding box, its target
point O and its edges by sector. Candidate (point, feature) pairs come
from a grid-cell equi-join: a feature's box is covered by cells of
``cell_size`` degrees, or of twice, four times ... that size for boxes too wide
for such cells. A point falls in exactly one cell of each of these grids, and a
point inside a box always lies in one of that box's cells, so the join finds
every candidate exactly once.

A point's test segment can only cross edges that lie in its direction as seen
from O. The view from O is therefore cut into sectors, one for every
``SECTOR_EDGES`` edges of the feature. Each edge belongs to all sectors that it
spans, and a point is tested against the edges of its own sector alone. The
crossing count runs as a JVM-side ``aggregate`` over them, so no Python runs
and no edge rows are materialised. The feature side is broadcast only after its
size has been measured against ``broadcast_limit``; above it both joins
shuffle, and adaptive execution splits a hot cell or a feature holding a
large share of the listings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offset beyond a feature's largest longitude and latitude for the test
# segment's far end, in degrees.
RAY_OFFSET = 0.01

DEFAULT_CELL_SIZE = 0.01
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Cells that a feature's box may be wide or high before it moves to a coarser grid.
BOX_CELLS = 64

# Edges of a feature for each sector that its view from O is cut into.
SECTOR_EDGES = 16
# Edges this close to a sector's border belong to the next one too, against rounding errors.
SECTOR_MARGIN = 1e-9

# Rough serialized bytes per cell row and per edge in a broadcast table.
_CELL_BYTES = 96
_EDGE_BYTES = 64
_FEATURE_BYTES = 256


def _side(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    return (ax - bx) * (py - ay) - (ay - by) * (px - ax) >= F.lit(0.0)


def crosses(px: Column, py: Column, ox: Column, oy: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Segment P-O crosses edge (x1, y1)-(x2, y2), by the side rule above."""
    return (_side(px, py, ox, oy, x1, y1) != _side(px, py, ox, oy, x2, y2)) & (
        _side(x1, y1, x2, y2, px, py) != _side(x1, y1, x2, y2, ox, oy)
    )


def _ring_edges(ring: Column, polygon_idx: Column, ring_idx: Column) -> Column:
    """Edges of one ring, closing edge last, as structs with their positions."""
    n = F.size(ring)
    return F.transform(
        ring,
        lambda v, i: F.struct(
            polygon_idx.cast("int").alias("polygon_idx"),
            ring_idx.cast("int").alias("ring_idx"),
            i.cast("int").alias("edge_idx"),
            F.get(v, 0).alias("x1"),
            F.get(v, 1).alias("y1"),
            F.get(F.get(ring, (i + 1) % n), 0).alias("x2"),
            F.get(F.get(ring, (i + 1) % n), 1).alias("y2"),
        ),
    )


def edge_array(coordinates: Column) -> Column:
    """Every boundary edge of a MultiPolygon, polygon by polygon, ring by ring."""
    return F.flatten(
        F.transform(
            coordinates,
            lambda poly, p: F.flatten(F.transform(poly, lambda ring, r: _ring_edges(ring, p, r))),
        )
    )


def _vertices(coordinates: Column) -> Column:
    return F.flatten(F.flatten(coordinates))


def _bounds(coordinates: Column) -> list[Column]:
    verts = _vertices(coordinates)
    return [
        F.array_min(F.transform(verts, lambda v: F.get(v, 0))).alias("min_lon"),
        F.array_min(F.transform(verts, lambda v: F.get(v, 1))).alias("min_lat"),
        F.array_max(F.transform(verts, lambda v: F.get(v, 0))).alias("max_lon"),
        F.array_max(F.transform(verts, lambda v: F.get(v, 1))).alias("max_lat"),
    ]


def polygon_bounds(features: DataFrame) -> DataFrame:
    """Bounding box of every feature over all vertices of all rings."""
    return features.select("feature_idx", *_bounds(F.col("coordinates")))


def polygon_edges(features: DataFrame) -> DataFrame:
    """One row per boundary edge with its polygon, ring and edge positions."""
    return features.select("feature_idx", F.explode(edge_array(F.col("coordinates"))).alias("e")).select(
        "feature_idx",
        "e.polygon_idx",
        "e.ring_idx",
        "e.edge_idx",
        "e.x1",
        "e.y1",
        "e.x2",
        "e.y2",
    )


def prepare_features(features: DataFrame) -> DataFrame:
    """Per feature: names, bounding box, test-segment end O and edge array."""
    return features.select(
        "feature_idx",
        "neighbourhood",
        "neighbourhood_group",
        *_bounds(F.col("coordinates")),
        edge_array(F.col("coordinates")).alias("edges"),
    ).select(
        "*",
        (F.col("max_lon") + F.lit(RAY_OFFSET)).alias("ox"),
        (F.col("max_lat") + F.lit(RAY_OFFSET)).alias("oy"),
        F.greatest(F.lit(1), F.ceil(F.size("edges") / SECTOR_EDGES)).cast("int").alias("n_sectors"),
    )


def _sector(x: Column, y: Column, margin: float = 0.0) -> Column:
    """Sector of a point in a feature's box as seen from O, which lies above and to the right of it."""
    across, up = F.col("ox") - x, F.col("oy") - y
    return F.floor((up / (across + up) + margin) * F.col("n_sectors"))


def _first_sector(edge: Column) -> Column:
    return F.least(*[_sector(edge[x], edge[y], -SECTOR_MARGIN) for x, y in (("x1", "y1"), ("x2", "y2"))])


def _last_sector(edge: Column) -> Column:
    return F.greatest(*[_sector(edge[x], edge[y], SECTOR_MARGIN) for x, y in (("x1", "y1"), ("x2", "y2"))])


def feature_sectors(prepared: DataFrame) -> DataFrame:
    """Every sector of each feature with the edges that lie in it: (feature_idx, _sector, edges)."""
    spans = F.transform(
        "edges", lambda e: F.struct(_first_sector(e).alias("first"), _last_sector(e).alias("last"), e.alias("edge"))
    )
    numbers = F.explode(F.sequence(F.lit(0), F.col("n_sectors") - 1)).alias("_sector")
    # Spans are computed before the sectors multiply the features.
    sectors = prepared.select("feature_idx", "n_sectors", spans.alias("spans")).select("feature_idx", "spans", numbers)
    here = F.filter("spans", lambda s: (s["first"] <= F.col("_sector")) & (s["last"] >= F.col("_sector")))
    return sectors.select("feature_idx", "_sector", F.transform(here, lambda s: s["edge"]).alias("edges"))


def _cell(v: Column, size: Column) -> Column:
    return F.floor(v / size).cast("bigint")


def _grid_level(cell_size: float) -> Column:
    """How often ``cell_size`` is doubled until a feature's box is at most ``BOX_CELLS`` cells wide and high."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    return F.greatest(F.lit(0), F.coalesce(F.ceil(F.log2(extent / (cell_size * BOX_CELLS))), F.lit(0))).cast("int")


def feature_cells(prepared: DataFrame, cell_size: float) -> DataFrame:
    """Grid cells covering each feature's box: (level, cx, cy, feature_idx, box, O, n_sectors)."""
    size = F.lit(cell_size) * F.pow(F.lit(2.0), "level")
    box = ("min_lon", "min_lat", "max_lon", "max_lat", "ox", "oy", "n_sectors")
    return (
        prepared.select("feature_idx", *box, _grid_level(cell_size).alias("level"))
        .select(
            "feature_idx", *box, "level",
            F.explode(F.sequence(_cell(F.col("min_lon"), size), _cell(F.col("max_lon"), size))).alias("cx"),
            F.sequence(_cell(F.col("min_lat"), size), _cell(F.col("max_lat"), size)).alias("_cys"),
        )
        .select("level", "cx", F.explode("_cys").alias("cy"), "feature_idx", *box)
    )


def valid_point(lon: Column, lat: Column) -> Column:
    """Coordinates that can be located: both present and neither NaN."""
    return lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)


@dataclass(frozen=True)
class FeatureIndex:
    """Prepared features plus the join strategy chosen from their measured size."""

    prepared: DataFrame
    cells: DataFrame
    sectors: DataFrame
    cell_size: float
    levels: tuple[int, ...]
    broadcast_cells: bool
    broadcast_features: bool

    def sectors_side(self) -> DataFrame:
        return F.broadcast(self.sectors) if self.broadcast_features else self.sectors

    def cells_side(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast_cells else self.cells


def build_index(
    features: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> FeatureIndex:
    """Prepare features and decide, from their measured size, what to broadcast.

    One small aggregate over the feature table measures sectors, their edges and
    grid cells, and finds the grid levels in use. A feature has at most
    about ``BOX_CELLS`` squared cells, however large its box. A side is
    broadcast only when its estimated size is within ``broadcast_limit``.
    """
    if cell_size <= 0:
        raise ValueError("cell_size must be positive")
    prepared = prepare_features(features)
    level = _grid_level(cell_size)
    size = F.lit(cell_size) * F.pow(F.lit(2.0), level)
    wide = (F.col("max_lon") - F.col("min_lon")) / size + 2
    high = (F.col("max_lat") - F.col("min_lat")) / size + 2
    spanned = F.aggregate(
        "edges",
        F.lit(0).cast("bigint"),
        lambda n, e: n + F.coalesce(_last_sector(e) - _first_sector(e) + 1, F.lit(1)).cast("bigint"),
    )
    stats = prepared.agg(
        F.coalesce(F.sum("n_sectors"), F.lit(0)).alias("all_sectors"),
        F.coalesce(F.sum(spanned), F.lit(0)).alias("n_edges"),
        F.coalesce(F.sum(wide * high), F.lit(0.0)).alias("n_cells"),
        F.collect_set(level).alias("levels"),  # a few: each level doubles the cells
    ).first()
    feature_bytes = stats["all_sectors"] * _FEATURE_BYTES + stats["n_edges"] * _EDGE_BYTES
    return FeatureIndex(
        prepared=prepared,
        cells=feature_cells(prepared, cell_size),
        sectors=feature_sectors(prepared),
        cell_size=cell_size,
        levels=tuple(sorted(stats["levels"])) or (0,),
        broadcast_cells=stats["n_cells"] * _CELL_BYTES <= broadcast_limit,
        broadcast_features=feature_bytes <= broadcast_limit,
    )


def _in_box(px: Column, py: Column) -> Column:
    return (
        (px >= F.col("min_lon")) & (px <= F.col("max_lon")) & (py >= F.col("min_lat")) & (py <= F.col("max_lat"))
    )


def candidate_pairs(
    points: DataFrame,
    index: FeatureIndex,
    lon: str = "longitude",
    lat: str = "latitude",
    how: str = "inner",
) -> DataFrame:
    """Points joined to every feature whose box contains them, borders included.

    With ``how='left'`` a point is also kept, with null feature columns, for
    every grid level that has no candidate for it. The result carries the
    feature's O and the edges that the point's test segment can cross.
    """
    px, py = F.col(lon), F.col(lat)
    ok = valid_point(px, py)
    size = F.lit(index.cell_size) * F.pow(F.lit(2.0), "_level")
    keyed = points.withColumn("_level", F.explode(F.array(*map(F.lit, index.levels)))).withColumns(
        {"_cx": F.when(ok, _cell(px, size)), "_cy": F.when(ok, _cell(py, size))}
    )
    cells = index.cells_side()
    cond = (
        (keyed["_level"] == cells["level"]) & (keyed["_cx"] == cells["cx"]) & (keyed["_cy"] == cells["cy"]) & _in_box(px, py)
    )
    boxed = keyed.join(cells, cond, how).withColumn("_sector", _sector(px, py).cast("int")).drop(
        "_level", "_cx", "_cy", "level", "cx", "cy", "min_lon", "min_lat", "max_lon", "max_lat", "n_sectors"
    )
    return boxed.join(index.sectors_side(), ["feature_idx", "_sector"], how).drop("_sector")


def crossing_count(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Number of the candidate feature's edges crossed by the point's test segment."""
    px, py, ox, oy = F.col(lon), F.col(lat), F.col("ox"), F.col("oy")
    return F.aggregate(
        F.col("edges"),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.when(crosses(px, py, ox, oy, e["x1"], e["y1"], e["x2"], e["y2"]), 1).otherwise(0),
    )


def crossed_edges(lon: str = "longitude", lat: str = "latitude") -> Column:
    """The candidate feature's edges crossed by the point's test segment."""
    px, py, ox, oy = F.col(lon), F.col(lat), F.col("ox"), F.col("oy")
    return F.filter(F.col("edges"), lambda e: crosses(px, py, ox, oy, e["x1"], e["y1"], e["x2"], e["y2"]))


def segment_crossing_join(
    points: DataFrame, features: DataFrame, id_col: str = "id", lon: str = "longitude", lat: str = "latitude", **kw
) -> DataFrame:
    """One row per (point, candidate feature, crossed edge) with the edge's positions."""
    pairs = candidate_pairs(points.select(id_col, lon, lat), build_index(features, **kw), lon, lat)
    return pairs.select(id_col, "feature_idx", F.explode(crossed_edges(lon, lat)).alias("e")).select(
        id_col, "feature_idx", "e.polygon_idx", "e.ring_idx", "e.edge_idx"
    )


def boundary_crossing_counts(
    points: DataFrame, features: DataFrame, id_col: str = "id", lon: str = "longitude", lat: str = "latitude", **kw
) -> DataFrame:
    """One row per (point, candidate feature) with its number of crossed edges."""
    pairs = candidate_pairs(points.select(id_col, lon, lat), build_index(features, **kw), lon, lat)
    return pairs.select(id_col, "feature_idx", crossing_count(lon, lat).alias("n_crossings"))


def point_in_polygon_join(
    points: DataFrame, features: DataFrame, id_col: str = "id", lon: str = "longitude", lat: str = "latitude", **kw
) -> DataFrame:
    """Every (point id, feature_idx) where the feature contains the point."""
    pairs = candidate_pairs(points.select(id_col, lon, lat), build_index(features, **kw), lon, lat)
    return pairs.filter(crossing_count(lon, lat) % 2 == 1).select(id_col, "feature_idx")


def assigned_feature(
    points: DataFrame,
    index: FeatureIndex,
    id_col: str = "id",
    lon: str = "longitude",
    lat: str = "latitude",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per point: the largest containing ``feature_idx``, null if none.

    Points must be unique on ``id_col``. Candidates are found with a left
    join, so points outside every feature stay; the per-point maximum is a
    hash aggregate on the point key, which needs no extra shuffle when the
    points are already partitioned by it (as current listings are).
    """
    cols = [id_col, lon, lat, *[c for c in keep if c not in (id_col, lon, lat)]]
    pairs = candidate_pairs(points.select(*cols), index, lon, lat, how="left")
    inside = F.when(F.col("edges").isNotNull() & (crossing_count(lon, lat) % 2 == 1), F.col("feature_idx"))
    return pairs.groupBy(*cols).agg(F.max(inside).alias("feature_idx"))


def assign_neighbourhood(
    points: DataFrame,
    features: DataFrame,
    id_col: str = "id",
    lon: str = "longitude",
    lat: str = "latitude",
    keep: tuple[str, ...] = (),
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Each point with its winning feature: the containing one latest in file order.

    Adds feature_idx, neighbourhood and neighbourhood_group, all null for a
    point no feature contains (null or NaN coordinates included).
    """
    index = build_index(features, cell_size=cell_size, broadcast_limit=broadcast_limit)
    assigned = assigned_feature(points, index, id_col, lon, lat, keep)
    names = index.prepared.select("feature_idx", "neighbourhood", "neighbourhood_group")
    names = F.broadcast(names) if index.broadcast_features else names
    return assigned.join(names, "feature_idx", "left")
