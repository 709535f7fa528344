"""Neighbourhood assignment of current listings and the analyses built on it.

Listings are located with the distributed point-in-polygon join of
:mod:`staylens.operators.spatial`; the winning feature is the containing one
latest in file order. Analyses group by the neighbourhood *name*, so
features that share a name merge, and unassigned listings form the group
''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import amenity_tokens, booked, money, month_start, percent, ratio, set_text
from staylens.operators import spatial
from staylens.operators.overlaps import overlapping_features
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, money_sql
from staylens.sources.sinks import write_csv, write_table
from staylens.sources.tables import read_calendar, read_labels, read_neighbourhoods


def assigned_listings(spark: SparkSession, base: str, keep: tuple[str, ...] = (), **kw) -> DataFrame:
    """Current listings with their assigned feature, name and group (null when none)."""
    current = load_current(spark, base)
    return spatial.assign_neighbourhood(current, read_neighbourhoods(spark, base), keep=keep, **kw)


def _name_or_blank(c: str = "neighbourhood") -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def polygon_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every boundary edge of every feature, rings closed."""
    return spatial.polygon_edges(read_neighbourhoods(spark, base))


def polygon_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box of every feature."""
    return spatial.polygon_bounds(read_neighbourhoods(spark, base))


def neighbourhood_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood features whose areas overlap, which is why a listing can lie in two of them."""
    return overlapping_features(read_neighbourhoods(spark, base))


def segment_crossing_join(spark: SparkSession, base: str) -> DataFrame:
    """Each current listing's test segment paired with every edge it crosses, per candidate feature."""
    return spatial.segment_crossing_join(load_current(spark, base), read_neighbourhoods(spark, base))


def boundary_crossing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Crossed edges per current listing and candidate feature, zero included."""
    return spatial.boundary_crossing_counts(load_current(spark, base), read_neighbourhoods(spark, base))


def point_in_polygon_join(spark: SparkSession, base: str) -> DataFrame:
    """Every (listing, feature) where the feature contains the current listing."""
    return spatial.point_in_polygon_join(load_current(spark, base), read_neighbourhoods(spark, base))


def assign_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """One row per current listing with its assigned feature index, name and group."""
    return assigned_listings(spark, base).select(
        "id", "longitude", "latitude", "feature_idx", "neighbourhood", "neighbourhood_group"
    )


def neighbourhood_grid_assignment(spark: SparkSession, base: str, cell_size: float = spatial.DEFAULT_CELL_SIZE) -> DataFrame:
    """Winning feature per current listing through the grid-cell join; independent of ``cell_size``."""
    index = spatial.build_index(read_neighbourhoods(spark, base), cell_size=cell_size)
    return spatial.assigned_feature(load_current(spark, base), index).select("id", "feature_idx")


def write_assignments(spark: SparkSession, base: str, path: str) -> None:
    """Write the assignment table as Parquet."""
    write_table(assign_neighbourhood(spark, base), path)


def overlapping_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Current listings inside two or more features, with the winning one."""
    pairs = point_in_polygon_join(spark, base)
    return (
        pairs.groupBy("id")
        .agg(F.count("*").alias("n_features"), F.sort_array(F.collect_list("feature_idx")).alias("feature_idxs"))
        .filter(F.col("n_features") >= 2)
        .withColumn("winner", F.array_max("feature_idxs"))
    )


def unassigned_listings_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Per city: current listings, those in no feature, and their percentage."""
    a = assigned_listings(spark, base, keep=("city",))
    return (
        a.groupBy("city")
        .agg(F.count("*").alias("n_listings"), F.count_if(F.col("feature_idx").isNull()).alias("n_unassigned"))
        .withColumn("pct_unassigned", percent("n_unassigned", "n_listings"))
    )


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    """Label rows (repeats kept) joined to assigned current listings.

    Only labelled listings are located: a semi-join against the labels runs
    before the spatial join, which is the costly step per listing.
    """
    labels = read_labels(spark, base)
    current = load_current(spark, base)
    labelled = current.join(labels.select("listing_id"), current["id"] == labels["listing_id"], "left_semi")
    a = spatial.assign_neighbourhood(labelled, read_neighbourhoods(spark, base))
    return labels.join(a, labels["listing_id"] == a["id"]).drop(a["id"])


def join_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label rows, repeats kept, joined to current listings: listing id, label and coordinates."""
    current = load_current(spark, base).select("id", "longitude", "latitude")
    labels = read_labels(spark, base)
    return labels.join(current, labels["listing_id"] == current["id"]).select(
        "listing_id", "expected", "longitude", "latitude"
    )


def label_agrees(spark: SparkSession, base: str) -> DataFrame:
    """Labelled current listings with their assignment and whether the label names it or its group."""
    return _labelled(spark, base).select(
        "listing_id",
        "expected",
        _name_or_blank("neighbourhood").alias("neighbourhood"),
        _name_or_blank("neighbourhood_group").alias("neighbourhood_group"),
        F.coalesce(_agrees(), F.lit(False)).alias("agrees"),
    )


def join_on_location(spark: SparkSession, base: str) -> DataFrame:
    """Assign each distinct coordinate pair once, then attach the result to listings by exact coordinates.

    Listings that share a location (one building) are located once; the
    join back is an equi-join on (longitude, latitude) with distinct
    locations on one side, so no listing is repeated.
    """
    current = load_current(spark, base).select("id", "longitude", "latitude")
    located = current.filter(spatial.valid_point(F.col("longitude"), F.col("latitude")))
    places = located.select("longitude", "latitude").distinct().withColumn("_place", F.monotonically_increasing_id())
    names = spatial.assign_neighbourhood(places, read_neighbourhoods(spark, base), id_col="_place")
    names = names.select("longitude", "latitude", "neighbourhood", "neighbourhood_group")
    return located.join(names, ["longitude", "latitude"]).select(
        "id", "longitude", "latitude", "neighbourhood", "neighbourhood_group"
    )


def _agrees() -> F.Column:
    e = F.col("expected")
    return (e == _name_or_blank("neighbourhood")) | (e == _name_or_blank("neighbourhood_group"))


def neighbourhood_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled current listings whose label names the assigned neighbourhood or group."""
    agree = F.coalesce(_agrees(), F.lit(False))
    return (
        _labelled(spark, base)
        .agg(F.count("*").alias("n_total"), F.count_if(agree).alias("n_correct"))
        .withColumn("pct_correct", percent("n_correct", "n_total"))
    )


def neighbourhood_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Labelled current listings whose label matches neither assigned name nor group."""
    return (
        _labelled(spark, base)
        .filter(~F.coalesce(_agrees(), F.lit(False)))
        .select(
            "listing_id",
            "expected",
            _name_or_blank("neighbourhood").alias("neighbourhood"),
            _name_or_blank("neighbourhood_group").alias("neighbourhood_group"),
            "longitude",
            "latitude",
        )
    )


def label_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Counts of (expected label, assigned neighbourhood name) over labelled current listings."""
    return (
        _labelled(spark, base)
        .groupBy("expected", _name_or_blank("neighbourhood").alias("neighbourhood"))
        .agg(F.count("*").alias("n_rows"))
    )


def amenities_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct amenity tokens of each neighbourhood name's current listings.

    Tokens are first made distinct per (neighbourhood, token) with a
    map-side combine, so no group gathers raw listing rows; only the final,
    bounded set of distinct tokens is collected per name.
    """
    a = assigned_listings(spark, base, keep=("amenities",))
    named = a.select(_name_or_blank("neighbourhood").alias("neighbourhood"), amenity_tokens("amenities").alias("t"))
    pairs = named.select("neighbourhood", F.explode_outer("t").alias("amenity")).distinct()
    return (
        pairs.groupBy("neighbourhood")
        .agg(F.sort_array(F.collect_list("amenity")).alias("amenities"))
        .withColumn("amenities_text", set_text("amenities"))
    )


def write_amenities_by_neighbourhood(spark: SparkSession, base: str, path: str) -> None:
    """Write (neighbourhood, amenity set text) as a comma-separated folder."""
    write_csv(amenities_by_neighbourhood(spark, base).select("neighbourhood", "amenities_text"), path)


def neighbourhood_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Listings and price statistics per assigned neighbourhood name."""
    a = assigned_listings(spark, base, keep=("price",))
    price = money("price")
    return a.groupBy(_name_or_blank("neighbourhood").alias("neighbourhood")).agg(
        F.count("*").alias("n_listings"),
        F.count(price).alias("n_priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def neighbourhood_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Booked share of calendar days per assigned neighbourhood name."""
    a = assigned_listings(spark, base).select("id", _name_or_blank("neighbourhood").alias("neighbourhood"))
    days = (
        read_calendar(spark, base)
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("c"), F.count_if(booked("available")).alias("b"))
    )
    joined = a.join(days, a["id"] == days["listing_id"])
    return (
        joined.groupBy("neighbourhood")
        .agg(F.sum("c").cast("bigint").alias("calendar_days"), F.sum("b").cast("bigint").alias("booked_days"))
        .withColumn("occupancy", ratio("booked_days", "calendar_days"))
    )


def neighbourhood_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Booked share of calendar days per assigned neighbourhood name and week (starting Monday).

    Calendar rows are reduced per (listing, week) before meeting the
    assignment, so the join carries a handful of rows per listing.
    """
    a = assigned_listings(spark, base).select("id", _name_or_blank("neighbourhood").alias("neighbourhood"))
    cal = read_calendar(spark, base)
    week = F.date_sub(F.col("cal_date"), F.weekday("cal_date"))
    per_listing = cal.groupBy("listing_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(booked("available")).alias("b")
    )
    joined = a.join(per_listing, a["id"] == per_listing["listing_id"])
    return (
        joined.groupBy("neighbourhood", "week")
        .agg(F.sum("c").cast("bigint").alias("calendar_days"), F.sum("b").cast("bigint").alias("booked_days"))
        .withColumn("occupancy", ratio("booked_days", "calendar_days"))
    )


def neighbourhood_calendar_price(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Nightly calendar prices per assigned neighbourhood name and month.

    Reports priced days, the mean and an approximate median (an actual
    price whose rank is within n / accuracy of the exact median). The
    quantile sketch merges partially, so the month's rows of a large
    neighbourhood never meet in one task.
    """
    a = assigned_listings(spark, base).select("id", _name_or_blank("neighbourhood").alias("neighbourhood"))
    cal = read_calendar(spark, base).select("listing_id", month_start("cal_date").alias("month"), money("price").alias("p"))
    priced = cal.filter(F.col("p").isNotNull())
    joined = a.join(priced, a["id"] == priced["listing_id"])
    return joined.groupBy("neighbourhood", "month").agg(
        F.count("*").alias("n_priced_days"),
        F.avg("p").alias("avg_price"),
        F.percentile_approx("p", 0.5, accuracy).alias("median_price"),
    )


def room_type_mix_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Current listings per assigned neighbourhood name and room type."""
    a = assigned_listings(spark, base, keep=("room_type",))
    return a.groupBy(_name_or_blank("neighbourhood").alias("neighbourhood"), "room_type").agg(
        F.count("*").alias("n_listings")
    )


# DuckDB reference SQL over the raw tables, registered as views by name. The
# containment reference tests every listing against every edge of every
# feature, without the box or grid pruning of the Spark plan.
EDGES_SQL = """
polys AS (SELECT feature_idx, coordinates, unnest(range(len(coordinates))) AS pi FROM neighbourhoods),
rings AS (SELECT feature_idx, pi, coordinates[pi + 1] AS poly, unnest(range(len(coordinates[pi + 1]))) AS ri FROM polys),
verts AS (SELECT feature_idx, pi, ri, poly[ri + 1] AS ring, unnest(range(len(poly[ri + 1]))) AS vi FROM rings),
edges AS (
  SELECT feature_idx, CAST(pi AS INTEGER) AS polygon_idx, CAST(ri AS INTEGER) AS ring_idx, CAST(vi AS INTEGER) AS edge_idx,
         ring[vi + 1][1] AS x1, ring[vi + 1][2] AS y1,
         ring[(vi + 1) % len(ring) + 1][1] AS x2, ring[(vi + 1) % len(ring) + 1][2] AS y2
  FROM verts
),
bounds AS (
  SELECT feature_idx, min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
  FROM edges GROUP BY feature_idx
)"""

_SIDE = "(({ax}) - ({bx})) * (({py}) - ({ay})) - (({ay}) - ({by})) * (({px}) - ({ax})) >= 0"


def _side_sql(a, b, p):
    return _SIDE.format(ax=a[0], ay=a[1], bx=b[0], by=b[1], px=p[0], py=p[1])


_P = ("p.longitude", "p.latitude")
_O = ("b.max_lon + 0.01", "b.max_lat + 0.01")
_A = ("e.x1", "e.y1")
_B = ("e.x2", "e.y2")
CROSSES_SQL = (
    f"(({_side_sql(_P, _O, _A)}) <> ({_side_sql(_P, _O, _B)})) AND (({_side_sql(_A, _B, _P)}) <> ({_side_sql(_A, _B, _O)}))"
)

_POINTS_SQL = f"""{CURRENT_LISTINGS_SQL},
{EDGES_SQL},
pts AS (SELECT id, longitude, latitude FROM cur WHERE longitude IS NOT NULL AND latitude IS NOT NULL
        AND NOT isnan(longitude) AND NOT isnan(latitude))"""

CONTAINS_SQL = f"""WITH {_POINTS_SQL},
counts AS (
  SELECT p.id, b.feature_idx, count(*) FILTER (WHERE {CROSSES_SQL}) AS n
  FROM pts p CROSS JOIN bounds b JOIN edges e ON e.feature_idx = b.feature_idx
  GROUP BY p.id, b.feature_idx
),
inside AS (SELECT id, feature_idx FROM counts WHERE n % 2 = 1),
win AS (SELECT id AS wid, max(feature_idx) AS wfeature FROM inside GROUP BY id),
assigned AS (
  SELECT c.*, w.wfeature AS feature_idx, n.neighbourhood AS a_name, n.neighbourhood_group AS a_group
  FROM cur c LEFT JOIN win w ON c.id = w.wid LEFT JOIN neighbourhoods n ON n.feature_idx = w.wfeature
)"""

POLYGON_EDGES_SQL = f"""WITH {EDGES_SQL}
SELECT feature_idx, polygon_idx, ring_idx, edge_idx, x1, y1, x2, y2 FROM edges"""

POLYGON_BOUNDS_SQL = f"""WITH {EDGES_SQL}
SELECT feature_idx, min_lon, min_lat, max_lon, max_lat FROM bounds"""

_CANDIDATES_SQL = f"""WITH {_POINTS_SQL},
cand AS (
  SELECT p.id, p.longitude, p.latitude, b.* FROM pts p JOIN bounds b
  ON p.longitude BETWEEN b.min_lon AND b.max_lon AND p.latitude BETWEEN b.min_lat AND b.max_lat
)"""

SEGMENT_CROSSING_JOIN_SQL = f"""{_CANDIDATES_SQL}
SELECT p.id, p.feature_idx, e.polygon_idx, e.ring_idx, e.edge_idx
FROM cand p JOIN edges e ON e.feature_idx = p.feature_idx JOIN bounds b ON b.feature_idx = p.feature_idx
WHERE {CROSSES_SQL}"""

BOUNDARY_CROSSING_COUNTS_SQL = f"""{_CANDIDATES_SQL}
SELECT p.id, p.feature_idx, count(*) FILTER (WHERE {CROSSES_SQL}) AS n_crossings
FROM cand p JOIN edges e ON e.feature_idx = p.feature_idx JOIN bounds b ON b.feature_idx = p.feature_idx
GROUP BY p.id, p.feature_idx"""

POINT_IN_POLYGON_JOIN_SQL = f"""{CONTAINS_SQL}
SELECT id, feature_idx FROM inside"""

ASSIGN_NEIGHBOURHOOD_SQL = f"""{CONTAINS_SQL}
SELECT id, longitude, latitude, feature_idx, a_name AS neighbourhood, a_group AS neighbourhood_group FROM assigned"""

NEIGHBOURHOOD_GRID_ASSIGNMENT_SQL = f"""{CONTAINS_SQL}
SELECT id, feature_idx FROM assigned"""

OVERLAPPING_ASSIGNMENTS_SQL = f"""{CONTAINS_SQL}
SELECT id, count(*) AS n_features, list_sort(list(feature_idx)) AS feature_idxs, max(feature_idx) AS winner
FROM inside GROUP BY id HAVING count(*) >= 2"""

UNASSIGNED_LISTINGS_BY_CITY_SQL = f"""{CONTAINS_SQL}
SELECT city, count(*) AS n_listings, count(*) FILTER (WHERE feature_idx IS NULL) AS n_unassigned,
       100.0 * count(*) FILTER (WHERE feature_idx IS NULL) / count(*) AS pct_unassigned
FROM assigned GROUP BY city"""

_LABELLED_SQL = f"""{CONTAINS_SQL},
lab AS (SELECT l.listing_id, l.expected, a.* FROM neighbourhood_labels l JOIN assigned a ON l.listing_id = a.id),
judged AS (SELECT *, COALESCE(expected = COALESCE(a_name, '') OR expected = COALESCE(a_group, ''), false) AS agrees FROM lab)"""

NEIGHBOURHOOD_AGREEMENT_SQL = f"""{_LABELLED_SQL}
SELECT count(*) AS n_total, count(*) FILTER (WHERE agrees) AS n_correct,
       100.0 * count(*) FILTER (WHERE agrees) / NULLIF(count(*), 0) AS pct_correct FROM judged"""

NEIGHBOURHOOD_MISMATCHES_SQL = f"""{_LABELLED_SQL}
SELECT listing_id, expected, COALESCE(a_name, '') AS neighbourhood, COALESCE(a_group, '') AS neighbourhood_group,
       longitude, latitude
FROM judged WHERE NOT agrees"""

JOIN_LABELS_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT l.listing_id, l.expected, c.longitude, c.latitude FROM neighbourhood_labels l JOIN cur c ON l.listing_id = c.id"""

LABEL_AGREES_SQL = f"""{_LABELLED_SQL}
SELECT listing_id, expected, COALESCE(a_name, '') AS neighbourhood, COALESCE(a_group, '') AS neighbourhood_group, agrees
FROM judged"""

JOIN_ON_LOCATION_SQL = f"""{CONTAINS_SQL}
SELECT id, longitude, latitude, a_name AS neighbourhood, a_group AS neighbourhood_group FROM assigned
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)"""

LABEL_CONFUSION_SQL = f"""{_LABELLED_SQL}
SELECT expected, COALESCE(a_name, '') AS neighbourhood, count(*) AS n_rows FROM judged GROUP BY 1, 2"""

AMENITIES_BY_NEIGHBOURHOOD_SQL = f"""{CONTAINS_SQL},
toks AS (
  SELECT COALESCE(a_name, '') AS neighbourhood,
         unnest(COALESCE(list_filter(string_split(regexp_replace(amenities, '[{{}}"]', '', 'g'), ','), lambda x: x <> ''),
                         []::VARCHAR[])) AS amenity
  FROM assigned
),
names AS (SELECT DISTINCT COALESCE(a_name, '') AS neighbourhood FROM assigned),
sets AS (SELECT neighbourhood, list_sort(list(DISTINCT amenity COLLATE "C")) AS amenities FROM toks GROUP BY 1)
SELECT n.neighbourhood, COALESCE(s.amenities, []::VARCHAR[]) AS amenities,
       '{{' || array_to_string(COALESCE(s.amenities, []::VARCHAR[]), ',') || '}}' AS amenities_text
FROM names n LEFT JOIN sets s USING (neighbourhood)"""

NEIGHBOURHOOD_PRICE_STATS_SQL = f"""{CONTAINS_SQL}
SELECT COALESCE(a_name, '') AS neighbourhood, count(*) AS n_listings, count({money_sql('price')}) AS n_priced,
       avg({money_sql('price')}) AS avg_price, min({money_sql('price')}) AS min_price, max({money_sql('price')}) AS max_price
FROM assigned GROUP BY 1"""

NEIGHBOURHOOD_OCCUPANCY_SQL = f"""{CONTAINS_SQL}
SELECT COALESCE(a_name, '') AS neighbourhood, count(*) AS calendar_days,
       count(*) FILTER (WHERE available = 'f') AS booked_days,
       count(*) FILTER (WHERE available = 'f') / count(*) AS occupancy
FROM assigned a JOIN calendar c ON c.listing_id = a.id GROUP BY 1"""

NEIGHBOURHOOD_SEASONALITY_SQL = f"""{CONTAINS_SQL}
SELECT COALESCE(a_name, '') AS neighbourhood, CAST(date_trunc('week', c.cal_date) AS DATE) AS week,
       count(*) AS calendar_days, count(*) FILTER (WHERE available = 'f') AS booked_days,
       count(*) FILTER (WHERE available = 'f') / count(*) AS occupancy
FROM assigned a JOIN calendar c ON c.listing_id = a.id GROUP BY 1, 2"""

ROOM_TYPE_MIX_BY_NEIGHBOURHOOD_SQL = f"""{CONTAINS_SQL}
SELECT COALESCE(a_name, '') AS neighbourhood, room_type, count(*) AS n_listings FROM assigned GROUP BY 1, 2"""
