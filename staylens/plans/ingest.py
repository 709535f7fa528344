"""Loading raw deliveries into typed tables, and keeping listing state over time.

Each job has a pure part, a function of the raw tables that returns the
typed result, and a run part that writes it (and its quarantine or report)
under a folder given by the caller. Upserting jobs add a batch to their
table, which merges when read (see :mod:`staylens.operators.tables`), so a
rerun or a restart after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import amenity_tokens, booked, integer, money, number, utc_date
from staylens.operators import tables
from staylens.plans.common import money_sql
from staylens.sources.tables import read_calendar, read_labels, read_listings, read_neighbourhoods, read_reviews

# Deliveries ingested more than this many days after the review day count as late.
LATE_AFTER_DAYS = 7

def _typed_listings(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "scraped_at",
        "host_id",
        "host_name",
        number("host_listings_count").alias("host_listings_count"),
        "name",
        "city",
        "latitude",
        "longitude",
        "room_type",
        integer("accommodates").alias("accommodates"),
        amenity_tokens("amenities").alias("amenities"),
        money("price").alias("price"),
        F.col("price").alias("price_raw"),
        number("reviews_per_month").alias("reviews_per_month"),
        "picture_url",
    )


def project_typed(spark: SparkSession, base: str) -> DataFrame:
    """Every listings row as delivered, with numbers, flags and amenity tokens typed."""
    return _typed_listings(read_listings(spark, base))


def listing_rejection(price_raw: str = "price", lat: str = "latitude", lon: str = "longitude") -> F.Column:
    """Why a listing row fails validation, or null when it passes."""
    p = F.col(price_raw)
    bad_price = p.isNotNull() & (p != "") & money(p).isNull()
    return (
        F.when(bad_price, F.lit("unreadable price"))
        .when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing coordinates"))
        .when((F.col(lat) == 0.0) & (F.col(lon) == 0.0), F.lit("zero coordinates"))
    )


def checked_listings(raw: DataFrame) -> DataFrame:
    """Distinct listing snapshots, typed, with a ``rejection`` reason (null when valid).

    Rows equal in (id, scraped_at) are repeated deliveries of one identical
    row, so a distinct over all columns keeps one of each.
    """
    return _typed_listings(raw.distinct()).withColumn("rejection", listing_rejection("price_raw"))


def ingest_listings(spark: SparkSession, base: str) -> DataFrame:
    """Typed listing snapshots, one per (id, scraped_at), invalid rows left out."""
    return checked_listings(read_listings(spark, base)).filter(F.col("rejection").isNull()).drop("rejection")


def run_ingest_listings(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write typed snapshots and quarantined rows; return counts read, written, quarantined, repeated."""
    raw = read_listings(spark, base)
    checked = checked_listings(raw).cache()
    try:
        checked.filter(F.col("rejection").isNull()).drop("rejection").write.mode("overwrite").parquet(
            os.path.join(out_dir, "listings")
        )
        checked.filter(F.col("rejection").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        c = checked.agg(F.count("*").alias("n"), F.count_if(F.col("rejection").isNotNull()).alias("q")).first()
        n_read = raw.count()
    finally:
        checked.unpersist()
    return {"read": n_read, "written": c["n"] - c["q"], "quarantined": c["q"], "repeated": n_read - c["n"]}


# ---------------------------------------------------------------- current listings

STATE_FIELDS = ("scraped_at", "host_id", "city", "room_type", "price", "latitude", "longitude")


def _latest_state(df: DataFrame, times: F.Column) -> DataFrame:
    latest = F.max_by(F.struct(*STATE_FIELDS), "scraped_at").alias("s")
    return df.groupBy("id").agg(latest, times.alias("scrape_times")).select(
        "id", *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS], "scrape_times"
    )


def listing_state(listings: DataFrame) -> DataFrame:
    """Per id: its latest snapshot's fields plus the set of its scrape times.

    One grouped aggregation with map-side partial aggregation does both, so
    the snapshots are shuffled once. Rows tied on (id, scraped_at) are
    identical, so the latest is well defined. The state of a set of
    snapshots is the same whatever order or batches they arrive in, which
    makes merging idempotent.
    """
    typed = listings.select("id", *[money("price").alias("price") if c == "price" else c for c in STATE_FIELDS])
    return _latest_state(typed, F.collect_set("scraped_at"))


def merge_states(batches: DataFrame) -> DataFrame:
    """Keep, per id, the newest snapshot and the scrape times of all batches."""
    return _latest_state(batches, F.array_distinct(F.flatten(F.collect_list("scrape_times"))))


def finish_state(state: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Current-listings table from a state: first scrape, scrape count and active flag.

    The last scrape day is the latest day of ``snapshots`` when given (a scan
    of one column), else of the state itself; both hold the same latest day.
    """
    source = state if snapshots is None else snapshots
    last_day = source.agg(F.max(utc_date("scraped_at"))).scalar()
    return state.select(
        "id",
        "scraped_at",
        F.array_min("scrape_times").alias("first_scraped_at"),
        F.size("scrape_times").cast("bigint").alias("n_scrapes"),
        (utc_date("scraped_at") == last_day).alias("active"),
        "host_id",
        "city",
        "room_type",
        "price",
        "latitude",
        "longitude",
    )


def current_listings(spark: SparkSession, base: str) -> DataFrame:
    """The current-listings table: the latest known state of every listing id."""
    listings = read_listings(spark, base)
    return finish_state(listing_state(listings), listings)


def upsert_current_listings(spark: SparkSession, batch: DataFrame, table_root: str) -> int:
    """Merge a batch of raw listing snapshots into the current-listings state table.

    Newer scraped_at wins per id; rerunning a batch leaves the content
    unchanged. Returns the batch's number. Read the table with
    :func:`read_current_listings`.
    """
    return tables.write_batch(spark, table_root, listing_state(batch), merge_states)


def read_current_listings(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-listings table as of its last committed batch."""
    state = tables.read_merged(spark, table_root, merge_states)
    if state is None:
        raise FileNotFoundError(f"no committed batch under {table_root}")
    return finish_state(state)


# ---------------------------------------------------------------- calendar

def typed_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar rows, repeats kept, with booked flag, parsed price and known_listing."""
    ids = listings.select(F.col("id").alias("_id")).distinct()
    return calendar.join(ids, calendar["listing_id"] == ids["_id"], "left").select(
        "listing_id",
        "cal_date",
        booked("available").alias("booked"),
        money("price").alias("price"),
        "minimum_nights",
        F.col("_id").isNotNull().alias("known_listing"),
        F.col("available").alias("_available"),
    )


def ingest_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Typed calendar: one row per input row with booked flag, price and known_listing."""
    return typed_calendar(read_calendar(spark, base), read_listings(spark, base)).drop("_available")


def run_ingest_calendar(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write the typed calendar; report rows with an unknown flag or an unknown listing."""
    typed = typed_calendar(read_calendar(spark, base), read_listings(spark, base))
    typed.drop("_available").write.mode("overwrite").parquet(os.path.join(out_dir, "calendar"))
    written = spark.read.parquet(os.path.join(out_dir, "calendar"))
    flags = read_calendar(spark, base).agg(
        F.count_if(~F.coalesce(F.col("available").isin("t", "f"), F.lit(False))).alias("odd_flag")
    ).first()
    c = written.agg(F.count("*").alias("n"), F.count_if(~F.col("known_listing")).alias("unknown")).first()
    return {"written": c["n"], "odd_flag": flags["odd_flag"], "unknown_listing": c["unknown"]}


# ---------------------------------------------------------------- reviews

REVIEW_CONTENT = ("review_id", "listing_id", "review_date", "reviewer_id", "reviewer_name", "comments")


def collapse_deliveries(reviews: DataFrame) -> DataFrame:
    """One row per review id: its first delivery's content, first arrival and delivery count.

    A window per review id (a near-unique key, so the shuffle is balanced)
    numbers deliveries by arrival and counts them.
    """
    w = Window.partitionBy("review_id").orderBy("ingested_at")
    return (
        reviews.withColumn("_rn", F.row_number().over(w))
        .withColumn("n_deliveries", F.count(F.lit(1)).over(Window.partitionBy("review_id")))
        .filter(F.col("_rn") == 1)
        .select(*REVIEW_CONTENT, F.col("ingested_at").alias("first_ingested_at"), "n_deliveries")
    )


def ingest_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reviews with first arrival time and delivery count."""
    return collapse_deliveries(read_reviews(spark, base))


def append_reviews(spark: SparkSession, batch: DataFrame, table_path: str) -> dict[str, int]:
    """Append the batch's review ids that the table does not hold yet.

    New ids are found with an anti-join against the table, so a rerun of a
    batch, or a restart after a stop at any point, adds no id twice; the
    append itself is committed by Spark as a whole or not at all. Delivery
    counts go to an append-only table beside it, marked with the batch's
    content, and ``read_review_table`` adds them up. Returns counts of
    appended ids, re-delivered rows and late rows.
    """
    late = F.unix_micros("ingested_at") > (F.unix_date("review_date").cast("bigint") + LATE_AFTER_DAYS) * 86_400_000_000
    content = F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))
    stats = batch.agg(F.count("*").alias("rows"), F.count_if(late).alias("late"), content.alias("content")).first()
    collapsed = collapse_deliveries(batch)
    mark = F.lit(f"{stats['rows']}:{stats['content']}").alias("batch")
    collapsed.select(mark, "review_id", "n_deliveries").write.mode("append").parquet(_deliveries_path(table_path))
    existing = _read_if_exists(spark, table_path)
    before = 0 if existing is None else existing.count()
    tables.append_new_keys(spark, collapsed.drop("n_deliveries"), table_path, "review_id")
    appended = spark.read.parquet(table_path).count() - before
    return {"appended": appended, "redelivered": stats["rows"] - appended, "late": stats["late"]}


def read_review_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The reviews that ``append_reviews`` has stored, each with its deliveries over all batches.

    A batch that was run again left the same rows again, which count once.
    """
    deliveries = spark.read.parquet(_deliveries_path(table_path)).distinct()
    counts = deliveries.groupBy("review_id").agg(F.sum("n_deliveries").alias("n_deliveries"))
    return spark.read.parquet(table_path).drop("id_range").join(counts, "review_id")


def _deliveries_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}-deliveries"


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return spark.read.parquet(path)


# ---------------------------------------------------------------- labels and features

def ingest_neighbourhood_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (listing_id, expected) labels with a flag for listings labelled differently."""
    pairs = read_labels(spark, base).select("listing_id", "expected").distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy("listing_id"))
    return pairs.withColumn("conflicting", n > 1)


def run_ingest_neighbourhood_labels(spark: SparkSession, base: str, path: str) -> dict[str, int]:
    """Write the label table; return its rows and the listings with conflicting labels."""
    labels = ingest_neighbourhood_labels(spark, base)
    labels.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    c = written.agg(
        F.count("*").alias("rows"), F.count_distinct(F.when(F.col("conflicting"), F.col("listing_id"))).alias("conflicting")
    ).first()
    return {"rows": c["rows"], "conflicting_listings": c["conflicting"]}


def feature_shapes(features: DataFrame) -> DataFrame:
    """Per feature: polygon, ring, vertex and open-ring counts and validity."""
    rings = F.flatten(F.col("coordinates"))

    def open_ring(r):
        return F.when(F.size(r) > 0, F.get(r, 0) != F.get(r, F.size(r) - 1)).otherwise(F.lit(False))

    return features.select(
        "feature_idx",
        "neighbourhood",
        "neighbourhood_group",
        F.size("coordinates").cast("int").alias("n_polygons"),
        F.size(rings).cast("int").alias("n_rings"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("n_vertices"),
        F.size(F.filter(rings, open_ring)).cast("int").alias("n_open_rings"),
        (
            (F.col("geometry_type") == "MultiPolygon")
            & F.coalesce(F.forall(rings, lambda r: F.size(r) >= 3), F.lit(False))
        ).alias("valid"),
        "coordinates",
    )


def ingest_neighbourhoods(spark: SparkSession, base: str) -> DataFrame:
    """Feature table in file order with shape counts and a validity flag."""
    return feature_shapes(read_neighbourhoods(spark, base)).drop("coordinates")


def run_ingest_neighbourhoods(spark: SparkSession, base: str, path: str) -> int:
    """Write the feature table with its coordinates; fail if any feature is invalid."""
    shapes = feature_shapes(read_neighbourhoods(spark, base))
    bad = shapes.filter(~F.col("valid")).select("feature_idx")
    if n_bad := bad.count():
        first = [r["feature_idx"] for r in bad.orderBy("feature_idx").limit(20).collect()]
        raise ValueError(f"{n_bad} invalid neighbourhood features, the first being {first}")
    shapes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


# ---------------------------------------------------------------- changes and history

def scrape_days(listings: DataFrame) -> DataFrame:
    """The distinct UTC scrape days numbered in order: (day, k, next_day).

    One row per scrape, so the ordering window runs over a small table.
    """
    days = listings.select(utc_date("scraped_at").alias("day")).distinct()
    w = Window.orderBy("day")
    return days.select("day", (F.row_number().over(w) - 1).alias("k"), F.lead("day").over(w).alias("next_day"))


def changes(listings: DataFrame) -> DataFrame:
    """Listings new, removed or repriced between consecutive scrape days.

    All work per listing happens in one window partitioned by id (bounded by
    the number of scrapes): the last snapshot of each day gives the day's
    price, and the previous and next days the listing was present on
    decide what changed. A row on scrape k yields 'new' when the listing was
    absent on k-1 and 'price' when its price text differs from k-1 (null
    equal to null); it yields 'removed' on k+1 when absent there.
    """
    days = scrape_days(listings)
    last_k = days.agg(F.max("k")).scalar()
    snaps = listings.select("id", "scraped_at", "price", utc_date("scraped_at").alias("day")).join(
        F.broadcast(days), "day"  # one row per scrape day
    )
    by_id = Window.partitionBy("id").orderBy("day", "scraped_at")
    daily = snaps.withColumn("_next_in_id", F.lead("day").over(by_id)).filter(
        F.col("_next_in_id").isNull() | (F.col("_next_in_id") != F.col("day"))
    )
    by_day = Window.partitionBy("id").orderBy("k")
    marked = (
        daily.withColumn("prev_k", F.lag("k").over(by_day))
        .withColumn("prev_price", F.lag("price").over(by_day))
        .withColumn("following_k", F.lead("k").over(by_day))
    )
    k = F.col("k")
    appeared = (k > 0) & (F.col("prev_k").isNull() | (F.col("prev_k") < k - 1))
    repriced = (F.col("prev_k") == k - 1) & ~F.col("price").eqNullSafe(F.col("prev_price"))
    removed = (k < last_k) & (F.col("following_k").isNull() | (F.col("following_k") > k + 1))
    null_text = F.lit(None).cast("string")

    def event(when: F.Column, day: str, change: str, old: F.Column, new: F.Column) -> F.Column:
        return F.when(
            when,
            F.struct(
                F.col(day).alias("scrape_day"),
                F.lit(change).alias("change"),
                old.alias("old_price"),
                new.alias("new_price"),
            ),
        )

    events = F.array_compact(
        F.array(
            event(appeared, "day", "new", null_text, F.col("price")),
            event(repriced, "day", "price", F.col("prev_price"), F.col("price")),
            event(removed, "next_day", "removed", F.col("price"), null_text),
        )
    )
    return marked.select("id", F.explode(events).alias("e")).select(
        "id", "e.scrape_day", "e.change", "e.old_price", "e.new_price"
    )


def listing_changes(spark: SparkSession, base: str) -> DataFrame:
    """Listings that appeared, disappeared or changed price between consecutive scrapes."""
    return changes(read_listings(spark, base))


def price_runs(points: DataFrame) -> DataFrame:
    """Runs of equal price text per id from distinct (id, scraped_at, price) points.

    A run starts where the price text differs (null-safe) from the previous
    snapshot; valid_to is the next run's start. Windows are per id, so one
    shuffle on id does all the work.
    """
    w = Window.partitionBy("id").orderBy("scraped_at")
    starts = points.withColumn("_prev", F.lag("price").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    starts = starts.filter(F.col("_first") | ~F.col("price").eqNullSafe(F.col("_prev")))
    return starts.select(
        "id",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(w).alias("valid_to"),
        F.col("price").alias("price_raw"),
        money("price").alias("price"),
    )


def _price_points(listings: DataFrame) -> DataFrame:
    return listings.select("id", "scraped_at", "price").distinct()


def listing_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Price history per listing: one row per unbroken run of equal price text."""
    return price_runs(_price_points(read_listings(spark, base)))


def merge_price_history(spark: SparkSession, batch: DataFrame, store_root: str) -> int:
    """Merge a batch of listing snapshots into the price history store.

    The store keeps every distinct (id, scraped_at, price) point, so a
    snapshot arriving out of order still splits the right run; the history
    is recomputed from the points. Rerunning a batch leaves both unchanged.
    Returns the batch's number; read it with :func:`read_price_history`.
    """
    return tables.write_batch(spark, store_root, _price_points(batch), _price_points)


def read_price_history(spark: SparkSession, store_root: str) -> DataFrame:
    """Price history as of the store's last committed batch."""
    points = tables.read_merged(spark, store_root, _price_points)
    if points is None:
        raise FileNotFoundError(f"no committed batch under {store_root}")
    return price_runs(points)


# DuckDB reference SQL over the raw tables, registered as views by name.
INGEST_LISTINGS_SQL = f"""SELECT DISTINCT id, scraped_at, host_id, host_name,
  TRY_CAST(host_listings_count AS DOUBLE) AS host_listings_count, name, city, latitude, longitude, room_type,
  TRY_CAST(accommodates AS INTEGER) AS accommodates,
  COALESCE(list_filter(string_split(regexp_replace(amenities, '[{{}}"]', '', 'g'), ','), lambda x: x <> ''), []::VARCHAR[]) AS amenities,
  {money_sql('price')} AS price, price AS price_raw, TRY_CAST(reviews_per_month AS DOUBLE) AS reviews_per_month, picture_url
FROM listings
WHERE NOT (price IS NOT NULL AND price <> '' AND {money_sql('price')} IS NULL)
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"""

PROJECT_TYPED_SQL = f"""SELECT id, scraped_at, host_id, host_name,
  TRY_CAST(host_listings_count AS DOUBLE) AS host_listings_count, name, city, latitude, longitude, room_type,
  TRY_CAST(accommodates AS INTEGER) AS accommodates,
  COALESCE(list_filter(string_split(regexp_replace(amenities, '[{{}}"]', '', 'g'), ','), lambda x: x <> ''), []::VARCHAR[]) AS amenities,
  {money_sql('price')} AS price, price AS price_raw, TRY_CAST(reviews_per_month AS DOUBLE) AS reviews_per_month, picture_url
FROM listings"""

CURRENT_LISTINGS_TABLE_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn,
         min(scraped_at) OVER (PARTITION BY id) AS first_scraped_at,
         count(DISTINCT scraped_at) OVER (PARTITION BY id) AS n_scrapes
  FROM listings
)
SELECT id, scraped_at, first_scraped_at, n_scrapes,
       CAST(timezone('UTC', scraped_at) AS DATE) = (SELECT max(CAST(timezone('UTC', scraped_at) AS DATE)) FROM listings) AS active,
       host_id, city, room_type, {money_sql('price')} AS price, latitude, longitude
FROM ranked WHERE rn = 1"""

INGEST_CALENDAR_SQL = f"""SELECT c.listing_id, c.cal_date, COALESCE(c.available = 'f', false) AS booked,
       {money_sql('c.price')} AS price, c.minimum_nights,
       c.listing_id IN (SELECT id FROM listings) AS known_listing
FROM calendar c"""

INGEST_REVIEWS_SQL = """SELECT review_id, listing_id, review_date, reviewer_id, reviewer_name, comments,
       ingested_at AS first_ingested_at, n AS n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY review_id) AS n FROM reviews
) WHERE rn = 1"""

INGEST_NEIGHBOURHOOD_LABELS_SQL = """WITH p AS (SELECT DISTINCT listing_id, expected FROM neighbourhood_labels)
SELECT listing_id, expected, count(*) OVER (PARTITION BY listing_id) > 1 AS conflicting FROM p"""

INGEST_NEIGHBOURHOODS_SQL = """SELECT feature_idx, neighbourhood, neighbourhood_group,
  CAST(len(coordinates) AS INTEGER) AS n_polygons,
  CAST(len(flatten(coordinates)) AS INTEGER) AS n_rings,
  CAST(len(flatten(flatten(coordinates))) AS INTEGER) AS n_vertices,
  CAST(len(list_filter(flatten(coordinates), lambda r: len(r) > 0 AND r[1] <> r[-1])) AS INTEGER) AS n_open_rings,
  geometry_type = 'MultiPolygon' AND len(list_filter(flatten(coordinates), lambda r: len(r) < 3)) = 0 AS valid
FROM neighbourhoods"""

LISTING_CHANGES_SQL = """WITH d AS (SELECT DISTINCT CAST(timezone('UTC', scraped_at) AS DATE) AS day FROM listings),
o AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM d),
pr AS (
  SELECT id, day, price FROM (
    SELECT id, CAST(timezone('UTC', scraped_at) AS DATE) AS day, price,
           row_number() OVER (PARTITION BY id, CAST(timezone('UTC', scraped_at) AS DATE) ORDER BY scraped_at DESC) AS rn
    FROM listings) WHERE rn = 1
),
pairs AS (SELECT prev, day FROM o WHERE prev IS NOT NULL),
ids AS (SELECT DISTINCT id FROM listings),
grid AS (
  SELECT i.id, p.day AS scrape_day, a.price AS old_price, b.price AS new_price,
         a.id IS NOT NULL AS had, b.id IS NOT NULL AS has
  FROM ids i CROSS JOIN pairs p
  LEFT JOIN pr a ON a.id = i.id AND a.day = p.prev
  LEFT JOIN pr b ON b.id = i.id AND b.day = p.day
)
SELECT id, scrape_day,
       CASE WHEN NOT had THEN 'new' WHEN NOT has THEN 'removed' ELSE 'price' END AS change, old_price, new_price
FROM grid WHERE (had OR has) AND (NOT had OR NOT has OR old_price IS DISTINCT FROM new_price)"""

LISTING_PRICE_HISTORY_SQL = f"""WITH p AS (SELECT DISTINCT id, scraped_at, price FROM listings),
m AS (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM p WINDOW w AS (PARTITION BY id ORDER BY scraped_at)),
s AS (SELECT * FROM m WHERE rn = 1 OR price IS DISTINCT FROM prev)
SELECT id, scraped_at AS valid_from, lead(scraped_at) OVER (PARTITION BY id ORDER BY scraped_at) AS valid_to,
       price AS price_raw, {money_sql('price')} AS price FROM s"""
