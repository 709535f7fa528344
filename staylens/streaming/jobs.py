"""Streaming jobs over review, calendar and listing deliveries.

Each job reads a table folder as a file stream, keeps its checkpoint under
a work folder and writes its result table with ``foreachBatch``. Every
batch write is idempotent, either an anti-join append (ids already in the
table are skipped) or a keyed upsert merged when read, so a
batch replayed after a restart changes nothing and the stream resumes from
its checkpoint without loss or duplicates.

The ``start_*`` functions process what is available and stop
(``availableNow``) unless given a trigger, such as
``{"processingTime": "1 minute"}``, for a long-running query. The query functions of ``(spark, base)`` run a job from scratch in a
new folder under the session's checkpoint root and return its final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import booked, month_start, utc_midnight_micros
from staylens.operators import tables
from staylens.operators.dealing import in_even_ranges
from staylens.operators.snapshots import latest_per_key
from staylens.plans.ingest import REVIEW_CONTENT
from staylens.plans.neighbourhoods import CONTAINS_SQL, assigned_listings
from staylens.session import scratch_folder
from staylens.sources.tables import LISTINGS, REVIEWS, CALENDAR, table_path

# Deliveries arriving more than this many days after the review day are ignored
# by the daily counts.
LATE_LIMIT_DAYS = 30

# Files that one batch reads, so that a first run doesn't take all history at once.
MAX_FILES = 1000


def stream_source(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """A Parquet table folder (or single file) read as a file stream.

    The schema is taken from the table as it is now; a single file is read
    through a one-file glob, since a stream source needs a pattern or folder.
    """
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(_as_pattern(spark, path))


def _as_pattern(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, tail = path.rstrip("/").rsplit("/", 1)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def newest(*keys: str) -> tables.Merge:
    """Keeps, per ``keys``, the row of the latest batch; null keys equal each other."""
    return lambda batches: latest_per_key(batches, list(keys), "v").drop("v")


def _run(
    stream: DataFrame,
    work_dir: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, trigger: dict | None) -> StreamingQuery:
    if trigger is None:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- review dedup

def start_review_dedup(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Append each streamed review id once to ``<work_dir>/reviews``.

    Within a batch, deliveries of one id collapse to the earliest one;
    ids already in the table are skipped.
    """
    target = f"{work_dir}/reviews"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = latest_per_key(batch, "review_id", "ingested_at", earliest=True)
        rows = first.select(*REVIEW_CONTENT, F.col("ingested_at").alias("first_ingested_at"))
        tables.append_new_keys(spark, rows, target, "review_id")

    return _finish(_run(stream_source(spark, source, max_files), work_dir, handle, trigger=trigger), trigger)


def stream_review_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The review table built by streaming the reviews once, exactly once per id."""
    work = scratch_folder(spark, "review-dedup")
    start_review_dedup(spark, table_path(base, REVIEWS), work)
    return spark.read.parquet(f"{work}/reviews").drop("id_range")


# ---------------------------------------------------------------- daily reviews

def on_time(max_days: int = LATE_LIMIT_DAYS) -> F.Column:
    """A delivery is on time unless ingested more than ``max_days`` after its review day (00:00 UTC)."""
    limit = utc_midnight_micros("review_date") + F.lit(max_days * 86_400_000_000)
    return F.unix_micros("ingested_at") <= limit


def start_daily_reviews(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Keep ``<work_dir>/daily`` (review_date, n_reviews, n_reviewers) current.

    On-time deliveries are reduced to distinct (review_date, review_id,
    reviewer_id) and appended once to ``<work_dir>/seen``, a table
    partitioned by review month; a batch reads back only the months it
    touches (the semi-join on the partition column prunes the rest), both to
    skip rows already recorded and to recount its days, which are then
    upserted. Late deliveries are counted per batch in
    ``<work_dir>/late_report``.
    """
    seen, daily, report = f"{work_dir}/seen", f"{work_dir}/daily", f"{work_dir}/late_report"
    triple = ["review_date", "review_id", "reviewer_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _daily_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _daily_batch(batch: DataFrame, batch_id: int) -> None:
        ok = on_time()
        late = batch.agg(F.count_if(~ok).alias("n_late"), F.count("*").alias("n_rows")).withColumn(
            "batch_id", F.lit(batch_id)
        )
        rows = batch.filter(ok).select(*triple)
        days = F.broadcast(rows.select("review_date").distinct())
        months = F.broadcast(days.select(month_start("review_date").alias("review_month")).distinct())
        keep = in_even_ranges(rows, *triple).distinct().withColumn("review_month", month_start("review_date"))

        def touched() -> DataFrame:
            # An empty first batch leaves a table without files to take the schema from.
            return spark.read.schema(keep.schema).parquet(seen).join(months, "review_month", "left_semi")

        if _exists(spark, seen):
            keep = keep.join(touched(), [*triple, "review_month"], "left_anti")
        keep.write.mode("append").partitionBy("review_month").parquet(seen)
        ids = touched().join(days, "review_date", "left_semi").unpivot("review_date", triple[1:], "kind", "id")
        one_each = in_even_ranges(ids, "review_date", "kind", "id").distinct()
        counts = one_each.groupBy("review_date").agg(
            *[F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(name) for kind, name in (("review_id", "n_reviews"), ("reviewer_id", "n_reviewers"))]
        )
        tables.write_batch(spark, daily, counts, newest("review_date"))
        tables.append_new_keys(spark, late, report, "batch_id")

    stream = stream_source(spark, source, max_files).select(*triple, "ingested_at")
    return _finish(_run(stream, work_dir, handle, trigger=trigger), trigger)


def stream_daily_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews and reviewers per review day from the stream, late deliveries left out."""
    work = scratch_folder(spark, "daily-reviews")
    start_daily_reviews(spark, table_path(base, REVIEWS), work)
    return _merged_or_empty(spark, f"{work}/daily", "review_date date, n_reviews bigint, n_reviewers bigint", "review_date")


def _merged_or_empty(spark: SparkSession, root: str, schema: str, *keys: str) -> DataFrame:
    df = tables.read_merged(spark, root, newest(*keys))
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- per-listing review counts

def start_listing_review_counts(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Keep ``<work_dir>/counts`` (listing_id, n_reviews, last_review) current.

    Review ids are deduplicated by the streaming state store, then counted
    per listing with a streaming aggregation in update mode; each batch's
    changed listings are upserted.
    """
    counts = f"{work_dir}/counts"
    stream = (
        stream_source(spark, source, max_files)
        .select("review_id", "listing_id", "review_date")
        .dropDuplicates(["review_id"])
        .groupBy("listing_id")
        .agg(F.count("*").alias("n_reviews"), F.max("review_date").alias("last_review"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, counts, batch, newest("listing_id"))

    return _finish(_run(stream, work_dir, handle, output_mode="update", trigger=trigger), trigger)


def stream_listing_review_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-listing review count and last review date maintained from the review stream."""
    work = scratch_folder(spark, "listing-review-counts")
    start_listing_review_counts(spark, table_path(base, REVIEWS), work)
    return _merged_or_empty(spark, f"{work}/counts", "listing_id bigint, n_reviews bigint, last_review date", "listing_id")


# ---------------------------------------------------------------- booked days

def start_booked_days(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Keep ``<work_dir>/booked`` (listing_id, booked_days, calendar_days) current."""
    target = f"{work_dir}/booked"
    stream = (
        stream_source(spark, source, max_files)
        .groupBy("listing_id")
        .agg(F.count_if(booked("available")).alias("booked_days"), F.count(F.lit(1)).alias("calendar_days"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, target, batch, newest("listing_id"))

    return _finish(_run(stream, work_dir, handle, output_mode="update", trigger=trigger), trigger)


def stream_booked_days(spark: SparkSession, base: str) -> DataFrame:
    """Booked and total calendar days per listing maintained from the calendar stream."""
    work = scratch_folder(spark, "booked-days")
    start_booked_days(spark, table_path(base, CALENDAR), work)
    return _merged_or_empty(spark, f"{work}/booked", "listing_id bigint, booked_days bigint, calendar_days bigint", "listing_id")


# ---------------------------------------------------------------- new listings

def start_new_listings(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Append each listing id once to ``<work_dir>/new_listings``, from its earliest snapshot."""
    target = f"{work_dir}/new_listings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = latest_per_key(batch, "id", "scraped_at", earliest=True).select(
            "id", F.col("scraped_at").alias("first_scraped_at"), "city", F.col("price").alias("price_raw")
        )
        tables.append_new_keys(spark, first, target, "id")

    return _finish(_run(stream_source(spark, source, max_files), work_dir, handle, trigger=trigger), trigger)


def stream_new_listings(spark: SparkSession, base: str) -> DataFrame:
    """Each listing at its first appearance in the snapshot stream."""
    work = scratch_folder(spark, "new-listings")
    start_new_listings(spark, table_path(base, LISTINGS), work)
    return spark.read.parquet(f"{work}/new_listings").drop("id_range")


# ---------------------------------------------------------------- neighbourhood reviews

def start_neighbourhood_reviews(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Keep ``<work_dir>/counts`` (listing_id, month, n_reviews) current.

    Review ids are deduplicated in the state store. Listings move between
    neighbourhoods and can become known after their first reviews, so the
    counts stay per listing and ``neighbourhood_reviews`` joins the
    assignment that holds when they are read.
    """
    counts = f"{work_dir}/counts"
    stream = (
        stream_source(spark, source, max_files)
        .select("review_id", "listing_id", "review_date")
        .dropDuplicates(["review_id"])
        .groupBy("listing_id", month_start("review_date").alias("month"))
        .agg(F.count("*").alias("n_reviews"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(spark, counts, batch, newest("listing_id", "month"))

    return _finish(_run(stream, work_dir, handle, output_mode="update", trigger=trigger), trigger)


def neighbourhood_reviews(spark: SparkSession, work_dir: str, assignment: DataFrame) -> DataFrame:
    """Reviews per neighbourhood and month from the streamed counts.

    ``assignment`` maps listing_id to a neighbourhood name; reviews of other listings are left out.
    """
    counts = _merged_or_empty(spark, f"{work_dir}/counts", "listing_id bigint, month date, n_reviews bigint", "listing_id", "month")
    return counts.join(assignment, "listing_id").groupBy("neighbourhood", "month").agg(F.sum("n_reviews").alias("n_reviews"))


def stream_neighbourhood_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Streamed reviews per assigned neighbourhood name and month."""
    work = scratch_folder(spark, "neighbourhood-reviews")
    start_neighbourhood_reviews(spark, table_path(base, REVIEWS), work)
    assignment = assigned_listings(spark, base).select(
        F.col("id").alias("listing_id"), F.coalesce("neighbourhood", F.lit("")).alias("neighbourhood")
    )
    return neighbourhood_reviews(spark, work, assignment)


# DuckDB reference SQL over the raw tables, registered as views by name.
STREAM_REVIEW_DEDUP_SQL = """SELECT review_id, listing_id, review_date, reviewer_id, reviewer_name, comments,
       ingested_at AS first_ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn FROM reviews
) WHERE rn = 1"""

STREAM_DAILY_REVIEWS_SQL = f"""SELECT review_date, count(DISTINCT review_id) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers
FROM reviews WHERE ingested_at <= timezone('UTC', CAST(review_date AS TIMESTAMP)) + INTERVAL {LATE_LIMIT_DAYS} DAY
GROUP BY review_date"""

STREAM_LISTING_REVIEW_COUNTS_SQL = """SELECT listing_id, count(DISTINCT review_id) AS n_reviews, max(review_date) AS last_review
FROM reviews GROUP BY listing_id"""

STREAM_BOOKED_DAYS_SQL = """SELECT listing_id, count(*) FILTER (WHERE available = 'f') AS booked_days, count(*) AS calendar_days
FROM calendar GROUP BY listing_id"""

STREAM_NEW_LISTINGS_SQL = """SELECT id, scraped_at AS first_scraped_at, city, price AS price_raw FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at) AS rn FROM listings) WHERE rn = 1"""

STREAM_NEIGHBOURHOOD_REVIEWS_SQL = f"""{CONTAINS_SQL},
rv AS (SELECT DISTINCT review_id, listing_id, review_date FROM reviews)
SELECT COALESCE(a_name, '') AS neighbourhood, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews
FROM rv JOIN assigned ON listing_id = id GROUP BY 1, 2"""
