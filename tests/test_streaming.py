"""Streaming jobs resume from their checkpoint without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.operators import dealing, tables
from staylens.streaming import jobs
from tests.builders import CALENDAR_SCHEMA, LISTINGS_SCHEMA, T0, T1, T2, listing
from tests.conftest import assert_same_rows, dataset, duck_for


def _split_reviews(spark, folder, parts=3):
    """Copy the reviews of a dataset into a folder of several files, by review id."""
    src = spark.read.parquet(os.path.join(dataset("sf0.01"), "reviews.parquet"))
    files = []
    for i in range(parts):
        part = src.filter(F.pmod(F.col("review_id"), F.lit(parts)) == i)
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        files.append(path)
    return src, files


def _land(spark, files, target):
    """Move the given part files into the stream's source folder."""
    for path in files:
        df = spark.read.parquet(path)
        df.coalesce(1).write.mode("append").parquet(target)


def test_review_dedup_survives_restarts(spark, scratch):
    src, parts = _split_reviews(spark, scratch + "/parts")
    source = scratch + "/source"
    work = scratch + "/work"
    _land(spark, parts[:1], source)
    jobs.start_review_dedup(spark, source, work)
    _land(spark, parts[1:], source)
    jobs.start_review_dedup(spark, source, work)
    jobs.start_review_dedup(spark, source, work)
    got = spark.read.parquet(work + "/reviews")
    assert got.count() == got.select("review_id").distinct().count() == src.select("review_id").distinct().count()


def test_listing_counts_survive_restarts(spark, scratch):
    src, parts = _split_reviews(spark, scratch + "/parts")
    source, work = scratch + "/source", scratch + "/work"
    _land(spark, parts[:2], source)
    jobs.start_listing_review_counts(spark, source, work)
    _land(spark, parts[2:], source)
    jobs.start_listing_review_counts(spark, source, work)

    got = [tuple(r) for r in tables.read_merged(spark, work + "/counts", jobs.newest("listing_id")).collect()]
    expected = duck_for(dataset("sf0.01")).sql(jobs.STREAM_LISTING_REVIEW_COUNTS_SQL).fetchall()
    assert_same_rows(got, expected)


def test_daily_counts_leave_out_late_deliveries(spark):
    rows = [tuple(r) for r in jobs.stream_daily_reviews(spark, dataset("odd")).collect()]
    expected = duck_for(dataset("odd")).sql(jobs.STREAM_DAILY_REVIEWS_SQL).fetchall()
    assert_same_rows(rows, expected)


def test_no_task_of_the_daily_counts_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2000)
    tasks = dealing.in_even_ranges(spark.range(20_000).selectExpr("id % 7000 AS k"), "k").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and max(t["count"] for t in tasks) < 4000
    rows = [tuple(r) for r in jobs.stream_daily_reviews(spark, dataset("sf0.01")).collect()]
    assert_same_rows(rows, duck_for(dataset("sf0.01")).sql(jobs.STREAM_DAILY_REVIEWS_SQL).fetchall())


def test_daily_counts_start_with_late_deliveries_only(spark, scratch):
    src = spark.read.parquet(os.path.join(dataset("sf0.01"), "reviews.parquet"))
    source, work = scratch + "/source", scratch + "/work"
    src.filter(~jobs.on_time()).coalesce(1).write.mode("append").parquet(source)
    jobs.start_daily_reviews(spark, source, work)
    src.filter(jobs.on_time()).coalesce(1).write.mode("append").parquet(source)
    jobs.start_daily_reviews(spark, source, work)

    got = [tuple(r) for r in tables.read_merged(spark, work + "/daily", jobs.newest("review_date")).collect()]
    assert_same_rows(got, duck_for(dataset("sf0.01")).sql(jobs.STREAM_DAILY_REVIEWS_SQL).fetchall())


def _add(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_neighbourhood_counts_follow_the_assignment_when_read(spark, scratch):
    source, work = scratch + "/source", scratch + "/work"
    schema, may = "review_id bigint, listing_id bigint, review_date date", dt.date(2016, 5, 7)
    named = lambda *rows: spark.createDataFrame(rows, "listing_id bigint, neighbourhood string")
    _add(spark, [(1, 10, may), (1, 10, may), (2, 20, may), (3, 10, None)], schema, source)
    jobs.start_neighbourhood_reviews(spark, source, work)
    read = lambda names: sorted(map(tuple, jobs.neighbourhood_reviews(spark, work, names).collect()), key=str)
    month = dt.date(2016, 5, 1)
    assert read(named((10, "North"))) == [("North", None, 1), ("North", month, 1)]
    # Listing 10 has moved, and listing 20 has become known after its review.
    _add(spark, [(4, 10, may), (2, 20, may), (5, 10, None)], schema, source)
    jobs.start_neighbourhood_reviews(spark, source, work)
    assert read(named((10, "South"), (20, "South"))) == [("South", None, 2), ("South", month, 3)]


def test_booked_days_survive_restarts(spark, scratch):
    source, work = scratch + "/source", scratch + "/work"
    day = lambda id_, d, flag: (id_, dt.date(2017, 1, d), flag, "$10", 1)
    _add(spark, [day(1, 1, "f"), day(1, 2, "t"), day(2, 1, "t")], CALENDAR_SCHEMA, source)
    jobs.start_booked_days(spark, source, work)
    _add(spark, [day(1, 3, "f"), day(3, 1, "f")], CALENDAR_SCHEMA, source)
    jobs.start_booked_days(spark, source, work)
    jobs.start_booked_days(spark, source, work)
    assert sorted(map(tuple, tables.read_merged(spark, work + "/booked", jobs.newest("listing_id")).collect())) == [(1, 2, 3), (2, 0, 1), (3, 1, 1)]


def test_new_listings_survive_restarts(spark, scratch):
    source, work = scratch + "/source", scratch + "/work"
    columns = [c.split()[0] for c in LISTINGS_SCHEMA.split(", ")]
    snapshots = lambda *rows: [tuple(r[c] for c in columns) for r in rows]
    _add(spark, snapshots(listing(1, T1, price="$2"), listing(1, T0, price="$1")), LISTINGS_SCHEMA, source)
    jobs.start_new_listings(spark, source, work)
    _add(spark, snapshots(listing(1, T2, price="$3"), listing(2, T2, price="$4")), LISTINGS_SCHEMA, source)
    jobs.start_new_listings(spark, source, work)
    jobs.start_new_listings(spark, source, work)
    got = spark.read.parquet(work + "/new_listings").select("id", "price_raw").collect()
    assert sorted(map(tuple, got)) == [(1, "$1"), (2, "$4")]
