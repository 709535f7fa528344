"""Ingestion jobs: validation and quarantine, idempotent merges and appends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.plans import ingest
from tests.builders import T0, T1, T2, feature, listing, square, write_dataset

UTC = dt.timezone.utc


@pytest.fixture
def small(spark, scratch):
    listings = [
        listing(1, T0, price="$100.00"),
        listing(1, T1, price="$120.00"),
        listing(1, T1, price="$120.00"),  # repeated delivery
        listing(2, T1, price="N/A"),  # unreadable price
        listing(3, T2, lat=None),  # missing coordinates
        listing(4, T2, lat=0.0, lon=0.0),  # zero coordinates
        listing(5, T2, price="", amenities=None, accommodates=""),
        listing(1, T2, price="$120.00", city="Seattle "),
    ]
    return write_dataset(spark, scratch + "/data", listings=listings)


def test_ingest_listings_quarantines_with_reasons(spark, small, scratch):
    counts = ingest.run_ingest_listings(spark, small, scratch + "/out")
    assert counts == {"read": 8, "written": 4, "quarantined": 3, "repeated": 1}
    q = {r["id"]: r["rejection"] for r in spark.read.parquet(scratch + "/out/quarantine").collect()}
    assert q == {2: "unreadable price", 3: "missing coordinates", 4: "zero coordinates"}
    typed = {(r["id"], r["scraped_at"]): r for r in spark.read.parquet(scratch + "/out/listings").collect()}
    five = [r for (i, _), r in typed.items() if i == 5][0]
    assert five["price"] is None and five["amenities"] == [] and five["accommodates"] is None


def test_current_listings_merge_is_order_free_and_idempotent(spark, small, scratch):
    raw = spark.read.parquet(small + "/listings.parquet")
    expected = sorted(tuple(r) for r in ingest.current_listings(spark, small).collect())
    root = scratch + "/current"
    batches = [raw.filter(F.col("scraped_at") == t) for t in (T2, T0, T1)]
    for b in batches + [batches[1]]:
        ingest.upsert_current_listings(spark, b, root)
    got = sorted(tuple(r) for r in ingest.read_current_listings(spark, root).collect())
    assert got == expected
    one = [r for r in got if r[0] == 1][0]
    assert one[3] == 3 and one[4] is True  # three scrapes, active


def test_price_history_merge_handles_late_snapshots(spark, scratch):
    rows = [listing(9, T0, price="$1"), listing(9, T1, price="$2"), listing(9, T2, price="$1")]
    data = write_dataset(spark, scratch + "/h", listings=rows)
    raw = spark.read.parquet(data + "/listings.parquet")
    root = scratch + "/hist"
    for t in (T2, T0, T1, T1):
        ingest.merge_price_history(spark, raw.filter(F.col("scraped_at") == t), root)
    got = sorted(tuple(r) for r in ingest.read_price_history(spark, root).collect())
    assert [(r[3], r[2] is None) for r in got] == [("$1", False), ("$2", False), ("$1", True)]
    assert got == sorted(tuple(r) for r in ingest.listing_price_history(spark, data).collect())


def test_append_reviews_adds_each_id_once(spark, scratch):
    day = dt.date(2016, 5, 1)
    on_time = dt.datetime(2016, 5, 2, tzinfo=UTC)
    late = dt.datetime(2016, 9, 1, tzinfo=UTC)
    reviews = [
        (1, 10, day, 100, "Bo", "ok", on_time),
        (1, 10, day, 100, "Bo", "ok", late),  # re-delivered later
        (2, 10, day, 101, "Cy", None, late),
    ]
    schema = "review_id bigint, listing_id bigint, review_date date, reviewer_id bigint, reviewer_name string, comments string, ingested_at timestamp"
    batch = spark.createDataFrame(reviews, schema)
    table = scratch + "/reviews"
    first = ingest.append_reviews(spark, batch, table)
    again = ingest.append_reviews(spark, batch, table)
    assert first == {"appended": 2, "redelivered": 1, "late": 2}
    assert again == {"appended": 0, "redelivered": 3, "late": 2}
    rows = {r["review_id"]: r for r in ingest.read_review_table(spark, table).collect()}
    assert rows[1]["n_deliveries"] == 2 and rows[1]["first_ingested_at"].replace(tzinfo=None) == on_time.replace(tzinfo=None)


def test_deliveries_in_later_batches_are_counted(spark, scratch):
    schema = "review_id bigint, listing_id bigint, review_date date, reviewer_id bigint, reviewer_name string, comments string, ingested_at timestamp"
    deliver = lambda id_, day: (id_, 10, dt.date(2016, 5, 1), 100, "Bo", "ok", dt.datetime(2016, 5, day, tzinfo=UTC))
    table = scratch + "/reviews"
    first = spark.createDataFrame([deliver(1, 2), deliver(1, 2), deliver(2, 2)], schema)
    second = spark.createDataFrame([deliver(1, 5), deliver(3, 5)], schema)
    for batch in (first, second, second):
        report = ingest.append_reviews(spark, batch, table)
    assert report == {"appended": 0, "redelivered": 2, "late": 0}
    rows = ingest.read_review_table(spark, table).collect()
    assert {r.review_id: (r.n_deliveries, r.first_ingested_at.day) for r in rows} == {1: (3, 2), 2: (1, 2), 3: (1, 5)}


def test_feature_ingest_fails_on_invalid_geometry(spark, scratch):
    bad = [feature(0, "A", [[square(0, 0, 1, 1)]]), feature(1, "B", [[[[0.0, 0.0], [1.0, 1.0]]]])]
    data = write_dataset(spark, scratch + "/f", features=bad)
    shapes = {r["feature_idx"]: r for r in ingest.ingest_neighbourhoods(spark, data).collect()}
    assert shapes[0]["valid"] and not shapes[1]["valid"] and shapes[1]["n_open_rings"] == 1
    with pytest.raises(ValueError):
        ingest.run_ingest_neighbourhoods(spark, data, scratch + "/features")


def test_label_conflicts(spark, scratch):
    labels = [(1, "A"), (1, "A"), (2, "A"), (2, None), (3, "B")]
    data = write_dataset(spark, scratch + "/l", labels=labels)
    got = {tuple(r) for r in ingest.ingest_neighbourhood_labels(spark, data).collect()}
    assert got == {(1, "A", False), (2, None, True), (2, "A", True), (3, "B", False)}


def test_calendar_report_counts_odd_flags_and_unknown_listings(spark, scratch):
    day = dt.date(2017, 1, 3)
    calendar = [(1, day, "f", "$10", 1), (1, day, "f", "$10", 1), (1, day, "F", None, 1), (2, day, None, "", None), (99, day, "t", "$5", 2)]
    data = write_dataset(spark, scratch + "/c", listings=[listing(1), listing(2)], calendar=calendar)
    report = ingest.run_ingest_calendar(spark, data, scratch + "/out")
    assert report == {"written": 5, "odd_flag": 2, "unknown_listing": 1}
    rows = spark.read.parquet(scratch + "/out/calendar").collect()
    assert sum(r["booked"] for r in rows) == 2 and sum(not r["known_listing"] for r in rows) == 1


def test_label_table_written(spark, scratch):
    data = write_dataset(spark, scratch + "/l", labels=[(1, "A"), (1, "B"), (2, "A")])
    assert ingest.run_ingest_neighbourhood_labels(spark, data, scratch + "/labels") == {"rows": 3, "conflicting_listings": 1}
