"""Small tables built by tests, written as a dataset folder of Parquet files.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

LISTINGS_SCHEMA = (
    "id bigint, scraped_at timestamp, host_id bigint, host_name string, host_listings_count string, name string, "
    "description string, city string, neighbourhood string, latitude double, longitude double, room_type string, "
    "accommodates string, amenities string, price string, reviews_per_month string, picture_url string"
)
CALENDAR_SCHEMA = "listing_id bigint, cal_date date, available string, price string, minimum_nights int"
REVIEWS_SCHEMA = (
    "review_id bigint, listing_id bigint, review_date date, reviewer_id bigint, reviewer_name string, "
    "comments string, ingested_at timestamp"
)
LABELS_SCHEMA = "listing_id bigint, expected string"
FEATURES_SCHEMA = (
    "feature_idx bigint, neighbourhood string, neighbourhood_group string, geometry_type string, "
    "coordinates array<array<array<array<double>>>>, feature_note string"
)

T0 = dt.datetime(2016, 11, 2, 5, 0, 0)
T1 = dt.datetime(2016, 12, 2, 5, 0, 0)
T2 = dt.datetime(2017, 1, 3, 5, 0, 0)


def listing(id_, scraped_at=T2, host_id=1, city="Seattle", price="$100.00", lat=47.6, lon=-122.3, **kw):
    """One listings row with defaults for every column not given."""
    row = {
        "id": id_,
        "scraped_at": scraped_at,
        "host_id": host_id,
        "host_name": "Ana",
        "host_listings_count": "1",
        "name": f"Flat {id_}",
        "description": None,
        "city": city,
        "neighbourhood": None,
        "latitude": lat,
        "longitude": lon,
        "room_type": "Entire home/apt",
        "accommodates": "2",
        "amenities": "{TV,Wifi}",
        "price": price,
        "reviews_per_month": "1.0",
        "picture_url": "http://example.invalid/p.jpg",
    }
    row.update(kw)
    return row


def square(x0, y0, x1, y1, clockwise=False):
    """A closed square ring as [lon, lat] vertices."""
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return list(reversed(ring)) if clockwise else ring


def feature(idx, name, polygons, group="G", geometry_type="MultiPolygon"):
    return {
        "feature_idx": idx,
        "neighbourhood": name,
        "neighbourhood_group": group,
        "geometry_type": geometry_type,
        "coordinates": polygons,
        "feature_note": None,
    }


def write_dataset(spark: SparkSession, folder: str, listings=(), calendar=(), reviews=(), labels=(), features=()):
    """Write the given rows as the five tables of a dataset folder and return it."""
    tables = {
        "listings": (listings, LISTINGS_SCHEMA),
        "calendar": (calendar, CALENDAR_SCHEMA),
        "reviews": (reviews, REVIEWS_SCHEMA),
        "neighbourhood_labels": (labels, LABELS_SCHEMA),
        "neighbourhoods": (features, FEATURES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        cols = [c.split()[0] for c in schema.split(", ")]
        data = [tuple(r.get(c) for c in cols) if isinstance(r, dict) else tuple(r) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
