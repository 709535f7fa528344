"""Readers and writers: tab-separated exports, GeoJSON and comma-separated results."""

from __future__ import annotations

import csv
import glob
import json
import os

from staylens.plans import export, market, neighbourhoods
from staylens.sources import read_geojson, read_listings_tsv, read_reviews_tsv, write_csv
from staylens.sources.delimited import LISTING_POSITIONS
from tests.builders import listing, square, write_dataset


def _listing_line(values: dict[int, str], width: int = 82) -> str:
    cells = [""] * width
    for pos, v in values.items():
        cells[pos] = v
    return "\t".join(cells)


def test_tsv_listings_keep_unbalanced_quotes(spark, scratch):
    pos = LISTING_POSITIONS
    header = _listing_line({i: f"c{i}" for i in range(82)})
    # Made-up rows: the first title opens a quote that never closes.
    row1 = _listing_line({pos["id"]: "7", pos["name"]: '"Loft, near park', pos["city"]: "Seattle", pos["price"]: "$1,250.00",
                          pos["latitude"]: "47.6", pos["longitude"]: "-122.3", pos["host_id"]: "3"})
    row2 = _listing_line({pos["id"]: "8", pos["city"]: "New York", pos["price"]: "", pos["latitude"]: "bad"})
    path = os.path.join(scratch, "listings.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, row1, row2]) + "\n")
    rows = {r["id"]: r for r in read_listings_tsv(spark, path, scraped_at="2017-01-03 00:00:00").collect()}
    assert rows[7]["name"] == '"Loft, near park' and rows[7]["city"] == "Seattle" and rows[7]["price"] == "$1,250.00"
    assert rows[7]["host_id"] == 3 and rows[7]["latitude"] == 47.6
    assert rows[8]["price"] is None and rows[8]["latitude"] is None and rows[8]["name"] is None


def test_tsv_reviews(spark, scratch):
    path = os.path.join(scratch, "reviews.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("listing_id\tid\tdate\treviewer_id\treviewer_name\tcomments\n")
        fh.write("7\t70\t2016-05-01\t900\tJ. B.\tGreat stay\n")
    r = read_reviews_tsv(spark, path).first()
    assert (r["listing_id"], r["review_id"], r["reviewer_id"], r["reviewer_name"]) == (7, 70, 900, "J. B.")
    assert str(r["review_date"]) == "2016-05-01"


def test_geojson_features_in_file_order(spark, scratch):
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"neighbourhood": n, "neighbourhood_group": g},
             "geometry": {"type": "MultiPolygon", "coordinates": [[square(i, 0, i + 1, 1)]]}}
            for i, (n, g) in enumerate([("A", "X"), ("B", None), ("A", "Y")])
        ],
    }
    path = os.path.join(scratch, "n.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    rows = read_geojson(spark, path).orderBy("feature_idx").collect()
    assert [(r.feature_idx, r.neighbourhood, r.neighbourhood_group) for r in rows] == [(0, "A", "X"), (1, "B", None), (2, "A", "Y")]
    assert rows[1].coordinates[0][0][1] == [2.0, 0.0]


def test_map_export_keeps_five_fields(spark, scratch):
    rows = [
        listing(1, name="Loft, near park ", price="$1,250.00"),
        listing(2, name=' "quoted" title', price=None, picture_url=""),
    ]
    data = write_dataset(spark, scratch + "/d", listings=rows)
    out = scratch + "/export"
    export.write_map_export(spark, data, out)
    lines = []
    for part in sorted(glob.glob(out + "/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            lines.extend(csv.reader(fh))
    assert lines[0] == ["name", "lat", "lon", "price", "picture_url"]
    body = {r[0]: r for r in lines[1:]}
    assert all(len(r) == 5 for r in lines)
    assert body["Loft  near park "][3] == "$1,250.00"
    assert ' "quoted" title' in body


def test_market_report_writes_plain_spend(spark, scratch):
    rows = [listing(i, price="$900,000.00", reviews_per_month="30") for i in range(1, 40)]
    data = write_dataset(spark, scratch + "/d", listings=rows)
    market.write_market_report(spark, data, scratch + "/report")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(scratch + "/report/spend_per_year/part-*"))
    assert "E" not in text and text.strip().split(",")[1].count(".") == 1
    assert len(glob.glob(scratch + "/report/*/_SUCCESS")) == 6


def test_amenity_sets_written_as_text(spark, scratch):
    rows = [listing(1, amenities='{TV,"Cable TV"}', lat=0.5, lon=0.5), listing(2, amenities="{}", lat=5.0, lon=5.0)]
    feats = [{"feature_idx": 0, "neighbourhood": "Sq", "neighbourhood_group": None, "geometry_type": "MultiPolygon",
              "coordinates": [[square(0, 0, 1, 1)]], "feature_note": None}]
    data = write_dataset(spark, scratch + "/d", listings=rows, features=feats)
    neighbourhoods.write_amenities_by_neighbourhood(spark, data, scratch + "/amen")
    got = {}
    for p in glob.glob(scratch + "/amen/part-*.csv"):
        with open(p, newline="", encoding="utf-8") as fh:
            got.update({r[0] if r else "": r[1] for r in csv.reader(fh)})
    assert got["Sq"] == "{Cable TV,TV}" and got[""] == "{}"


def test_write_csv_renders_arrays(spark, scratch):
    df = spark.createDataFrame([("a", ["x", "y"])], "k string, v array<string>")
    write_csv(df, scratch + "/arr")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(scratch + "/arr/part-*"))
    assert text.strip() == 'a,"{x,y}"'


def test_raw_exports_feed_the_analyses(spark, scratch):
    """Tab-separated listings and a GeoJSON file go through dedup, market figures and assignment."""
    from pyspark.sql import functions as F

    from staylens.operators.snapshots import current_listings
    from staylens.operators.spatial import assign_neighbourhood
    from staylens.plans.market import city_figures

    pos = LISTING_POSITIONS
    header = _listing_line({i: f"c{i}" for i in range(82)})
    lines = [header]
    for i, (city, price, lon, lat) in enumerate([("Seattle", "$100.00", 0.5, 0.5), ("Seattle", "$300.00", 5.0, 5.0), ("Portland", "", 0.2, 0.8)]):
        lines.append(_listing_line({pos["id"]: str(i + 1), pos["host_id"]: "9", pos["city"]: city, pos["price"]: price,
                                    pos["longitude"]: str(lon), pos["latitude"]: str(lat), pos["reviews_per_month"]: "2"}))
    tsv = os.path.join(scratch, "listings.tsv")
    with open(tsv, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood": "Unit", "neighbourhood_group": "G"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square(0, 0, 1, 1)]]}}]}
    gj = os.path.join(scratch, "n.geojson")
    with open(gj, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    current = current_listings(read_listings_tsv(spark, tsv, scraped_at="2017-01-03 00:00:00"))
    figures = {r["city"]: r for r in city_figures(current).collect()}
    assert figures["Seattle"]["avg_price"] == 200.0 and figures["Portland"]["avg_price"] is None
    assert figures["Seattle"]["nights_per_year"] == 4.0 * 1.3 * 3 * 12
    assigned = {r["id"]: r["neighbourhood"] for r in assign_neighbourhood(current, read_geojson(spark, gj)).collect()}
    assert assigned == {1: "Unit", 2: None, 3: "Unit"}
    assert current.filter(F.col("id").isNull()).count() == 0
