"""Raw exports become a dataset folder that the analyses run on."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F
from staylens.plans.neighbourhoods import neighbourhood_agreement
from staylens.sources import exports
from tests.builders import square


def _write(folder: str, name: str, rows: list[dict], **extra: int) -> None:
    """One export file; ``extra`` places columns that are found by their header."""
    positions = {**exports.POSITIONS[name], **extra}
    width = max(positions.values()) + 1
    header = [f"c{i}" for i in range(width)]
    for column in extra:
        header[extra[column]] = column
    lines = [header] + [[row.get(c, "") for i in range(width) for c in [next((k for k, v in positions.items() if v == i), "")]] for row in rows]
    with open(os.path.join(folder, f"{name}.tsv"), "w", encoding="utf-8") as out:
        out.writelines("\t".join(line) + "\n" for line in lines)


def _exports(folder: str, review_date: str = "2016-05-01") -> str:
    """Exports of two listings, made up for the test."""
    place = {"host_id": "7", "city": "Seattle", "price": "$80.00", "latitude": "0.5"}
    _write(folder, "listings", [
        {"id": "1", "longitude": "0.5", "name": '"Quoted \\ start', "host_name": " Ana ", **place},
        {"id": "2", "longitude": "5.0", "name": "", "host_name": "Bo", **place},
    ], host_name=82)
    _write(folder, "calendar", [{"listing_id": "1", "cal_date": "2017-01-04", "available": "f", "minimum_nights": "2"}], minimum_nights=3)
    _write(folder, "reviews", [
        {"review_id": str(i), "listing_id": "1", "review_date": review_date, "reviewer_id": "5", "reviewer_name": "Cy"} for i in (1, 2)
    ])
    _write(folder, "neighbourhood_labels", [{"listing_id": "1", "expected": "Unit"}])
    feature = {"type": "Feature", "properties": {"neighbourhood": "Unit", "neighbourhood_group": "G"},
               "geometry": {"type": "MultiPolygon", "coordinates": [[square(0, 0, 1, 1)]]}}
    with open(os.path.join(folder, "neighbourhoods.geojson"), "w", encoding="utf-8") as out:
        json.dump({"type": "FeatureCollection", "features": [feature]}, out)
    return folder


def test_unreadable_date_fails_the_load(spark, scratch):
    with pytest.raises(Exception, match="review_date needs a date, but holds: May 1st"):
        exports.load_exports(spark, _exports(scratch, "May 1st"), scratch + "/dataset")


def test_profiled_values_are_short_and_stay_distinct(spark):
    texts = ["a", "é" * 15, "b" * 31, "b" * 32, "b" * 33, "é" * 16, "c" * 9000]
    brief = spark.createDataFrame([(t,) for t in texts], "t string").select(exports.brief_value(F.col("t")).alias("v")).collect()
    assert len({bytes(r.v) for r in brief}) == len(texts) and max(len(r.v) for r in brief) == 32
    assert bytes(brief[1].v).decode() == texts[1]


def _labels_only(spark, base: str, labels: list[tuple]) -> str:
    """A dataset folder whose other tables are empty."""
    tables = {**exports.SCHEMAS, "neighbourhoods": "feature_idx int, coordinates array<array<double>>"}
    for name, schema in tables.items():
        spark.createDataFrame(labels if name == "neighbourhood_labels" else [], schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_empty_and_null_values_are_both_missing(spark, scratch):
    base = _labels_only(spark, scratch + "/dataset", [(None, ""), (1, None), (1, "a"), (2, "a"), (2, " ")])
    found = {(r.table_name, r.column_name): (r.n_rows, r.n_missing, r.n_distinct) for r in exports.loaded_profile(spark, base).collect()}
    assert found.pop(("neighbourhood_labels", "listing_id")) == (5, 1, 2)
    assert found.pop(("neighbourhood_labels", "expected")) == (5, 2, 2)
    assert len(found) == 31 and set(found.values()) == {(0, 0, 0)}


def test_each_value_is_converted_once(spark, scratch):
    def conversions(df, column, kind):
        return len(re.findall(rf"cast\({column}#\d+L? as {kind}\)", df._jdf.queryExecution().optimizedPlan().toString()))

    raw = spark.createDataFrame([("1", "2", "2016-05-01")], "listing_id string, review_id string, review_date string")
    typed = exports.typed_table(raw, "reviews")
    assert [conversions(typed, *c) for c in (("review_id", "bigint"), ("review_date", "date"))] == [1, 1]
    profile = exports.loaded_profile(spark, _labels_only(spark, scratch + "/dataset", []))
    assert [conversions(profile, c, "string") for c in ("review_date", "ingested_at")] == [1, 1]
