"""Iterative and learned analyses checked against brute force and held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from staylens.plans import communities, models
from staylens.plans.common import load_current, load_reviews
from staylens.sources.tables import read_labels
from tests.conftest import dataset


def _union_find(hosts, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h in hosts:
        find(("host", h))
    for g, h in edges:
        parent[find(("guest", g))] = find(("host", h))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "host")
        for n in members:
            out[n] = (label, len(members))
    return out


def test_components_on_made_up_chain(spark):
    # A chain of hosts linked through guests, plus a lone host: made up for the test.
    edges = [(100, 5), (100, 4), (101, 4), (101, 3), (102, 3), (102, 2), (103, 9)]
    hosts = spark.createDataFrame([(h,) for h in (2, 3, 4, 5, 9, 11)], "host_id bigint")
    e = spark.createDataFrame(edges, "guest bigint, host bigint")
    labels = {r[0]: r[1] for r in communities.host_components(hosts, e).collect()}
    assert labels == {2: 2, 3: 2, 4: 2, 5: 2, 9: 9, 11: 11}


def test_components_match_union_find(spark):
    base = dataset("sf0.001")
    current, reviews = load_current(spark, base), load_reviews(spark, base)
    got = {(r[0], r[1]): (r[2], r[3]) for r in communities.components(reviews, current).collect()}
    edges = [tuple(r) for r in communities.host_guest_edges(reviews, current).collect()]
    hosts = [r[0] for r in current.select("host_id").distinct().collect()]
    assert got == _union_find(hosts, edges)


def test_clusters_assign_nearest_centre(spark):
    base = dataset("odd")
    every = models.listing_location_clusters(spark, base, k=5).collect()
    assert len(every) == load_current(spark, base).count()
    rows = [r for r in every if r["cluster"] is not None]
    for r in every:
        if r["cluster"] is None:
            lon, lat = r["longitude"], r["latitude"]
            assert lon is None or lat is None or math.isnan(lon) or math.isnan(lat) or (lon == 0.0 and lat == 0.0)
    centres = {r["cluster"]: (r["centre_longitude"], r["centre_latitude"]) for r in rows}
    assert len(centres) == 5
    for r in rows:
        d = {c: math.dist((r["longitude"], r["latitude"]), xy) for c, xy in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    for c, (cx, cy) in centres.items():
        members = [(r["longitude"], r["latitude"]) for r in rows if r["cluster"] == c]
        assert abs(sum(m[0] for m in members) / len(members) - cx) < 1e-3
        assert abs(sum(m[1] for m in members) / len(members) - cy) < 1e-3


def test_models_cover_every_current_listing(spark):
    base = dataset("odd")
    n = load_current(spark, base).count()
    assert models.price_model(spark, base).filter("predicted_price IS NOT NULL").count() == n
    labelled = models.label_model_predictions(load_current(spark, base), read_labels(spark, base))
    assert labelled.count() == n


def test_price_model_beats_mean_on_held_out_listings(spark):
    preds = models.price_model_predictions(load_current(spark, dataset("sf0.1")), train_fraction=0.8)
    held = preds.filter(~F.col("in_training") & (F.col("price") > 0))
    mean_log = preds.filter("in_training").agg(F.avg(F.log("price"))).first()[0]
    err = held.agg(
        F.avg(F.abs(F.log("price") - F.log("predicted_price"))).alias("model"),
        F.avg(F.abs(F.log("price") - F.lit(mean_log))).alias("mean"),
    ).first()
    assert err["model"] < err["mean"]


def test_label_model_beats_majority_on_held_out_listings(spark):
    base = dataset("sf0.1")
    labels = models.clean_labels(read_labels(spark, base))
    held_ids = labels.filter(F.abs(F.xxhash64("listing_id")) % 5 == 0).select("listing_id")
    train_labels = read_labels(spark, base).join(held_ids, "listing_id", "left_anti")
    preds = models.label_model_predictions(load_current(spark, base), train_labels)
    truth = labels.join(held_ids, "listing_id")
    scored = preds.join(truth.withColumnRenamed("label", "truth"), preds["id"] == truth["listing_id"])
    acc = scored.agg(F.avg((F.col("truth") == F.col("predicted_label")).cast("double"))).first()[0]
    majority = labels.groupBy("label").count().agg(F.max("count")).first()[0] / labels.count()
    assert acc > majority
