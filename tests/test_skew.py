"""A listing with most of the reviews, or a community of most hosts, is split over tasks when joined."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.plans import communities
from tests.conftest import dataset

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.mark.parametrize(
    "query",
    [
        communities.guest_host_components,
    ],
)
def test_hot_key_is_split(spark, scratch, query):
    source = dataset("sf0.01")
    spark.read.parquet(f"{source}/listings.parquet").write.parquet(f"{scratch}/listings.parquet")
    reviews = spark.read.parquet(f"{source}/reviews.parquet")
    hot = reviews.agg(F.mode("listing_id")).first()[0]
    moved = F.when(F.col("review_id") % 10 < 7, F.lit(hot)).otherwise(F.col("listing_id"))
    reviews.withColumn("listing_id", moved).write.parquet(f"{scratch}/reviews.parquet")
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        result = query(spark, scratch)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
