"""Parquet tables that batches are merged into, without a table format.

An upserted table is a folder of batches ``v=<n>``. A batch is written as it
is, so its cost follows its own size and not the table's, and becomes visible
once Spark's job commit has written ``_SUCCESS`` there. Reading merges the
batches. Every ``MERGE_EVERY``-th one holds the whole content up to there, so
no reader meets more than that many. A run stopped in a write leaves the table
as it was, and a batch that is written again changes nothing.

An append-only table is partitioned by ranges of its ids; appending a batch
reads only the ranges that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 16

# Ids in one partition of an append-only table.
IDS_PER_RANGE = 1_000_000

Merge = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def _batches(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    """The stored rows since the last whole content, each with its batch number ``v``."""
    whole = versions[-1] - versions[-1] % MERGE_EVERY
    paths = [f"{root.rstrip('/')}/v={n}" for n in versions if n >= whole]
    return spark.read.option("basePath", root).parquet(*paths)


def read_merged(spark: SparkSession, root: str, merge: Merge) -> DataFrame | None:
    """The table's content, or None if nothing was written yet.

    ``merge`` turns rows of several batches, numbered by a column ``v``, into the content without it.
    """
    versions = committed_versions(spark, root)
    return merge(_batches(spark, root, versions)) if versions else None


def write_batch(spark: SparkSession, root: str, batch: DataFrame, merge: Merge) -> int:
    """Add a batch to the table and return its number."""
    versions = committed_versions(spark, root)
    number = versions[-1] + 1 if versions else 0
    if versions and number % MERGE_EVERY == 0:
        batch = merge(_batches(spark, root, versions).unionByName(batch.withColumn("v", F.lit(number))))
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={number}")
    return number


def append_new_keys(spark: SparkSession, rows: DataFrame, table: str, key: str) -> None:
    """Append the rows whose integer ``key`` the table does not hold yet, so that a repeated batch adds nothing.

    The table gets a partition column ``id_range``. The ranges that a batch
    touches are gathered first: one number for every million ids at most.
    """
    rows = rows.withColumn("id_range", F.floor(F.col(key) / IDS_PER_RANGE))
    fs, path, _ = _fs(spark, table)
    if fs.exists(path):
        touched = [r.id_range for r in rows.select("id_range").distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(table).where(F.col("id_range").isin(touched))
        rows = rows.join(stored.select(key), key, "left_anti")
    rows.hint("rebalance", "id_range").write.mode("append").partitionBy("id_range").parquet(table)
