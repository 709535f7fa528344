"""Helpers shared by the corpus operators: reading tables, storing
intermediate results on shared storage, and word splitting in Arrow batches.
"""

from __future__ import annotations

import functools
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.session import scratch_folder

# Functions of this package travel with each job, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Byte table that lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Tables of at most this many bytes may be sent to every executor.
BROADCAST_BYTES = 8 << 20

# Setting that removes a query's shuffle files as soon as it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows numbered together in one task by ``numbered``.
NUMBERED_PART_ROWS = 50_000


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One table of a dataset folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files instead of recomputing ``df``, also
    after an executor is lost. Nothing reads the shuffle files of the write
    again, so Spark removes them when it ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def store_by(df: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """Like ``store``, with the rows of a ``key`` in one of ``buckets`` files.

    Steps that group the result by ``key`` need no shuffle of it. Spark keeps
    such a layout only for tables with a name; the name leaves the catalogue
    at once, the files stay.
    """
    spark = df.sparkSession
    name, path = f"stored_{uuid.uuid4().hex}", scratch_folder(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", path)
        writer.bucketBy(buckets, key).saveAsTable(name)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def small_or_shuffled(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows it.

    ``row_bytes`` estimates one row; a larger table is left to a shuffled join.
    """
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def remainder(key: str, divisor: int) -> Column:
    """crc32 of a key's text modulo ``divisor``; splits rows into fixed folds. Null for a null key."""
    return F.crc32(F.col(key).cast("string")) % divisor


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group without gaps from 0, also in groups of any size.

    Each group is dealt out by hash into parts of about ``NUMBERED_PART_ROWS``
    rows. Parts are numbered on their own, each from the sum of the parts
    before it.
    """
    parts = df.count() // NUMBERED_PART_ROWS + 1
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, [group, "_part"])
        .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_part", "_start", "_inside")
    )


def by_batch(
    df: DataFrame, make: Callable[..., Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str, *args
) -> DataFrame:
    """Run ``make(*args)`` once per task and its result on every Arrow batch of the task.

    ``make`` prepares what a task needs once, such as a model or a tokenizer.
    """
    return df.mapInArrow(functools.partial(_each_batch, make, args), schema)


def _each_batch(make, args, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    work = make(*args)
    for batch in batches:
        if batch.num_rows:
            yield work(batch)
