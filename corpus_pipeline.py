"""Prepare a document corpus for language-model training.

Stages run in order, each over everything its predecessor kept: drop
low-quality texts, keep one document of each near-duplicate group, drop
documents contaminated by benchmark passages, mask personal data, and pack
the rest into training sequences. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, small_or_shuffled, store
from staylens.llm.decontaminate import benchmark_hits, contaminated
from staylens.llm.packing import pack
from staylens.llm.personal_data import masked
from staylens.llm.quality import fit, quality_score
from staylens.llm.simhash import near_duplicates


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, takes for good.

    Null and empty texts are scored like any other; an empty table stays empty.
    """
    model = fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key of its own for every row, since ids may be missing or repeated, and the key's name.

    The key is a 64-bit hash of the row's file and its place there, so a row
    has the same key whenever it is read. Documents that can't tell their files
    are stored first.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    try:
        return docs.withColumn(key, F.xxhash64("_metadata.file_path", "_metadata.row_index")), key
    except AnalysisException:
        return with_row_keys(store(docs, "documents"))


def without_rows(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Rows whose key isn't among the ``dropped`` ones, which are few beside the texts."""
    return rows.join(small_or_shuffled(store(dropped, "dropped"), 16), key, "left_anti").drop(key)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: of the smallest id, or without one if all ids are null.

    Null and empty texts form one group; an empty table stays empty.
    """
    rows, key = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    named = store(groups.join(rows.select(key, "doc_id"), key), "duplicate-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = named.groupBy("component_id").agg(F.min(order)[key].alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = named.join(store(first.select("component_id", "first"), "first-of-group"), "component_id").where(F.col(key) != F.col("first"))
    return without_rows(rows, key, dropped.select(key))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text; null and empty texts stay."""
    rows, key = with_row_keys(docs)
    hits = benchmark_hits(rows.select(F.col(key).alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return without_rows(rows, key, hits.where(contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("doc_id").alias(key)))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    text = docs.withColumn("text", masked(F.col("text")))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a dataset folder, each result stored before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
