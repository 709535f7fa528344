"""Remove lines that many documents share, such as menus, licences and notices.

Line hashes of everything seen so far are kept in runs, each sorted by hash
and dealt into the same buckets. A new batch of documents is first
merge-anti-joined with the runs, which need no other shuffle for it: lines
already known to be common drop out, and the rest is counted and becomes a run
of its own. When a level holds enough runs they are compacted into one of the
next level, so the number of runs stays logarithmic.
"""

from __future__ import annotations

import uuid

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ASCII_LOWER, read, store
from staylens.session import scratch_folder

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# A line is common if so many documents hold it.
MIN_DOCUMENTS = 10
# Batches into which one table of documents is dealt, and runs that are merged at once.
BATCHES = 6
RUNS_PER_LEVEL = 4

KEPT = "n_lines long, n_dropped long, text string"


def split_lines(text: str | None) -> list[bytes]:
    """Lines of a text between line feeds; a null or empty text is one empty line."""
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_hash(line: bytes) -> int | None:
    """64-bit hash of a line without outer white space and with A-Z lower-cased; none for a blank line."""
    key = line.strip(WHITE_SPACE).translate(ASCII_LOWER)
    return xxhash.xxh64_intdigest(key) - (1 << 63) if key else None


def line_hashes(texts: pd.Series) -> pd.Series:
    """Distinct line hashes of each text, blank lines left out."""
    return pd.Series([list({line_hash(line) for line in split_lines(t)} - {None}) for t in texts], dtype=object)


def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose hash is listed; nothing is dropped where the list is null."""
    rows = []
    for text, hashes in zip(texts, dropped):
        lines = split_lines(text)
        gone = set() if hashes is None else set(hashes.tolist())
        kept = [line for line in lines if line_hash(line) not in gone] if gone else lines
        rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])


class LineRuns:
    """Counts of documents per line hash over all batches added so far.

    Each run is a table of ``line`` and ``documents`` on shared storage. Its
    name leaves the catalogue with ``close``. ``levels`` holds name and
    folder of the runs of each level.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.min_documents = spark, min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]
        self.names: list[str] = []

    def _write(self, run: DataFrame, level: int) -> None:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_folder(self.spark, "line-run")
        run.write.bucketBy(self.buckets, "line").sortBy("line").option("path", path).saveAsTable(name)
        self.names.append(name)
        self.levels[level].append((name, path))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row per document with the array ``lines`` of its distinct hashes."""
        batch = lines.select(F.explode("lines").alias("line")).groupBy("line").agg(F.count("*").alias("documents"))
        for name, _ in sum(self.levels, []):
            known = self.spark.table(name).where(F.col("documents") >= self.min_documents).select("line")
            batch = batch.join(known.hint("merge"), "line", "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(self._merged(self.levels[level]), level + 1)
            self.levels[level] = []
            level += 1

    def _merged(self, runs: list[tuple[str, str]]) -> DataFrame:
        """One row per line of several runs, read as plain files: a union of bucketed tables isn't grouped rightly."""
        rows = self.spark.read.schema("line long, documents long").parquet(*[path for _, path in runs])
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """Hashes of the lines that enough documents hold."""
        return self._merged(sum(self.levels, [])).where(F.col("documents") >= self.min_documents).select("line")

    def close(self) -> None:
        """Remove the runs' names from the catalogue; their files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")
        self.names, self.levels = [], [[]]


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them hold.

    Lines are compared without outer white space and with A-Z lower-cased; a
    document counts once however often it repeats a line, and blank lines
    always stay. All columns are kept, ``text`` with the remaining lines, and
    n_lines (before) and n_dropped are added or replaced. A null text is one
    empty line; repeated rows count as documents of their own; an empty table
    gives an empty result.

    What a text loses depends on the text alone, so lists of lost lines are
    joined back by its hash: ids may be null or repeated.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    key = F.xxhash64(text).alias("key")
    lines = F.pandas_udf(line_hashes, "array<long>")(text).alias("lines")
    batch = F.pmod(F.monotonically_increasing_id(), F.lit(BATCHES)).alias("batch")
    hashed = store(docs.select(key, lines, batch), "line-hashes")
    runs = LineRuns(spark, min_documents)
    for number in range(BATCHES):
        runs.add(hashed.where(F.col("batch") == number))
    common = store(runs.common(), "common-lines")
    runs.close()
    lost = hashed.select("key", F.explode("lines").alias("line")).join(common, "line")
    lost = store(lost.groupBy("key").agg(F.collect_set("line").alias("lost")), "lost-lines")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), key)
    # The lists are far smaller than the texts, so each task looks them up in memory instead of sorting texts.
    kept = rows.join(lost.hint("shuffle_hash"), "key", "left").select(
        "doc", F.pandas_udf(without_lines, KEPT)(F.col("doc.text").cast("string"), "lost").alias("kept")
    )
    return kept.select("doc.*", "kept").withColumns({c: F.col(f"kept.{c}") for c in ("n_lines", "n_dropped", "text")}).drop("kept")


def documents_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document of a dataset folder: its lines, how many are common, and a digest of the remaining text."""
    kept = without_common_lines(read(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
