"""Find benchmark passages in documents by winnowed fingerprints.

Both sides keep the smallest hash of every sliding window of word k-grams
(winnowing), so any shared run of ``span`` words leaves at least one common
fingerprint. Fingerprints are joined; each match aligns a benchmark item with
a place in a document, and the alignment is extended over the words
themselves. A run of at least ``span`` equal words, or the whole of a shorter
item, marks the document's words as hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ASCII_LOWER, by_batch, read, small_or_shuffled, store

# ASCII bytes other than letters and digits separate words; all others belong to words.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their word positions for runs of ``span`` word hashes.

    k-grams are just over half a span long. Equal runs of ``span`` words hold
    equal windows, whose leftmost smallest hash is kept on either side.
    """
    gram = span // 2 + 1
    window = span - gram + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    count = len(hashes) - gram + 1
    grams = np.full(count, span, dtype=np.uint64)
    for i in range(gram):
        grams = (grams ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1)
    at = np.unique(lowest + np.arange(count - window + 1))
    return grams[at].view(np.int64), at.astype(np.int32)


def _fingerprint_batches(key: str, spans: list[int], whole: int | None):
    """Rows (key, fingerprint, position). With ``whole`` an item's own length sets its span."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints, places, counts = [], [], []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
            own = spans if whole is None else [min(whole, len(words))] if words else []
            found = [winnow(hashes, span) for span in own]
            prints += [f[0] for f in found]
            places += [f[1] for f in found]
            counts.append(sum(len(f[0]) for f in found))
        keys = np.repeat(np.arange(batch.num_rows), counts)
        empty = np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [
                batch.column(key).take(pa.array(keys)),
                pa.array(np.concatenate([empty, *prints]), pa.int64()),
                pa.array(np.concatenate([empty, *places]).astype(np.int32), pa.int32()),
            ],
            names=[key, "fingerprint", "place"],
        )

    return work


def _extend_batches(span: int):
    """Extend each document's alignments and count the words hit."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_hit, items = [], [], []
        for text, matches in zip(batch.column("text"), batch.column("matches")):
            words = words_of(text.as_py())
            n_words.append(len(words))
            matches = matches.as_py() or []
            if not matches:
                n_hit.append(0)
                items.append([])
                continue
            doc = np.array(words, dtype=object)
            hit = np.zeros(len(words), dtype=bool)
            found = []
            for match in matches:
                item = np.array(words_of(match["text"]), dtype=object)
                need = min(span, len(item))
                occurs = False
                for shift in match["shifts"]:
                    first, last = max(0, -shift), min(len(item), len(doc) - shift)
                    if last - first < need:
                        continue
                    same = np.concatenate(([False], item[first:last] == doc[first + shift : last + shift], [False]))
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    for a, b in zip(edges[::2], edges[1::2]):
                        if b - a >= need:
                            hit[first + shift + a : first + shift + b] = True
                            occurs = True
                if occurs:
                    found.append(match["item"])
            n_hit.append(int(hit.sum()))
            items.append(found)
        names = [n for n in batch.schema.names if n not in ("text", "matches")]
        return pa.RecordBatch.from_arrays(
            [
                *[batch.column(n) for n in names],
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(items, pa.list_(pa.string())),
            ],
            names=[*names, "n_words", "n_hit", "items"],
        )

    return work


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 13) -> DataFrame:
    """Words of each document that lie in a benchmark passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns one row per document row: doc_id, n_words,
    n_hit (words inside an occurrence of ``span`` consecutive item words, or
    of a whole shorter item) and items, the sorted distinct ids of items that
    occur. A null text has no words; an item without words never occurs. An
    item without an id counts as hit but isn't listed. Repeated rows each get
    the same result; either table may be empty.
    """
    items = store(
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
        .where("text is not null")
        .distinct()
        .withColumn("row", F.xxhash64("item", "text")),
        "benchmark",
    )
    prints = store(
        by_batch(items.select("row", "text"), _fingerprint_batches, "row long, fingerprint long, place int", "row", [], span),
        "benchmark-fingerprints",
    )
    # Item lengths under one span need fingerprints of their own; there are fewer than span of them.
    n_words = F.size(F.filter(F.split(F.translate("text", "".join(map(chr, range(128))), _WORD_BYTES[:128].decode()), " +"), lambda w: w != ""))
    lengths = [r[0] for r in items.select(F.least(n_words, F.lit(span))).distinct().collect()]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Rows that share an id share candidates; extension then looks at each row's own words.
    keyed = texts.withColumn("key", F.coalesce("doc_id", F.lit(-1).cast("long")))
    found = by_batch(
        keyed.select("key", "text"), _fingerprint_batches, "key long, fingerprint long, place int",
        "key", sorted(n for n in lengths if n > 0), None,
    )
    aligned = store(
        found.withColumnRenamed("place", "at")
        .join(small_or_shuffled(prints, 20), "fingerprint")
        .groupBy("key", "row")
        .agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts")),
        "alignments",
    )
    matches = store(
        aligned.join(items, "row").groupBy("key").agg(F.collect_list(F.struct("item", "text", "shifts")).alias("matches")),
        "matches",
    )
    size = F.lit(60) + F.aggregate("matches", F.lit(0), lambda n, m: n + F.length(m["text"]) + F.size(m["shifts"]) * 4 + 60)
    joined = keyed.join(small_or_shuffled(matches, size), "key", "left").select("doc_id", "text", "matches")
    hits = by_batch(joined, _extend_batches, "doc_id long, n_words long, n_hit long, items array<string>", span)
    return hits.withColumn("items", F.array_sort(F.array_compact(F.array_distinct("items"))))


def contaminated(n_words, n_hit):
    """A document is contaminated if a twentieth of its words or more are hit."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark contamination of every document of a dataset folder."""
    hits = benchmark_hits(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )
