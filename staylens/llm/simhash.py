"""Near-duplicate documents by SimHash and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits are found by
equality joins alone. The fingerprint is cut into two 32-bit segments, fewer
than a plain segment index needs: of three differing bits, one segment holds
at most one. Each segment is therefore indexed whole, and once per bit with
that bit deleted. Fingerprints that share an entry are verified by counting
their differing bits inside the join, so only true links leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ASCII_LOWER, by_batch, read, store
from staylens.llm.graph import connected_components

SEED = 42
SEGMENT_BITS = 32
# Most differing bits that two segments with one deleted bit can guarantee.
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; zero without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit
    is set if it is set in over half of the shingles' XXH64 values, repeats
    included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_batches(shingle_words: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
        )

    return work


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash of every document: doc_id, fingerprint long. A null text has no words."""
    return by_batch(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        _fingerprint_batches,
        "doc_id long, fingerprint long",
        shingle_words,
    )


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_distance`` bits apart: (a, b).

    ``prints`` has one long column ``fingerprint`` without repeats. In a
    bit-deleted entry one side has the bit set and the other not, so a pair
    meets once there and not in all 32 entries of an equal segment.

    Both sides are shuffled at any size: each fingerprint becomes some 17
    entries, which the size of the stored table doesn't show.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")

    def entries(bit_set: bool, name: str) -> DataFrame:
        keys = []
        for half in range(2):
            segment = F.shiftrightunsigned("fingerprint", half * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
            keys.append(segment + F.lit((half * 64 + SEGMENT_BITS) << SEGMENT_BITS))
            for bit in range(SEGMENT_BITS):
                has = segment.bitwiseAND(F.lit(1 << bit)) != 0
                deleted = segment.bitwiseAND(F.lit(~(1 << bit) & ((1 << SEGMENT_BITS) - 1)))
                keys.append(F.when(has if bit_set else ~has, deleted + F.lit((half * 64 + bit) << SEGMENT_BITS)))
        return prints.select(F.explode(F.array_compact(F.array(*keys))).alias("entry"), F.col("fingerprint").alias(name))

    whole = F.shiftright("entry", SEGMENT_BITS).bitwiseAND(F.lit(63)) == SEGMENT_BITS
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    left, right = entries(False, "a"), entries(True, "b")
    return left.hint("merge").join(right, "entry").where(near & (~whole | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    reachable, the document's own included. Documents without words share
    fingerprint zero and are linked like any others. Repeated rows stay; a
    null doc_id is part of its group but never names one unless all are null.
    An empty table gives an empty result. Only doc_id and text are used.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    classes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = store(connected_components(links(classes.select("fingerprint"), max_distance)), "fingerprint-roots")
    # Most fingerprints have no neighbour; their class already is the component.
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document of a dataset folder, fingerprints as 16 hex digits."""
    found = near_duplicates(read(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
