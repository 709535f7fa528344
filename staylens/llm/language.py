"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's
own list is compared with every profile by the out-of-place distance, the sum
of rank differences, where an n-gram missing from the profile counts the
full list length. The nearest profile names the language.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.common import by_batch, read, remainder

# N-grams in a profile and at most in a document's list.
PROFILE = 400
UNKNOWN = "und"
SPACE = 32

Profiles = dict[str, np.ndarray]


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def ngrams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters and their counts.

    Letters are lower-cased; anything between words becomes one space, which
    also stands at either end. An n-gram is coded as its code points side by
    side, 21 bits each.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.concatenate(([SPACE], np.where(letters[codes], codes, SPACE), [SPACE]))
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    if len(codes) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if codes[-1] != SPACE:
        codes = np.append(codes, SPACE)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes != SPACE], pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, first to last; ties in order of their codes."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def _count_batches():
    letters = letter_table()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, grams, counts = [], [], []
        found: dict[str, list] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            found.setdefault(lang.as_py(), []).append(ngrams(text.as_py(), letters))
        for lang, parts in found.items():
            keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            langs += [lang] * len(keys)
            grams.append(keys)
            counts.append(np.bincount(at, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(grams)), pa.array(np.concatenate(counts))],
            names=["lang", "gram", "n"],
        )

    return work


def learn_profiles(docs: DataFrame) -> Profiles:
    """A profile for every non-null language, from all of its texts.

    ``docs`` has text and lang. The driver receives ``PROFILE`` n-grams a language.
    """
    counted = by_batch(
        docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null"),
        _count_batches, "lang string, gram long, n long",
    ).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= PROFILE).toPandas()
    return {lang: rows.sort_values("rank").gram.to_numpy() for lang, rows in sorted(top.groupby("lang"))}


def _identify_batches(profiles: Profiles):
    names, letters = list(profiles), letter_table()
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    # Rank of every known n-gram in each profile; the last column stands for unknown ones.
    ranks = np.full((len(names), len(known) + 1), -1)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def identify(text: str | None) -> tuple[str, float]:
        grams, counts = ngrams(text, letters)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        own = ranked(grams, counts)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        in_profile = ranks[:, np.where(known[at] == own, at, len(known))]
        off = np.where(in_profile < 0, PROFILE, np.abs(in_profile - np.arange(len(own)))).sum(axis=1)
        best = int(off.argmin())
        others = np.delete(off, best)
        return names[best], float(1 - off[best] / max(1, off[best] + others.min())) if len(others) else 1.0

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [identify(t.as_py()) for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [
                *[batch.column(n) for n in batch.schema.names if n != "text"],
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
            ],
            names=[*[n for n in batch.schema.names if n != "text"], "lang_pred", "score"],
        )

    return work


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Nearest profile of every document: doc_id, lang_pred, score.

    The score is the runner-up's share of the two smallest distances: 0.5 is
    a tie, 1 a perfect match. A text without letters, null or empty, gives
    ``und`` and 0, as does a call without profiles. Ties go to the language
    first in alphabetical order.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return by_batch(texts, _identify_batches, "doc_id long, lang_pred string, score double", profiles)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of a dataset folder, profiles learned from two thirds of them."""
    docs, fold = read(spark, base, "documents"), F.coalesce(remainder("doc_id", 3), F.lit(0))
    found = identify_languages(docs, learn_profiles(docs.where(fold != 1)))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")
