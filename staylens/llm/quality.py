"""Text quality scores from document statistics.

Statistics of a text's characters, words and lines pass through random
Fourier features, which approximate a Gaussian kernel. Ridge regression on
them is fitted from normal equations that every task adds up for its own
rows, and isotonic calibration turns its output into the share of good
documents at that level.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import by_batch, read, remainder, store

FEATURES = 256
RIDGE = 1e-3
SEED = 11
# Raw scores are calibrated on a grid of this many steps between -1 and 2.
LEVELS = 600

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+/<=>@\\^_~{}[]", b".,;:", b"\n", b" \t")
N_STATISTICS = len(_GROUPS) + 10


def statistics(text: str | None) -> np.ndarray:
    """Fixed-length numbers describing one text; an empty or null text gives zeros."""
    out = np.zeros(N_STATISTICS, dtype=np.float32)
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    out[: len(_GROUPS)] = [counts[list(g)].sum() / len(data) for g in _GROUPS]
    lines = data.split(b"\n")
    n = len(words)
    out[len(_GROUPS) :] = (
        counts[128:].sum() / len(data),
        math.log(n),
        math.log(len(data) / n),
        len(set(words)) / n**0.8,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(map(bytes.__eq__, words, words[2:])) / n,
        1 - len(set(lines)) / len(lines),
        math.log(n / len(lines) + 1),
        math.log(max(map(len, words))),
        sum(map(bytes.isalnum, words)) / n,
    )
    return out


class QualityModel:
    """A fitted scorer: standardisation, random features, ridge weights, calibration."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.scale = mean, np.where(scale > 1e-9, scale, 1.0)
        self.directions = rng.normal(size=(N_STATISTICS, FEATURES)) / math.sqrt(N_STATISTICS)
        self.phases = rng.uniform(0, 2 * math.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.levels, self.shares = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, after a leading one."""
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = math.sqrt(2 / FEATURES) * np.cos(z @ self.directions + self.phases)
        return np.hstack([np.ones((len(stats), 1)), waves])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores between 0 and 1."""
        return np.interp(self.raw(stats), self.levels, self.shares)


def _stack(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), N_STATISTICS)


def _statistics_batches():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(t.as_py()).tolist() for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rows, pa.list_(pa.float32()))], names=["doc_id", "stats"]
        )

    return work


def _normal_equations(model: QualityModel):
    """Upper triangle of the cross products of features and label, one row per cell."""
    cells = np.triu_indices(FEATURES + 2)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        z = model.features(_stack(batch.column("stats")))
        z = np.hstack([z, np.asarray(batch.column("label"), dtype=np.float64)[:, None]])
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (cells[0].astype(np.int32), cells[1].astype(np.int32), (z.T @ z)[cells]))], names=["i", "j", "v"]
        )

    return work


def _levels(model: QualityModel):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = np.clip(model.raw(_stack(batch.column("stats"))), -1, 2)
        level = np.round((raw + 1) * LEVELS / 3).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(level), batch.column("label")], names=["level", "label"])

    return work


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values in weighted squares: pools neighbours that violate the order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled document.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either don't count, and repeated rows count each time. Without any label
    every score is 0.5. Only fixed-size sums reach the driver.
    """
    stats = by_batch(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _statistics_batches, "doc_id long, stats array<float>"
    )
    marks = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")).dropna()
    rows = store(stats.join(marks, "doc_id"), "labelled-statistics")
    moments = rows.select(F.posexplode("stats"), "label").groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not moments:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    model = QualityModel(np.array([m[1] for m in moments]), np.array([m[2] for m in moments]))
    sums = by_batch(rows, _normal_equations, "i int, j int, v double", model).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = FEATURES + 2
    gram = np.zeros((size, size))
    gram[sums.i, sums.j] = gram[sums.j, sums.i] = sums.v
    inner = gram[:-1, :-1]
    model.weights = np.linalg.solve(inner + RIDGE * inner[0, 0] * np.eye(size - 1) / size, gram[:-1, -1])
    levels = by_batch(rows, _levels, "level int, label double", model).groupBy("level").agg(F.count("*"), F.avg("label")).orderBy("level").collect()
    model.levels = np.array([r[0] for r in levels]) * 3 / LEVELS - 1
    model.shares = isotonic(np.array([r[2] for r in levels]), np.array([r[1] for r in levels]))
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column under a fitted model; empty and null texts have one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, N_STATISTICS)))

    return score(text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document of a dataset folder, learned from two thirds of its labels."""
    docs, fold = read(spark, base, "documents"), F.coalesce(remainder("doc_id", 3), F.lit(0))
    model = fit(docs, read(spark, base, "labels").where(fold != 1))
    scored = docs.select("doc_id", (fold == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
