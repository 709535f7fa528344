"""Learned operators: held-out accuracy on made-up texts, and exact parts against direct computation."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import language, language_model, neighbours, quality
from tests.llm.conftest import DOCS, documents


def test_isotonic_is_the_closest_ordered_fit():
    values, weights = np.array([0.2, 0.1, 0.4, 0.3, 0.3, 0.9]), np.array([1, 3, 1, 1, 2, 1.0])
    assert np.allclose(quality.isotonic(values, weights), [0.125, 0.125, 0.325, 0.325, 0.325, 0.9])


def test_quality_separates_held_out_texts(spark, words):
    rng = random.Random(2)
    texts, marks = [], []
    for i in range(300):
        own, bad = words(rng.randint(20, 200)), i % 3 == 0
        texts.append(" ".join(w.upper() + "!!" if i % 2 else f"{w} |" for w in own) if bad else " ".join(own) + ".")
        marks.append((i, int(not bad)))
    labels = spark.createDataFrame([*marks[:200], (7, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(documents(spark, [*texts, None], "stats label"), labels)
    scores = model.score(np.array([quality.statistics(t) for t in texts[200:]]))
    assert [int(s >= 0.5) for s in scores] == [m for _, m in marks[200:]]
    odd = model.score(np.array([quality.statistics(t) for t in (None, "", "x" * 100_000)]))
    assert ((odd >= 0) & (odd <= 1)).all()
    none = quality.fit(documents(spark, texts[:3]), labels.limit(0))
    assert none.score(np.array([quality.statistics("a b")])).tolist() == [0.5]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    pools = {"aa": "the and ing tion ver".split(), "bb": "que les eau oir ent".split(), "cc": "щи ра но ли".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(pools[lang], k=2)) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in pools for _ in range(20)] + [(None, "aa"), ("the", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(profiles) == ["aa", "bb", "cc"]
    held = [(lang, text(lang, n)) for lang in pools for n in (5, 30)]
    docs = documents(spark, [*[t for _, t in held], None, "", "12 !?"], "lang_pred score")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, profiles).collect()}
    assert [found[i][0] for i in range(len(held))] == [lang for lang, _ in held]
    assert [found[len(held) + i] for i in range(3)] == [("und", 0.0)] * 3
    assert language.identify_languages(docs, {}).select("lang_pred").distinct().collect()[0][0] == "und"


def _katz(texts):
    """A backoff model in plain dictionaries: its probability of a word after another, and its known words."""
    pairs, words = Counter(), Counter()
    for text in texts:
        tokens = ["<start>", *(text or "").lower().split(), "<end>"]
        pairs.update(itertools.pairwise(tokens))
        words.update(tokens[1:])

    def discount(counts):
        few = Counter(counts.values())
        rest = 6 * few[6] / few[1]
        share = {n: ((n + 1) * few[n + 1] / few[n] / n - rest) / (1 - rest) for n in range(1, 6) if few[n] and rest < 1}
        return {key: n * (share[n] if 0 < share.get(n, 1) < 1 else 1) for key, n in counts.items()}

    kept, total = discount(words), sum(words.values())
    left = max(1 - sum(kept.values()) / total, 0.5 / (total + 0.5))
    alone = lambda w: kept[w] * (1 - left) / sum(kept.values()) if w in kept else left
    seen = discount(pairs)

    def probability(before, word):
        here = {w: n for (b, w), n in seen.items() if b == before}
        if not here:
            return alone(word)
        n = sum(count for (b, _), count in pairs.items() if b == before)
        free = max(1 - sum(here.values()) / n, 0.5 / (n + 0.5))
        if word in here:
            return here[word] * (1 - free) / sum(here.values())
        return free * alone(word) / (1 - sum(map(alone, here)))

    return probability, list(words)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_backoff_scores_match_a_plain_model_that_sums_to_one(spark, words, block_bytes):
    texts = [" ".join(words(random.Random(i).randint(1, 60), 60)) for i in range(40)] + ["Only once", None, ""]
    held = [" ".join(words(30, 90)), "never seen", "once only ONCE", "", None]
    probability, known = _katz(texts)
    for before in ("<start>", known[0], known[7], "once", "never-seen"):
        assert sum(probability(before, w) for w in [*known, "unknown"]) == pytest.approx(1, abs=1e-9)
    docs = documents(spark, [*texts, *held], "block learn bucket")
    found = {r.doc_id: r.score for r in language_model.backoff_scores(docs, F.col("doc_id") < len(texts), block_bytes).collect()}
    for i, text in enumerate([*texts, *held]):
        tokens = ["<start>", *(text or "").lower().split(), "<end>"]
        assert found[i] == pytest.approx(sum(math.log10(probability(*pair)) for pair in itertools.pairwise(tokens)))


def test_base_score(spark):
    docs = documents(spark, ["A b\tb", "c", None, "b new"])
    rows = {r.doc_id: r for r in language_model.backoff_scores(docs, F.col("doc_id") < 3).collect()}
    counts = Counter(["a", "b", "b", "c", *["end"] * 3])
    log = lambda w: math.log10((counts[w] + 0.5) / (7 + 0.5 * 5))
    assert rows[0].base_score == pytest.approx(log("a") + 2 * log("b") + log("end"))
    assert (rows[2].n_tokens, rows[3].n_tokens, rows[3].n_known, rows[3].train_tokens) == (1, 3, 2, 7)
    assert rows[3].base_score == pytest.approx(log("b") + log("new") + log("end"))
    assert language_model.backoff_scores(docs, F.lit(False)).where("n_known = 0 AND train_tokens = 0").count() == 4
    assert language_model.backoff_scores(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []


def test_one_block_that_added_to_a_key_is_chosen():
    keys = np.array([2, 4, 7], np.uint64)
    asked = [language_model.ask(block, keys, np.array([counts]), 1) for block, counts in enumerate([(0, 1, 2), (3, 0, 5)])]
    answers = language_model.answer(pa.concat_tables(asked)).to_pylist()
    assert [np.frombuffer(r["totals"]).tolist() for r in answers] == [[3, 1, 7]] * 2
    assert [np.frombuffer(r["chosen"], np.bool_).tolist() for r in answers] == [[False, True, True], [True, False, False]]


def test_texts_are_scored_where_they_are_stored(spark):
    """Only answers are shuffled to the texts; repeated rows and rows without an id or text are scored one by one."""
    rows = [(i % 20 or None, f"a b{i % 20} c") for i in range(60)] + [(7, None), (7, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, tables = [], spark.catalog.listTables()
    for block_bytes in (20, 150, 1 << 20):
        scores = language_model.backoff_scores(docs, F.col("doc_id") > 5, block_bytes)
        assert scores._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        found.append(Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.score, 9)) for r in scores.collect()))
    assert found[0] == found[1] == found[2]
    assert sorted(found[0].values()) == [1] + [2] + [3] * 20
    assert spark.catalog.listTables() == tables


def test_neighbour_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16)).round(3)
    points[100:160] = points[7]  # one vector shared by many rows
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, 5).orderBy("query_id", "rank").collect()
    hits = 0
    for query, group in itertools.groupby(found, key=lambda r: r.query_id):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(1500), far))[:5]
        group = list(group)
        assert [r.rank for r in group] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(far[r.vec_id]) for r in group)
        hits += len({r.vec_id for r in group} & set(best.tolist()))
        if query == 100:
            assert [r.vec_id for r in group] == [7, 101, 102, 103, 104]
    assert len(found) == 75 and hits >= 0.9 * 75
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") > 0).collect() == []
    shorter = spark.createDataFrame([(10, [1.0]), (11, [4.0]), (12, [2.0]), (20, [1.0, 1.0])], table.schema)
    few = neighbours.nearest_neighbours(table.where("vec_id < 3").unionByName(shorter), F.col("vec_id") % 10 == 0).collect()
    assert sorted(r.vec_id for r in few if r.query_id == 0) == [1, 2]
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few if r.query_id > 0] == [(10, 1, 12, 1.0), (10, 2, 11, 3.0)]


def test_neighbours_in_a_close_group_beside_a_very_large_vector(spark):
    rng = np.random.default_rng(8)
    close = rng.normal(size=16) + rng.normal(scale=0.0003, size=(3000, 16))
    points = np.concatenate([close, rng.normal(size=(500, 16)), [[1000.0] + [0.0] * 15]])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    best = {q: np.argsort(((points - points[q]) ** 2).sum(1))[1:11].tolist() for q in range(0, len(points), 50)}
    assert len(found) == 10 * len(best)
    for group in (range(3000), range(3000, 3501)):
        own = [r.vec_id in best[r.query_id] for r in found if r.query_id in group]
        assert sum(own) >= 0.9 * len(own)
