"""Periodic runs: stretches of a text that repeat the same few words over and over.

The words of a text are read into a suffix automaton, whose suffix links form
a tree. Every state on the path from a prefix's state to the root stands for
suffixes of that prefix. A link-cut tree keeps where each of them ended last:
appending a word makes its whole root path one segment of the new end, and
each older segment on that path gives the distance between its previous and
its new end. A distance no longer than the suffixes of the segment is a
square, two equal neighbouring halves. Squares of one period at consecutive
ends make up a run.

Periods are found in this way only for words that can lie in a run at all: all
three neighbouring words in a run come back once a period, so stretches whose
word triples are rarer are left out first. That loses no run.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import by_batch

# A run holds at least so many words and so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix.

    The root is state 1; 0 stands for no state.
    """
    length, link, step, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(1)
        step.append({})
        at = last
        while at and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at:
            target = step[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                step.append(step[target].copy())
                link[target] = link[new] = copy
                while at and step[at].get(word) == target:
                    step[at][word] = copy
                    at = link[at]
        last = new
        prefixes.append(new)
    return length, link, prefixes


class RootPaths:
    """Link-cut tree over suffix links in which every preferred path carries one end position.

    Each path is a splay tree ordered by depth, so one access costs amortised
    logarithmic time however deep the tree is. ``end`` is kept at the top
    node of a path's splay tree.
    """

    def __init__(self, link: list[int]):
        self.parent = list(link)
        self.upper, self.lower = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        p = parent[x]
        g = parent[p]
        if upper[g] == p:
            upper[g] = x
        elif lower[g] == p:
            lower[g] = x
        else:
            self.end[x] = self.end[p]
        near, far = (upper, lower) if upper[p] == x else (lower, upper)
        moved = far[x]
        near[p] = moved
        if moved:
            parent[moved] = p
        far[x], parent[p], parent[x] = p, x, g

    def _raise(self, x: int) -> None:
        """Splay a node to the top of its path's tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        while (p := parent[x]) and (upper[p] == x or lower[p] == x):
            g = parent[p]
            if g and (upper[g] == p or lower[g] == p):
                self._rotate(p if (upper[g] == p) == (upper[p] == x) else x)
            self._rotate(x)

    def recolour(self, node: int, end: int) -> list[tuple[int, int]]:
        """Give the whole path from ``node`` to the root the end position ``end``.

        Returns each older segment on it as (its deepest node on the path, its previous end).
        """
        segments, below = [], 0
        while node:
            self._raise(node)
            segments.append((node, self.end[node]))
            if rest := self.lower[node]:
                self.end[rest] = self.end[node]
            self.lower[node] = below
            below, node = node, self.parent[node]
        self.end[below] = end
        return segments


def squares(words: list[int]) -> list[tuple[int, int]]:
    """(last word, period) of every square whose half isn't itself a repetition, by last word."""
    length, link, prefixes = suffix_automaton(words)
    paths, found = RootPaths(link), []
    for end, state in enumerate(prefixes):
        for node, previous in paths.recolour(state, end):
            if previous >= 0 and end - previous <= length[node]:
                found.append((end, end - previous))
    return found


def _stretches(ids: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """(start, stop) of the stretches outside which no run can lie.

    A run of period q has a word triple at every word but its last two, so each
    of them occurs at least as often as q goes into that number.
    """
    needed = min((max(min_words, min_periods * q) - 2) // q for q in range(1, min_words + 1))
    if len(ids) < min_words:
        return []
    if needed < 2:
        return [(0, len(ids))]
    size, part = len(ids), np.zeros(len(ids) - 2, dtype=np.int64)
    _, pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)
    _, triples = np.unique(pairs[:-1] * size + ids[2:], return_inverse=True)
    alive = np.ones(len(triples), dtype=bool)
    while True:
        _, key, counts = np.unique(part[alive] * size + triples[alive], return_inverse=True, return_counts=True)
        kept = counts[key] >= needed
        if kept.all():
            break
        alive[np.flatnonzero(alive)[~kept]] = False
        part = np.cumsum(~alive)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], alive, [0])).astype(np.int8))).reshape(-1, 2)
    return [(a, b + 2) for a, b in edges.tolist() if b + 2 - a >= min_words]


def periodic_runs(
    words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in a sequence of words, by start and period.

    Words one period apart are equal throughout a run, the period is the
    smallest such distance, and no neighbouring word continues it. Runs have
    at least ``min_words`` words and ``min_periods`` (two or more) periods.
    Memory grows with the words that survive the triple count, not with
    periods or runs.
    """
    if min_periods < 2:
        raise ValueError("a run needs at least two periods")
    number = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    found = []
    for start, stop in _stretches(ids, min_words, min_periods):
        for first, last, period in _unbroken(squares(ids[start:stop].tolist())):
            begin, length = first - 2 * period + 1, last - first + 2 * period
            if length >= max(min_words, min_periods * period):
                found.append((start + begin, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _unbroken(found: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(first last word, last last word, period) of squares of one period that end at neighbouring words."""
    spans: list[list[int]] = []
    latest: dict[int, list[int]] = {}
    for end, period in found:
        span = latest.get(period)
        if span and span[1] == end - 1:
            span[1] = end
        else:
            latest[period] = [end, end, period]
            spans.append(latest[period])
    return [tuple(s) for s in spans]


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run contains after its first period."""
    if not runs:
        return words
    change = [0] * (len(words) + 1)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, accumulate(change)) if not inside]


def _run_batches(min_words: int, min_periods: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, texts = [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            found = periodic_runs(words, min_words, min_periods)
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            texts.append(b" ".join(collapsed(words, found)).decode("utf-8", "surrogatepass"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts)], names=["doc_id", "runs", "text"])

    return work


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Runs of every document and its text with each run cut down to one period.

    Returns doc_id, runs (array of start, length and period in words, by start
    and period) and text (the words that stay, joined by one space). Words
    are runs of anything but ASCII white space, compared exactly. Null and
    empty texts have no runs and an empty text; repeated rows stay; only
    doc_id and text are used. Every document is worked on alone, so nothing is shuffled.
    """
    return by_batch(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        _run_batches,
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string",
        min_words,
        min_periods,
    )


def _summary_batches():
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for runs, text in zip(batch.column("runs").to_pylist(), batch.column("text").to_pylist()):
            listed = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
            top = min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default={})
            start, length, period = (top.get(k) for k in ("start", "length", "period"))
            rows.append(
                {
                    "n_runs": len(runs),
                    "start": start,
                    "length": length,
                    "period": period,
                    "exponent_milli": 1000 * length // period if top else None,
                    "runs_sha256": hashlib.sha256(listed.encode()).hexdigest(),
                    "collapsed_sha256": hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                }
            )
        numbers = [pa.array([r[k] for r in rows], pa.int64()) for k in ("n_runs", "start", "length", "period", "exponent_milli")]
        digests = [pa.array([r[k] for r in rows], pa.string()) for k in ("runs_sha256", "collapsed_sha256")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, *digests], names=["doc_id", *rows[0]])

    return work


def repetition_summary(docs: DataFrame) -> DataFrame:
    """One row per document on its runs, to compare corpora or versions of them.

    Returns doc_id, n_runs; start, length, period and exponent_milli (1000 x
    length / period, rounded down) of the run with the most periods, the
    earliest one on ties, all null without runs; and SHA-256 digests of the
    list of runs and of the text with runs cut down to one period.
    """
    return by_batch(
        repeated_stretches(docs),
        _summary_batches,
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string",
    )
