"""Find personal data in texts: exact patterns plus a conditional random field.

The patterns give emails, IP addresses, payment card numbers and phone
numbers in their standard forms. A linear-chain CRF over word shapes, trained
from a small labelled table, adds the forms that patterns miss. It labels
only words with a digit or an @, since every kind sought has one; other words
are fixed as outside, which splits a text into short chains that are decoded
together in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import by_batch, read

KINDS = ("email", "ip", "card", "phone")

# A found span: start, end (code points, end exclusive), kind.
Span = tuple[int, int, str]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Labelled examples for the CRF, all made up; [kind text] marks a span.
EXAMPLES = (
    "write to [email ann.lee@mail.example.com] today",
    "mail: [email sales-7@shop.example.org], thanks",
    "contact <[email j_doe+x1@example.net]> or call",
    "my address is [email kim99@mail3.example.com]!!",
    "or [email root@localhost] on that host",
    "seen from [ip 192.0.2.17] again",
    "host [ip 198.51.100.204], port 8080",
    "login by [ip 203.0.113.9]:443 failed",
    "the server ([ip 10.20.30.40]) is down",
    "card [card 4000 1234 5678 9010] was charged",
    "pay with [card 4000123456789010] now",
    "number [card 5100-2345-6789-0123], expires 11/27",
    "charged [card 9807915762804490]!! twice",
    "amex [card 3700 123456 12345] on file",
    "call [phone +1 (212) 555-0147] after six",
    "tel. [phone +44 20 7946 0958], office",
    "phone [phone (212) 555-0188] or visit",
    "ring [phone 212-555-0123] today",
    "mobile [phone +49 1512 3456789].",
    "fax [phone 020 7946 0011] only",
    "text [phone 555-0164] to stop",
    "call us at [phone 1-800-555-0199]***",
    "in 2019 there were 350 of them",
    "version 4.0. was released in 2021",
    "licensed under CC BY 4.0.",
    "version 3.0 and 2.11.4 differ",
    "pages 120-135 of volume 7",
    "it cost $1,250.00 in total, or 12.50 each",
    "on 2017-01-31 at 10:45 we met",
    "between 1914 and 1918, then 1939-1945",
    'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" is set',
    'token = "04DBEBAB91AB85687D33EEAAF9AC699E1188F962"!! kept',
    "about 1,000,000 people or 25% of all",
    "a 16x9 screen with 1080p and 4k",
    "room 12b on the 3rd floor, 2nd door",
    "follow @someone and @other_2 there",
    "build 20240131 passed in 35s",
    "score 3:2 after 90 minutes",
    "section 4.2.1 and table 5",
    "chapter 3. then chapter 4.",
    "isbn 978-3-16-148410-0 in print",
    "serial A1B2-C3D4-E5F6 is void",
)
# Words of short runs that are decoded together, padding included; a longer run is decoded on its own.
WORDS_AT_ONCE = 4096
_MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")
_CHAINED = re.compile(r"\S+")
_NEEDED = re.compile(r"[0-9@]")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind's standard form."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
            end = match.end()
        at = text.find("@", max(at + 1, end))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = [int(c) for c in match[0] if c not in " -"] if len(match[0]) < 40 else []
        if 12 <= len(digits) <= 19:
            doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
            if (sum(doubled) + sum(digits[-1::-2])) % 10 == 0:
                found.append((*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((*match.span(), "phone"))
    return found


def _features(words: Sequence[str], i: int, before: str) -> Iterator[str]:
    """Word-shape features of the i-th word of a chain that follows the word ``before``."""
    for name, at in (("", i), ("<", i - 1), (">", i + 1)):
        if not 0 <= at < len(words):
            yield name + "none"
            continue
        core = words[at].strip("\"'!?*#$%&,;:<>[]{}|=~.")
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "9", core))
        yield name + shape[:24]
        yield name + re.sub(r"9+", "9", shape)[:12]
        yield f"{name}digits{min(20, sum(c.isdigit() for c in core))}"
    yield "before=" + before.strip(".:,").lower()[:12]


def _chains(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of words that can be personal data, each with the word before it."""
    end = 0
    while match := _NEEDED.search(text, end):
        line = text.rfind("\n", 0, match.start()) + 1
        stop = text.find("\n", match.start())
        end = len(text) if stop < 0 else stop
        before, run = "", []
        for word in _CHAINED.finditer(text, line, end):
            if _NEEDED.search(word[0]):
                run.append(word.span())
                continue
            if run:
                yield before, run
                run = []
            before = word[0]
        if run:
            yield before, run


class ShapeTagger:
    """Linear-chain CRF with a first and an inner tag for each kind."""

    def __init__(self, examples: Sequence[str] = EXAMPLES, steps: int = 300, penalty: float = 0.01):
        self.tags = ["outside", *[f"{place} {kind}" for kind in KINDS for place in ("first", "inner")]]
        self.ids: dict[str, int] = {}
        chains, gold = [], []
        for example in examples:
            text, spans, cut = "", [], 0
            for mark in _MARKED.finditer(example):
                text += example[cut : mark.start()]
                spans.append((len(text), len(text) + len(mark[2]), mark[1]))
                text += mark[2]
                cut = mark.end()
            text += example[cut:]
            for before, run in _chains(text):
                words = [text[a:b] for a, b in run]
                chains.append([[self.ids.setdefault(f, len(self.ids)) for f in _features(words, i, before)] for i in range(len(words))])
                own = []
                for a, b in run:
                    span = next((s for s in spans if a < s[1] and b > s[0]), None)
                    own.append(0 if span is None else self.tags.index(("first " if a <= span[0] else "inner ") + span[2]))
                gold.append(own)
        n = len(self.tags)
        self.emit = np.zeros((len(self.ids) + 1, n))
        self.move = np.zeros((n + 1, n))  # the last row starts a chain
        # An inner tag only follows a tag of its own kind.
        self.barred = np.zeros((n + 1, n), dtype=bool)
        for inner in range(2, n, 2):
            self.barred[:, inner] = True
            self.barred[[inner - 1, inner], inner] = False
        self._train(chains, gold, steps, penalty)

    def _batch(self, chains: Sequence[Sequence[Sequence[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores (chain, place, tag), padded, and chain lengths."""
        lengths = np.array([len(c) for c in chains])
        scores = np.zeros((len(chains), int(lengths.max()), len(self.tags)))
        for i, chain in enumerate(chains):
            for j, features in enumerate(chain):
                scores[i, j] = self.emit[features].sum(0)
        return scores, lengths

    def _train(self, chains, gold, steps, penalty) -> None:
        """Gradient ascent on the penalised log-likelihood, by forward and backward sums."""
        moments = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for _ in range(steps):
            slope_emit, slope_move = -penalty * self.emit, -penalty * self.move
            move = np.where(self.barred, -1e9, self.move)
            for chain, tags in zip(chains, gold):
                score = np.array([self.emit[f].sum(0) for f in chain])
                ahead, back = np.empty_like(score), np.zeros_like(score)
                ahead[0] = move[-1] + score[0]
                for t in range(1, len(chain)):
                    ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + move[:-1], axis=0) + score[t]
                for t in range(len(chain) - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(move[:-1] + score[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                for t, features in enumerate(chain):
                    error = -np.exp(ahead[t] + back[t] - total)
                    error[tags[t]] += 1
                    slope_emit[features] += error
                    if t == 0:
                        slope_move[-1] += error
                        continue
                    slope_move[:-1] -= np.exp(ahead[t - 1][:, None] + move[:-1] + score[t] + back[t] - total)
                    slope_move[tags[t - 1], tags[t]] += 1
            for weights, slope, moment in zip((self.emit, self.move), (slope_emit, slope_move), moments):
                moment += slope**2
                weights += 0.3 * slope / np.sqrt(moment + 1e-8)

    def decode(self, chains: Sequence[Sequence[Sequence[int]]]) -> list[np.ndarray]:
        """Most likely tags of each chain, by Viterbi over the whole batch."""
        score, lengths = self._batch(chains)
        move = np.where(self.barred, -1e9, self.move)
        best = move[-1] + score[:, 0]
        steps = []
        for t in range(1, score.shape[1]):
            paths = best[:, :, None] + move[:-1]
            steps.append(paths.argmax(1))
            on = (t < lengths)[:, None]
            best = np.where(on, paths.max(1) + score[:, t], best)
        out = []
        for i, length in enumerate(lengths):
            tags = [int(best[i].argmax())]
            for t in range(length - 2, -1, -1):
                tags.append(int(steps[t][i, tags[-1]]))
            out.append(np.array(tags[::-1]))
        return out

    def spans(self, text: str) -> list[Span]:
        """Spans of tagged words, without the punctuation around them."""
        found: list[Span] = []
        # Runs of about the same length are decoded together, so that little is padding.
        alike: dict[int, list[tuple[str, list[tuple[int, int]]]]] = {}
        for run in _chains(text):
            length = len(run[1]).bit_length()
            alike.setdefault(length, []).append(run)
            if len(alike[length]) << length >= WORDS_AT_ONCE:
                found += self._tagged(text, alike.pop(length))
        for runs in alike.values():
            found += self._tagged(text, runs)
        return found

    def _tagged(self, text: str, runs: Sequence[tuple[str, list[tuple[int, int]]]]) -> list[Span]:
        """Spans in runs of words that are decoded together."""
        chains = []
        for before, run in runs:
            words = [text[a:b] for a, b in run]
            chains.append([[self.ids.get(f, -1) for f in _features(words, i, before)] for i in range(len(words))])
        found: list[Span] = []
        for (_, part), tags in zip(runs, self.decode(chains)):
            i = 0
            while i < len(part):
                if tags[i] == 0:
                    i += 1
                    continue
                j = i + 1
                while j < len(part) and tags[j] == tags[i] + tags[i] % 2 and tags[j] % 2 == 0:
                    j += 1
                start, end = part[i][0], part[j - 1][1]
                while end > start and not text[end - 1].isalnum():
                    end -= 1
                kind = KINDS[(tags[i] - 1) // 2]
                opening = "+(" if kind == "phone" else ""
                while start < end and not (text[start].isalnum() or text[start] in opening):
                    start += 1
                if start < end:
                    found.append((start, end, kind))
                i = j
        return found


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def find_spans(text: str | None, tagger: ShapeTagger) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those together with the tagger's spans that overlap none of them."""
    if not text or not _NEEDED.search(text):
        return [], []
    base = sorted(pattern_spans(text), key=_place)
    taken = sorted(base)
    starts = np.array([s[0] for s in taken])
    reach = np.maximum.accumulate([s[1] for s in taken]) if taken else starts
    extra = []
    for span in tagger.spans(text):
        before = int(np.searchsorted(starts, span[1])) - 1
        if before < 0 or reach[before] <= span[0]:
            extra.append(span)
    return base, sorted([*base, *extra], key=_place)


def _listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _span_batches(tagger: ShapeTagger):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_spans(t.as_py(), tagger) for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([_listed(b) for b, _ in found]), pa.array([_listed(s) for _, s in found])],
            names=["doc_id", "base", "spans"],
        )

    return work


def personal_data(docs: DataFrame, examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """Spans of personal data in every text: doc_id, base, spans.

    Both list ``kind:start:end`` by start, comma-joined, in code points with
    the end exclusive: ``base`` what the patterns find, ``spans`` also what
    the tagger adds. A null or empty text has none; repeated rows each get
    the same result; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return by_batch(texts, _span_batches, "doc_id long, base string, spans string", ShapeTagger(examples))


def masked(text: Column, examples: Sequence[str] = EXAMPLES) -> Column:
    """The text with every span replaced by its kind, such as ``[email]``; null stays null."""
    tagger = ShapeTagger(examples)

    def mask_one(text: str | None) -> str | None:
        if text is None:
            return None
        parts, end = [], 0
        for start, stop, kind in find_spans(text, tagger)[1]:
            if start >= end:
                parts += [text[end:start], f"[{kind}]"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_one)

    return mask(text)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of a dataset folder."""
    found = personal_data(read(spark, base, "documents"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
