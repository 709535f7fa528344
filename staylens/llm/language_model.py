"""Score texts with a Katz backoff bigram model.

Good and Turing's estimate discounts small counts, and the mass so freed in a
context is shared among the words never seen there, in proportion to their
own probability. Each context's backoff weight makes its distribution sum to
exactly one over the known words and a single unknown one. A token is looked
up as a pair, and only if that was never seen as a word.

Texts are dealt into blocks. A block asks once for each distinct word and pair
it holds, so a frequent one costs no more than a rare one. What all blocks
add to a key is summed in the key's bucket and sent back to every block that
asked. This happens twice: for the counts, then for the sums over each
context's seen words, from which its backoff weight follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ASCII_LOWER, read, remainder, store, store_by

# Counts above this are trusted as they are.
TRUSTED = 5
# Every context, and the word table itself, leaves at least this count to unseen words.
LEAST_LEFT = 0.5
# Bytes of text in a block, on average, and as many blocks as buckets.
BLOCK_BYTES = 8 << 20
# Files that the texts are stored in at most, which is Spark's own limit; beyond it, a file has several blocks.
MOST_BUCKETS = 100_000
# Words are keyed by XXH64; no word is empty or holds white space, so these are free.
START, END = (np.uint64(xxhash.xxh64_intdigest(mark) & ~1) for mark in (b" start", b" end"))
# The lowest bit of a key tells pairs from words.
PAIR = np.uint64(1)
# Odd factor that tells a pair from its reverse.
FIRST = np.uint64(0x9E3779B97F4A7C15)

ASKED = "block long, bucket long, keys binary, amounts binary"
ANSWERED = "block long, bucket long, totals binary, chosen binary, summary array<long>"


def token_keys(text: str | None) -> np.ndarray:
    """Keys of a text's words, A-Z lower-cased, between a start and an end mark."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.concatenate(([START], keys & ~PAIR, [END]))


class Block:
    """The distinct words and pairs of some texts, and where each token finds its own."""

    def __init__(self, texts: pa.ChunkedArray):
        streams = [token_keys(t.as_py()) for t in texts]
        self.sizes = np.array([len(s) - 1 for s in streams])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, place = np.unique(np.concatenate(streams), return_inverse=True)
        marks = self.starts + np.arange(len(streams))
        self.word = np.delete(place, marks)
        pairs, self.pair = np.unique(np.delete(place, marks + self.sizes) * len(self.words) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(pairs, len(self.words))

    def keys(self) -> np.ndarray:
        """Keys of all words, then of all pairs."""
        return np.concatenate([self.words, self.words[self.before] * FIRST + self.words[self.after] | PAIR])


def ask(block: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket with a block's keys, in ascending order, and what it adds to them.

    ``amounts`` has one row for each quantity.
    """
    order = np.argsort(keys)
    keys, amounts = keys[order], amounts[:, order].astype(np.float64)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    return pa.table({
        "block": pa.array([block] * len(starts), pa.int64()),
        "bucket": bucket[starts],
        "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "amounts": pa.array([amounts[:, a:b].tobytes() for a, b in spans], pa.binary()),
    })


def answer(rows: pa.Table) -> pa.Table:
    """Totals of a bucket's keys for every block that asked, in the order it asked.

    ``chosen`` is true for exactly one of the blocks that added to a key. One row also has the bucket's summary: how many
    words, then pairs, were counted 1 to ``TRUSTED`` + 1 times, all words'
    counts and the number of counted words.
    """
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows["keys"]]
    amounts = np.concatenate(
        [np.frombuffer(a.as_py()).reshape(-1, len(k)) for a, k in zip(rows["amounts"], keys)], axis=1
    )
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.array([np.bincount(place, a) for a in amounts])
    adding = np.flatnonzero(amounts[0] > 0)
    chosen = np.zeros(len(place), np.bool_)
    chosen[adding[np.unique(place[adding], return_index=True)[1]]] = True
    totals = sums[:, place]
    is_pair = (distinct & PAIR).astype(bool)
    few = [np.count_nonzero(sums[0][group] == n) for group in (~is_pair, is_pair) for n in range(1, TRUSTED + 2)]
    summary = [*few, int(sums[0][~is_pair].sum()), np.count_nonzero(sums[0][~is_pair])]
    ends = np.cumsum([len(k) for k in keys])
    return pa.table({
        "block": rows["block"],
        "bucket": rows["bucket"],
        "totals": pa.array([totals[:, b - len(k) : b].tobytes() for k, b in zip(keys, ends)], pa.binary()),
        "chosen": pa.array([chosen[b - len(k) : b].tobytes() for k, b in zip(keys, ends)], pa.binary()),
        "summary": pa.array([summary] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
    })


def answered(rows: pa.Table, keys: np.ndarray, step: int, column: str = "totals") -> np.ndarray:
    """A column of a block's answers of one step, in the order of ``keys``; one row for each quantity."""
    parts = sorted((r for r in rows.to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    # The first step asks for one quantity, the second for two.
    kind, quantities = (np.bool_, 1) if column == "chosen" else (np.float64, step)
    values = np.concatenate([np.frombuffer(r[column], kind).reshape(quantities, -1) for r in parts], axis=1)
    out = np.empty_like(values)
    out[:, np.argsort(keys)] = values
    return out


def shares(few: list[int]) -> np.ndarray:
    """Share of each count from 0 to ``TRUSTED`` + 1 that Good-Turing discounting keeps, by Katz's formula.

    ``few`` says how many words or pairs have each count from 1. Where that
    is too sparse to give a share between 0 and 1, the count stays.
    """
    out = np.ones(TRUSTED + 2)
    rest = (TRUSTED + 1) * few[TRUSTED] / few[0] if few[0] else 1.0
    for n in range(1, TRUSTED + 1):
        if few[n - 1] and rest < 1:
            share = ((n + 1) * few[n] / few[n - 1] / n - rest) / (1 - rest)
            if 0 < share < 1:
                out[n] = share
    return out


@dataclass
class Totals:
    """What the model needs to know about all training texts together."""

    tokens: int
    distinct: int
    word_shares: np.ndarray
    pair_shares: np.ndarray
    # Discounted count of all words, and the probability left to an unknown one.
    kept: float
    left: float

    @classmethod
    def of(cls, summary: list[int]) -> Totals:
        few_words, few_pairs = summary[: TRUSTED + 1], summary[TRUSTED + 1 : -2]
        tokens, distinct = summary[-2:]
        word_shares = shares(few_words)
        kept = tokens - sum(n * few_words[n - 1] * (1 - word_shares[n]) for n in range(1, TRUSTED + 1))
        left = max(1 - kept / tokens, LEAST_LEFT / (tokens + LEAST_LEFT)) if tokens else 1.0
        return cls(tokens, distinct, word_shares, shares(few_pairs), kept, left)

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        """Probability of words counted ``n`` times."""
        known = discounted(n, self.word_shares) * ((1 - self.left) / (self.kept or 1.0))
        return np.where(n > 0, known, self.left)


def discounted(n: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return n * kept[np.minimum(n, TRUSTED + 1).astype(np.int64)]


def _count(rows: pa.Table, buckets: int) -> pa.Table:
    """Ask for the counts of a block's words and pairs, adding those of its training texts."""
    block = Block(rows["text"])
    learn = np.repeat(np.asarray(rows["learn"], dtype=np.float64), block.sizes)
    counts = [np.bincount(at, learn, n) for at, n in ((block.word, len(block.words)), (block.pair, len(block.before)))]
    return ask(rows["block"][0].as_py(), block.keys(), np.concatenate(counts)[None], buckets)


def _seen_after(rows: pa.Table, answers: pa.Table, totals: Totals, buckets: int) -> pa.Table:
    """Ask for each context's discounted count and the words' own probability, summed over the words seen there.

    Each pair is added by the one block chosen for it.
    """
    block = Block(rows["text"])
    keys = block.keys()
    (n,), (chosen,) = answered(answers, keys, 1), answered(answers, keys, 1, "chosen")
    words = len(block.words)
    kept = np.bincount(block.before, discounted(n[words:], totals.pair_shares) * chosen[words:], words)
    own = np.bincount(block.before, totals.word_probability(n[:words])[block.after] * chosen[words:], words)
    return ask(rows["block"][0].as_py(), block.words, np.array([kept, own]), buckets)


def _score(rows: pa.Table, answers: pa.Table, totals: Totals) -> pa.Table:
    """Scores of a block's texts from the counts and context sums it was sent."""
    block = Block(rows["text"])
    (n,) = answered(answers, block.keys(), 1)
    n, pairs = n[: len(block.words)], n[len(block.words) :]
    kept, own = answered(answers, block.words, 2)
    # Every word is followed by a token, and every text has one start and one end.
    follow = np.where(block.words == START, n[block.words == END], n)
    unseen = np.maximum(1 - kept / np.maximum(follow, 1), LEAST_LEFT / (follow + LEAST_LEFT))
    log_seen = np.log10((1 - unseen) / np.where(kept > 0, kept, 1), where=follow > 0, out=np.zeros(len(n)))
    log_unseen = np.where(follow > 0, np.log10(unseen / np.maximum(1 - own, totals.left)), 0)
    log_pair = np.log10(discounted(pairs, totals.pair_shares), where=pairs > 0, out=np.zeros(len(pairs)))
    log_word = np.log10(totals.word_probability(n))
    score = np.where(pairs > 0, log_pair + log_seen[block.before], log_unseen[block.before] + log_word[block.after])
    base = np.log10((n + 0.5) / (totals.tokens + 0.5 * (totals.distinct + 1)))
    by_text = lambda values: np.add.reduceat(values, block.starts)
    return pa.table({
        "doc_id": rows["doc_id"],
        "n_tokens": block.sizes.astype(np.int64),
        "n_known": by_text((n > 0).astype(np.int64)[block.word]),
        "train_tokens": np.full(len(block.sizes), totals.tokens, np.int64),
        "base_score": by_text(base[block.word]),
        "score": by_text(score[block.pair]),
    })


def backoff_scores(docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by a model of those texts for which ``learn`` is true.

    Returns doc_id, n_tokens, n_known (tokens that the training texts hold),
    train_tokens, base_score and score. ``score`` is the decimal log
    probability of the text's words and its end. ``base_score`` is that of
    single words with half a count added to each known and one unknown word.
    A null or empty text is just its end. Repeated rows are counted and
    scored one by one; an empty table gives an empty result. Only doc_id,
    text and the columns of ``learn`` are used.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = size // block_bytes + 1
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    texts = store_by(texts, "block", min(blocks, MOST_BUCKETS), "texts").groupBy("block")
    counts = store(
        texts.applyInArrow(lambda rows: _count(rows, blocks), ASKED).groupBy("bucket").applyInArrow(answer, ANSWERED), "counts"
    )
    summary = counts.select(*[F.sum(F.col("summary")[i]) for i in range(2 * TRUSTED + 4)]).first()
    totals = Totals.of([n or 0 for n in summary])
    counts = counts.select("block", "bucket", "totals", "chosen", F.lit(1).alias("step"))
    contexts = store(
        texts.cogroup(counts.groupBy("block"))
        .applyInArrow(lambda rows, answers: _seen_after(rows, answers, totals, blocks), ASKED)
        .groupBy("bucket").applyInArrow(answer, ANSWERED),
        "contexts",
    ).select("block", "bucket", "totals", F.lit(2).alias("step"))
    return texts.cogroup(counts.drop("chosen").unionByName(contexts).groupBy("block")).applyInArrow(
        lambda rows, answers: _score(rows, answers, totals),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of all documents of a dataset folder, learned from four fifths of them."""
    fold = F.coalesce(remainder("doc_id", 5), F.lit(0))
    scores = backoff_scores(read(spark, base, "documents"), fold != 1)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
