"""Pack tokenised documents into training sequences by harmonic classes.

A piece of length n belongs to class k = capacity // n: k such pieces fit one
sequence whatever their exact lengths. Every class fills its own sequences
with k pieces each, so tasks need no shared state about free space. Documents
are cut into full sequences first; a tail that would leave much of its place
empty gives up a piece of exactly the next class's size until little is left
over.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.common import ASCII_LOWER, by_batch, numbered, read, store

CAPACITY = 4096
# Tokens of its place that a piece may leave empty before it is cut.
SLACK = 48
END_OF_DOCUMENT = 2
# Distinct words whose ids a Python worker keeps.
CACHED_WORDS = 1_000_000


# Between an ASCII letter or digit and punctuation other than an apostrophe.
_WORD_END = re.compile(rb"(?<=[a-z0-9])(?=[!-&(-/:-@\[-`{-~])")
# Stands between words that are tokenised in one call.
_BETWEEN = "\x01"


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    Only for tokenizers that lower-case, drop white space and never merge
    across it or across the end of a word, as one with word ends does.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise words and keep their ids; many share a call, split again at the ids between them."""
        texts = [w.decode() for w in words]
        calls = [f" {_BETWEEN} ".join([*texts[i : i + 500], ""]) for i in range(0, len(texts), 500)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(calls, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == self.between[0])
        sizes = np.diff(ends, prepend=-1) - 1
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.delete(ids, ends)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        split = []
        for text in texts:
            data = text.encode("utf-8", "replace")
            # Special tokens, such as <|endoftext|>, are case-sensitive and hold punctuation.
            split.append((data if b"<|" in data else _WORD_END.sub(b" ", data.translate(ASCII_LOWER))).split())
        new = list(set().union(*split).difference(self.known))
        plain = [w for w in new if _BETWEEN.encode() not in w]
        if plain:
            self._learn(plain)
        for word in set(new).difference(plain):
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = len(self.known)
            self.starts = np.append(self.starts, self.starts[-1] + len(ids))
            self.ids = np.append(self.ids, np.array(ids, np.uint32))
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
            before = np.cumsum(sizes) - sizes
            out.append(self.ids[np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))])
        return out


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task.

    It hangs on a module of its own, since this package's globals arrive anew with every task.
    """
    kept = sys.modules.setdefault("_staylens_tokenizers", types.ModuleType("_staylens_tokenizers"))
    if path not in vars(kept):
        setattr(kept, path, WordTokenizer(path))
    return getattr(kept, path)


def cut(tokens: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """Lengths of the pieces that a document of ``tokens`` tokens is cut into."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        if capacity // fit - rest <= slack:
            pieces.append(rest)
            break
        pieces.append(capacity // (fit + 1))
        rest -= pieces[-1]
    return pieces


def _piece_batches(path: str, capacity: int):
    tokenizer = worker_tokenizer(path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for at in range(0, batch.num_rows, 256):
            ids_of = batch.column("doc_id")[at : at + 256].to_pylist()
            texts = [t or "" for t in batch.column("text")[at : at + 256].to_pylist()]
            for doc, ids in zip(ids_of, tokenizer.encode(texts)):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                start = 0
                for length in cut(len(ids), capacity):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc, start, length, crc, len(ids), capacity // length))
                    start += length
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "fit"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return work


def _fill_rest(capacity: int, pieces: pd.DataFrame) -> pd.DataFrame:
    """Best fit, longest first, for the pieces left of unfilled sequences."""
    pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
    by_room: dict[int, list[int]] = {}
    opened, chosen = 0, []
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in pieces.length.tolist():
        fits = int(rooms[length:].argmax()) + length
        if rooms[fits]:
            number, room = by_room[fits].pop(), fits
            rooms[fits] = bool(by_room[fits])
        else:
            number, room, opened = opened, capacity, opened + 1
        by_room.setdefault(room - length, []).append(number)
        rooms[room - length] = room > length
        chosen.append(number)
    return pieces.assign(sequence_id=np.array(chosen, dtype=np.int64))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document, token id 2 at its end, into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids_crc32 (over little-endian 32-bit ids), doc_tokens,
    sequence_id and offset, its place in the sequence. A null or empty text
    is a document of one token. Repeated rows are packed each time; an empty
    table gives an empty result.

    Each class leaves at most one unfilled sequence. Those few pieces, a
    number bounded by ``capacity`` and not by the data, are packed together.
    """
    pieces = store(
        by_batch(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _piece_batches,
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, fit long", tokenizer_path, capacity,
        ),
        "pieces",
    )
    full = pieces.groupBy("fit").agg((F.floor(F.count("*") / F.col("fit")) * F.col("fit")).alias("full"))
    placed = store(
        numbered(pieces, "fit", ["doc_id", "start", "ids_crc32"], "place").join(F.broadcast(full), "fit"), "placed-pieces"
    )
    classes = placed.where("place < full").withColumn(
        "sequence_id", F.shiftleft("fit", 40) + F.floor(F.col("place") / F.col("fit"))
    )
    rest = placed.where("place >= full").drop("place", "full")
    filled = rest.groupBy().applyInPandas(
        lambda rows: _fill_rest(capacity, rows), rest.withColumn("sequence_id", F.lit(0).cast("long")).schema
    )
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return (
        classes.select(*columns)
        .unionByName(filled.select(*columns))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
    )


def packed_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Training sequences of 4096 tokens from all documents of a dataset folder.

    The tokenizer file defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, base, "documents"), path)
