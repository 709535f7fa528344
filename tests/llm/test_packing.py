"""Packing: exact token round trip, gapless sequences and little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import packing
from tests.llm.conftest import DOCS, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", "\x01", " a\x01b \x01 c", "<|endoftext|> Hi, a<|startoftext|>b", "<|ENDOFTEXT|>x", "It's we'll. O'Re,l ''s 'T!",
    "a…b, é, É.", "1234,5.6 x_y—z", "İ ŞΣΑΣ. Σ!", "a\xa0b c\x1cd\x85e", "é, å!", "😀👍!?ok",
]


def test_word_cache_equals_plain_tokenizer(words):
    texts = [*ODD, " ".join(words(3000)), *ODD]
    plain = Tokenizer.from_file(PATH)
    got = packing.WordTokenizer(PATH).encode(texts)
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("tokens", [1, 47, 48, 1000, 2049, 4000, 4095, 4096, 4097, 20_000])
def test_cut_leaves_little_room(tokens):
    pieces = packing.cut(tokens)
    assert sum(pieces) == tokens
    assert all(4096 // (4096 // p) - p <= packing.SLACK for p in pieces)


def test_pieces_tile_documents_and_sequences(spark, words):
    texts = [None, *ODD, " ".join(words(9000)), *[" ".join(words(n)) for n in range(0, 900, 3)]]
    rows = packing.pack(documents(spark, texts, "fit place length"), PATH).collect()
    plain = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    total = sum(r.length for r in rows)
    assert len(by_sequence) * packing.CAPACITY < total * 1.05 + packing.CAPACITY


def test_empty_and_repeated(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), PATH).collect() == []
    same = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = packing.pack(same, PATH).collect()
    assert sorted(r.offset for r in rows) == [0, 3, 6]
