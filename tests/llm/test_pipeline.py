"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import documents


def test_stages_drop_what_they_should(spark, scratch, words):
    good = [" ".join(words(80)) + "." for _ in range(40)]
    junk = [" ".join(w.upper() + "!!" for w in words(80)) for _ in range(20)]
    passage = " ".join(words(30))
    texts = [*good, *junk, good[3], f"{passage}.", good[5] + " Mail ann@mail.example.com.", None]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(0, 60)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    ids = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(40)) <= set(ids) and not set(range(40, 62)) & set(ids)
    assert all("@" not in (t or "") for t in ids.values())
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids)


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, scratch, words):
    a, b, c, d, passage = (" ".join(words(60)) for _ in range(5))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Repeated rows, copies without an id, and different texts that share an id.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)
    docs = spark.createDataFrame([(None, passage), (None, a), (4, passage), (4, b), (4, b)], docs.schema)
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (4, b), (4, b)], key=str)
