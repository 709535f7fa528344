"""Tables that batches are merged into: what a batch writes, reads and leaves alone."""

from __future__ import annotations

import os

from staylens.operators import tables
from staylens.operators.snapshots import latest_per_key


def _newest(batches):
    return latest_per_key(batches, "id", "v").drop("v")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, n bigint")


def test_batches_write_only_themselves_and_merge_when_read(spark, scratch):
    root = scratch + "/table"
    assert tables.read_merged(spark, root, _newest) is None
    expected = {}
    for number in range(tables.MERGE_EVERY + 2):
        batch = {None: number, number: 1, number // 2: number}
        expected |= batch
        assert tables.write_batch(spark, root, _rows(spark, *batch.items()), _newest) == number
        stored = spark.read.parquet(f"{root}/v={number}").count()
        assert stored == (len(expected) if number == tables.MERGE_EVERY else len(batch))
    assert dict(map(tuple, tables.read_merged(spark, root, _newest).collect())) == expected


def test_unfinished_batch_is_ignored_and_written_again(spark, scratch):
    root = scratch + "/table"
    tables.write_batch(spark, root, _rows(spark, (1, 1)), _newest)
    os.makedirs(root + "/v=1")  # a write that stopped before its commit
    assert tables.read_merged(spark, root, _newest).count() == 1
    assert tables.write_batch(spark, root, _rows(spark, (2, 1)), _newest) == 1
    assert tables.read_merged(spark, root, _newest).count() == 2


def test_append_adds_each_id_once_and_leaves_other_ranges_alone(spark, scratch):
    table, far = scratch + "/table", 5 * tables.IDS_PER_RANGE
    files = lambda id_range: sorted(os.listdir(f"{table}/id_range={id_range}"))
    tables.append_new_keys(spark, _rows(spark, (1, 1), (far, 1)), table, "id")
    before = files(0)
    for _ in range(2):
        tables.append_new_keys(spark, _rows(spark, (far, 2), (far + 1, 2), (-1, 2)), table, "id")
    assert files(0) == before
    got = spark.read.parquet(table).select("id", "n").collect()
    assert sorted(map(tuple, got)) == [(-1, 2), (1, 1), (far, 1), (far + 1, 2)]
