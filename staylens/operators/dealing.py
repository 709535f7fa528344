"""Dealing rows out to tasks by their number.

Adaptive execution sizes tasks by compressed bytes. A few columns of ids
compress so well that millions of rows then meet in one task, and an
aggregation or join that holds them needs gigabytes. Numbers of partitions
that are asked for are left alone, so a task's share stays the same however
large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(n_rows: int) -> int:
    """Tasks that hold about ``ROWS_PER_TASK`` rows each."""
    return n_rows // ROWS_PER_TASK + 1


def in_even_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in ranges of ``keys``, equal keys together; counts the rows first."""
    return rows.repartitionByRange(tasks_for(rows.count()), *keys)
