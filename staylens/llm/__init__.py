"""Operators for preparing text corpora to train language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and a thin ``(spark, base)`` query that applies it to a table
of a dataset folder. Nothing outside this package imports it.
"""
