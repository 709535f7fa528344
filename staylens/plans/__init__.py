"""Analyses over the rental tables, one module per family of questions.

Each public analysis takes ``(spark, base)``, where ``base`` is a dataset
folder holding the tables as Parquet, and returns a DataFrame. The work is
done by DataFrame-level helpers in the same modules, which callers can reuse
on tables from any source.
"""
