"""Sources and sinks: Parquet tables, tab-separated exports, GeoJSON and CSV output."""

from staylens.sources.delimited import (
    read_calendar_tsv,
    read_labels_tsv,
    read_listings_tsv,
    read_reviews_tsv,
    read_tsv,
)
from staylens.sources.geojson import read_geojson
from staylens.sources.sinks import plain_decimal, write_csv, write_table
from staylens.sources.tables import (
    read_calendar,
    read_labels,
    read_listings,
    read_neighbourhoods,
    read_reviews,
    read_table,
    table_path,
)

__all__ = [
    "plain_decimal",
    "read_calendar",
    "read_calendar_tsv",
    "read_geojson",
    "read_labels",
    "read_labels_tsv",
    "read_listings",
    "read_listings_tsv",
    "read_neighbourhoods",
    "read_reviews",
    "read_reviews_tsv",
    "read_table",
    "read_tsv",
    "table_path",
    "write_csv",
    "write_table",
]
