"""Column profiles of the listings table.

Profiles are computed in one pass: the table is unpivoted into
(column_name, value) pairs and aggregated per column, so the work is one
scan and one shuffle whatever the number of columns (several distinct
aggregates in one ``agg`` would instead expand every row once per column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import is_unreadable_number, money
from staylens.plans.common import CURRENT_LISTINGS_SQL, load_current, money_sql
from staylens.sources.tables import read_listings

# Text columns that hold numbers, and whether they are dollar amounts.
NUMERIC_TEXT_COLUMNS = {"price": True, "accommodates": False, "reviews_per_month": False, "host_listings_count": False}

# Precision of the distinct-count sketch: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14


def as_text_pairs(df: DataFrame) -> DataFrame:
    """Every value of every column as (column_name, value) text; null and blank are ''."""
    text = df.select([F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])
    return text.unpivot([], df.columns, "column_name", "value")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, each value compared as text."""
    return as_text_pairs(df).groupBy("column_name").agg(F.count_distinct("value").alias("n_distinct"))


def approx_distinct_counts(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct values per column from one HyperLogLog sketch per column.

    Sketches merge on the map side, so one pass and a shuffle of one sketch
    per column and partition suffice. Small counts are kept as exact lists
    inside the sketch.
    """
    # The sketch ignores empty strings; a one-character prefix keeps blank a value.
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col("value")), lg_k))
    return as_text_pairs(df).groupBy("column_name").agg(est.cast("bigint").alias("n_distinct"))


def column_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct values of every listings column, all rows as given."""
    return distinct_counts(read_listings(spark, base))


def approx_column_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct values of every listings column, in one pass."""
    return approx_distinct_counts(read_listings(spark, base))


def field_quality(df: DataFrame, numeric_text: dict[str, bool] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Per column: rows, nulls, blank texts and unreadable numeric texts.

    One aggregation computes every count; its single row is then turned into
    one row per column.
    """
    exprs = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, typ in fields.items():
        c = F.col(f"`{name}`")
        blank = F.count_if(c == "") if isinstance(typ, T.StringType) else F.lit(0).cast("bigint")
        if name in numeric_text and isinstance(typ, T.StringType):
            bad = F.count_if(is_unreadable_number(c, as_money=numeric_text[name]))
        else:
            bad = F.lit(0).cast("bigint")
        exprs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(c.isNull()).alias("n_null"),
                blank.alias("n_blank"),
                bad.alias("n_unreadable"),
            )
        )
    return df.agg(F.array(*exprs).alias("_p")).select(F.inline("_p"))


def listing_field_quality(spark: SparkSession, base: str) -> DataFrame:
    """Missing and unreadable values per listings column, all rows as given."""
    return field_quality(read_listings(spark, base))


def ranges(current: DataFrame) -> DataFrame:
    """Minimum and maximum of id, coordinates, non-zero price and capacity text.

    Prices whose text contains ``$0.0`` ($0.00 to $0.09) are left out of the
    price range only. accommodates is compared as text, so '9' exceeds '16'.
    """
    price = F.when(~F.col("price").contains("$0.0"), money("price"))
    return current.agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min("accommodates").alias("min_accommodates"),
        F.max("accommodates").alias("max_accommodates"),
    )


def without_zero_prices(current: DataFrame) -> DataFrame:
    """Rows whose price text does not contain ``$0.0`` (prices $0.00 to $0.09 drop; missing prices stay)."""
    return current.filter(~F.coalesce(F.col("price").contains("$0.0"), F.lit(False)))


def nonzero_prices(spark: SparkSession, base: str) -> DataFrame:
    """Current listings without a zero-dollar price text, with raw and parsed price."""
    return without_zero_prices(load_current(spark, base)).select(
        "id", "city", F.col("price").alias("price_raw"), money("price").alias("price")
    )


def field_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Value ranges of the main listing fields over current listings."""
    return ranges(load_current(spark, base))


NONZERO_PRICES_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT id, city, price AS price_raw, {money_sql('price')} AS price FROM cur
WHERE NOT COALESCE(contains(price, '$0.0'), false)"""

# Listings columns in table order, for the reference SQL below.
LISTINGS_COLUMNS = (
    "id", "scraped_at", "host_id", "host_name", "host_listings_count", "name", "description", "city",
    "neighbourhood", "latitude", "longitude", "room_type", "accommodates", "amenities", "price",
    "reviews_per_month", "picture_url",
)

# DuckDB reference SQL over the raw tables, registered as views by name.
COLUMN_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT COALESCE(CAST({c} AS VARCHAR), '')) AS n_distinct FROM listings"
    for c in LISTINGS_COLUMNS
)

FIELD_RANGES_SQL = f"""WITH {CURRENT_LISTINGS_SQL}
SELECT min(id) AS min_id, max(id) AS max_id, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(CASE WHEN NOT contains(price, '$0.0') THEN {money_sql('price')} END) AS min_price,
       max(CASE WHEN NOT contains(price, '$0.0') THEN {money_sql('price')} END) AS max_price,
       min(accommodates COLLATE "C") AS min_accommodates, max(accommodates COLLATE "C") AS max_accommodates
FROM cur"""


def _quality_sql(c: str) -> str:
    blank = f"count(*) FILTER (WHERE {c} = '')" if c not in ("id", "scraped_at", "host_id", "latitude", "longitude") else "0"
    if c in NUMERIC_TEXT_COLUMNS:
        text = f"regexp_replace({c}, '[$,]', '', 'g')" if NUMERIC_TEXT_COLUMNS[c] else c
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND TRY_CAST({text} AS DOUBLE) IS NULL)"
    else:
        bad = "0"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"{blank} AS n_blank, {bad} AS n_unreadable FROM listings"
    )


LISTING_FIELD_QUALITY_SQL = "\nUNION ALL\n".join(_quality_sql(c) for c in LISTINGS_COLUMNS)
