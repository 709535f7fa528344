"""Scalar column expressions: parsing, flags, tokens and derived measures."""

from staylens.functions.cleaning import (
    DEFAULT_CITIES,
    MONTHS_PER_YEAR,
    NIGHTS_PER_STAY,
    REVIEW_UPLIFT,
    amenity_tokens,
    annual_nights,
    booked,
    export_name,
    integer,
    is_unreadable_number,
    money,
    month_start,
    number,
    number_or_zero,
    percent,
    ratio,
    set_text,
    text_key,
    truncated_percent,
    utc_date,
    utc_midnight_micros,
)

__all__ = [
    "DEFAULT_CITIES",
    "MONTHS_PER_YEAR",
    "NIGHTS_PER_STAY",
    "REVIEW_UPLIFT",
    "amenity_tokens",
    "annual_nights",
    "booked",
    "export_name",
    "integer",
    "is_unreadable_number",
    "money",
    "month_start",
    "number",
    "number_or_zero",
    "percent",
    "ratio",
    "set_text",
    "text_key",
    "truncated_percent",
    "utc_date",
    "utc_midnight_micros",
]
