"""Column expressions that turn raw rental text into typed values.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so the work stays inside the JVM and whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Estimated-demand constants: reviews cover about 77% of stays (30% uplift),
# an average stay lasts three nights, and a review rate is per month.
REVIEW_UPLIFT = 1.3
NIGHTS_PER_STAY = 3
MONTHS_PER_YEAR = 12

# Query cities matched by the city rankings, in reporting order.
DEFAULT_CITIES = ("New York", "San Francisco", "Seattle")

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Dollar text such as ``$1,250.00`` as a double.

    Every ``$`` and ``,`` is removed and the rest read as a number; blank,
    null and unreadable text (``N/A``) give null instead of failing.
    """
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("double")


def number(c: str | Column) -> Column:
    """Decimal text as a double; blank, null or unreadable gives null."""
    return _col(c).try_cast("double")


def number_or_zero(c: str | Column) -> Column:
    """Decimal text as a double where blank, null or unreadable counts as 0.

    Used for review rates: a listing without reviews has a blank rate and
    must still count in the denominator of a mean.
    """
    return F.coalesce(number(c), F.lit(0.0))


def integer(c: str | Column) -> Column:
    """Integer text as an int; blank, null or unreadable gives null."""
    return _col(c).try_cast("int")


def is_unreadable_number(c: str | Column, as_money: bool = False) -> Column:
    """True for non-null, non-blank text that does not read as a number."""
    raw = _col(c)
    text = F.regexp_replace(raw, r"[$,]", "") if as_money else raw
    return raw.isNotNull() & (raw != "") & text.try_cast("double").isNull()


def booked(available: str | Column) -> Column:
    """Calendar flag: a day is booked only when ``available`` is exactly ``f``.

    ``t``, other spellings such as ``F`` and null count as not booked.
    """
    return F.coalesce(_col(available) == F.lit("f"), F.lit(False))


def amenity_tokens(c: str | Column) -> Column:
    """Amenity list text ``{TV,"Cable TV"}`` as an array of tokens.

    Removes every ``{``, ``}`` and ``"`` and splits on each comma. Empty
    tokens are dropped; tokens are neither trimmed nor case-folded, and their
    source order and repeats are kept. Null text gives an empty array.
    """
    tokens = F.array_remove(F.split(F.regexp_replace(_col(c), r'[{}"]', ""), ","), "")
    return F.coalesce(tokens, F.array().cast("array<string>"))


def set_text(c: str | Column) -> Column:
    """Render an array as ``{a,b,c}``."""
    return F.concat(F.lit("{"), F.array_join(_col(c), ","), F.lit("}"))


def export_name(c: str | Column) -> Column:
    """Listing title for a comma-separated map export: commas become spaces."""
    return F.translate(_col(c), ",", " ")


def annual_nights(rate: str | Column) -> Column:
    """Nights booked per year implied by a monthly review rate."""
    return _col(rate) * F.lit(REVIEW_UPLIFT) * F.lit(NIGHTS_PER_STAY) * F.lit(MONTHS_PER_YEAR)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    """100.0 * num / den, null when den is 0 or null."""
    return F.try_divide(_col(num) * F.lit(100.0), _col(den).cast("double"))


def truncated_percent(num: str | Column, den: str | Column) -> Column:
    """floor(num * 100 / den) for non-negative counts, null when den is 0."""
    return F.floor(F.try_divide(_col(num) * F.lit(100), _col(den))).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY)


def month_start(d: str | Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(_col(d), "month")


def text_key(*parts: str | Column, sep: str = " - ") -> Column:
    """Composite display key, nulls rendered as empty text.

    Rankings break ties on this text in descending order, so the same guest
    or host always ends up in the same place.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
