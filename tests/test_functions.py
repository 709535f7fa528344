"""Cleaning expressions on small made-up values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens import functions as fx


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr.alias("r")).first()["r"]


def test_money(spark):
    cases = {"$1,250.00": 1250.0, "$0.00": 0.0, "": None, None: None, "N/A": None, "$12": 12.0}
    for raw, want in cases.items():
        assert _one(spark, fx.money("v"), raw) == want, raw


def test_rate_blank_counts_as_zero(spark):
    assert _one(spark, fx.number_or_zero("v"), "") == 0.0
    assert _one(spark, fx.number_or_zero("v"), None) == 0.0
    assert _one(spark, fx.number_or_zero("v"), "1.46") == 1.46
    assert _one(spark, fx.number_or_zero("v"), "abc") == 0.0


def test_booked_flag(spark):
    for raw, want in {"f": True, "t": False, "F": False, None: False, "": False}.items():
        assert _one(spark, fx.booked("v"), raw) is want, raw


def test_amenity_tokens(spark):
    assert _one(spark, fx.amenity_tokens("v"), '{TV,"Cable TV",Wifi,TV}') == ["TV", "Cable TV", "Wifi", "TV"]
    assert _one(spark, fx.amenity_tokens("v"), "{}") == []
    assert _one(spark, fx.amenity_tokens("v"), None) == []
    assert _one(spark, fx.amenity_tokens("v"), "{ tv ,,Wifi}") == [" tv ", "Wifi"]


def test_set_text_and_export_name(spark):
    assert _one(spark, fx.set_text(F.array(F.lit("a"), F.lit("b"))), None) == "{a,b}"
    assert _one(spark, fx.export_name("v"), "Loft, near park,") == "Loft  near park "


def test_truncated_percent(spark):
    df = spark.createDataFrame([(2, 3), (0, 0), (3, 3)], "a bigint, b bigint")
    assert [r[0] for r in df.select(fx.truncated_percent("a", "b")).collect()] == [66, None, 100]


def test_annual_nights_order_of_operations(spark):
    assert _one(spark, fx.annual_nights("v"), 1.0, "double") == 1.0 * 1.3 * 3 * 12


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2017, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.createDataFrame([(ts,)], "t timestamp").select(fx.utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.date(2017, 1, 2)


def test_text_key_renders_nulls_empty(spark):
    df = spark.createDataFrame([("NY", 5, None)], "c string, i bigint, n string")
    assert df.select(fx.text_key("c", "i", "n")).first()[0] == "NY - 5 - "


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=200))
def test_money_reads_formatted_amounts(spark, cents):
    amounts = [c / 100 for c in cents]
    texts = [f"${a:,.2f}" for a in amounts]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(fx.money("v")).collect()]
    assert got == [float(t.replace("$", "").replace(",", "")) for t in texts]
