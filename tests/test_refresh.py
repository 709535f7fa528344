"""Monthly refresh of the stored market tables: stops, repeats and late reviews."""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.plans import refresh
from tests.builders import T0, T1, T2, listing, write_dataset
from tests.conftest import dataset


@pytest.fixture
def expected(spark):
    return sorted(refresh.monthly_market_refresh(spark, dataset("odd")).collect(), key=str)


@pytest.mark.parametrize("writes", [0, 1, 2, 3, 5, 7])
def test_a_stop_after_any_write_is_made_good(spark, scratch, monkeypatch, expected, writes):
    """The run breaks off before one of its writes and is then started again."""
    left, write = [writes], refresh.write_table

    def breaking(rows, path):
        if not left[0]:
            raise ConnectionError("made-up loss of the storage")
        left[0] -= 1
        write(rows, path)

    monkeypatch.setattr(refresh, "write_table", breaking)
    with pytest.raises(ConnectionError):
        refresh.refresh_market(spark, dataset("odd"), scratch)
    monkeypatch.setattr(refresh, "write_table", write)
    assert sorted(refresh.refresh_market(spark, dataset("odd"), scratch).collect(), key=str) == expected


def test_applying_a_delivery_again_changes_nothing(spark, scratch):
    reviews = [
        (1, 1, dt.date(2016, 10, 1), 5, "Ana", "", T0),
        (2, 2, dt.date(2016, 10, 2), 5, "Ana", "", T0),  # of a listing that appears a month later
        (1, 1, dt.date(2016, 10, 1), 5, "Ana", "", T1),  # delivered again
        (3, 1, dt.date(2016, 11, 1), 6, "Bo", "", T1),
        (4, 1, dt.date(2017, 1, 1), 6, "Bo", "", T2 + dt.timedelta(days=3)),  # after the last scrape
    ]
    listings = [
        listing(1, T0, price="$10.00"), listing(1, T1, price="N/A"), listing(1, T2, city=None), listing(2, T1, price="$30.00"),
    ]
    base = write_dataset(spark, f"{scratch}/data", listings=listings, reviews=reviews)
    rows = sorted(map(tuple, refresh.refresh_market(spark, base, f"{scratch}/store").collect()), key=str)
    days = [t.date() for t in (T0, T1, T2)]
    assert rows == [
        (days[0], "Seattle", 1, 1, 10.0, 1),
        (days[1], "Seattle", 2, 1, 30.0, 3),
        (days[2], "Seattle", 1, 0, 30.0, 1),
        (days[2], None, 1, 0, 100.0, 2),
    ]
    store = refresh.MarketStore(spark, f"{scratch}/store")
    listed = refresh.read_listings(spark, base).where("scraped_at >= '2017-01-01'")
    store.apply(days[2], listed, refresh.read_reviews(spark, base).where("ingested_at > '2016-12-03' and ingested_at < '2017-01-04'"))
    assert sorted(map(tuple, store.report().collect()), key=str) == rows
