"""Equal figures in city rankings, worked out by hand."""

from __future__ import annotations

import datetime as dt

from staylens.plans import hosts
from tests.builders import listing, write_dataset

DAY = dt.date(2017, 1, 5)


def test_equal_incomes_go_by_host_text_then_city(spark, scratch):
    # All earn 100; 9 comes before 30 and 100 because ids are compared as text.
    listings = [
        listing(1, host_id=100, city="Seattle"), listing(2, host_id=9, city="Seattle"), listing(3, host_id=9, city="West Seattle"),
        listing(4, host_id=30, city="Seattle"), listing(5, host_id=8, city="Seattle", price="$0.00"),
    ]
    base = write_dataset(spark, scratch, listings=listings, calendar=[(i, DAY, "f", None, 1) for i in range(1, 6)])
    rows = hosts.top_income_listings(spark, base, ["Seattle"], 4).orderBy("rank").collect()
    assert [(r.host_id, r.city) for r in rows] == [(9, "West Seattle"), (9, "Seattle"), (30, "Seattle"), (100, "Seattle")]
    rows = hosts.top_income_hosts(spark, base, ["Seattle"], 4).orderBy("rank").collect()
    assert [(r.host_id, r.income) for r in rows] == [(9, 200.0), (30, 100.0), (100, 100.0), (8, 0.0)]
