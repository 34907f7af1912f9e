"""Year-over-year changes of the yearly trend, on small built rows.

The test tables cover a single year, so these rows span several years, with
a missing year, a year whose generation is all zero (no share) and an area
without prices."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from gridlake.operators import analytics
from tests.compare import diff, spark_rows

UTC = dt.timezone.utc

GEN = [
    # region, timestamp, renewable_mw, total_mw
    ("A", dt.datetime(2020, 3, 1, 0, tzinfo=UTC), 10.0, 40.0),
    ("A", dt.datetime(2020, 7, 1, 5, tzinfo=UTC), 30.0, 40.0),
    ("A", dt.datetime(2021, 1, 1, 0, tzinfo=UTC), 20.0, 50.0),
    ("A", dt.datetime(2021, 12, 31, 23, tzinfo=UTC), None, 10.0),
    ("A", dt.datetime(2023, 6, 1, 12, tzinfo=UTC), 45.0, 60.0),   # 2022 missing
    ("A", dt.datetime(2024, 6, 1, 12, tzinfo=UTC), 0.0, 0.0),     # no share
    ("A", dt.datetime(2025, 6, 1, 12, tzinfo=UTC), 5.0, 10.0),
    ("B", dt.datetime(2020, 1, 1, 0, tzinfo=UTC), 1.0, 4.0),
    ("B", dt.datetime(2021, 1, 1, 0, tzinfo=UTC), 3.0, 4.0),
]
PRICES = [
    # zone, timestamp, price_eur_mwh
    ("Z1", dt.datetime(2020, 3, 1, 0, tzinfo=UTC), 50.0),
    ("Z1", dt.datetime(2020, 3, 1, 1, tzinfo=UTC), 70.0),
    ("Z1", dt.datetime(2021, 5, 1, 0, tzinfo=UTC), 90.0),
    ("Z1", dt.datetime(2023, 5, 1, 0, tzinfo=UTC), 40.0),
    ("Z1", dt.datetime(2024, 5, 1, 0, tzinfo=UTC), None),
    ("Z1", dt.datetime(2025, 5, 1, 0, tzinfo=UTC), 10.0),
]
AREAS = [("A", "Z1"), ("B", "Z9")]


def brute(gen, prices, areas):
    share_parts = defaultdict(lambda: [0.0, 0.0])
    for region, ts, ren, tot in gen:
        p = share_parts[(region, ts.year)]
        p[0] += ren or 0.0
        p[1] += tot or 0.0
    zone_of = dict(areas)
    price_parts = defaultdict(list)
    for zone, ts, price in prices:
        if price is not None:
            price_parts[(zone, ts.year)].append(price)
    cur = {}
    for (region, year), (ren, tot) in share_parts.items():
        share = ren / tot if tot else None
        ps = price_parts.get((zone_of.get(region), year))
        cur[(region, year)] = (share, sum(ps) / len(ps) if ps else None)
    out = []
    for (region, year), (share, price) in cur.items():
        prev = cur.get((region, year - 1))
        share_change = share - prev[0] if prev and share is not None and prev[0] is not None else None
        price_change = price - prev[1] if prev and price is not None and prev[1] is not None else None
        out.append((region, year, share, price, share_change, price_change))
    return out


def test_yearly_trend_changes_against_plain_python(spark):
    gen = spark.createDataFrame(GEN, "region string, timestamp timestamp, renewable_mw double, total_mw double")
    prices = spark.createDataFrame(PRICES, "zone string, timestamp timestamp, price_eur_mwh double")
    areas = spark.createDataFrame([(i, *area) for i, area in enumerate(AREAS)],
                                  "area_id long, area_code string, price_zone string")
    got = spark_rows(analytics.yearly_trend(gen, prices, areas))
    want = sorted(brute(GEN, PRICES, AREAS), key=lambda r: (r[0], r[1]))
    assert diff(sorted(got, key=lambda r: (r[0], r[1])), want) == []
