"""Chunk selection, request planning and weather routing."""

from __future__ import annotations

import datetime as dt
import json

from gridlake import schemas
from gridlake.operators import planning

UTC = dt.timezone.utc
WEEK = 7 * 24 * 3600 * 1000
C0 = 1704063600000  # 2023-12-31 23:00 UTC, a Monday 00:00 in Berlin


def _index(spark, starts, fetched=dt.datetime(2024, 2, 1)):
    return spark.createDataFrame(
        [(1, 4067, "DE", "hour", fetched, 200, json.dumps({"timestamps": starts}))], schemas.CHUNK_INDEXES)


def _chosen(spark, starts, start, end):
    return sorted(r.chunk_ms for r in planning.chunk_select(_index(spark, starts), start, end).collect())


def test_chunk_select_in_force_plus_later(spark):
    starts = [C0 + 2 * WEEK, C0, C0 + WEEK, C0 + 3 * WEEK]  # unsorted on purpose
    s = dt.datetime(2024, 1, 15, tzinfo=UTC)
    e = dt.datetime(2024, 1, 21, 22, tzinfo=UTC)
    assert _chosen(spark, starts, s, e) == [C0 + 2 * WEEK]
    # A chunk starting exactly at the end of the range is kept.
    assert _chosen(spark, starts, s, e + dt.timedelta(hours=1)) == [C0 + 2 * WEEK, C0 + 3 * WEEK]
    assert _chosen(spark, starts, dt.datetime(2024, 1, 10, tzinfo=UTC), e) == [C0 + WEEK, C0 + 2 * WEEK]


def test_chunk_select_before_first_and_exact_start(spark):
    starts = [C0, C0 + WEEK]
    before = dt.datetime(2023, 6, 1, tzinfo=UTC)
    assert _chosen(spark, starts, before, dt.datetime(2024, 1, 2, tzinfo=UTC)) == [C0]
    exact = dt.datetime.fromtimestamp((C0 + WEEK) / 1000, UTC)
    assert _chosen(spark, starts, exact, exact + dt.timedelta(hours=5)) == [C0 + WEEK]
    assert _chosen(spark, starts, exact, exact - dt.timedelta(days=30)) == []


def test_market_requests_addresses(spark):
    idx = _index(spark, [C0, C0 + WEEK])
    rows = planning.market_requests(idx, dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC),
                                    "quarterhour").collect()
    addresses = sorted(r.address for r in rows)
    assert addresses == [f"4067/DE/4067_DE_quarterhour_{C0}.json", "4067/DE/index_quarterhour.json"]


def _sites(spark):
    return spark.createDataFrame([("wind_site_1", "A", "wind", 52.41, 12.53, None)], schemas.WEATHER_SITES)


def _routes(spark, lo, hi, now):
    rows = planning.weather_requests(_sites(spark), now + dt.timedelta(days=lo), now + dt.timedelta(days=hi),
                                     now).collect()
    return sorted((r.endpoint, r.start_date, r.end_date) for r in rows)


def test_weather_routing_by_cutoff(spark):
    now = dt.datetime(2024, 1, 25, 12, tzinfo=UTC)
    assert [r[0] for r in _routes(spark, -10, -8, now)] == ["archive"]
    assert [r[0] for r in _routes(spark, 1, 3, now)] == ["forecast"]
    both = _routes(spark, -10, 2, now)
    assert both == [("archive", dt.date(2024, 1, 15), dt.date(2024, 1, 20)),
                    ("forecast", dt.date(2024, 1, 20), dt.date(2024, 1, 27))]
    row = planning.weather_requests(_sites(spark), now, now, now).first()
    assert row.variables.split(",")[0] == "wind_speed_100m" and row.timezone == "UTC"


def test_missing_days_per_dataset(spark):
    areas = spark.createDataFrame([(1, "A", "Area", "DE_LU")], schemas.MARKET_AREAS)
    landed = spark.createDataFrame(
        [("market", "A", dt.date(2024, 1, 1), 3), ("weather", "wind_site_1", dt.date(2024, 1, 2), 5)],
        "dataset string, region string, day date, rows bigint")
    rows = planning.missing_days(landed, areas, _sites(spark), dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()
    got = sorted((r.dataset, r.region, r.day.day) for r in rows)
    assert got == [("market", "A", 2), ("market", "DE-LU", 1), ("market", "DE-LU", 2), ("weather", "wind_site_1", 1)]
    assert planning.missing_days(landed, areas, _sites(spark), dt.date(2024, 1, 3), dt.date(2024, 1, 1)).count() == 0
