"""Payload queries against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridlake import jobs
from tests import brute
from tests.compare import diff, rows_of, spark_rows
from tests.conftest import data

FOLDERS = [f for f in ["sf0.001", "odd"] if os.path.isdir(data(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_decode(spark, folder):
    root = data(folder)
    want = rows_of(brute.series_rows(brute.table(root, "market_chunks")))
    assert not diff(spark_rows(jobs.series_decode(spark, root)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_decode_and_stitch(spark, folder):
    root = data(folder)
    rows = brute.weather_rows(brute.table(root, "weather_responses"))
    cols = ["response_id", "location", "endpoint", "timestamp", "signal_type", "value", "unit"]
    want = rows_of([tuple(r[c] for c in cols) for r in rows])
    assert not diff(spark_rows(jobs.weather_decode(spark, root)), want)
    assert not diff(spark_rows(jobs.stitch_weather(spark, root)), rows_of(brute.stitch(rows)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chunk_select_and_range_load(spark, folder):
    root = data(folder)
    idx, chunks = brute.table(root, "chunk_indexes"), brute.table(root, "market_chunks")
    start = dt.datetime(2024, 12, 20, 5, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 12, 27, 17, tzinfo=dt.timezone.utc)
    s_ms, e_ms = int(start.timestamp() * 1000), int(end.timestamp() * 1000)
    assert not diff(spark_rows(jobs.chunk_select(spark, root, start, end)),
                    rows_of(brute.chunk_select(idx, s_ms, e_ms)))
    got = jobs.market_range_load(spark, root, start, end)
    want = rows_of(brute.range_load(chunks, idx, brute.table(root, "signal_catalog"), start, end))
    assert want and not diff(spark_rows(got), want)
    ordered = [(r.timestamp, r.signal, r.region) for r in got.collect()]
    assert ordered == sorted(ordered)
