"""Trailing prices over gaps, published wind forecasts, and ranges whatever the driver's time zone."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from gridlake import schemas
from gridlake.operators import forecast, marts
from tests.conftest import data


def test_day_without_prices_has_the_mean_of_the_week_before(spark):
    rows = [("DE_LU", dt.datetime(2024, 5, day, hour), float(10 * day + hour)) for day in (1, 2, 8) for hour in (0, 1)]
    found = {r.day.day: r.rolling_7d_price for r in marts.trailing_week_price(
        spark.createDataFrame(rows, "zone string, timestamp timestamp, price_eur_mwh double")).collect()}
    assert found[2] == 10.5 and found[5] == 15.5  # no price on the 5th itself
    assert found[9] == (20 + 21 + 80 + 81) / 4 and found[10] == 80.5 and 1 not in found


def test_published_wind_adds_a_forecast_without_an_actual(spark):
    hour = dt.datetime(2024, 5, 1)
    rows = [(hour, value, signal, "MW", "A", 1, hour) for signal, value in
            [("WIND_ONSHORE", 5.0), ("FORECAST_WIND_ONSHORE", 6.0), ("FORECAST_WIND_OFFSHORE", 2.0)]]
    found = forecast.published_baseline(spark.createDataFrame(rows, schemas.MARKET_READINGS)).collect()
    assert [(r.target, r.baseline) for r in found] == [("wind", 8.0)]


def test_default_range_does_not_depend_on_the_driver_zone(spark):
    code = ("import sys, time; from pyspark.sql import SparkSession; from gridlake import jobs\n"
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "print('rows', jobs.raw_scan(spark, sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code, data("sf0.001")], cwd=root, capture_output=True, text=True,
                         env=os.environ | {"TZ": "Europe/Berlin"}, timeout=300)
    stored = spark.read.parquet(f"{data('sf0.001')}/market_readings.parquet").count()
    assert f"rows {stored}" in out.stdout, out.stderr[-2000:]
