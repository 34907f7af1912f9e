"""Quality checks, price histories, the market monitor and forecast bands against plain versions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from gridlake import jobs
from gridlake.operators import forecast, quality

from tests.conftest import data


@pytest.fixture(scope="module")
def hourly_prices(spark):
    """Current prices of every zone, from the stored fact."""
    return jobs.fct_market_prices(spark, data("sf0.001")).toPandas()


def test_not_null_counts_nulls_and_nans_apart(spark):
    table = spark.createDataFrame([(1, None), (None, float("nan")), (1, 2.0), (1, 2.0)], "a int, b double")
    got = {tuple(r) for r in quality.check_not_null({"t": table, "empty": table.limit(0)}).collect()}
    assert got == {("t", "a", 4, 1, 0, False), ("t", "b", 4, 1, 1, False),
                   ("empty", "a", 0, 0, 0, True), ("empty", "b", 0, 0, 0, True)}


def test_not_null_covers_every_column_of_every_table(spark):
    got = jobs.check_not_null(spark, data("odd")).toPandas()
    for name, rows in got.groupby("table_name"):
        table = pd.read_parquet(os.path.join(data("odd"), f"{name}.parquet"), dtype_backend="pyarrow")
        assert set(rows.column_name) == set(table.columns)
        assert (rows.row_count == len(table)).all()
    assert got.table_name.nunique() == 9


def test_values_outside_their_sets_are_found_exactly(spark):
    """Misspelt signals, units and regions are made up for this test."""
    market = spark.createDataFrame(
        [("SOLAR", "MW", "X1"), ("solar", "MW", "X1"), ("solar", "MW", "DE-LU"), ("SOLAR", "mw ", "x1"), (None, None, None)],
        "signal string, unit string, region string")
    weather = spark.createDataFrame([("temperature_2m", "°C", "site"), ("temperature_2m", "°C", "elsewhere")],
                                    "signal_type string, unit string, region string")
    got = quality.check_accepted_values(
        market, weather, spark.createDataFrame([("SOLAR",)], "signal string"),
        spark.createDataFrame([("X1",)], "area_code string"), spark.createDataFrame([("site",)], "location string"))
    assert {tuple(r) for r in got.collect()} == {
        ("market_readings", "signal", "solar", 2), ("market_readings", "unit", "mw ", 1),
        ("market_readings", "region", "x1", 1), ("weather_readings", "region", "elsewhere", 1)}


def test_suite_summary_counts_the_rows_of_its_reports(spark, tmp_path):
    summary = jobs.quality_suite(spark, data("odd"), report_root=str(tmp_path)).toPandas()
    assert len(summary) == 8 and (summary.passed == (summary.failures == 0)).all()
    unique = spark.read.parquet(f"{tmp_path}/unique").toPandas()
    assert summary[summary.check_name == "unique"].failures.sum() == len(unique) > 0


def test_price_history_is_the_home_zone_on_the_asked_days(spark, hourly_prices):
    home = hourly_prices[hourly_prices.zone == "DE_LU"].sort_values("timestamp")
    first, last = home.timestamp.min().date() + dt.timedelta(days=2), home.timestamp.min().date() + dt.timedelta(days=4)
    got = jobs.price_history(spark, data("sf0.001"), first, last).toPandas()
    want = home[(home.timestamp.dt.date >= first) & (home.timestamp.dt.date <= last)]
    assert len(want) > 0 and got.timestamp.tolist() == want.timestamp.tolist()
    assert np.allclose(got.price_eur_mwh, want.price_eur_mwh)


def test_preview_is_the_first_rows_in_time_order(spark):
    got = jobs.market_preview(spark, data("sf0.001"), 25).toPandas()
    table = pd.read_parquet(os.path.join(data("sf0.001"), "market_readings.parquet"))
    order = ["timestamp", "signal", "region", "ingest_seq", "loaded_at", "value"]
    want = table.sort_values(order, na_position="first").head(25)
    assert got.signal.tolist() == want.signal.tolist() and got.ingest_seq.tolist() == want.ingest_seq.tolist()


def test_monitor_equals_the_whole_history_on_its_days(spark, hourly_prices):
    """The monitor reads only recent rows; its values must be those of the full history."""
    got = jobs.market_monitor(spark, data("sf0.001"), days=5).toPandas()
    as_of = got.day.max()
    mix = jobs.energy_mix(spark, data("sf0.001")).toPandas()
    mix = mix[(mix.period_start > as_of - dt.timedelta(days=5)) & (mix.period_start <= as_of)]
    assert len(got) == len(mix) > 0 and np.isclose(got.energy_mwh.sum(), mix.energy_mwh.sum())
    home = hourly_prices[hourly_prices.zone == "DE_LU"].assign(day=lambda p: p.timestamp.dt.date)
    late = home[home.timestamp.dt.hour == 23].set_index("day").rolling_7d_avg
    mean = home.groupby("day").price_eur_mwh.mean()
    areas = pd.read_parquet(os.path.join(data("sf0.001"), "market_areas.parquet"))
    ours = got[got.region.isin(areas[areas.price_zone == "DE_LU"].area_code)]
    assert len(ours) > 0
    assert np.allclose(ours.rolling_7d_price, ours.day.map(late).astype(float), equal_nan=True)
    assert np.allclose(ours.day_avg_price, ours.day.map(mean).astype(float), equal_nan=True)


def test_missing_days_of_a_range_are_those_of_the_whole_lake(spark):
    whole = jobs.missing_days(spark, data("odd")).toPandas()
    first = sorted(whole.day)[len(whole) // 3]
    last = first + dt.timedelta(days=3)
    part = jobs.missing_days(spark, data("odd"), first, last).toPandas()
    columns = list(whole.columns)
    want = whole[(whole.day >= first) & (whole.day <= last)]
    assert len(want) > 0
    assert sorted(map(tuple, part[columns].astype(str).values)) == sorted(map(tuple, want[columns].astype(str).values))


def test_sketched_quartiles_are_near_the_exact_ones(spark):
    keys = ["zone", "season"]
    exact = jobs.price_distribution(spark, data("sf0.01")).toPandas().set_index(keys).sort_index()
    sketched = jobs.price_distribution_approx(spark, data("sf0.01")).toPandas().set_index(keys).sort_index()
    assert (exact.n == sketched.n).all()
    spread = (exact["max"] - exact["min"]).to_numpy()
    for column in exact.columns.difference(["n"]):
        assert (np.abs(exact[column] - sketched[column]).to_numpy() <= 0.02 * spread + 1e-9).all()


def test_band_is_the_spread_of_past_errors(spark):
    errors = [-10.0, 0.0, 4.0, 20.0]
    holdout = spark.createDataFrame([(50.0 + e, 50.0) for e in errors], "actual_avg_price double, predicted_avg_price double")
    days = [(dt.date(2024, 1, 1), 80.0), (dt.date(2024, 1, 2), -5.0)]
    rows = forecast.forecast_band(holdout, spark.createDataFrame(days, "target_day date, predicted_price double")).collect()
    low, high = np.percentile(errors, [10, 90])
    assert [(r["lower"], r["upper"]) for r in rows] == [pytest.approx((p + low, p + high)) for _, p in days]
