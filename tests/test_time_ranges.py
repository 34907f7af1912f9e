"""Rows dealt out by time once serve everything that groups by the hour."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import re

from gridlake import jobs, schemas
from gridlake.operators import quality, revisions, staging
from gridlake.sources import lake


HOUR = dt.datetime(2024, 12, 10, 12, tzinfo=dt.timezone.utc)


def market(spark):
    return spark.createDataFrame([
        {"timestamp": HOUR + dt.timedelta(hours=h), "value": float(h + batch), "signal": signal, "unit": "MW", "region": "DE",
         "ingest_seq": batch, "loaded_at": HOUR} for h in range(72) for batch in (1, 2) for signal in ("SOLAR", "FORECAST_SOLAR")],
        schemas.MARKET_READINGS)


def weather(spark):
    return spark.createDataFrame([
        {"timestamp": HOUR + dt.timedelta(hours=h), "region": "Kiel", "signal_type": "temperature_2m", "value": float(h),
         "unit": "°C", "ingest_seq": 1, "loaded_at": HOUR} for h in range(72)], schemas.WEATHER_READINGS)


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def shuffles(df):
    return plan(df).count("Exchange ")


def test_a_new_lake_is_written_at_once(spark, tmp_dir):
    staged = f"{spark.conf.get('spark.checkpoint.dir')}/changed-days-*"
    before = glob.glob(staged)
    current = revisions.upsert_revisions(market(spark))
    assert shuffles(current) == 1
    lake.write_changed_days(current, f"{tmp_dir}/lake", by_time=True)
    assert glob.glob(staged) == before
    assert lake.read_current(spark, f"{tmp_dir}/lake", current.schema).exceptAll(current).count() == 0
    assert lake.read_current(spark, f"{tmp_dir}/lake", current.schema).count() == current.count()


def test_repeated_keys_are_found_among_rows_of_an_hour(spark):
    text = plan(quality.check_unique(market(spark), weather(spark)))
    assert text.count("Exchange ") == 2 and len(re.findall(r"hashpartitioning\(timestamp#\d+, \d+\)", text)) == 2


def test_weather_columns_need_no_shuffle_after_resolving(spark):
    readings = weather(spark)
    assert shuffles(staging.stg_weather(revisions.weather_revisions(readings))) == 1


def test_weather_columns_are_resolved_without_sorting_rows(spark, tmp_dir):
    def row(hour, signal, value, batch, site="Kiel"):
        return {"timestamp": HOUR + dt.timedelta(hours=hour), "region": site, "signal_type": signal, "value": value,
                "unit": "°C" if batch % 2 else None, "ingest_seq": batch, "loaded_at": HOUR}

    # Made up: batches with revised, missing and doubled values, and a variable that is not known.
    readings = spark.createDataFrame([
        row(0, "temperature_2m", 1.0, 1), row(0, "temperature_2m", 3.0, 2), row(0, "temperature_2m", 2.0, 2),
        row(0, "cloud_cover", 50.0, 1), row(0, "cloud_cover", None, 2), row(1, "cloud_cover", float("nan"), 1),
        row(1, "wind_speed_100m", 4.0, 3), row(1, "wind_speed_100m", 5.0, 1), row(2, "snow", 1.0, 1),
        row(0, "temperature_2m", 7.0, 1, "Ulm")], schemas.WEATHER_READINGS)
    readings.write.parquet(f"{tmp_dir}/weather_readings.parquet")
    columns = jobs.Model(spark, tmp_dir).stg_weather
    assert shuffles(columns) == 1 and "SortAggregate" not in plan(columns)
    expected = staging.stg_weather(revisions.weather_revisions(readings))
    assert sorted(map(str, columns.collect())) == sorted(map(str, expected.collect())) and columns.count() == 3


def test_published_forecasts_are_resolved_for_held_out_hours_only(spark, monkeypatch, tmp_dir):
    market(spark).write.parquet(f"{tmp_dir}/market_readings.parquet")
    held_out = spark.createDataFrame([("wind", "DE", HOUR, 1.0, 2.0)],
                                     "target string, region string, timestamp timestamp, actual double, predicted double")
    monkeypatch.setattr(jobs, "_train_generation", lambda *_: (held_out, ""))
    assert "GreaterThanOrEqual(timestamp,2024-12-10" in plan(jobs.baseline_comparison(spark, tmp_dir))


def test_shuffled_readings_are_read_in_small_partitions(spark, tmp_dir):
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    jobs.Model(spark, tmp_dir)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
