"""Row validation with quarantine, and history reads from the partitioned lake."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrameWriter

from gridlake import jobs, schemas
from gridlake.operators import validation
from gridlake.plans import curated_lake
from gridlake.sources import lake
from tests.conftest import data

T = dt.datetime(2024, 1, 15, 10)


def test_market_rules(spark):
    cat = spark.createDataFrame([(1, "SOLAR", "generation", "DE", "MW"), (2, "DE_LU", "price", "DE-LU", "EUR_MWH")],
                                schemas.SIGNAL_CATALOG)
    areas = spark.createDataFrame([(1, "A", "Area", "DE_LU")], schemas.MARKET_AREAS)
    rows = spark.createDataFrame([
        (T, 1.0, "SOLAR", "MW", "A", 1, T),                                 # valid
        (T, float("nan"), "SOLAR", "MW", "A", 2, T),                        # nan_value
        (T + dt.timedelta(minutes=30), -5.0, "SOLAR", "MW", "A", 3, T),     # off_hour, negative_value
        (T, 1.0, "solar", "MW", "A", 4, T),                                 # unknown_signal
        (T, 1.0, "SOLAR", "EUR_MWH", "DE-LU", 5, T),                        # unit_mismatch, bad_region
        (T, -20.0, "DE_LU", "EUR_MWH", "DE-LU", 6, T),                      # negative price is allowed
        (T, None, "DE_LU", "EUR_MWH", "A", 7, T),                           # bad_region (price outside DE-LU)
    ], schemas.MARKET_READINGS)
    flagged = validation.flag_market_rows(rows, cat, areas)
    got = sorted((r.ingest_seq, r.reason) for r in validation.quarantine(flagged).collect())
    assert got == [(2, "nan_value"), (3, "negative_value"), (3, "off_hour"), (4, "unknown_signal"),
                   (5, "bad_region"), (5, "unit_mismatch"), (7, "bad_region")]
    assert sorted(r.ingest_seq for r in validation.valid(flagged).collect()) == [1, 6]


def test_weather_rules(spark):
    sites = spark.createDataFrame([("s1", "A", "wind", 52.0, 12.0, None)], schemas.WEATHER_SITES)
    rows = spark.createDataFrame([
        (T, "s1", "wind_speed_100m", 5.0, "km/h", 1, T),
        (T, "s1", "wind_direction_100m", 361.0, "°", 2, T),
        (T, "s1", "temperature_2m", 10.0, None, 3, T),
        (T, "s1", "cloud_cover", 50.0, "%%", 4, T),
        (T, "s2", "extra", None, "x", 5, T),
        (T, "s1", "shortwave_radiation", float("nan"), "W/m²", 6, T),
    ], schemas.WEATHER_READINGS)
    bad = validation.quarantine(validation.flag_weather_rows(rows, sites))
    got = sorted((r.ingest_seq, r.reason) for r in bad.collect())
    assert got == [(2, "out_of_range"), (3, "missing_unit"), (4, "unit_mismatch"), (5, "unknown_location"),
                   (5, "unknown_variable"), (6, "nan_value")]


def test_generation_history_from_lake_reads_only_its_days(spark, tmp_dir):
    root = data("sf0.001")
    lake_root = os.path.join(tmp_dir, "lake")
    jobs.land_market_lake(spark, root, lake_root)
    day = dt.date(2024, 12, 10)
    from_lake = jobs.generation_history(spark, root, day, day, "wind_onshore", lake_root=lake_root)
    from_table = jobs.generation_history(spark, root, day, day, " Wind_Onshore ")
    assert from_lake.collect() == from_table.collect() and from_lake.count() > 0
    plan = from_lake._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert jobs.generation_history(spark, root, day, day, "no_such_source").count() == 0
    assert lake.read_days(spark, lake_root, schemas.MARKET_READINGS).count() == \
        spark.read.parquet(f"{root}/market_readings.parquet").count()


def test_repeated_keys_are_found_in_one_shuffle_per_table(spark):
    plan = jobs.check_unique(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_checked_rows_are_stored_without_sorting(spark, tmp_dir, monkeypatch):
    rows = spark.createDataFrame([(1, []), (2, ["bad"])], "id int, reasons array<string>")
    before, during, write = spark.conf.get(curated_lake.OPEN_FILES), [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        during.append(spark.conf.get(curated_lake.OPEN_FILES))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    valid, bad = curated_lake.separate(spark, rows, f"{tmp_dir}/checked")
    assert during == ["2"] and spark.conf.get(curated_lake.OPEN_FILES) == before  # a file for each kind of row
    assert [r.id for r in valid.collect()] == [1] and [r.id for r in bad.collect()] == [2]


def test_building_tables_keeps_no_copy_of_the_lakes(spark, tmp_dir):
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert jobs.marts_build(spark, data("sf0.001"), f"{tmp_dir}/warehouse").count() == 10
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= kept
