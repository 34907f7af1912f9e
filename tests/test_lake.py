"""The day-partitioned lake, revisions, backfills and streaming upserts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import revisions
from gridlake.plans import backfill
from gridlake.sources import lake


def _market(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKET_READINGS)


def _solar(spark, day=15, seq=1, values=(0.5, -3.25, 118.0, 7.75)):
    t0 = dt.datetime(2024, 1, day)
    return _market(spark, [(t0 + dt.timedelta(hours=i), v, "SOLAR", "MW", "DE", seq, t0) for i, v in enumerate(values)])


def test_raw_write_round_trip_and_key(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    report = lake.raw_write(_solar(spark), root, "market", schemas.MARKET_READINGS).collect()
    assert [(r.key, r.rows) for r in report] == [("raw/market/year=2024/month=01/day=15", 4)]
    assert os.path.isdir(os.path.join(root, "year=2024", "month=01", "day=15"))
    back = lake.read_days(spark, root, schemas.MARKET_READINGS).orderBy("timestamp").collect()
    assert [r.value for r in back] == [0.5, -3.25, 118.0, 7.75]


def test_rewrite_replaces_only_that_day(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    lake.write_days(_solar(spark, 15).unionByName(_solar(spark, 16)), root)
    lake.write_days(_solar(spark, 15, values=(1.0,)), root)
    lake.write_days(_solar(spark, 15, values=(1.0,)), root)  # the same rows twice leave one copy
    back = lake.read_days(spark, root, schemas.MARKET_READINGS)
    assert back.where(F.col("day") == "15").count() == 1
    assert back.where(F.col("day") == "16").count() == 4
    assert sorted(os.listdir(os.path.join(root, "year=2024"))) == ["month=01"]


def test_raw_write_of_nothing_writes_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    assert lake.raw_write(_market(spark, []), root, "market", schemas.MARKET_READINGS).count() == 0


def test_raw_scan_prunes_days(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    lake.write_days(_solar(spark, 15).unionByName(_solar(spark, 16)).unionByName(_solar(spark, 17)), root)
    df = lake.raw_scan(spark, root, schemas.MARKET_READINGS, dt.datetime(2024, 1, 16, 1), dt.datetime(2024, 1, 16, 2))
    assert df.count() == 2
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_upsert_revisions_latest_non_null_and_idempotent(spark):
    t = dt.datetime(2024, 1, 15)
    rows = _market(spark, [
        (t, 1.0, "SOLAR", "MW", "DE", 1, t),
        (t, 2.0, "SOLAR", "MW", "DE", 2, t),
        (t, float("nan"), "SOLAR", "MW", "DE", 3, t),  # a later NaN does not replace a value
        (t, 2.0, "SOLAR", "MW", "DE", 2, t),           # an exact repeat
        (t + dt.timedelta(hours=1), None, "SOLAR", "MW", "DE", 1, t),
    ])
    cur = revisions.upsert_revisions(rows).orderBy("timestamp").collect()
    assert [r.value for r in cur] == [2.0, None]
    again = revisions.upsert_revisions(
        revisions.upsert_revisions(rows).withColumn("ingest_seq", F.lit(0).cast("bigint"))).orderBy("timestamp")
    assert [r.value for r in again.collect()] == [2.0, None]
    shuffled = revisions.upsert_revisions(rows.repartition(3).orderBy(F.rand(1))).orderBy("timestamp").collect()
    assert [r.value for r in shuffled] == [2.0, None]


def test_weather_revisions_doubled_cutoff_day(spark):
    t = dt.datetime(2024, 1, 20)
    rows = spark.createDataFrame([
        (t, "site", "temperature_2m", 1.5, "°C", 7, t),
        (t, "site", "temperature_2m", 2.5, None, 7, t),   # same batch, the day stored twice
        (t, "site", "temperature_2m", 9.0, "°C", 6, t),
    ], schemas.WEATHER_READINGS)
    r = revisions.weather_revisions(rows).first()
    assert r.value == 2.5 and r.unit is None


def _chunk_rows(spark, values, fetched, chunk_id, status=200):
    start = 1705273200000  # 2024-01-14 23:00 UTC
    body = json.dumps({"series": [[start + i * 3600000, v] for i, v in enumerate(values)]})
    return spark.createDataFrame([(chunk_id, 7178, "DE", "hour", start, fetched, status, body, None)],
                                 schemas.MARKET_CHUNKS)


def _catalog(spark):
    return spark.createDataFrame([(7178, "SOLAR", "generation", "DE", "MW")], schemas.SIGNAL_CATALOG)


def test_market_backfill_lands_once(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    lake.write_days(_solar(spark, 14, values=(1.0,)), root)
    chunks = _chunk_rows(spark, [5.0, 6.0, None, "x"], dt.datetime(2024, 1, 16), 1).unionByName(
        _chunk_rows(spark, [], dt.datetime(2024, 1, 17), 2, status=503))
    first = backfill.market_backfill(spark, root, chunks, _catalog(spark), dt.date(2024, 1, 14),
                                     dt.date(2024, 1, 15), errors_root=os.path.join(tmp_dir, "errors"))
    got = sorted((r.timestamp.hour, r.value) for r in first.collect())
    # 2024-01-14 was landed already; 23:00 of the 14th is skipped, 00:00-02:00 of the 15th land.
    assert got == [(0, 6.0), (1, None), (2, None)]
    again = backfill.market_backfill(spark, root, chunks, _catalog(spark), dt.date(2024, 1, 14), dt.date(2024, 1, 15))
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(tmp_dir, "errors")).where(F.col("http_status") == 503).count() == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_day_is_one_file_however_many_regions(spark, tmp_dir):
    rows = [(dt.datetime(2024, 1, 15), 1.0, "SOLAR", "MW", f"A{i}", 1, dt.datetime(2024, 1, 15)) for i in range(20)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        lake.write_days(_market(spark, rows), os.path.join(tmp_dir, "lake"))
    finally:
        spark.conf.set(setting, before)
    day = os.path.join(tmp_dir, "lake", "year=2024", "month=01", "day=15")
    assert len([name for name in os.listdir(day) if name.endswith(".parquet")]) == 1


def test_day_folders_of_odd_years(spark):
    times = spark.sql("SELECT * FROM VALUES (TIMESTAMP'2024-03-05 23:00'), (TIMESTAMP'0987-11-30 00:00'), "
                      "(TIMESTAMP'+12024-01-02 00:00'), (CAST(NULL AS TIMESTAMP)) AS t(timestamp)")
    days = {tuple(r)[1:] for r in lake.with_partitions(times.select(F.col("timestamp").cast("string").alias("text"), "timestamp"))
            .select("text", *lake.PARTITIONS).collect()}
    assert days == {("2024", "03", "05"), ("0987", "11", "30"), ("+12024", "01", "02"), ("", "", "")}


def test_lake_stores_times_as_microseconds(spark, tmp_dir):
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    lake.write_days(_solar(spark), tmp_dir + "/lake")
    file, = glob.glob(tmp_dir + "/lake/year=2024/month=01/day=15/*.parquet")
    assert pq.ParquetFile(file).schema.column(0).physical_type == "INT64"
    assert spark.conf.get(key) == before
