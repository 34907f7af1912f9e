"""Backfills: land every (region, day) of a range that the lake lacks, from
stored payloads, so that a rerun lands nothing new.

The plan is one set of joins, not a loop over days: candidate rows are
decoded once, anti-joined against the landed (region, day) pairs, and
appended to their day partitions in one write.  Failed and empty fetches go
to an error table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import errors
from gridlake.plans import payloads
from gridlake.sources import lake


def _next_seq(stored: DataFrame) -> int:
    top = stored.agg(F.max("ingest_seq")).first()[0]
    return (top or 0) + 1


def _landed_pairs(stored: DataFrame, first_day, last_day) -> DataFrame:
    """(region, day) pairs already landed in the range; the partition filter
    keeps the scan to the range's day folders."""
    in_range = stored.where(lake.day_filter(first_day, last_day))
    return in_range.select("region", F.to_date("timestamp").alias("d")).distinct()


def _in_days(first_day, last_day):
    d = F.to_date("timestamp")
    return (d >= F.lit(first_day).cast("date")) & (d <= F.lit(last_day).cast("date"))


def record_errors(failed: DataFrame, errors_root: str | None) -> None:
    if errors_root:
        failed.write.mode("append").parquet(errors_root)


def market_backfill(spark: SparkSession, lake_root: str, chunks: DataFrame, signal_catalog: DataFrame,
                    first_day, last_day, errors_root: str | None = None,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land missing market (region, day) pairs of [first_day, last_day].

    Hours come from the latest usable fetch of the chunk covering them.
    Returns the rows landed by this run (none on a rerun)."""
    stored = lake.read_days(spark, lake_root, schemas.MARKET_READINGS)
    seq = _next_seq(stored)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    fetches = payloads.latest_chunk_fetches(chunks)
    rows = payloads.chunk_rows(fetches, signal_catalog, within_chunk=True).where(_in_days(first_day, last_day))
    rows = rows.withColumn("d", F.to_date("timestamp")).join(_landed_pairs(stored, first_day, last_day), ["region", "d"], "left_anti")
    new = rows.select("timestamp", "value", "signal", "unit", "region",
                      F.lit(seq).cast("bigint").alias("ingest_seq"), F.lit(loaded_at).alias("loaded_at"))
    new = new.checkpoint()
    lake.write_days(new, lake_root, mode="append")
    failed = errors.chunk_requests(chunks, empty_is_failure=True)
    record_errors(failed.where(F.col("reason").isNotNull()), errors_root)
    landed = lake.read_days(spark, lake_root, schemas.MARKET_READINGS).where(F.col("ingest_seq") == seq)
    return landed.select("timestamp", "value", "signal", "unit", "region")


def weather_backfill(spark: SparkSession, lake_root: str, responses: DataFrame, first_day, last_day,
                     errors_root: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land missing weather (location, day) pairs of [first_day, last_day].

    Each (hour, variable) takes the usable response value preferring a
    non-null value, then archive, then later requested_at, then larger
    response_id.  Returns the rows landed by this run."""
    stored = lake.read_days(spark, lake_root, schemas.WEATHER_READINGS)
    seq = _next_seq(stored)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    cells = payloads.weather_cells(responses).where(_in_days(first_day, last_day))
    chosen = payloads.chosen_weather(cells)
    rows = chosen.select("timestamp", F.col("location").alias("region"), "signal_type", "value", "unit")
    rows = rows.withColumn("d", F.to_date("timestamp")).join(_landed_pairs(stored, first_day, last_day), ["region", "d"], "left_anti")
    new = rows.select("timestamp", "region", "signal_type", "value", "unit",
                      F.lit(seq).cast("bigint").alias("ingest_seq"), F.lit(loaded_at).alias("loaded_at"))
    new = new.checkpoint()
    lake.write_days(new, lake_root, mode="append")
    failed = errors.weather_requests(responses)
    record_errors(failed.where(F.col("reason").isNotNull()), errors_root)
    landed = lake.read_days(spark, lake_root, schemas.WEATHER_READINGS).where(F.col("ingest_seq") == seq)
    return landed.select("timestamp", "region", "signal_type", "value", "unit")
