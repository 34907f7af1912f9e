"""Reports of the nightly run: which region-days changed, and checks of the refreshed lakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators import quality


def changed_region_days(changed: DataFrame, current: DataFrame, dataset: str) -> DataFrame:
    """(dataset, region, day, changed_keys, keys) for the region-days that hold a changed key.

    ``changed`` has the changed keys, ``current`` the lake's values at least on their days."""
    by = ["region", F.to_date("timestamp").alias("day")]
    keys = current.groupBy(*by).agg(F.count("*").alias("keys"))
    return changed.groupBy(*by).agg(F.count("*").alias("changed_keys")).join(keys, ["region", "day"]).select(
        F.lit(dataset).alias("dataset"), "region", "day", "changed_keys", "keys")


def post_checks(market_after: DataFrame, weather_after: DataFrame, as_of, report_root: str) -> None:
    """Freshness and uniqueness of the refreshed lakes, written as reports."""
    m = market_after.withColumn("ingest_seq", F.lit(0).cast("bigint"))
    w = weather_after.withColumn("ingest_seq", F.lit(0).cast("bigint"))
    quality.check_freshness(market_after, weather_after, as_of).write.mode("overwrite").parquet(
        f"{report_root}/freshness")
    quality.check_unique(m, w).write.mode("overwrite").parquet(f"{report_root}/unique")

