"""The quality suite: not-null, unique, accepted-values and freshness checks
on the landed tables, with detail reports and one summary row per check
and table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators import quality

TABLES = ["market_readings", "weather_readings"]
NOT_NULL_COLUMNS = {
    "market_readings": ["timestamp", "region", "signal", "ingest_seq", "loaded_at"],
    "weather_readings": ["timestamp", "region", "signal_type", "ingest_seq", "loaded_at"],
}
DATASET_TABLE = {"market": "market_readings", "weather": "weather_readings"}


def run_checks(market: DataFrame, weather: DataFrame, signal_catalog: DataFrame, areas: DataFrame,
               sites: DataFrame, as_of, max_age_hours: float = 48.0) -> dict[str, DataFrame]:
    """Detail rows of every check, keyed by check name."""
    not_null = quality.check_not_null({
        "market_readings": market.select(*NOT_NULL_COLUMNS["market_readings"]),
        "weather_readings": weather.select(*NOT_NULL_COLUMNS["weather_readings"]),
    })
    table = F.create_map(*[x for k, v in DATASET_TABLE.items() for x in (F.lit(k), F.lit(v))])
    unique = quality.check_unique(market, weather).withColumn("table_name", table[F.col("dataset")])
    accepted = quality.check_accepted_values(market, weather, signal_catalog, areas, sites)
    fresh = quality.check_freshness(market, weather, as_of, max_age_hours).withColumn(
        "table_name", table[F.col("dataset")])
    return {"not_null": not_null, "unique": unique, "accepted_values": accepted, "freshness": fresh}


def summarize(details: dict[str, DataFrame]) -> DataFrame:
    """Failures per (check_name, table_name) for both tables, zero included."""
    spark = next(iter(details.values())).sparkSession
    failing = {
        "not_null": details["not_null"].where(F.col("null_count") > 0),
        "unique": details["unique"],
        "accepted_values": details["accepted_values"],
        "freshness": details["freshness"].where(F.col("is_stale")),
    }
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("table_name").agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), "table_name", "failures")
        for name, df in failing.items()])
    grid = spark.createDataFrame([(c, t) for c in failing for t in TABLES], "check_name string, table_name string")
    out = grid.join(counts, ["check_name", "table_name"], "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return out.select("check_name", "table_name", failures.alias("failures"), (failures == 0).alias("passed"))


def quality_suite(market: DataFrame, weather: DataFrame, signal_catalog: DataFrame, areas: DataFrame,
                  sites: DataFrame, as_of, report_root: str, max_age_hours: float = 48.0) -> DataFrame:
    """Run every check, write the detail rows of each to ``report_root/<check>``,
    append a run record (failed when any check fails) to ``report_root/runs``
    and return the summary."""
    spark = market.sparkSession
    details = run_checks(market, weather, signal_catalog, areas, sites, as_of, max_age_hours)
    for name, df in details.items():
        df.write.mode("overwrite").parquet(f"{report_root}/{name}")
    saved = {name: spark.read.parquet(f"{report_root}/{name}") for name in details}
    summary = summarize(saved)
    summary.write.mode("overwrite").parquet(f"{report_root}/summary")
    summary = spark.read.parquet(f"{report_root}/summary")
    failed = summary.where(~F.col("passed")).limit(1).count() > 0
    spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc), "failed" if failed else "passed")], "run_at timestamp, status string"
    ).write.mode("append").parquet(f"{report_root}/runs")
    return summary
