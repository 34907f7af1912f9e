"""Data-quality checks: not-null, uniqueness, accepted values, freshness,
gaps in series and profiles of the landed tables.

Each check is one aggregation per table; results are small report tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import catalog
from gridlake.functions.values import hours_between

HOUR_MICROS = 3_600_000_000


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, NaNs (double columns) and pass flag."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"x{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        one = df.agg(*aggs)
        rows = F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                     F.col(f"x{i}").alias("nan_count"))
            for i, f in enumerate(fields)
        ]))
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"), rows))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "row_count", "null_count", "nan_count",
                      (F.col("null_count") == 0).alias("passed"))


def _repeated(df: DataFrame, dataset: str, signal_col: str) -> DataFrame:
    rows = df.select("timestamp", F.col(signal_col).alias("signal"), "region", "ingest_seq").repartition("timestamp")
    found = F.count(F.lit(1)).over(Window.partitionBy("timestamp", "signal", "region"))
    per_batch = rows.withColumn("found", found).where("found > 1").groupBy(*rows.columns).count()
    keys = per_batch.groupBy("timestamp", "signal", "region").agg(
        F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_batches"))
    return keys.where(F.col("n_rows") > 1).select(
        F.lit(dataset).alias("dataset"), "timestamp", "signal", "region",
        F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_batches").cast("bigint").alias("n_batches"))


def check_unique(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Natural keys occurring in more than one row, with rows and distinct batches.

    Rows are shuffled once, by hour, and those of keys that occur once are dropped before
    anything is counted per batch.  No key's rows are gathered in memory, however many it has."""
    return _repeated(market, "market", "signal").unionByName(_repeated(weather, "weather", "signal_type"))


def _outside(df: DataFrame, table: str, column: str, allowed: DataFrame) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.join(allowed.select(F.col(allowed.columns[0]).alias("value")).distinct(), "value", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows")


def check_accepted_values(market: DataFrame, weather: DataFrame, signal_catalog: DataFrame,
                          areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Non-null values outside their accepted sets, compared exactly.

    Sets that grow with the data (areas, sites) are anti-joined, never
    collected to the driver."""
    spark = market.sparkSession

    def values(items):
        return spark.createDataFrame([(v,) for v in items], "v string")

    regions = areas.select(F.col("area_code").alias("v")).unionByName(values([catalog.PRICE_REGION]))
    parts = [
        _outside(market, "market_readings", "signal", signal_catalog.select(F.col("signal").alias("v"))),
        _outside(market, "market_readings", "unit", values(catalog.MARKET_UNITS)),
        _outside(market, "market_readings", "region", regions),
        _outside(weather, "weather_readings", "signal_type", values(catalog.WEATHER_VARIABLES)),
        _outside(weather, "weather_readings", "unit", values(catalog.WEATHER_UNITS)),
        _outside(weather, "weather_readings", "region", sites.select(F.col("location").alias("v"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_freshness(market: DataFrame, weather: DataFrame, as_of, max_age_hours: float = 48.0) -> DataFrame:
    """Newest real value per series and its age at ``as_of``; stale when
    older than ``max_age_hours`` or when the series has no real value."""
    def newest(df, dataset, signal_col):
        real = F.col("value").isNotNull() & ~F.isnan("value")
        return df.groupBy("region", F.col(signal_col).alias("signal")).agg(
            F.max(F.when(real, F.col("timestamp"))).alias("newest")
        ).select(F.lit(dataset).alias("dataset"), "region", "signal", "newest")

    s = newest(market, "market", "signal").unionByName(newest(weather, "weather", "signal_type"))
    age = hours_between(F.lit(as_of).cast("timestamp"), F.col("newest"))
    return s.select("dataset", "region", "signal", "newest", age.alias("age_hours"),
                    (F.col("newest").isNull() | (age > F.lit(max_age_hours))).alias("is_stale"))


def series_gaps(current: DataFrame) -> DataFrame:
    """Maximal runs of missing hours inside each (region, signal) between its
    first and last non-null hour.

    The window is per series, ordered by time; a series holds one row per
    hour, so its partition is bounded by the length of the history."""
    real = current.where(F.col("value").isNotNull()).select("region", "signal", "timestamp")
    w = Window.partitionBy("region", "signal").orderBy("timestamp")
    with_prev = real.withColumn("prev", F.lag("timestamp").over(w))
    step = F.unix_micros("timestamp") - F.unix_micros("prev")
    gaps = with_prev.where(F.col("prev").isNotNull() & (step > HOUR_MICROS))
    start = F.col("prev") + F.expr("INTERVAL 1 HOUR")
    end = F.col("timestamp") - F.expr("INTERVAL 1 HOUR")
    return gaps.select(
        "region", "signal", start.alias("gap_start"), end.alias("gap_end"),
        (F.floor((F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS) + 1).cast("bigint").alias("missing_hours"),
    )


def ingest_profile(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows, missing values, distinct regions and signals and the time span per dataset."""
    def profile(df, dataset, signal_col):
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull() | F.isnan("value")).alias("missing"),
            F.countDistinct("region").alias("regions"),
            F.countDistinct(signal_col).alias("signals"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        ).select(F.lit(dataset).alias("dataset"), "*")
    return profile(market, "market", "signal").unionByName(profile(weather, "weather", "signal_type"))


def landed_days(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Every (dataset, region, UTC day) the lake holds, with its stored rows."""
    def days(df, dataset):
        return df.groupBy("region", F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(dataset).alias("dataset"), "region", "day", "rows")
    return days(market, "market").unionByName(days(weather, "weather"))


def model_history(runs: DataFrame) -> DataFrame:
    """Per (model, scope): run counts and the latest successful run."""
    one = runs.groupBy("run_id").agg(*[F.first(c).alias(c) for c in runs.columns if c != "run_id"])
    ok = F.col("status") == "succeeded"
    latest = F.struct("run_id", "trained_at", "train_to", "artifact",
                      F.col("metrics.mae").alias("mae"), F.col("metrics.rmse").alias("rmse"))
    g = one.groupBy("model", "scope").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.max_by(latest, F.when(ok, F.struct("trained_at", "run_id"))).alias("l"),
    )
    return g.select("model", "scope", "runs", "failed_runs",
                    F.col("l.run_id").alias("latest_run_id"), F.col("l.trained_at").alias("trained_at"),
                    F.col("l.train_to").alias("train_to"), F.col("l.artifact").alias("artifact"),
                    F.col("l.mae").alias("mae"), F.col("l.rmse").alias("rmse"))


# Reference SQL (DuckDB).

CHECK_UNIQUE_SQL = """
SELECT 'market' AS dataset, timestamp, signal, region, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_batches
FROM market_readings GROUP BY timestamp, signal, region HAVING count(*) > 1
UNION ALL
SELECT 'weather', timestamp, signal_type, region, count(*), count(DISTINCT ingest_seq)
FROM weather_readings GROUP BY timestamp, signal_type, region HAVING count(*) > 1
"""

LANDED_DAYS_SQL = """
SELECT 'market' AS dataset, region, CAST(timestamp AS DATE) AS day, count(*) AS rows FROM market_readings GROUP BY ALL
UNION ALL
SELECT 'weather', region, CAST(timestamp AS DATE), count(*) FROM weather_readings GROUP BY ALL
"""

INGEST_PROFILE_SQL = """
SELECT 'market' AS dataset, count(*) AS rows, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing,
       count(DISTINCT region) AS regions, count(DISTINCT signal) AS signals,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM market_readings
UNION ALL
SELECT 'weather', count(*), count(*) FILTER (WHERE value IS NULL OR isnan(value)), count(DISTINCT region),
       count(DISTINCT signal_type), min(timestamp), max(timestamp) FROM weather_readings
"""


def _series_gaps_sql() -> str:
    from gridlake.operators.revisions import UPSERT_REVISIONS_SQL
    return f"""
WITH current AS ({UPSERT_REVISIONS_SQL}),
real AS (SELECT region, signal, timestamp, lag(timestamp) OVER (PARTITION BY region, signal ORDER BY timestamp) AS prev
         FROM current WHERE value IS NOT NULL)
SELECT region, signal, prev + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(timestamp) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM real WHERE prev IS NOT NULL AND timestamp - prev > INTERVAL 1 HOUR
"""


SERIES_GAPS_SQL = _series_gaps_sql()

CHECK_FRESHNESS_SQL = """
WITH as_of AS (SELECT date_trunc('hour', max(fetched_at)) AS t FROM chunk_indexes),
s AS (
  SELECT 'market' AS dataset, region, signal,
         max(timestamp) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS newest FROM market_readings GROUP BY ALL
  UNION ALL
  SELECT 'weather', region, signal_type,
         max(timestamp) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) FROM weather_readings GROUP BY ALL)
SELECT dataset, region, signal, newest, (epoch(as_of.t) - epoch(newest)) / 3600.0 AS age_hours,
       newest IS NULL OR (epoch(as_of.t) - epoch(newest)) / 3600.0 > 48 AS is_stale
FROM s, as_of
"""

MODEL_HISTORY_SQL = """
WITH one AS (SELECT DISTINCT * FROM training_runs),
g AS (
  SELECT model, scope, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs,
         arg_max({'run_id': run_id, 'trained_at': trained_at, 'train_to': train_to, 'artifact': artifact,
                  'mae': metrics.mae, 'rmse': metrics.rmse}, (trained_at, run_id))
           FILTER (WHERE status = 'succeeded') AS l
  FROM one GROUP BY model, scope)
SELECT model, scope, runs, failed_runs, l.run_id AS latest_run_id, l.trained_at AS trained_at,
       l.train_to AS train_to, l.artifact AS artifact, l.mae AS mae, l.rmse AS rmse
FROM g
"""
