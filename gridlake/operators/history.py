"""How published values, weather forecasts and price forecasts turn out over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.marts import base_views, sql_with

SERIES_HOUR = ["signal_id", "region", "timestamp"]
DIRECTION = "wind_direction_100m"


def _signal_names(signal_catalog: DataFrame) -> DataFrame:
    return signal_catalog.select("signal_id", "signal")


def revision_profile(decoded: DataFrame, signal_catalog: DataFrame) -> DataFrame:
    """Per signal and age in days: how many published values later changed, and by how much on average.

    ``decoded`` holds the rows of all fetches.  Each fetch's value of an hour is compared with
    that of the latest fetch with a value.  The comparison is a window over the fetches
    of one hour, which are few; versions are never paired with each other."""
    fetch = F.struct("fetched_at", "chunk_id")
    values = decoded.where("value IS NOT NULL").groupBy(*SERIES_HOUR, "fetched_at", "chunk_id").agg(
        F.max("value").alias("value"))
    hour = Window.partitionBy(*SERIES_HOUR)
    compared = values.select(
        "signal_id", F.floor((F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / 86_400_000_000).cast("int").alias("age_days"),
        F.abs(F.max_by("value", fetch).over(hour) - F.col("value")).alias("change"),
        (F.max(fetch).over(hour) == fetch).alias("is_final")).where(~F.col("is_final"))
    # Summed per id first, so that names are joined to few rows.
    by_id = compared.groupBy("signal_id", "age_days").agg(
        F.count("*").alias("n"), F.count_if(F.col("change") > 0).alias("changed"), F.sum("change").alias("change"))
    return by_id.join(_signal_names(signal_catalog), "signal_id").groupBy("signal", "age_days").agg(
        F.sum("n").alias("n_values"), F.sum("changed").alias("n_changed"),
        (F.sum("change") / F.sum("n")).alias("mean_abs_change"))


def value_versions(decoded: DataFrame, signal_catalog: DataFrame) -> DataFrame:
    """Every published value of an hour with the time span in which it was the known one.

    Fetches with equal values in a row are one version, which lasts until the next one's first
    fetch.  A fetch without a value neither ends nor splits a version.  All steps
    share one shuffle by series and hour."""
    fetched = decoded.where("value IS NOT NULL").groupBy(*SERIES_HOUR, "fetched_at").agg(
        F.max_by("value", F.struct("chunk_id", "value")).alias("value"))
    in_time = Window.partitionBy(*SERIES_HOUR).orderBy("fetched_at")
    starts = ~F.lag("value").over(in_time).eqNullSafe(F.col("value"))
    versions = (fetched.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(in_time))
                .groupBy(*SERIES_HOUR, "version").agg(F.first("value").alias("value"), F.min("fetched_at").alias("known_from"),
                                                      F.count("*").alias("n_fetches")))
    until = F.lead("known_from").over(Window.partitionBy(*SERIES_HOUR).orderBy("known_from"))
    return versions.withColumn("known_until", until).join(_signal_names(signal_catalog), "signal_id", "left").select(
        "signal_id", "signal", "region", "timestamp", "value", "known_from", "known_until", "n_fetches")


def weather_forecast_skill(rows: DataFrame) -> DataFrame:
    """Per variable and lead time in hours: the error of forecast weather against the archive.

    ``rows`` are decoded responses.  The latest archive response with a value counts, and every
    forecast of an hour is compared with it.  Differences of direction are taken
    the shorter way round the circle.

    Payload files are far smaller than the hours they hold, so Spark would take the archive for
    small enough to collect and broadcast; both sides are shuffled by hour instead."""
    hour = ["location", "signal_type", "timestamp"]
    real = rows.where("value IS NOT NULL")
    archive = real.where("endpoint = 'archive'").groupBy(*hour).agg(
        F.max_by("value", F.struct("requested_at", "response_id", "value")).alias("archived"))
    difference = F.col("value") - F.col("archived")
    turned = F.pmod(difference, F.lit(360.0))
    error = F.when(F.col("signal_type") != DIRECTION, difference).otherwise(F.when(turned > 180, turned - 360).otherwise(turned))
    lead = F.floor((F.unix_micros("timestamp") - F.unix_micros("requested_at")) / 3_600_000_000).cast("int")
    compared = real.where("endpoint = 'forecast'").join(archive.hint("merge"), hour).select(
        "signal_type", lead.alias("lead_hours"), error.alias("error"))
    return compared.groupBy("signal_type", "lead_hours").agg(
        F.count("*").alias("n_values"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg("error").alias("bias")).withColumn("bias", F.when(F.abs("bias") < 1e-9, 0.0).otherwise(F.col("bias")))


def scored_price_forecasts(forecasts: DataFrame, runs: DataFrame, stg_prices: DataFrame) -> DataFrame:
    """Every logged price forecast with the day's realised mean price and its error.

    Copies of a forecast or run count once.  Forecasts without a value, of an unknown run
    or for a day without prices are left out."""
    real = forecasts.where("predicted_price IS NOT NULL AND NOT isnan(predicted_price)").dropDuplicates(["forecast_id"])
    trained = runs.dropDuplicates(["run_id"]).select("run_id", "trained_at", F.col("metrics.mae").alias("holdout_mae"))
    actual = stg_prices.groupBy(F.to_date("timestamp").alias("target_day")).agg(F.avg("price_eur_mwh").alias("actual_price"))
    return real.join(trained, "run_id").join(actual, "target_day").select(
        "forecast_id", "run_id", "trained_at", "holdout_mae", "target_day", "forecast_at", "predicted_price", "actual_price",
        (F.col("predicted_price") - F.col("actual_price")).alias("error"))


def price_forecast_history(scored: DataFrame) -> DataFrame:
    """Errors of each model's price forecasts by the weeks since it was trained."""
    age = F.floor(F.datediff("target_day", F.to_date("trained_at")) / 7).cast("int")
    return scored.groupBy("run_id", age.alias("age_weeks")).agg(
        F.first("trained_at").alias("trained_at"), F.count("*").alias("n_forecasts"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.avg("error").alias("bias"),
        F.first("holdout_mae").alias("holdout_mae"))


# Reference SQL (DuckDB, over views named after the tables).

PRICE_FORECAST_HISTORY_SQL = sql_with(base_views(), """
SELECT run_id, CAST(floor(date_diff('day', CAST(trained_at AS DATE), target_day) / 7.0) AS INT) AS age_weeks,
       any_value(trained_at) AS trained_at, count(*) AS n_forecasts, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias, any_value(mae) AS holdout_mae
FROM (SELECT f.run_id, f.target_day, r.trained_at, r.mae, f.predicted_price - p.actual AS error
      FROM (SELECT DISTINCT ON (forecast_id) * FROM price_forecasts) f
      JOIN (SELECT DISTINCT ON (run_id) run_id, trained_at, metrics.mae AS mae FROM training_runs) r USING (run_id)
      JOIN (SELECT CAST(timestamp AS DATE) AS day, avg(price_eur_mwh) AS actual FROM stg_prices GROUP BY ALL) p
        ON p.day = f.target_day
      WHERE NOT isnan(f.predicted_price))
GROUP BY ALL
""")
