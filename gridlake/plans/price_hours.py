"""Hourly price forecasts for the home zone, so that sales can be timed for the dearest hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake import catalog
from gridlake.functions import calendar as cal
from gridlake.operators import series_models

MODEL = "hourly_price"
TEST_DAYS = 28


def hourly_weather(stg_weather: DataFrame) -> DataFrame:
    """Mean wind speed, radiation and temperature over all sites per hour."""
    return stg_weather.groupBy("timestamp").agg(
        F.avg("wind_speed_100m").alias("wind_speed"), F.avg("shortwave_radiation").alias("radiation"),
        F.avg("temperature_2m").alias("temperature"))


def examples(prices: DataFrame, weather: DataFrame, first_day, last_day) -> DataFrame:
    """One row per hour with a price and per hour from ``first_day`` to ``last_day``.

    Earlier prices are those before the hour's own day and before ``first_day``.  The naive
    forecast is the price a day earlier or, further ahead, that of the same hour on the last day before ``first_day``."""
    spark, first = prices.sparkSession, F.lit(first_day)
    prices = prices.where("price_eur_mwh IS NOT NULL").select("timestamp", F.col("price_eur_mwh").alias("label"))
    ahead = spark.createDataFrame([(first_day, last_day)], "a date, b date").select(F.explode(F.expr(
        "sequence(timestamp(a), timestamp(b) + INTERVAL 23 HOURS, INTERVAL 1 HOUR)")).alias("timestamp"))
    past = prices.where(F.to_date("timestamp") < first)
    hours = past.select("timestamp").union(ahead).withColumn("day", F.to_date("timestamp")).withColumn(
        "known_day", F.date_sub(F.least("day", first), 1)).withColumn("hour", F.hour("timestamp"))
    by_hour = past.select(F.to_date("timestamp").alias("known_day"), F.hour("timestamp").alias("hour"),
                          F.col("label").alias("naive"))
    week_ago = past.select((F.col("timestamp") + F.expr("INTERVAL 7 DAYS")).alias("timestamp"),
                           F.col("label").alias("week_ago"))
    by_day = past.groupBy(F.to_date("timestamp").alias("day")).agg(F.avg("label").alias("price"))
    week = by_day.select(F.explode(F.expr("sequence(day, date_add(day, 6))")).alias("known_day"), "price").groupBy(
        "known_day").agg(F.avg("price").alias("week_price"))
    yesterday = by_day.select(F.col("day").alias("known_day"), F.col("price").alias("day_price"))
    rows = (hours.join(prices, "timestamp", "left").join(by_hour, ["known_day", "hour"], "left")
            .join(week_ago, "timestamp", "left").join(week, "known_day", "left").join(yesterday, "known_day", "left")
            .join(weather, "timestamp", "left"))
    return rows.select(F.lit(MODEL).alias("model"), F.lit(catalog.HOME_ZONE).alias("scope"), "timestamp", "day",
                       features().alias("features"), "naive", "label")


def features():
    """Calendar, earlier prices and weather of an hour, in comparable units."""
    free = ((cal.iso_weekday("day") >= 6) | cal.is_holiday("day")).cast("double")
    weekdays = [(cal.iso_weekday("day") == d).cast("double") for d in range(1, 8)]
    waves = series_models.hour_waves("timestamp")
    number = series_models.number
    radiation = number("radiation") / 500
    return F.array(
        F.lit(1.0), *waves, *series_models.month_flags("timestamp"), *weekdays, free, *[wave * free for wave in waves],
        *[number(c) / 50 for c in ("week_ago", "week_price", "day_price")],
        number("wind_speed") / 30, number("temperature") / 20, radiation)


def first_test_day(known: DataFrame, first_day) -> dt.date:
    """The first of the last 28 days with a price or, of fewer than 84 such days, of the last third."""
    days = sorted(r[0] for r in known.select("day").distinct().collect())  # one row per day of history
    if not days:
        return first_day
    return days[-(TEST_DAYS if len(days) >= 3 * TEST_DAYS else -(-len(days) // 3))]


def ranked(scored: DataFrame) -> DataFrame:
    """Actual and predicted prices with each hour's rank within its day, dearest first."""
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("forecast"), "timestamp"))
    return scored.select("timestamp", F.col("label").alias("actual_price"), F.col("forecast").alias("predicted_price"),
                         rank.alias("price_rank"))
