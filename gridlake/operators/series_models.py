"""Forecast models of many series, trained in one grouped job and scored in one join.

A series is a (model, scope), such as the wind power of an area.  Its rows are
the hours of its history, so a group is bounded by the calendar, and more areas
mean more groups, spread over the cluster.  A forecast blends a regression on the
features with a naive forecast, such as the value a day earlier.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import calendar as cal
from gridlake.functions import ridge

MODELS = ("model string, scope string, rows_used long, oldest int, coefficients array<double>, "
          "means array<double>, weight double")


def train(examples: DataFrame, before, lowest: float = float("-inf")) -> DataFrame:
    """One model row per (model, scope) from the examples on days before ``before``.

    Examples have model, scope, day, features (NaN where missing), naive and label.  Missing
    features take their mean over the training rows.  Forecasts are never under ``lowest``."""
    cloudpickle.register_pickle_by_value(ridge)
    fit = ridge.fit
    rows = examples.where((F.col("day") < F.lit(before)) & F.col("label").isNotNull()).select(
        "model", "scope", "features", "naive", "label", (F.date_diff(F.lit(before), "day") - 1).alias("age"))
    return rows.groupBy("model", "scope").applyInPandas(lambda series: fit(series, lowest), MODELS)


def score(examples: DataFrame, models: DataFrame, lowest: float = float("-inf")) -> DataFrame:
    """Add the column ``forecast`` to the examples whose series has a model."""
    rows = examples.join(models.select("model", "scope", "coefficients", "means", "weight"), ["model", "scope"])
    inputs = F.concat("features", F.array(F.coalesce("naive", F.lit(float("nan")))))
    filled = F.zip_with(inputs, "means", lambda value, mean: F.nanvl(value, mean))
    model = F.greatest(F.lit(lowest), F.aggregate(F.zip_with(filled, "coefficients", lambda a, b: a * b),
                                                  F.lit(0.0), lambda total, term: total + term))
    blend = F.when(F.col("naive").isNull(), model).otherwise(
        F.col("weight") * model + (1 - F.col("weight")) * F.col("naive"))
    return rows.withColumn("forecast", blend).drop("coefficients", "means", "weight")


# --- features -------------------------------------------------------------------

def waves(angle: Column, harmonics: int) -> list[Column]:
    """Sine and cosine of an angle and its multiples."""
    return [f(angle * k) for k in range(1, harmonics + 1) for f in (F.sin, F.cos)]


def hour_waves(timestamp: str) -> list[Column]:
    return waves(F.hour(timestamp) * F.lit(math.pi / 12), 3)


def month_flags(timestamp: str) -> list[Column]:
    """One flag per month and season: a month not seen in training takes its season's effect, and no trend runs on."""
    month, season = F.month(timestamp), cal.season(F.to_date(timestamp))
    return [(month == m).cast("double") for m in range(1, 13)] + [
        (season == name).cast("double") for name in ("winter", "spring", "summer", "autumn")]


def number(name: str) -> Column:
    """A column as a double, NaN where it is null."""
    return F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))


def ramps(value: Column, knots) -> list[Column]:
    """How far a value lies above each knot: a bent line as a sum of straight ones."""
    return [F.greatest(value - F.lit(float(k)), F.lit(0.0)) for k in knots]


def wind_features() -> Column:
    """Hour, month, season, wind speed and direction of an hour."""
    direction = F.radians(number("wind_direction_100m"))
    speed = [r / 10 for r in ramps(number("wind_speed_100m"), (0, 10, 20, 30, 40, 50))]
    return F.array(F.lit(1.0), *hour_waves("timestamp"), *month_flags("timestamp"), *speed, *waves(direction, 1))


def solar_features() -> Column:
    """Hour, month, season, radiation, cloud cover and both together of an hour."""
    radiation, cloud = number("shortwave_radiation") / 500, number("cloud_cover") / 100
    return F.array(F.lit(1.0), *hour_waves("timestamp"), *month_flags("timestamp"),
                   radiation, cloud, radiation * cloud, *ramps(radiation, (0.4,)))
