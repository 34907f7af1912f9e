"""Forecast evaluation: error measures, published-forecast pairs, the price
confidence band and the comparison with the published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import sum_or_null

# Published forecast series and the actual each one forecasts.
PUBLISHED_PAIRS = {
    "FORECAST_WIND_ONSHORE": "wind_onshore_mw",
    "FORECAST_WIND_OFFSHORE": "wind_offshore_mw",
    "FORECAST_SOLAR": "solar_mw",
    "FORECAST_WIND_SOLAR": "wind_solar_mw",
    "FORECAST_TOTAL": "total_mw",
}



def error_metrics(pairs: DataFrame, group_cols: list[str], actual: str = "actual",
                  predicted: str = "predicted", prev: str = "prev") -> DataFrame:
    """n, MAE, RMSE, MAPE (zero actuals skipped), R² (null when the actuals
    are constant) and directional accuracy over rows with a previous actual.

    Two aggregations: the group means first, then the sums of squares about
    them, joined on the group key (exact, and skew-safe for large groups)."""
    a, p = F.col(actual), F.col(predicted)
    means = pairs.groupBy(*group_cols).agg(F.avg(actual).alias("__mean"))
    rows = pairs.join(means, group_cols)
    err = a - p
    direction_ok = F.signum(p - F.col(prev)) == F.signum(a - F.col(prev))
    g = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("mape"),
        F.sum(err * err).alias("__ssres"),
        F.sum((a - F.col("__mean")) * (a - F.col("__mean"))).alias("__sstot"),
        F.avg(F.when(F.col(prev).isNotNull(), direction_ok.cast("double"))).alias("directional_accuracy"),
        F.count(F.col(prev)).alias("da_rows"),
    )
    return g.select(*group_cols, "n", "mae", "rmse", "mape",
                    F.when(F.col("__sstot") != 0, 1 - F.col("__ssres") / F.col("__sstot")).alias("r2"),
                    "directional_accuracy", "da_rows")


def _actuals_long(fct_gen: DataFrame) -> DataFrame:
    wide = fct_gen.select("region", "timestamp", "wind_onshore_mw", "wind_offshore_mw", "solar_mw",
                          sum_or_null("wind_mw", "solar_mw").alias("wind_solar_mw"), "total_mw")
    long = wide.unpivot(["region", "timestamp"], list(PUBLISHED_PAIRS.values()), "actual_col", "actual")
    names = F.create_map(*[x for k, v in PUBLISHED_PAIRS.items() for x in (F.lit(v), F.lit(k))])
    return long.where(F.col("actual").isNotNull()).select(
        "region", "timestamp", names[F.col("actual_col")].alias("forecast"), "actual")


def published_pairs(current: DataFrame, fct_gen: DataFrame) -> DataFrame:
    """(region, forecast, timestamp, actual, predicted, prev) for every hour
    with both a published forecast and its actual; prev is the actual one
    hour earlier (an equi-join on the shifted hour)."""
    fc = current.where(F.col("signal").isin(list(PUBLISHED_PAIRS)) & F.col("value").isNotNull()).select(
        "region", "timestamp", F.col("signal").alias("forecast"), F.col("value").alias("predicted"))
    actual = _actuals_long(fct_gen)
    prev = actual.select("region", "forecast", (F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"),
                         F.col("actual").alias("prev"))
    return fc.join(actual, ["region", "timestamp", "forecast"]).join(
        prev, ["region", "timestamp", "forecast"], "left")


def forecast_metrics(current: DataFrame, fct_gen: DataFrame) -> DataFrame:
    """Error measures of the published generation forecasts per region and forecast."""
    return error_metrics(published_pairs(current, fct_gen), ["region", "forecast"])


def forecast_band(holdout: DataFrame, predictions: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Prediction plus the exact 10th and 90th percentiles of holdout residuals
    (actual - predicted); one row per predicted target day."""
    # Two numbers reach the driver; the band is then a plain projection.
    p_lo, p_hi = holdout.agg(F.percentile(F.col("actual_avg_price") - F.col("predicted_avg_price"),
                                          F.array(F.lit(low), F.lit(high))).alias("q")).first()[0] or (None, None)
    return predictions.select("target_day", "predicted_price",
                              (F.col("predicted_price") + F.lit(p_lo)).alias("lower"),
                              (F.col("predicted_price") + F.lit(p_hi)).alias("upper"))


def published_baseline(current: DataFrame) -> DataFrame:
    """(region, timestamp, target, baseline) of the published forecasts:
    solar is FORECAST_SOLAR; wind is the onshore plus the offshore forecast,
    where each component that has an actual also has a forecast."""
    c = current.where(F.col("signal").isin("WIND_ONSHORE", "WIND_OFFSHORE", "SOLAR", "FORECAST_WIND_ONSHORE",
                                           "FORECAST_WIND_OFFSHORE", "FORECAST_SOLAR"))
    w = c.groupBy("region", "timestamp").agg(
        *[F.max(F.when(F.col("signal") == s, F.col("value"))).alias(s.lower())
          for s in ["WIND_ONSHORE", "WIND_OFFSHORE", "SOLAR", "FORECAST_WIND_ONSHORE",
                    "FORECAST_WIND_OFFSHORE", "FORECAST_SOLAR"]])
    on_a, off_a = F.col("wind_onshore").isNotNull(), F.col("wind_offshore").isNotNull()
    on_f, off_f = F.col("forecast_wind_onshore"), F.col("forecast_wind_offshore")
    complete = (~on_a | on_f.isNotNull()) & (~off_a | off_f.isNotNull()) & (on_a | off_a)
    wind = F.when(complete, F.coalesce(on_f, F.lit(0.0)) + F.coalesce(off_f, F.lit(0.0)))
    rows = w.select("region", "timestamp", F.inline(F.array(
        F.struct(F.lit("wind").alias("target"), wind.alias("baseline")),
        F.struct(F.lit("solar").alias("target"), F.col("forecast_solar").alias("baseline")),
    )))
    return rows.where(F.col("baseline").isNotNull())


def baseline_comparison(holdout: DataFrame, baseline: DataFrame) -> DataFrame:
    """Model versus published forecast on the same holdout hours, per region and target."""
    rows = holdout.join(baseline, ["region", "timestamp", "target"])
    em, eb = F.col("actual") - F.col("predicted"), F.col("actual") - F.col("baseline")
    g = rows.groupBy("region", "target").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(em)).alias("model_mae"), F.sqrt(F.avg(em * em)).alias("model_rmse"),
        F.avg(F.abs(eb)).alias("published_mae"), F.sqrt(F.avg(eb * eb)).alias("published_rmse"),
    )
    return g.withColumn("model_better", F.col("model_mae") < F.col("published_mae"))



# Reference SQL (DuckDB), over the views of ``marts.base_views``.

def _forecast_metrics_sql() -> str:
    from gridlake.operators.marts import base_views, sql_sum_or_null, sql_with
    v = base_views()
    actual_cols = dict(PUBLISHED_PAIRS, FORECAST_WIND_SOLAR=sql_sum_or_null(["wind_mw", "solar_mw"]))
    v["act"] = "\nUNION ALL\n".join(
        f"SELECT region, timestamp, '{f}' AS forecast, {c} AS actual FROM fct_energy_generation"
        for f, c in actual_cols.items())
    names = ", ".join(f"'{f}'" for f in PUBLISHED_PAIRS)
    v["pairs"] = f"""
  SELECT fc.region, fc.timestamp, fc.forecast, fc.predicted, a.actual, pr.actual AS prev
  FROM (SELECT region, timestamp, signal AS forecast, value AS predicted FROM current
        WHERE signal IN ({names}) AND value IS NOT NULL) fc
  JOIN act a ON a.region = fc.region AND a.timestamp = fc.timestamp AND a.forecast = fc.forecast
  LEFT JOIN act pr ON pr.region = fc.region AND pr.forecast = fc.forecast
                  AND pr.timestamp = fc.timestamp - INTERVAL 1 HOUR
  WHERE a.actual IS NOT NULL"""
    v["means"] = "SELECT region, forecast, avg(actual) AS mean FROM pairs GROUP BY ALL"
    return sql_with(v, """
SELECT region, forecast, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
       CASE WHEN sum((actual - mean) * (actual - mean)) = 0 THEN NULL
            ELSE 1 - sum((actual - predicted) * (actual - predicted)) / sum((actual - mean) * (actual - mean)) END AS r2,
       avg(CASE WHEN sign(predicted - prev) = sign(actual - prev) THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE prev IS NOT NULL) AS directional_accuracy,
       count(prev) AS da_rows
FROM pairs JOIN means USING (region, forecast) GROUP BY region, forecast""")


FORECAST_METRICS_SQL = _forecast_metrics_sql()
