"""Forecast models of many series: against plain numpy, on odd series, and from training to scoring."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake import jobs
from gridlake.functions import ridge
from gridlake.operators import series_models
from gridlake.plans import price_hours, retrain

from tests.conftest import data

START = dt.datetime(2024, 1, 1)
EXAMPLE = "model string, scope string, timestamp timestamp, day date, features array<double>, naive double, label double"


def series(scope: str, days: int, value, naive=lambda i, y: y, missing=lambda i: False):
    """Made-up hourly examples whose label is ``value`` of a feature."""
    rng, rows = np.random.default_rng(len(scope)), []
    for i in range(days * 24):
        x, at = float(rng.uniform(0, 10)), START + dt.timedelta(hours=i)
        y = value(x)
        rows.append(("m", scope, at, at.date(), [1.0, float("nan") if missing(i) else x], naive(i, y), y))
    return rows


def test_models_follow_the_feature_and_equal_plain_numpy(spark):
    rows = series("driven", 80, lambda x: 5 * x + 20, naive=lambda i, y: 45.0 if i % 3 else 30.0)
    before = START.date() + dt.timedelta(days=70)
    df = spark.createDataFrame(rows, EXAMPLE)
    models = series_models.train(df, before).checkpoint()
    model = models.first()
    assert (model["rows_used"], model["oldest"], model["weight"]) == (70 * 24, 69, 1.0)
    seen = [r for r in rows if r[3] < before]
    x = np.array([[*r[4], r[5]] for r in seen])
    y = np.array([r[6] for r in seen])
    spread = y.std()
    x[:, 2] /= spread
    prior = np.array([0, 0, 1.0])
    plain = prior + np.linalg.solve(x.T @ x + ridge.PENALTY * np.eye(3), x.T @ (y / spread - x @ prior))
    assert np.allclose(model["coefficients"], plain * [spread, spread, 1.0])
    scored = series_models.score(df.where(F.col("day") >= F.lit(before)), models)
    error, naive = scored.agg(F.avg(F.abs(F.col("label") - F.col("forecast"))),
                              F.avg(F.abs(F.col("label") - F.col("naive")))).first()
    assert error < naive / 5


def test_naive_forecast_stands_where_the_model_does_not_help(spark):
    rows = series("steady", 60, lambda x: 100.0, naive=lambda i, y: 100.0 if i % 5 else None)
    df = spark.createDataFrame(rows, EXAMPLE)
    models = series_models.train(df, START.date() + dt.timedelta(days=50))
    assert models.first()["weight"] == 0.0
    assert series_models.score(df, models).where("naive = 100 AND forecast <> 100 OR forecast IS NULL").isEmpty()


def test_odd_series(spark):
    rows = (series("short", 2, lambda x: x) + series("no naive", 40, lambda x: x, naive=lambda i, y: None)
            + series("gaps", 40, lambda x: -x, missing=lambda i: i % 2 == 0)
            + series("all missing", 40, lambda x: x, missing=lambda i: True) + series("zero", 40, lambda x: 0.0)
            + [r[:6] + (None,) for r in series("unlabelled", 2, lambda x: x)])
    df = spark.createDataFrame(rows + rows[:30], EXAMPLE)
    models = series_models.train(df, START.date() + dt.timedelta(days=30), lowest=0.0).checkpoint()
    assert {r["scope"] for r in models.collect()} == {"short", "no naive", "gaps", "all missing", "zero"}
    scored = series_models.score(df, models, lowest=0.0)
    assert scored.count() == len(rows) + 30 - 48
    assert scored.where("forecast IS NULL OR isnan(forecast)").isEmpty()
    assert scored.where("scope = 'gaps' AND naive IS NULL AND forecast < 0").isEmpty()
    assert series_models.train(df.limit(0), START.date()).isEmpty()


def test_failed_scope_keeps_its_last_good_model(spark, tmp_path):
    df = spark.createDataFrame(series("a", 20, lambda x: x) + series("b", 20, lambda x: x), EXAMPLE)
    before = START.date() + dt.timedelta(days=20)
    retrain.save_series_models(series_models.train(df, before), str(tmp_path), "2024-01-21")
    saved = retrain.save_series_models(series_models.train(df.where("scope = 'a'"), before), str(tmp_path), "2024-01-28")
    assert [r["artifact"] for r in saved.collect()] == [f"{tmp_path}/series_models/2024-01-28/model=m/scope=a"]
    assert {r["scope"] for r in retrain.latest_series_models(spark, str(tmp_path)).collect()} == {"a", "b"}
    runs = retrain.series_runs(df.select("model", "scope").distinct(), saved, retrain.series_metrics(
        series_models.score(df, saved), df), before, 7).orderBy("run_id").collect()
    assert [(r["run_id"], r["scope"], r["status"], r["train_from"]) for r in runs] == [
        (7, "a", "succeeded", START.date()), (8, "b", "failed", dt.date(2024, 1, 20))]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("models"))
    return root, jobs.train_generation_models(spark, data("sf0.01"), models_root=root)


def test_each_area_model_is_no_worse_than_the_previous_day(spark, trained):
    root, holdout = trained
    assert holdout.groupBy("target", "region", "timestamp").count().where("count > 1").isEmpty()
    days = holdout.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    assert (days[1] - days[0]).days <= 27
    actual = spark.read.parquet(f"{root}/features").select(
        F.col("area_code").alias("region"), "timestamp", "prev_day_wind", "prev_day_solar")
    pairs = holdout.join(actual, ["region", "timestamp"]).withColumn(
        "naive", F.when(F.col("target") == "wind", F.col("prev_day_wind")).otherwise(F.col("prev_day_solar")))
    errors = pairs.where("naive IS NOT NULL").groupBy("target", "region").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive")).collect()
    assert errors and all(r["model"] <= r["naive"] for r in errors)
    log = spark.read.parquet(f"{root}/training_runs")
    assert log.where("status = 'succeeded' AND metrics.mae >= 0").count() == len(errors)


def test_saved_models_score_forecast_hours_and_missing_ones_are_reported(spark, trained):
    root, _ = trained
    log = spark.read.parquet(f"{root}/training_runs")
    log.limit(1).withColumn("scope", F.lit("made-up area")).write.mode("append").parquet(f"{root}/training_runs")
    scored = jobs.predict_generation(spark, data("sf0.01"), models_root=root).cache()
    assert scored.count() > 0 and scored.where("predicted_mw IS NULL OR predicted_mw < 0").isEmpty()
    assert scored.groupBy("region", "timestamp", "target").count().where("count > 1").isEmpty()
    missing = spark.read.parquet(f"{root}/prediction_errors").collect()
    assert "made-up area" in {r["scope"] for r in missing}


def prices(spark, days: int, changed_from=None):
    """Made-up hourly prices; from ``changed_from`` on they are another series."""
    rows = []
    for i in range(days * 24):
        at = START + dt.timedelta(hours=i)
        rows.append((at, float(i % 24 + i // 24) + (500.0 if changed_from and at >= changed_from else 0.0)))
    return spark.createDataFrame(rows, "timestamp timestamp, price_eur_mwh double")


def test_price_examples_use_only_earlier_prices(spark):
    weather = spark.createDataFrame([], "timestamp timestamp, wind_speed double, radiation double, temperature double")
    first, last = dt.date(2024, 1, 15), dt.date(2024, 1, 17)

    def inputs(table, day):
        rows = price_hours.examples(table, weather, first, last).where(F.col("day") == F.lit(day)).orderBy("timestamp")
        return [(str(r["features"]), r["naive"]) for r in rows.collect()]

    plain = prices(spark, 16)
    assert inputs(plain, dt.date(2024, 1, 10)) == inputs(prices(spark, 16, dt.datetime(2024, 1, 10)), dt.date(2024, 1, 10))
    assert inputs(plain, last) == inputs(prices(spark, 16, dt.datetime(2024, 1, 15)), last)
    assert [naive for _, naive in inputs(plain, last)] == [float(h + 13) for h in range(24)]
    assert [naive for _, naive in inputs(plain, dt.date(2024, 1, 10))] == [float(h + 8) for h in range(24)]


def test_hours_are_ranked_dearest_first_with_ties_by_time(spark):
    rows = [(START + dt.timedelta(hours=h), START.date(), None, p) for h, p in enumerate([5.0, 9.0, 5.0])]
    ranked = price_hours.ranked(spark.createDataFrame(rows, "timestamp timestamp, day date, label double, forecast double"))
    assert [r["price_rank"] for r in ranked.orderBy("timestamp").collect()] == [2, 1, 3]


def test_hourly_price_forecast_beats_the_price_a_day_earlier(spark, tmp_path):
    got = jobs.hourly_price_forecast(spark, data("sf0.01"), models_root=str(tmp_path)).cache()
    assert got.where("actual_price IS NULL").count() >= 24
    errors = spark.read.parquet(f"{tmp_path}/tested/price_hours").where("naive IS NOT NULL").agg(
        F.countDistinct("day"), F.avg(F.abs(F.col("label") - F.col("forecast"))),
        F.avg(F.abs(F.col("label") - F.col("naive")))).first()
    assert errors[0] == 28 and errors[1] <= errors[2]
