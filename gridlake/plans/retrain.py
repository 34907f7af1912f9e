"""Forecast models: the daily home-zone price model and hourly wind and
solar models per area, with holdout evaluation, saving and a training log.

The price model is one MLlib pipeline (indexing, one-hot encoding, imputation
fitted on training rows only, scaling, gradient-boosted trees).  The models of
all areas are trained together, in one job grouped by model and area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake import catalog, schemas
from gridlake.functions import calendar as cal
from gridlake.operators import forecast, marts, series_models, staging
from gridlake.session import checkpoint_root, path_exists

HOLDOUT_DAYS = 28
PRICE_NUMERIC = ["prev_price", "week_price", "prev_consumption", "prev_spread_fr", "prev_spread_pl",
                 "wind_speed", "radiation", "temperature"]
PRICE_WEATHER = ["wind_speed_100m", "shortwave_radiation", "temperature_2m"]
PRICE_CATEGORICAL = ["iso_weekday", "month", "season_idx", "holiday_idx"]
GENERATION = {"wind": "wind_generation", "solar": "solar_generation"}


class ModelMissing(RuntimeError):
    """No saved model for a model and scope."""


def split_days(cutoff):
    """(first holdout day, cutoff): training uses days before the holdout."""
    cutoff = _date(cutoff)
    return cutoff - dt.timedelta(days=HOLDOUT_DAYS), cutoff


def _date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d[:10])
    return d


# --- features -----------------------------------------------------------------

def _shift_days(df: DataFrame, n: int) -> DataFrame:
    return df.withColumn("day", F.date_add("day", n))


def daily_weather(stg_weather: DataFrame) -> DataFrame:
    """Mean wind speed, radiation and temperature over all sites per UTC day."""
    return stg_weather.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.avg("wind_speed_100m").alias("wind_speed"), F.avg("shortwave_radiation").alias("radiation"),
        F.avg("temperature_2m").alias("temperature"))


def price_features(days: DataFrame, current: DataFrame, day_weather: DataFrame) -> DataFrame:
    """Daily price-model rows for the given days: calendar, the previous
    day's mean price, the seven days' mean price before the day, the previous
    day's total consumption over all areas, the previous day's mean FR and
    PL spreads, the day's weather; and the day's mean price as the label.

    The seven-day mean expands each day's (sum, count) to the seven days it
    precedes and aggregates, rather than a window over all days."""
    home = staging.stg_prices(current)
    neighbours = staging.stg_neighbour_prices(current)
    dp = home.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.sum("price_eur_mwh").alias("p_sum"), F.count("price_eur_mwh").alias("p_n"))
    target = dp.select("day", (F.col("p_sum") / F.col("p_n")).alias("label"))
    prev_price = _shift_days(dp.select("day", (F.col("p_sum") / F.col("p_n")).alias("prev_price")), 1)
    week = dp.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", 7))).alias("day"),
                     "p_sum", "p_n").groupBy("day").agg(
        (F.sum("p_sum") / F.sum("p_n")).alias("week_price"))
    cons = current.where((F.col("signal") == "TOTAL_CONSUMPTION") & F.col("value").isNotNull()).groupBy(
        F.to_date("timestamp").alias("day")).agg(F.sum("value").alias("prev_consumption"))
    spreads = marts.fct_price_spreads(neighbours, home).where(F.col("zone").isin("FRANCE", "POLAND")).groupBy(
        F.to_date("timestamp").alias("day")).agg(
        F.avg(F.when(F.col("zone") == "FRANCE", F.col("spread"))).alias("prev_spread_fr"),
        F.avg(F.when(F.col("zone") == "POLAND", F.col("spread"))).alias("prev_spread_pl"))
    out = (days.join(target, "day", "left").join(prev_price, "day", "left").join(week, "day", "left")
           .join(_shift_days(cons, 1), "day", "left").join(_shift_days(spreads, 1), "day", "left")
           .join(day_weather, "day", "left"))
    return out.select(
        "day", cal.iso_weekday("day").cast("double").alias("iso_weekday"),
        F.month("day").cast("double").alias("month"), cal.season("day").alias("season"),
        cal.is_holiday("day").cast("double").alias("holiday_idx"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_NUMERIC], "label")


ROWS_PER_TRAINING_PARTITION = 100_000


def compact(df: DataFrame) -> DataFrame:
    """Fewer, fuller partitions for one model's training rows.

    A model's rows are one series (a day or an hour per row), so they are
    bounded by the length of the history; boosting runs several jobs per
    iteration and pays per partition, so a handful of partitions is fastest."""
    n = df.count()
    return df.coalesce(max(1, -(-n // ROWS_PER_TRAINING_PARTITION)))


def _usable(train: DataFrame, cols: list[str]) -> list[str]:
    """Columns with at least one training value (the imputer needs one)."""
    counts = train.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    return [c for c in cols if counts[c] > 0]


def blend_stage(base_col: str, weight: float) -> SQLTransformer:
    """Final stage: forecast = weight * model + (1 - weight) * previous value,
    or the model alone where the previous value is missing."""
    w = float(weight)
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN {base_col} IS NULL THEN prediction "
        f"ELSE {w!r} * prediction + {1.0 - w!r} * {base_col} END AS forecast FROM __THIS__"))


BLEND_GRID = [i / 10 for i in range(11)]
VALIDATION_DAYS = 28


def choose_blend(make_pipeline, train: DataFrame, base_col: str) -> float:
    """Weight of the model against the previous value, chosen on the last
    VALIDATION_DAYS days of the training period with a model fitted on the
    days before them (time-ordered; the holdout is never seen)."""
    last = train.agg(F.max("day")).first()[0]
    if last is None:
        return 1.0
    v_from = last - dt.timedelta(days=VALIDATION_DAYS - 1)
    inner = train.where(F.col("day") < F.lit(v_from))
    valid = train.where(F.col("day") >= F.lit(v_from))
    if inner.limit(1).count() == 0 or valid.where(F.col(base_col).isNotNull()).limit(1).count() == 0:
        return 1.0
    scored = make_pipeline().fit(inner).transform(valid).where(F.col(base_col).isNotNull())
    errs = scored.agg(*[
        F.avg(F.abs(F.col("label") - (F.lit(w) * F.col("prediction") + F.lit(1 - w) * F.col(base_col)))).alias(f"e{i}")
        for i, w in enumerate(BLEND_GRID)]).first()
    best = min(range(len(BLEND_GRID)), key=lambda i: (errs[f"e{i}"], -BLEND_GRID[i]))
    return BLEND_GRID[best]


def _gbt(seed: int = 7, **kw) -> GBTRegressor:
    params = dict(maxIter=30, maxDepth=4, stepSize=0.2, subsamplingRate=0.9, seed=seed)
    params.update(kw)
    return GBTRegressor(featuresCol="features", labelCol="label", **params)


def price_pipeline(numeric: list[str], weight: float | None = None) -> Pipeline:
    """Daily price pipeline; with ``weight`` it ends in the blend with the
    previous day's price."""
    imputed = [f"{c}_imp" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCol="season", outputCol="season_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=PRICE_CATEGORICAL, outputCols=[f"{c}_oh" for c in PRICE_CATEGORICAL],
                      handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=[f"{c}_oh" for c in PRICE_CATEGORICAL] + ["numeric_scaled"],
                        outputCol="features"),
        _gbt(maxIter=20, maxDepth=2, minInstancesPerNode=3),
    ] + ([blend_stage("prev_price", weight)] if weight is not None else []))


# --- fitting ------------------------------------------------------------------

class Fit:
    """A fitted model with its holdout predictions and training facts."""

    def __init__(self, model_name: str, scope: str, model: PipelineModel | None, holdout: DataFrame | None,
                 train_from, train_to, rows_used: int, error: str | None = None):
        self.model_name, self.scope, self.model, self.holdout = model_name, scope, model, holdout
        self.train_from, self.train_to, self.rows_used, self.error = train_from, train_to, rows_used, error


def fit_price_model(examples: DataFrame, cutoff) -> Fit:
    """Fit on days before the holdout; predict the holdout days with a label."""
    hold_from, hold_to = split_days(cutoff)
    labelled = examples.where(F.col("label").isNotNull())
    train = compact(labelled.where(F.col("day") < F.lit(hold_from))).persist()
    n = train.count()
    if n == 0:
        return Fit("price_forecast", catalog.HOME_ZONE, None, None, None, None, 0, "no training days")
    numeric = _usable(train, PRICE_NUMERIC)
    if "prev_price" not in numeric:
        return Fit("price_forecast", catalog.HOME_ZONE, None, None, None, None, n, "no previous-day prices")
    weight = choose_blend(lambda: price_pipeline(numeric), train, "prev_price")
    model = price_pipeline(numeric, weight).fit(train)
    holdout = labelled.where((F.col("day") >= F.lit(hold_from)) & (F.col("day") < F.lit(hold_to)))
    pred = model.transform(holdout).select(
        "day", F.col("label").alias("actual_avg_price"), F.col("forecast").alias("predicted_avg_price"))
    first = train.agg(F.min("day")).first()[0]
    train.unpersist()
    return Fit("price_forecast", catalog.HOME_ZONE, model, pred, first, hold_from - dt.timedelta(days=1), n)


def generation_examples(features: DataFrame) -> DataFrame:
    """Rows of the wind and solar models of every area, from the hourly feature table.

    The naive forecast is the value 24 hours earlier."""
    def row(target: str, inputs):
        return F.struct(F.lit(target).alias("target"), F.lit(GENERATION[target]).alias("model"),
                        inputs.alias("features"), F.col(f"prev_day_{target}").alias("naive"),
                        F.col(f"{target}_mw").alias("label"))

    return features.select(
        F.col("area_code").alias("scope"), "timestamp", F.to_date("timestamp").alias("day"),
        F.inline(F.array(row("wind", series_models.wind_features()), row("solar", series_models.solar_features()))))


# --- saving and the training log ------------------------------------------------

def artifact_path(models_root: str, model_name: str, scope: str, label: str) -> str:
    return f"{models_root.rstrip('/')}/{model_name}/{scope.lower()}/{label}/model"


def save_fit(fit: Fit, models_root: str, run_day) -> str | None:
    """Save a fitted model twice: a dated copy and the ``latest`` copy."""
    if fit.model is None:
        return None
    dated = artifact_path(models_root, fit.model_name, fit.scope, str(_date(run_day)))
    fit.model.write().overwrite().save(dated)
    fit.model.write().overwrite().save(artifact_path(models_root, fit.model_name, fit.scope, "latest"))
    return dated


def series_path(models_root: str, label: str) -> str:
    """Folder of all series models saved under a label (a day or ``latest``), one subfolder per model and scope."""
    return f"{models_root.rstrip('/')}/series_models/{label}"


def save_series_models(models: DataFrame, models_root: str, run_day) -> DataFrame:
    """Save a dated and a latest copy of each model and return the saved rows with their ``artifact``.

    Only the folders of these models are replaced, so a scope that fails keeps its last good model."""
    spark, dated = models.sparkSession, series_path(models_root, str(_date(run_day)))
    checkpoint_root(spark)
    kept = models.checkpoint()
    for path in (dated, series_path(models_root, "latest")):
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "model", "scope").parquet(path)
    return kept.withColumn("artifact", F.format_string("%s/model=%s/scope=%s", F.lit(dated), "model", "scope"))


def latest_series_models(spark: SparkSession, models_root: str) -> DataFrame:
    path = series_path(models_root, "latest")
    if not path_exists(spark, path):
        return spark.createDataFrame([], series_models.MODELS)
    return spark.read.schema(series_models.MODELS).parquet(path)


def series_metrics(scored: DataFrame, examples: DataFrame) -> DataFrame:
    """Error measures per (model, scope) of scored examples; the direction is taken from the hour before."""
    day_before = F.date_sub(F.lit(scored.agg(F.min("day")).first()[0]), 1)
    before = examples.where(F.col("day") >= day_before).select("model", "scope", (F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"),
                             F.col("label").alias("prev"))
    pairs = scored.select("model", "scope", "timestamp", F.col("label").alias("actual"),
                          F.col("forecast").alias("predicted"))
    return forecast.error_metrics(pairs.join(before, ["model", "scope", "timestamp"], "left"), ["model", "scope"])


def series_runs(scopes: DataFrame, models: DataFrame, metrics: DataFrame, before, first_run: int) -> DataFrame:
    """Training-log rows of all ``scopes`` (model, scope); those without a model failed."""
    key, ok = ["model", "scope"], F.col("artifact").isNotNull()
    measures = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.METRICS.fields])
    last = F.date_sub(F.lit(before), 1)
    # One row per model: few enough to number in one task.
    number = F.row_number().over(Window.orderBy("model", "scope"))
    return scopes.join(models, key, "left").join(metrics, key, "left").select(
        (F.lit(first_run) - 1 + number).cast("long").alias("run_id"), "model", "scope",
        F.date_trunc("second", F.current_timestamp()).alias("trained_at"),
        F.coalesce(F.date_sub(last, F.col("oldest")), last).alias("train_from"), last.alias("train_to"), "rows_used",
        F.when(ok & F.col("mae").isNotNull(), measures).alias("metrics"), "artifact",
        F.when(ok, "succeeded").otherwise("failed").alias("status"))


def next_run(spark: SparkSession, runs: DataFrame, log_root: str) -> int:
    """The first run number that neither the stored runs nor this library's log use."""
    return (training_log(spark, runs, log_root).agg(F.max("run_id")).first()[0] or 0) + 1


def append_runs(spark: SparkSession, log_root: str, rows: list[dict]) -> None:
    """Append run records (the training_runs layout) to the training log."""
    if rows:
        spark.createDataFrame(rows, schemas.TRAINING_RUNS).write.mode("append").parquet(log_root)


def training_log(spark: SparkSession, runs: DataFrame, log_root: str | None) -> DataFrame:
    """The stored runs plus the runs this library appended."""
    if log_root and path_exists(spark, log_root):
        return runs.unionByName(spark.read.schema(schemas.TRAINING_RUNS).parquet(log_root))
    return runs


def latest_model(log: DataFrame, model_name: str, scope: str | None = None):
    """Latest successful run (by trained_at, then run_id) of a model, per scope."""
    ok = log.where((F.col("model") == model_name) & (F.col("status") == "succeeded"))
    if scope is not None:
        ok = ok.where(F.col("scope") == scope)
    return ok.groupBy("scope").agg(F.max_by("artifact", F.struct("trained_at", "run_id")).alias("artifact"))


def load_model(artifact: str | None, model_name: str, scope: str) -> PipelineModel:
    if not artifact or not path_exists(SparkSession.active(), f"{artifact}/metadata"):
        raise ModelMissing(f"no saved {model_name} model for {scope}: {artifact!r} does not exist")
    return PipelineModel.load(artifact)
