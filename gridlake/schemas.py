"""Declared schemas of the lake and payload tables."""

from pyspark.sql import types as T

SIGNAL_CATALOG = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("signal", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("api_region", T.StringType()),
    T.StructField("unit", T.StringType()),
])

MARKET_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("price_zone", T.StringType()),
])

WEATHER_SITES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
])

MARKET_READINGS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("signal", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WEATHER_READINGS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("signal_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MARKET_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("signal_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("chunk_ms", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHUNK_INDEXES = T.StructType([
    T.StructField("index_id", T.LongType()),
    T.StructField("signal_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("directional_accuracy", T.DoubleType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("train_from", T.DateType()),
    T.StructField("train_to", T.DateType()),
    T.StructField("rows_used", T.LongType()),
    T.StructField("metrics", METRICS),
    T.StructField("artifact", T.StringType()),
    T.StructField("status", T.StringType()),
])

PRICE_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("target_day", T.DateType()),
    T.StructField("forecast_at", T.TimestampType()),
    T.StructField("predicted_price", T.DoubleType()),
])

TABLES = {
    "signal_catalog": SIGNAL_CATALOG,
    "market_areas": MARKET_AREAS,
    "weather_sites": WEATHER_SITES,
    "market_readings": MARKET_READINGS,
    "weather_readings": WEATHER_READINGS,
    "market_chunks": MARKET_CHUNKS,
    "chunk_indexes": CHUNK_INDEXES,
    "weather_responses": WEATHER_RESPONSES,
    "training_runs": TRAINING_RUNS,
}

# Wire formats of the payload bodies.  Values are read as strings so that
# one bad cell does not null the whole array.
CHUNK_INDEX_BODY = "timestamps array<bigint>"
SERIES_BODY = "series array<array<string>>"
WEATHER_BODY = "hourly map<string, array<string>>, hourly_units map<string, string>"

# Result columns of the decoded market and weather series.
MARKET_COLUMNS = ["timestamp", "value", "signal", "unit", "region"]
WEATHER_COLUMNS = ["timestamp", "region", "signal_type", "value", "unit"]
