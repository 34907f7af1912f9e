"""Fetch the market and weather APIs on executors into the payload tables.

A request work table (from the planners) is spread over ``parallelism``
partitions, which caps concurrent requests per run to respect rate limits;
each task fetches its requests with ``mapInPandas``.  Fetched payloads are
appended to the payload tables once and read back, so task retries or a
second action never change what later steps decode.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import planning
from gridlake.sources import http, lake

FETCHED = "fetched_at timestamp, http_status int, body string, error string"


def fetch(requests: DataFrame, url_col: str, parallelism: int = 8, timeout: float = http.TIMEOUT_S,
          attempts: int = http.ATTEMPTS) -> DataFrame:
    """Append (fetched_at, http_status, body, error) to every request row by
    GETting the address in ``url_col`` on an executor."""
    out_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields] + [FETCHED])
    # The task needs only the standard-library HTTP helper; sending that module
    # with the task lets executors fetch without this package installed.
    cloudpickle.register_pickle_by_value(http)

    def run(batches):
        for pdf in batches:
            got = [http.get(u, timeout=timeout, attempts=attempts) + (dt.datetime.now(dt.timezone.utc),)
                   for u in pdf[url_col]]
            pdf = pdf.copy()
            pdf["fetched_at"] = pd.to_datetime([g[3] for g in got], utc=True)
            pdf["http_status"] = pd.array([g[0] for g in got], dtype="Int32")
            pdf["body"] = [g[1] for g in got]
            pdf["error"] = [g[2] for g in got]
            yield pdf

    return requests.repartition(parallelism).mapInPandas(run, out_schema)


def _next_id(existing: DataFrame, id_col: str) -> int:
    return (existing.agg(F.max(id_col)).first()[0] or 0) + 1


def _next_chunk_id(spark: SparkSession, out_root: str) -> int:
    path = f"{out_root}/market_chunks"
    if not lake.exists(spark, path):
        return 1
    return _next_id(spark.read.schema(schemas.MARKET_CHUNKS).parquet(path), "chunk_id")


def _with_ids(df: DataFrame, id_col: str, base: int) -> DataFrame:
    return df.withColumn(id_col, F.lit(base) + F.monotonically_increasing_id())


def market_api_fetch(spark: SparkSession, base_url: str, signal_catalog: DataFrame, chunk_indexes: DataFrame,
                     out_root: str, start, end, resolution: str = "hour", parallelism: int = 8) -> DataFrame:
    """Fetch every known series' index, then the chunks covering [start, end].

    Series are the (signal_id, region) pairs of the stored indexes whose
    signal is in the catalogue.  New index and chunk fetches are appended to
    ``out_root/chunk_indexes`` and ``out_root/market_chunks``; the result
    is the fetch log of this run (both kinds)."""
    base = base_url.rstrip("/")
    series = chunk_indexes.select("signal_id", "region").distinct().join(
        signal_catalog.select("signal_id"), "signal_id", "left_semi")
    idx_req = series.select("signal_id", "region", F.lit(resolution).alias("resolution"),
                            F.format_string(f"{base}/%d/%s/index_%s.json", "signal_id", "region",
                                            F.lit(resolution)).alias("url"))
    got = fetch(idx_req, "url", parallelism)
    idx_rows = _with_ids(got, "index_id", _next_id(chunk_indexes, "index_id")).select(
        *schemas.CHUNK_INDEXES.fieldNames())
    idx_rows.write.mode("append").parquet(f"{out_root}/chunk_indexes")
    fresh = spark.read.schema(schemas.CHUNK_INDEXES).parquet(f"{out_root}/chunk_indexes")
    chosen = planning.chunk_select(fresh, start, end)
    chunk_req = chosen.select("signal_id", "region", F.lit(resolution).alias("resolution"), "chunk_ms",
                              F.format_string(f"{base}/%d/%s/%d_%s_%s_%d.json", "signal_id", "region", "signal_id",
                                              "region", F.lit(resolution), "chunk_ms").alias("url"))
    got = fetch(chunk_req, "url", parallelism)
    chunk_rows = _with_ids(got, "chunk_id", _next_chunk_id(spark, out_root))
    chunk_rows.select(*schemas.MARKET_CHUNKS.fieldNames()).write.mode("append").parquet(f"{out_root}/market_chunks")
    log_cols = ["signal_id", "region", "resolution", "fetched_at", "http_status", "error"]
    idx_log = spark.read.parquet(f"{out_root}/chunk_indexes").select(
        F.lit("index").alias("kind"), *log_cols[:3], F.lit(None).cast("bigint").alias("chunk_ms"), *log_cols[3:5],
        F.lit(None).cast("string").alias("error"), F.length("body").alias("body_chars"))
    ch_log = spark.read.parquet(f"{out_root}/market_chunks").select(
        F.lit("chunk").alias("kind"), *log_cols[:3], "chunk_ms", *log_cols[3:], F.length("body").alias("body_chars"))
    return idx_log.unionByName(ch_log)


# Default request layout of the weather endpoints: coordinates, dates, the
# hourly variables and the time zone as query parameters.
WEATHER_QUERY = ("{base}/{endpoint}?latitude={latitude}&longitude={longitude}&start_date={start_date}"
                 "&end_date={end_date}&hourly={variables}&timezone={timezone}")


def weather_api_fetch(spark: SparkSession, base_url: str, sites: DataFrame, out_root: str, start, end, now,
                      url_template: str = WEATHER_QUERY, parallelism: int = 8) -> DataFrame:
    """Fetch the routed archive/forecast requests of every site into
    ``out_root/weather_responses`` and return this run's responses."""
    req = planning.weather_requests(sites, start, end, now)
    parts = []
    for piece in url_template.replace("}", "{").split("{"):
        parts.append(F.col(piece).cast("string") if piece in req.columns else
                     (F.lit(base_url.rstrip("/")) if piece == "base" else F.lit(piece)))
    req = req.withColumn("url", F.concat(*parts))
    got = fetch(req, "url", parallelism)
    path = f"{out_root}/weather_responses"
    base = _next_id(spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path), "response_id") \
        if lake.exists(spark, path) else 1
    rows = _with_ids(got, "response_id", base).withColumnRenamed("fetched_at", "requested_at")
    rows.select(*schemas.WEATHER_RESPONSES.fieldNames()).write.mode("append").parquet(f"{out_root}/weather_responses")
    back = spark.read.schema(schemas.WEATHER_RESPONSES).parquet(f"{out_root}/weather_responses")
    return back.where(F.col("response_id") >= base).select(
        "response_id", "location", "endpoint", "start_date", "end_date", "requested_at", "http_status",
        F.length("body").alias("body_chars"))

