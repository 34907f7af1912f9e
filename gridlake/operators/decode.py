"""Decode stored API payloads into rows with native JSON and array functions.

Bodies are parsed with declared wire schemas; values are kept as text and
converted per cell, so one bad cell nulls only itself.  No Python runs per
row: decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.values import epoch_ms_to_ts, iso_hour_to_ts, tolerant_double

OK = 200


def parsed_index(indexes: DataFrame) -> DataFrame:
    """Index fetches with their parsed ``timestamps`` list (null when the
    request failed, the body is not JSON or lacks the key)."""
    j = F.from_json(F.col("body"), schemas.CHUNK_INDEX_BODY)
    return indexes.withColumn(
        "timestamps", F.when(F.col("http_status") == OK, j.getField("timestamps")))


def chunk_index_scan(indexes: DataFrame) -> DataFrame:
    """One row per chunk start listed by a successful index fetch; repeats kept."""
    p = parsed_index(indexes)
    return p.select(
        "index_id", "signal_id", "region", "resolution", "fetched_at",
        F.explode("timestamps").alias("chunk_ms"),
    ).select(
        "index_id", "signal_id", "region", "resolution", "fetched_at",
        "chunk_ms", epoch_ms_to_ts("chunk_ms").alias("chunk_start"),
    )


def parsed_series(chunks: DataFrame) -> DataFrame:
    """Chunk fetches with their parsed ``series`` (null when the request
    failed, the body is not JSON or lacks the key)."""
    j = F.from_json(F.col("body"), schemas.SERIES_BODY)
    return chunks.withColumn("series", F.when(F.col("http_status") == OK, j.getField("series")))


def explode_series(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per [epoch ms, value] pair; ``keep`` columns are copied."""
    pairs = parsed.select(*keep, F.explode("series").alias("pair"))
    return pairs.select(
        *keep,
        epoch_ms_to_ts(F.col("pair")[0].try_cast("bigint")).alias("timestamp"),
        tolerant_double(F.try_element_at(F.col("pair"), F.lit(2))).alias("value"),
    )


def series_decode(chunks: DataFrame) -> DataFrame:
    """One row per hourly value of every successful chunk fetch."""
    keep = ["chunk_id", "signal_id", "region", "fetched_at"]
    return explode_series(parsed_series(chunks), keep).select(*keep, "timestamp", "value")


def usable_weather(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a body holding both ``hourly`` and
    ``hourly_units``, with those two fields parsed."""
    j = F.from_json(F.col("body"), schemas.WEATHER_BODY)
    p = responses.withColumn("hourly", j.getField("hourly")).withColumn("hourly_units", j.getField("hourly_units"))
    return p.where((F.col("http_status") == OK) & F.col("hourly").isNotNull() & F.col("hourly_units").isNotNull())


def weather_rows(responses: DataFrame) -> DataFrame:
    """Long rows of usable responses: every hour position of ``time`` times
    every other key of ``hourly``, nulls kept; with the request columns."""
    # Times are parsed once per response rather than once per variable.
    u = usable_weather(responses).withColumn("times", F.transform(F.col("hourly")["time"], iso_hour_to_ts))
    variables = u.select(
        "response_id", "location", "endpoint", "start_date", "end_date", "requested_at", "hourly_units", "times",
        F.explode(F.map_filter("hourly", lambda k, v: k != F.lit("time"))).alias("signal_type", "values"),
    )
    cells = variables.select(
        "response_id", "location", "endpoint", "start_date", "end_date", "requested_at",
        "signal_type", F.try_element_at("hourly_units", F.col("signal_type")).alias("unit"),
        F.posexplode("times").alias("pos", "timestamp"), "values",
    )
    return cells.select(
        "response_id", "location", "endpoint", "start_date", "end_date", "requested_at",
        "timestamp", "signal_type",
        tolerant_double(F.try_element_at("values", (F.col("pos") + 1).cast("int"))).alias("value"),
        "unit",
    )


def weather_decode(responses: DataFrame) -> DataFrame:
    """Decoded weather responses with units, one row per hour and variable."""
    return weather_rows(responses).select(
        "response_id", "location", "endpoint", "timestamp", "signal_type", "value", "unit")
