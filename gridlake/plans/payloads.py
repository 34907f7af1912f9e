"""Usable payloads: the fetch of each chunk or response that a load uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import epoch_ms_to_ts, tolerant_double
from gridlake.operators import decode



def latest_chunk_fetches(chunks: DataFrame) -> DataFrame:
    """Per (signal_id, region, chunk_ms): the latest fetch (by fetched_at,
    then chunk_id) with status 200 and a non-empty series."""
    p = decode.parsed_series(chunks).where(F.size("series") > 0)
    return p.groupBy("signal_id", "region", "chunk_ms").agg(
        F.max_by(F.struct("series", "fetched_at", "chunk_id"), F.struct("fetched_at", "chunk_id")).alias("f")
    ).select("signal_id", "region", "chunk_ms", F.col("f.series").alias("series"),
             F.col("f.fetched_at").alias("fetched_at"), F.col("f.chunk_id").alias("chunk_id"))


def chunk_rows(fetches: DataFrame, signal_catalog: DataFrame, within_chunk: bool = False) -> DataFrame:
    """Market rows (timestamp, value, signal, unit, region) of chosen fetches,
    tagged from the catalogue by signal_id; optionally only the hours the
    chunk covers (chunk_ms <= hour < chunk_ms + 168 h)."""
    pairs = fetches.select("signal_id", "region", "chunk_ms", "fetched_at", "chunk_id",
                           F.explode("series").alias("pair"))
    rows = pairs.select(
        "signal_id", "region", "chunk_ms", "fetched_at", "chunk_id",
        epoch_ms_to_ts(F.col("pair")[0].try_cast("bigint")).alias("timestamp"),
        tolerant_double(F.try_element_at(F.col("pair"), F.lit(2))).alias("value"),
    )
    if within_chunk:
        start = epoch_ms_to_ts("chunk_ms")
        rows = rows.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 168 HOURS")))
    cat = signal_catalog.select("signal_id", "signal", "unit")
    return rows.join(cat, "signal_id")


def weather_cells(responses: DataFrame) -> DataFrame:
    """Decoded rows of usable weather responses, with request columns."""
    return decode.weather_rows(responses)


def chosen_weather(cells: DataFrame, key_cols=("timestamp", "location", "signal_type")) -> DataFrame:
    """Per key, the cell with a non-null value first, then archive before
    forecast, then later requested_at, then larger response_id."""
    rank = F.struct(F.col("value").isNull(), F.col("endpoint") != "archive",
                    -F.unix_micros("requested_at"), -F.col("response_id"))
    g = cells.groupBy(*key_cols).agg(F.min_by(F.struct("value", "unit", "endpoint"), rank).alias("b"))
    return g.select(*key_cols, F.col("b.value").alias("value"), F.col("b.unit").alias("unit"),
                    F.col("b.endpoint").alias("endpoint"))

