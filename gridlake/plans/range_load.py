"""Range loads: all market series or all weather sites over a closed range,
read through the stored index and chunk payloads or weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators import planning
from gridlake.operators.planning import to_utc
from gridlake.plans import payloads


def market_range_load(chunks: DataFrame, indexes: DataFrame, signal_catalog: DataFrame, start, end) -> DataFrame:
    """Market rows with start <= timestamp <= end, ordered by timestamp,
    signal, region.

    Chunks are chosen per series from its latest usable index
    (chunk_select); each chosen chunk is read from its latest usable fetch.
    A chosen chunk without a usable fetch contributes nothing."""
    s, e = to_utc(start), to_utc(end)
    selected = planning.chunk_select(indexes, s, e)
    fetches = payloads.latest_chunk_fetches(chunks).join(selected, ["signal_id", "region", "chunk_ms"], "left_semi")
    rows = payloads.chunk_rows(fetches, signal_catalog)
    rows = rows.where((F.col("timestamp") >= F.lit(s)) & (F.col("timestamp") <= F.lit(e)))
    return rows.select("timestamp", "value", "signal", "unit", "region").orderBy("timestamp", "signal", "region")


def weather_range_load(responses: DataFrame, sites: DataFrame, start, end, now) -> DataFrame:
    """Weather rows of every site for whole UTC days of the range.

    Each site is routed to the archive, the forecast or both by the five-day
    cutoff; per endpoint the latest usable response covering a day gives
    each key its first non-null value; where both endpoints give a key, the
    non-null value wins, then the archive."""
    routes = planning.weather_routes(start, end, now)
    cells = payloads.weather_cells(responses).join(
        sites.select("location"), "location", "left_semi").withColumn("d", F.to_date("timestamp"))
    served = None
    for endpoint, first, last in routes:
        c = (F.col("endpoint") == endpoint) & (F.col("d") >= F.lit(first)) & (F.col("d") <= F.lit(last))
        served = c if served is None else (served | c)
    cells = cells.where(served)
    # Per endpoint: latest requested_at first, then larger response_id, first non-null value.
    per_endpoint = cells.groupBy("timestamp", "location", "signal_type", "endpoint").agg(
        F.min_by(F.struct("value", "unit"),
                 F.struct(F.col("value").isNull(), -F.unix_micros("requested_at"), -F.col("response_id"))).alias("b"))
    per_endpoint = per_endpoint.select("timestamp", "location", "signal_type", "endpoint",
                                       F.col("b.value").alias("value"), F.col("b.unit").alias("unit"))
    both = per_endpoint.groupBy("timestamp", "location", "signal_type").agg(
        F.min_by(F.struct("value", "unit"),
                 F.struct(F.col("value").isNull(), F.col("endpoint") != "archive")).alias("b"))
    return both.select("timestamp", F.col("location").alias("region"), "signal_type",
                       F.col("b.value").alias("value"), F.col("b.unit").alias("unit"))

