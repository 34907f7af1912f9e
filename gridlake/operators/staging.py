"""Staging tables: typed, de-duplicated rows per series from the current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import catalog
from gridlake.functions.values import nan_to_null
from gridlake.operators.revisions import by_time


def stg_generation(current: DataFrame) -> DataFrame:
    """Generation rows of the twelve sources, nulls kept, with a renewable flag."""
    return current.where(F.col("signal").isin(catalog.GENERATION_SOURCES)).select(
        "timestamp",
        "region",
        F.col("signal").alias("source"),
        F.col("value").alias("generation_mw"),
        F.col("signal").isin(catalog.RENEWABLE_SOURCES).alias("is_renewable"),
    )


def stg_prices(current: DataFrame) -> DataFrame:
    """Home-zone day-ahead price per hour; the smallest region wins if several give one."""
    return (
        current.where((F.col("signal") == catalog.HOME_ZONE) & F.col("value").isNotNull())
        .groupBy("timestamp")
        .agg(F.min_by("value", "region").alias("price_eur_mwh"))
    )


def stg_neighbour_prices(current: DataFrame) -> DataFrame:
    """Day-ahead prices of the eight neighbouring zones per hour."""
    return (
        current.where(F.col("signal").isin(catalog.NEIGHBOUR_ZONES) & F.col("value").isNotNull())
        .groupBy("timestamp", F.col("signal").alias("zone"))
        .agg(F.min_by("value", "region").alias("price_eur_mwh"))
    )


def stg_weather(weather_current: DataFrame) -> DataFrame:
    """One row per (timestamp, location), one column per weather variable.

    A conditional aggregation rather than ``pivot``: one pass, no extra
    job to find the pivot values, and other variables are ignored."""
    rows = weather_current.where(F.col("signal_type").isin(catalog.WEATHER_VARIABLES))
    return rows.groupBy("timestamp", F.col("region").alias("location")).agg(
        *[F.max(F.when(F.col("signal_type") == v, F.col("value"))).alias(v) for v in catalog.WEATHER_VARIABLES]
    )


def stg_weather_from_readings(readings: DataFrame, variables: list[str] = catalog.WEATHER_VARIABLES) -> DataFrame:
    """The weather columns of ``variables`` straight from the landed rows, resolved as the current values are.

    Each load batch becomes one row per hour and site with its largest value of every variable, then the latest
    batch that has a value gives it.  Both steps keep numbers only, so they need no sorting and little memory."""
    value = nan_to_null("value")
    rows = by_time(readings.where(F.col("signal_type").isin(variables)).select(
        "timestamp", "region", "signal_type", "value", "ingest_seq"))
    batches = rows.groupBy("timestamp", "region", "ingest_seq").agg(
        *[F.max(F.when(F.col("signal_type") == v, value)).alias(v) for v in variables])
    return batches.groupBy("timestamp", F.col("region").alias("location")).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("ingest_seq"))).alias(v) for v in variables])


def unpivot_weather(stg: DataFrame) -> DataFrame:
    """Back from one column per variable to long rows (nulls kept)."""
    return stg.unpivot(["timestamp", "location"], catalog.WEATHER_VARIABLES, "signal_type", "value")


# Reference SQL (DuckDB).  Each builds on the current values of the lake.

def _quoted(names):
    return ", ".join(f"'{n}'" for n in names)


def _with_current(body: str) -> str:
    from gridlake.operators.revisions import UPSERT_REVISIONS_SQL
    return f"WITH current AS ({UPSERT_REVISIONS_SQL})\n{body}"


STG_GENERATION_BODY = f"""
SELECT timestamp, region, signal AS source, value AS generation_mw,
       signal IN ({_quoted(catalog.RENEWABLE_SOURCES)}) AS is_renewable
FROM current WHERE signal IN ({_quoted(catalog.GENERATION_SOURCES)})
"""
STG_PRICES_BODY = f"""
SELECT timestamp, arg_min(value, region) AS price_eur_mwh
FROM current WHERE signal = '{catalog.HOME_ZONE}' AND value IS NOT NULL GROUP BY timestamp
"""
STG_NEIGHBOUR_PRICES_BODY = f"""
SELECT timestamp, signal AS zone, arg_min(value, region) AS price_eur_mwh
FROM current WHERE signal IN ({_quoted(catalog.NEIGHBOUR_ZONES)}) AND value IS NOT NULL GROUP BY timestamp, signal
"""

STG_GENERATION_SQL = _with_current(STG_GENERATION_BODY)
STG_PRICES_SQL = _with_current(STG_PRICES_BODY)
STG_NEIGHBOUR_PRICES_SQL = _with_current(STG_NEIGHBOUR_PRICES_BODY)


def _weather_sql() -> str:
    from gridlake.operators.revisions import WEATHER_REVISIONS_SQL
    cols = ",\n       ".join(f"max(value) FILTER (WHERE signal_type = '{v}') AS {v}" for v in catalog.WEATHER_VARIABLES)
    return (f"WITH wr AS ({WEATHER_REVISIONS_SQL})\n"
            f"SELECT timestamp, region AS location,\n       {cols}\n"
            f"FROM wr WHERE signal_type IN ({_quoted(catalog.WEATHER_VARIABLES)}) GROUP BY timestamp, region")


STG_WEATHER_SQL = _weather_sql()
