"""Resolve repeated, partial and revised loads into one current value per key.

Every resolution is a single aggregation on the natural key with ``max``
or ``max_by`` over an explicit ordering, so no key's rows are gathered in memory
and the result does not depend on row order.  Landed rows are dealt out by time
first (``by_time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import nan_to_null

MARKET_KEY = ["timestamp", "signal", "region"]
WEATHER_KEY = ["timestamp", "region", "signal_type"]


def by_time(rows: DataFrame) -> DataFrame:
    """The rows dealt out by ranges of time.

    What then groups by the hour and more columns needs no further shuffle, and rows landed
    together stay together, which makes them compress far better than rows dealt out by key."""
    return rows.repartitionByRange("timestamp")


def upsert_revisions(readings: DataFrame) -> DataFrame:
    """Current value of every (timestamp, signal, region) of the market lake.

    The value is the non-null value of the largest ingest_seq that has one
    (NaN counts as null); a key with only nulls keeps one null row.  unit and
    loaded_at come from the row that gave the value, else from the largest
    ingest_seq.

    The value has its own aggregate, so jobs that use nothing else get a hash
    aggregate over fixed-width values and do not read the unit at all."""
    v = nan_to_null(F.col("value"))
    hit_seq = F.when(v.isNotNull(), F.col("ingest_seq"))
    resolved = by_time(readings).groupBy(*MARKET_KEY).agg(
        F.max_by(v, hit_seq).alias("value"),
        F.max(F.struct(v.isNotNull(), "ingest_seq", "loaded_at", "unit")).alias("source"),
    )
    return resolved.select("timestamp", "value", "signal", "source.unit", "region", "source.loaded_at")


def weather_revisions(readings: DataFrame) -> DataFrame:
    """Current value of every (timestamp, region, signal_type) of the weather lake.

    Among the non-null values of the largest ingest_seq that has any, the
    largest wins (one batch can hold the archive cutoff day twice).  unit
    comes from a row giving the value, a non-null unit first; for all-null
    keys from the largest ingest_seq, non-null unit first."""
    v = nan_to_null(F.col("value"))
    # Nulls sort first, so one ordering serves keys with and without values.
    best = F.max(F.struct(v.isNotNull(), "ingest_seq", v.alias("value"), "unit")).alias("best")
    return by_time(readings).groupBy(*WEATHER_KEY).agg(best).select(*WEATHER_KEY, "best.value", "best.unit")


def stitch_weather(decoded: DataFrame) -> DataFrame:
    """One row per (timestamp, location, signal_type) from decoded responses.

    Order of preference: a non-null value, then archive before forecast,
    then later requested_at, then larger response_id.  unit and endpoint
    come with the chosen row.  ``decoded`` needs requested_at beside the
    weather_decode columns."""
    rank = F.struct(
        F.col("value").isNull(),
        F.col("endpoint") != F.lit("archive"),
        -F.unix_micros("requested_at"),
        -F.col("response_id"),
    )
    best = decoded.groupBy("timestamp", "location", "signal_type").agg(
        F.min_by(F.struct("value", "unit", "endpoint"), rank).alias("b")
    )
    return best.select(
        "timestamp", "location", "signal_type",
        F.col("b.value").alias("value"), F.col("b.unit").alias("unit"), F.col("b.endpoint").alias("endpoint"),
    )


def latest_by_rank(rows: DataFrame, key: list[str], rank_cols: list[str],
                   carry: list[str], value_col: str = "value") -> DataFrame:
    """Generic upsert: per key, the latest non-null ``value_col`` by the
    ordering ``rank_cols`` (larger is later), with ``carry`` columns from the
    same row; keys with only nulls take the carry columns of the latest row.
    Output has the key, value, carry and rank columns (the rank of the row
    kept), so it can be merged again with later rows: merging is idempotent."""
    v = nan_to_null(F.col(value_col))
    # Rows with a value sort after those without.
    best = F.max(F.struct(v.isNotNull(), *rank_cols, v.alias(value_col), *carry)).alias("best")
    return by_time(rows).groupBy(*key).agg(best).select(*key, *[f"best.{c}" for c in (value_col, *carry, *rank_cols)])


# Reference SQL (DuckDB, over views named after the tables).

UPSERT_REVISIONS_SQL = """
WITH r AS (
  SELECT timestamp, signal, region, unit, loaded_at, ingest_seq,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM market_readings)
SELECT timestamp,
       arg_max(v, ingest_seq) FILTER (WHERE v IS NOT NULL) AS value,
       signal,
       coalesce(arg_max(unit, ingest_seq) FILTER (WHERE v IS NOT NULL), arg_max(unit, ingest_seq)) AS unit,
       region,
       coalesce(arg_max(loaded_at, ingest_seq) FILTER (WHERE v IS NOT NULL),
                arg_max(loaded_at, ingest_seq)) AS loaded_at
FROM r GROUP BY timestamp, signal, region
"""

WEATHER_REVISIONS_SQL = """
WITH r AS (
  SELECT timestamp, region, signal_type, unit, ingest_seq,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM weather_readings),
k AS (
  SELECT timestamp, region, signal_type,
         max(ingest_seq) FILTER (WHERE v IS NOT NULL) AS s_hit, max(ingest_seq) AS s_last
  FROM r GROUP BY ALL),
val AS (
  SELECT r.timestamp, r.region, r.signal_type, max(r.v) FILTER (WHERE r.ingest_seq = k.s_hit) AS value,
         any_value(k.s_hit) AS s_hit, any_value(k.s_last) AS s_last
  FROM r JOIN k USING (timestamp, region, signal_type) GROUP BY ALL),
u AS (
  SELECT r.timestamp, r.region, r.signal_type,
         max(r.unit) FILTER (WHERE r.ingest_seq = val.s_hit AND r.v = val.value) AS u_hit,
         max(r.unit) FILTER (WHERE r.ingest_seq = val.s_last) AS u_last
  FROM r JOIN val USING (timestamp, region, signal_type) GROUP BY ALL)
SELECT timestamp, region, signal_type, value, CASE WHEN value IS NOT NULL THEN u_hit ELSE u_last END AS unit
FROM val JOIN u USING (timestamp, region, signal_type)
"""
