"""Work planning: which chunks cover a range, the request work tables for
the market and weather APIs, and the (region, day) pairs still to load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import catalog
from gridlake.operators.decode import parsed_index


def to_utc(value) -> dt.datetime:
    """A date, naive datetime (read as UTC), aware datetime or ISO text, as aware UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    raise TypeError(f"not an instant: {value!r}")


def epoch_ms(value) -> int:
    return int(to_utc(value).timestamp() * 1000)


def latest_indexes(indexes: DataFrame) -> DataFrame:
    """(signal_id, region, starts): the latest successful, non-empty index of
    each series (by fetched_at, then index_id), as a sorted set."""
    p = parsed_index(indexes).where(F.size("timestamps") > 0)
    latest = p.groupBy("signal_id", "region").agg(
        F.max_by("timestamps", F.struct("fetched_at", "index_id")).alias("starts"))
    return latest.select("signal_id", "region", F.array_sort(F.array_distinct("starts")).alias("starts"))


def chunk_select(indexes: DataFrame, start, end) -> DataFrame:
    """Chunks covering [start, end] per series: the last chunk starting at or
    before ``start`` (else the first chunk) and every later one starting by
    ``end``.  Works on each series' index array in place."""
    s, e = F.lit(epoch_ms(start)), F.lit(epoch_ms(end))
    idx = latest_indexes(indexes)
    first = F.coalesce(F.array_max(F.filter("starts", lambda x: x <= s)), F.array_min("starts"))
    kept = F.filter("starts", lambda x: (x >= first) & (x <= e))
    return idx.select("signal_id", "region", F.explode(kept).alias("chunk_ms"))


def market_requests(indexes: DataFrame, start, end, resolution: str = "hour") -> DataFrame:
    """Work table of API addresses: one index request per series and one
    request per selected chunk, each distinct chunk once."""
    series = indexes.select("signal_id", "region").distinct()
    res = F.lit(resolution)
    index_rows = series.select(
        "signal_id", "region", F.lit("index").alias("kind"), F.lit(None).cast("bigint").alias("chunk_ms"),
        F.format_string("%d/%s/index_%s.json", "signal_id", "region", res).alias("address"))
    chunks = chunk_select(indexes, start, end).join(series, ["signal_id", "region"]).distinct()
    chunk_rows = chunks.select(
        "signal_id", "region", F.lit("chunk").alias("kind"), "chunk_ms",
        F.format_string("%d/%s/%d_%s_%s_%d.json", "signal_id", "region", "signal_id", "region", res,
                        "chunk_ms").alias("address"))
    return index_rows.unionByName(chunk_rows)


def weather_routes(start, end, now) -> list[tuple[str, dt.date, dt.date]]:
    """(endpoint, first date, last date) requests for a range.

    cutoff = now - 5 days: archive only when end < cutoff, forecast only
    when start >= cutoff, else archive up to the date of (cutoff - 1 s) and
    forecast from the cutoff date."""
    s, e, n = to_utc(start), to_utc(end), to_utc(now)
    cutoff = n - dt.timedelta(days=catalog.ARCHIVE_LAG_DAYS)
    if e < cutoff:
        return [("archive", s.date(), e.date())]
    if s >= cutoff:
        return [("forecast", s.date(), e.date())]
    return [("archive", s.date(), (cutoff - dt.timedelta(seconds=1)).date()),
            ("forecast", cutoff.date(), e.date())]


def weather_requests(sites: DataFrame, start, end, now) -> DataFrame:
    """One request row per site and routed endpoint, with its coordinates."""
    routes = F.array(*[
        F.struct(F.lit(ep).alias("endpoint"), F.lit(a).alias("start_date"), F.lit(b).alias("end_date"))
        for ep, a, b in weather_routes(start, end, now)
    ])
    return sites.select("location", "latitude", "longitude", F.inline(routes)).select(
        "location", "endpoint", "start_date", "end_date", "latitude", "longitude",
        F.lit(",".join(catalog.WEATHER_VARIABLES)).alias("variables"), F.lit("UTC").alias("timezone"))


def day_spine(first_day, last_day):
    """Array column of the days from first to last inclusive; empty when first > last."""
    a, b = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))


def missing_days(landed: DataFrame, areas: DataFrame, sites: DataFrame, first_day, last_day) -> DataFrame:
    """Expected (dataset, region, day) pairs in the range that the lake lacks.

    Expected market regions are the areas and the price region, weather
    regions the sites; each expands to its days in place, then one
    anti-join against the landed days."""
    spark = areas.sparkSession
    market = areas.select(F.lit("market").alias("dataset"), F.col("area_code").alias("region")).unionByName(
        spark.createDataFrame([("market", catalog.PRICE_REGION)], "dataset string, region string"))
    weather = sites.select(F.lit("weather").alias("dataset"), F.col("location").alias("region"))
    expected = market.unionByName(weather).distinct().select(
        "dataset", "region", F.explode(day_spine(first_day, last_day)).alias("day"))
    return expected.join(landed.select("dataset", "region", "day"), ["dataset", "region", "day"], "left_anti")
