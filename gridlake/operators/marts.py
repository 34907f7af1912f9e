"""Analytics facts: hourly generation, prices, spreads, weather features,
lagged features, the model feature table and resampled series.

Lags are equi-joins on a shifted timestamp rather than ``lag`` windows: a
missing hour can never shift a value onto the wrong row, and the join
parallelises on (series, hour) however long a series is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake import catalog
from gridlake.functions import calendar as cal
from gridlake.functions.values import nan_to_null, safe_ratio, sum_or_null

def one_day():
    """A 24-hour interval column."""
    return F.expr("INTERVAL 24 HOURS")

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def source_column(source: str) -> str:
    return f"{source.lower()}_mw"


def fct_energy_generation(stg_gen: DataFrame) -> DataFrame:
    """One row per (timestamp, region): each source's MW, wind, renewable and
    total sums (nulls skipped, null when all are null) and the renewable share."""
    wide = stg_gen.groupBy("timestamp", "region").agg(
        *[F.max(F.when(F.col("source") == s, F.col("generation_mw"))).alias(source_column(s))
          for s in catalog.GENERATION_SOURCES]
    )
    return _generation_totals(wide)


def fct_energy_generation_from_readings(readings: DataFrame) -> DataFrame:
    """The generation fact straight from the raw market rows, in one aggregation.

    Each source's value is resolved as for the current values (the non-null
    value of the largest ingest_seq that has one, NaN counting as null) inside
    the aggregation on (timestamp, region).  One map-side combining hash
    aggregate and one shuffle replace resolving every (timestamp, signal,
    region) first and shuffling again to pivot."""
    v = nan_to_null(F.col("value"))
    rows = readings.where(F.col("signal").isin(catalog.GENERATION_SOURCES))
    per_source = []
    for s in catalog.GENERATION_SOURCES:
        is_source = F.col("signal") == s
        hit_seq = F.when(is_source & v.isNotNull(), F.col("ingest_seq"))
        per_source.append(F.max_by(F.when(is_source, v), hit_seq).alias(source_column(s)))
    return _generation_totals(rows.groupBy("timestamp", "region").agg(*per_source))


def _generation_totals(wide: DataFrame) -> DataFrame:
    renew = sum_or_null(*[source_column(s) for s in catalog.RENEWABLE_SOURCES])
    total = sum_or_null(*[source_column(s) for s in catalog.GENERATION_SOURCES])
    return wide.select(
        "timestamp", "region",
        *[source_column(s) for s in catalog.GENERATION_SOURCES],
        sum_or_null(*[source_column(s) for s in catalog.WIND_SOURCES]).alias("wind_mw"),
        renew.alias("renewable_mw"),
        total.alias("total_mw"),
        safe_ratio(renew, total).alias("renewable_share"),
    )


def all_prices(stg_prices: DataFrame, stg_neighbour: DataFrame) -> DataFrame:
    """(zone, timestamp, price_eur_mwh) for the home zone and its neighbours."""
    home = stg_prices.select(F.lit(catalog.HOME_ZONE).alias("zone"), "timestamp", "price_eur_mwh")
    return home.unionByName(stg_neighbour.select("zone", "timestamp", "price_eur_mwh"))


def fct_market_prices(stg_prices: DataFrame, stg_neighbour: DataFrame) -> DataFrame:
    """Hourly price per zone with its trailing seven-day mean over (t - 168 h, t].

    The frame is by time, so missing hours shorten the window.  Each zone is
    one price series of one value per hour, so a zone's window partition is
    bounded by the length of the history, not by the lake's size."""
    prices = all_prices(stg_prices, stg_neighbour)
    w = (Window.partitionBy("zone").orderBy(F.unix_micros("timestamp"))
         .rangeBetween(-WEEK_MICROS + 1, 0))
    return prices.select(
        "zone", "timestamp", "price_eur_mwh",
        F.avg("price_eur_mwh").over(w).alias("rolling_7d_avg"),
        F.count("price_eur_mwh").over(w).alias("rolling_7d_hours"),
    )


def fct_price_spreads(stg_neighbour: DataFrame, stg_prices: DataFrame) -> DataFrame:
    """Neighbour price minus home price per hour and zone; hours lacking either are absent."""
    home = stg_prices.select("timestamp", F.col("price_eur_mwh").alias("home_price"))
    n = stg_neighbour.select("timestamp", "zone", F.col("price_eur_mwh").alias("neighbour_price"))
    return n.join(home, "timestamp").select(
        "timestamp", "zone", "neighbour_price", "home_price",
        (F.col("neighbour_price") - F.col("home_price")).alias("spread"),
    )


def fct_weather_features(stg_weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Weather per (area_code, timestamp): wind at wind sites, sun at solar
    sites, temperature over all sites; direction from the smallest wind site."""
    s = sites.select("location", "area_code", "purpose")
    rows = stg_weather.join(s, "location")
    wind = F.col("purpose") == "wind"
    solar = F.col("purpose") == "solar"
    dir_ok = wind & F.col("wind_direction_100m").isNotNull()
    return rows.groupBy("area_code", "timestamp").agg(
        F.avg(F.when(wind, F.col("wind_speed_100m"))).alias("wind_speed_100m"),
        F.min_by(F.when(dir_ok, F.col("wind_direction_100m")), F.when(dir_ok, F.col("location"))).alias("wind_direction_100m"),
        F.avg(F.when(solar, F.col("shortwave_radiation"))).alias("shortwave_radiation"),
        F.avg(F.when(solar, F.col("cloud_cover"))).alias("cloud_cover"),
        F.avg(F.col("temperature_2m")).alias("temperature_2m"),
    )


def area_zones(areas: DataFrame) -> DataFrame:
    """(region, price_zone) for every market area; of a repeated code the area with the smallest id counts."""
    return areas.groupBy(F.col("area_code").alias("region")).agg(F.min_by("price_zone", "area_id").alias("price_zone"))


def _shifted(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Rows moved one day later, so that joining on the target hour reads
    the value exactly 24 hours earlier."""
    return df.select(*keys, (F.col("timestamp") + one_day()).alias("timestamp"),
                     *[F.col(src).alias(dst) for src, dst in cols.items()])


def lag_features(fct_gen: DataFrame, prices: DataFrame, current: DataFrame,
                 spreads: DataFrame, areas: DataFrame) -> DataFrame:
    """Values exactly 24 hours earlier for each (region, timestamp) of the
    generation fact; null when that hour is absent or null."""
    base = fct_gen.select("region", "timestamp").join(area_zones(areas), "region", "left")
    gen_prev = _shifted(fct_gen, ["region"], {"wind_mw": "prev_day_wind", "solar_mw": "prev_day_solar"})
    cons_prev = _shifted(
        current.where(F.col("signal") == "TOTAL_CONSUMPTION"), ["region"], {"value": "prev_day_consumption"})
    price_prev = _shifted(prices.select(F.col("zone").alias("price_zone"), "timestamp", "price_eur_mwh"),
                          ["price_zone"], {"price_eur_mwh": "prev_day_price"})
    spread_wide = spreads.where(F.col("zone").isin("FRANCE", "POLAND")).groupBy("timestamp").agg(
        F.max(F.when(F.col("zone") == "FRANCE", F.col("spread"))).alias("fr"),
        F.max(F.when(F.col("zone") == "POLAND", F.col("spread"))).alias("pl"),
    )
    spread_prev = _shifted(spread_wide, [], {"fr": "prev_day_spread_fr", "pl": "prev_day_spread_pl"})
    out = (base.join(gen_prev, ["region", "timestamp"], "left")
           .join(cons_prev, ["region", "timestamp"], "left")
           .join(price_prev, ["price_zone", "timestamp"], "left")
           .join(spread_prev, ["timestamp"], "left"))
    return out.select(
        "region", "timestamp", "prev_day_price", "prev_day_consumption", "prev_day_wind",
        "prev_day_solar", "prev_day_spread_fr", "prev_day_spread_pl",
    )


def zone_daily_prices(prices: DataFrame) -> DataFrame:
    """(zone, day, price_sum, price_hours) per UTC day."""
    return prices.groupBy("zone", F.to_date("timestamp").alias("day")).agg(
        F.sum("price_eur_mwh").alias("price_sum"), F.count("price_eur_mwh").alias("price_hours"))


def trailing_week_price(prices: DataFrame) -> DataFrame:
    """(zone, day, rolling_7d_price): mean of the zone's prices over the
    seven days before the day, ending the previous day.

    Each day's prices count towards the seven days after it, so a day without
    prices of its own has a mean too."""
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", 7))).alias("day")
    return (zone_daily_prices(prices).select("zone", "price_sum", "price_hours", following)
            .groupBy("zone", "day")
            .agg(safe_ratio(F.sum("price_sum"), F.sum("price_hours")).alias("rolling_7d_price")))


def hourly_spine(fct_gen: DataFrame) -> DataFrame:
    """Every hour from each region's first to its last generation hour, gaps included.

    One input row per region expands in place, so the spine is generated in
    parallel across regions without a join."""
    bounds = fct_gen.groupBy("region").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    return bounds.select(
        "region", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))


def fct_ml_features(fct_gen: DataFrame, lags: DataFrame, prices: DataFrame,
                    weather_features: DataFrame, areas: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Hourly feature table per area: calendar, lags, trailing price, weather, targets.

    ``hours`` (region, timestamp) replaces the hours between each region's first and last generation."""
    spine = (hourly_spine(fct_gen) if hours is None else hours).join(area_zones(areas), "region", "left")
    spine = spine.withColumn("day", F.to_date("timestamp"))
    bounds = spine.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per day of the span: bounded by the calendar, so broadcast without a count.
    calendar = F.broadcast(cal.with_calendar(days, "day").withColumnRenamed("date", "day"))
    trailing = trailing_week_price(prices).select(
        F.col("zone").alias("price_zone"), "day", "rolling_7d_price")
    price_now = prices.select(F.col("zone").alias("price_zone"), "timestamp", "price_eur_mwh")
    wf = weather_features.withColumnRenamed("area_code", "region")
    targets = fct_gen.select("region", "timestamp", "wind_mw", "solar_mw")
    out = (spine.join(lags, ["region", "timestamp"], "left")
           .join(targets, ["region", "timestamp"], "left")
           .join(wf, ["region", "timestamp"], "left")
           .join(price_now, ["price_zone", "timestamp"], "left")
           .join(trailing, ["price_zone", "day"], "left")
           .join(calendar, "day", "left"))
    return out.select(
        F.col("region").alias("area_code"), "timestamp",
        F.hour("timestamp").alias("hour"),
        "iso_weekday", "month", "season", "is_holiday",
        "prev_day_price", "prev_day_consumption", "prev_day_wind", "prev_day_solar",
        "prev_day_spread_fr", "prev_day_spread_pl", "rolling_7d_price",
        *catalog.WEATHER_VARIABLES,
        "wind_mw", "solar_mw", "price_eur_mwh",
    )


RESOLUTIONS = ("day", "week", "month", "year")


def resample(current: DataFrame, resolution: str = "day") -> DataFrame:
    """Roll hourly current values up to day, week (Monday), month or year.

    mean_value averages power or price; energy_mwh sums MW over one-hour
    intervals (null for prices); n_hours counts non-null values."""
    if resolution not in RESOLUTIONS:
        raise ValueError(f"resolution must be one of {RESOLUTIONS}, got {resolution!r}")
    is_mw = F.col("unit") == "MW"
    return current.groupBy(
        "region", "signal", F.date_trunc(resolution, "timestamp").alias("period_start")
    ).agg(
        F.avg("value").alias("mean_value"),
        F.sum(F.when(is_mw, F.col("value"))).alias("energy_mwh"),
        F.count("value").alias("n_hours"),
    )


# Reference SQL (DuckDB).  Statements are assembled from named views so each
# fact's SQL reads like its definition.

def sql_sum_or_null(cols: list[str]) -> str:
    nulls = " AND ".join(f"{c} IS NULL" for c in cols)
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    return f"CASE WHEN {nulls} THEN NULL ELSE {total} END"


def sql_with(views: dict[str, str], body: str) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in views.items()) + "\n" + body


def _fct_generation_body() -> str:
    pivot = ",\n    ".join(f"max(generation_mw) FILTER (WHERE source = '{s}') AS {source_column(s)}"
                           for s in catalog.GENERATION_SOURCES)
    cols = [source_column(s) for s in catalog.GENERATION_SOURCES]
    renew = sql_sum_or_null([source_column(s) for s in catalog.RENEWABLE_SOURCES])
    total = sql_sum_or_null(cols)
    return f"""
SELECT timestamp, region, {", ".join(cols)},
       {sql_sum_or_null([source_column(s) for s in catalog.WIND_SOURCES])} AS wind_mw,
       {renew} AS renewable_mw, {total} AS total_mw,
       CASE WHEN ({total}) = 0 THEN NULL ELSE ({renew}) / ({total}) END AS renewable_share
FROM (SELECT timestamp, region,
    {pivot}
  FROM stg_generation GROUP BY timestamp, region)
"""


def base_views() -> dict[str, str]:
    """Named views of the current values, staging tables and core facts."""
    from gridlake.operators import staging
    from gridlake.operators.revisions import UPSERT_REVISIONS_SQL
    return {
        "current": UPSERT_REVISIONS_SQL,
        "stg_generation": staging.STG_GENERATION_BODY,
        "stg_prices": staging.STG_PRICES_BODY,
        "stg_neighbour_prices": staging.STG_NEIGHBOUR_PRICES_BODY,
        "fct_energy_generation": _fct_generation_body(),
        "prices": f"SELECT '{catalog.HOME_ZONE}' AS zone, timestamp, price_eur_mwh FROM stg_prices "
                  "UNION ALL SELECT zone, timestamp, price_eur_mwh FROM stg_neighbour_prices",
        "fct_market_prices": """
SELECT zone, timestamp, price_eur_mwh,
       avg(price_eur_mwh) OVER w AS rolling_7d_avg, count(price_eur_mwh) OVER w AS rolling_7d_hours
FROM prices
WINDOW w AS (PARTITION BY zone ORDER BY timestamp
             RANGE BETWEEN INTERVAL 604799 SECONDS PRECEDING AND CURRENT ROW)""",
        "fct_price_spreads": """
SELECT n.timestamp, n.zone, n.price_eur_mwh AS neighbour_price, h.price_eur_mwh AS home_price,
       n.price_eur_mwh - h.price_eur_mwh AS spread
FROM stg_neighbour_prices n JOIN stg_prices h USING (timestamp)""",
    }


FCT_ENERGY_GENERATION_SQL = sql_with(base_views(), "SELECT * FROM fct_energy_generation")
FCT_MARKET_PRICES_SQL = sql_with(base_views(), "SELECT * FROM fct_market_prices")
FCT_PRICE_SPREADS_SQL = sql_with(base_views(), "SELECT * FROM fct_price_spreads")

LAG_FEATURES_SQL = sql_with(base_views(), """
SELECT g.region, g.timestamp,
       p.price_eur_mwh AS prev_day_price,
       c.value AS prev_day_consumption,
       g1.wind_mw AS prev_day_wind, g1.solar_mw AS prev_day_solar,
       fr.spread AS prev_day_spread_fr, pl.spread AS prev_day_spread_pl
FROM fct_energy_generation g
LEFT JOIN market_areas a ON a.area_code = g.region
LEFT JOIN prices p ON p.zone = a.price_zone AND p.timestamp = g.timestamp - INTERVAL 24 HOURS
LEFT JOIN current c ON c.signal = 'TOTAL_CONSUMPTION' AND c.region = g.region
                   AND c.timestamp = g.timestamp - INTERVAL 24 HOURS
LEFT JOIN fct_energy_generation g1 ON g1.region = g.region AND g1.timestamp = g.timestamp - INTERVAL 24 HOURS
LEFT JOIN fct_price_spreads fr ON fr.zone = 'FRANCE' AND fr.timestamp = g.timestamp - INTERVAL 24 HOURS
LEFT JOIN fct_price_spreads pl ON pl.zone = 'POLAND' AND pl.timestamp = g.timestamp - INTERVAL 24 HOURS
""")


def _weather_features_sql() -> str:
    from gridlake.operators.staging import STG_WEATHER_SQL
    return f"""
WITH sw AS ({STG_WEATHER_SQL}),
j AS (SELECT sw.*, s.area_code, s.purpose FROM sw JOIN weather_sites s USING (location))
SELECT area_code, timestamp,
       avg(wind_speed_100m) FILTER (WHERE purpose = 'wind') AS wind_speed_100m,
       arg_min(wind_direction_100m, location) FILTER (WHERE purpose = 'wind' AND wind_direction_100m IS NOT NULL)
         AS wind_direction_100m,
       avg(shortwave_radiation) FILTER (WHERE purpose = 'solar') AS shortwave_radiation,
       avg(cloud_cover) FILTER (WHERE purpose = 'solar') AS cloud_cover,
       avg(temperature_2m) AS temperature_2m
FROM j GROUP BY area_code, timestamp
"""


FCT_WEATHER_FEATURES_SQL = _weather_features_sql()

RESAMPLE_DAY_SQL = sql_with(base_views(), """
SELECT region, signal, date_trunc('day', timestamp) AS period_start, avg(value) AS mean_value,
       sum(value) FILTER (WHERE unit = 'MW') AS energy_mwh, count(value) AS n_hours
FROM current GROUP BY ALL
""")
