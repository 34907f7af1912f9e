"""Analytical queries over the facts: daily summaries, energy mix, trends,
profiles, price statistics, spreads, surplus hours and price spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake import catalog
from gridlake.functions import calendar as cal
from gridlake.functions.values import safe_ratio
from gridlake.operators.marts import WEEK_MICROS, area_zones, source_column, zone_daily_prices

PERIODS = ("day", "month", "year")


def _check_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def day_range(col: str, first_day, last_day):
    """Day bounds as instant bounds on the raw column, so the predicate is
    pushed to the Parquet scan and prunes day partitions."""
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col(col) >= F.lit(first_day).cast("date").cast("timestamp"))
    if last_day is not None:
        cond = cond & (F.col(col) < F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp"))
    return cond


def generation_history(stg_gen: DataFrame, first_day=None, last_day=None, source: str | None = None) -> DataFrame:
    """Generation rows on the given UTC days, optionally of one source (case
    and surrounding spaces ignored), ordered by timestamp, region, source."""
    df = stg_gen.where(day_range("timestamp", first_day, last_day))
    if source is not None:
        df = df.where(F.col("source") == F.lit(source.strip().upper()))
    return df.select("timestamp", "region", "source", "generation_mw").orderBy("timestamp", "region", "source")


def price_history(stg_prices: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Home-zone prices on the given UTC days, ordered by timestamp."""
    return (stg_prices.where(day_range("timestamp", first_day, last_day))
            .select("timestamp", "price_eur_mwh").orderBy("timestamp"))


def _region_day_prices(prices: DataFrame, areas: DataFrame) -> DataFrame:
    """(region, day, price_sum, price_hours) of each area's price zone."""
    daily = zone_daily_prices(prices).withColumnRenamed("zone", "price_zone")
    return area_zones(areas).join(daily, "price_zone").select("region", "day", "price_sum", "price_hours")


def daily_summary(fct_gen: DataFrame, prices: DataFrame, areas: DataFrame, day=None) -> DataFrame:
    """Per area and UTC day: energies by group, renewable share and the mean
    price of the area's zone.  Prices are reduced to (zone, day) before the
    join, so the join carries one row per area-day."""
    g = fct_gen
    if day is not None:
        g = g.where(day_range("timestamp", day, day))
    fossil_terms = [source_column(s) for s in catalog.FOSSIL_SOURCES]
    fossil_hour = F.when(
        F.greatest(*[F.col(c).isNotNull() for c in fossil_terms]),
        sum([F.coalesce(F.col(c), F.lit(0.0)) for c in fossil_terms]),
    )
    daily = g.groupBy("region", F.to_date("timestamp").alias("day")).agg(
        F.sum("total_mw").alias("total_mwh"),
        F.sum("renewable_mw").alias("renewable_mwh"),
        F.sum("wind_mw").alias("wind_mwh"),
        F.sum("solar_mw").alias("solar_mwh"),
        F.sum(fossil_hour).alias("fossil_mwh"),
    )
    p = _region_day_prices(prices, areas)
    out = daily.join(p, ["region", "day"], "left")
    return out.select(
        "region", "day", "total_mwh", "renewable_mwh", "wind_mwh", "solar_mwh", "fossil_mwh",
        safe_ratio(F.col("renewable_mwh"), F.col("total_mwh")).alias("renewable_share"),
        safe_ratio(F.col("price_sum"), F.col("price_hours")).alias("avg_price"),
        F.coalesce(F.col("price_hours"), F.lit(0)).cast("bigint").alias("price_hours"),
    )


def energy_mix(stg_gen: DataFrame, period: str = "day") -> DataFrame:
    """Each source's energy and its share of the total per area and period."""
    _check_period(period)
    per = stg_gen.groupBy(
        "region", cal.period_start(F.to_date("timestamp"), period).alias("period_start"), "source"
    ).agg(F.sum("generation_mw").alias("energy_mwh"))
    w = Window.partitionBy("region", "period_start")
    return per.select(
        "region", "period_start", "source", "energy_mwh",
        safe_ratio(F.col("energy_mwh"), F.sum("energy_mwh").over(w)).alias("share"),
    )


def yearly_trend(fct_gen: DataFrame, prices: DataFrame, areas: DataFrame) -> DataFrame:
    """Renewable share and mean zone price per area and year, with the change
    from the previous calendar year.  The previous year is a window frame of
    exactly year - 1, so a missing year gives null rather than a two-year
    difference; each window partition holds one row per year of one area,
    and the yearly rows are computed once rather than joined to themselves."""
    yearly = fct_gen.groupBy("region", F.year("timestamp").alias("year")).agg(
        safe_ratio(F.sum("renewable_mw"), F.sum("total_mw")).alias("renewable_share"))
    zone_years = prices.groupBy(F.col("zone").alias("price_zone"), F.year("timestamp").alias("year")).agg(
        F.avg("price_eur_mwh").alias("avg_price"))
    yp = area_zones(areas).join(zone_years, "price_zone").drop("price_zone")
    cur = yearly.join(yp, ["region", "year"], "left")
    prev_year = Window.partitionBy("region").orderBy("year").rangeBetween(-1, -1)
    return cur.select(
        "region", F.col("year").cast("int").alias("year"), "renewable_share", "avg_price",
        (F.col("renewable_share") - F.max("renewable_share").over(prev_year)).alias("share_change"),
        (F.col("avg_price") - F.max("avg_price").over(prev_year)).alias("price_change"),
    )


def seasonal_profile(stg_gen: DataFrame) -> DataFrame:
    """Mean generation by calendar month and source per area, over all years."""
    return stg_gen.groupBy("region", F.month("timestamp").alias("month"), "source").agg(
        F.avg("generation_mw").alias("avg_mw"), F.count("generation_mw").alias("hours"))


def price_distribution(prices: DataFrame) -> DataFrame:
    """Exact box-plot statistics per zone and season (linear interpolation)."""
    q = F.percentile("price_eur_mwh", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return _box(prices, q)


def price_distribution_approx(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics with approximate quartiles from mergeable
    quantile sketches: bounded memory per group however long the history."""
    q = F.percentile_approx("price_eur_mwh", [0.25, 0.5, 0.75], accuracy)
    return _box(prices, q)


def _box(prices: DataFrame, quartiles) -> DataFrame:
    g = prices.groupBy("zone", cal.season(F.to_date("timestamp")).alias("season")).agg(
        F.count("price_eur_mwh").alias("n"),
        F.min("price_eur_mwh").alias("min"),
        quartiles.alias("q"),
        F.max("price_eur_mwh").alias("max"),
    )
    return g.select("zone", "season", "n", "min",
                    F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("median"),
                    F.col("q")[2].cast("double").alias("q3"), "max")


def market_monitor(mix_daily: DataFrame, market_prices: DataFrame, areas: DataFrame,
                   as_of, days: int = 30) -> DataFrame:
    """Recent days per area and source: energy, the day's mean zone price and
    the trailing seven-day price at 23:00 (computed over the whole history,
    then filtered)."""
    lo = F.date_sub(F.lit(as_of).cast("date"), days)
    hi = F.lit(as_of).cast("date")
    mix = mix_daily.where((F.col("period_start") > lo) & (F.col("period_start") <= hi)).select(
        "region", F.col("period_start").alias("day"), "source", "energy_mwh")
    zones = area_zones(areas)
    mp = market_prices.withColumn("day", F.to_date("timestamp")).where((F.col("day") > lo) & (F.col("day") <= hi))
    day_price = mp.groupBy(F.col("zone").alias("price_zone"), "day").agg(F.avg("price_eur_mwh").alias("day_avg_price"))
    late = mp.where(F.hour("timestamp") == 23).select(
        F.col("zone").alias("price_zone"), "day", F.col("rolling_7d_avg").alias("rolling_7d_price"))
    out = (mix.join(zones, "region", "left")
           .join(day_price, ["price_zone", "day"], "left")
           .join(late, ["price_zone", "day"], "left"))
    return out.select("region", "day", "source", "energy_mwh", "day_avg_price", "rolling_7d_price")


def share_vs_seasonal(daily: DataFrame) -> DataFrame:
    """A day's renewable share against the mean share of all earlier days of
    the same season (any year) for the same area."""
    d = daily.select("region", "day", cal.season("day").alias("season"), "renewable_share")
    w = Window.partitionBy("region", "season").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("seasonal_avg", F.avg("renewable_share").over(w))
    diff = F.col("renewable_share") - F.col("seasonal_avg")
    return d.select("region", "day", "season", "renewable_share", "seasonal_avg",
                    diff.alias("diff"), (diff > 0).alias("above_average"))


def spread_summary(spreads: DataFrame, period: str = "day") -> DataFrame:
    """Mean spread per zone and period, with the hours the home zone was
    cheaper (spread > 0), dearer (< 0) or equal."""
    _check_period(period)
    return spreads.groupBy(
        "zone", cal.period_start(F.to_date("timestamp"), period).alias("period_start")
    ).agg(
        F.count("spread").alias("n_hours"),
        F.avg("spread").alias("mean_spread"),
        F.count_if(F.col("spread") > 0).alias("hours_home_cheaper"),
        F.count_if(F.col("spread") < 0).alias("hours_home_dearer"),
        F.count_if(F.col("spread") == 0).alias("hours_equal"),
    )


def surplus_deficit(fct_gen: DataFrame, current: DataFrame) -> DataFrame:
    """Renewable surplus or deficit per area and hour, and each day's peak
    hour of demand (earliest on a tie)."""
    gen = fct_gen.where(F.col("renewable_mw").isNotNull()).select("region", "timestamp", "renewable_mw")
    cons = current.where((F.col("signal") == "TOTAL_CONSUMPTION") & F.col("value").isNotNull()).select(
        "region", "timestamp", F.col("value").alias("consumption_mw"))
    rows = gen.join(cons, ["region", "timestamp"])
    # One window partition per area-day (at most one row per hour), so the
    # joined rows are computed once rather than joined to their own daily peaks.
    day = Window.partitionBy("region", F.to_date("timestamp"))
    peak_ts = F.min_by("timestamp", F.struct(-F.col("consumption_mw"), F.col("timestamp"))).over(day)
    surplus = F.col("renewable_mw") - F.col("consumption_mw")
    return rows.withColumn("peak_ts", peak_ts).select(
        "region", "timestamp", "renewable_mw", "consumption_mw", surplus.alias("surplus_mw"),
        F.when(surplus > 0, "surplus").when(surplus < 0, "deficit").otherwise("balanced").alias("state"),
        (F.col("timestamp") == F.col("peak_ts")).alias("is_daily_peak"),
    )


def price_spikes(market_prices: DataFrame, k: float = 3.0) -> DataFrame:
    """Hours priced above mean + k * sample stddev of the zone's prices in
    [t - 168 h, t), the current hour excluded; at least two window prices."""
    w = (Window.partitionBy("zone").orderBy(F.unix_micros("timestamp"))
         .rangeBetween(-WEEK_MICROS, -1))
    p = market_prices.select(
        "zone", "timestamp", "price_eur_mwh",
        F.avg("price_eur_mwh").over(w).alias("trailing_mean"),
        F.stddev_samp("price_eur_mwh").over(w).alias("trailing_std"),
        F.count("price_eur_mwh").over(w).alias("n"),
    )
    return p.where(
        (F.col("n") >= 2) & (F.col("price_eur_mwh") > F.col("trailing_mean") + F.lit(k) * F.col("trailing_std"))
    ).select("zone", "timestamp", "price_eur_mwh", "trailing_mean", "trailing_std")


def consumption_profile(current: DataFrame) -> DataFrame:
    """Mean and peak load per area by season, ISO weekday and UTC hour."""
    c = current.where((F.col("signal") == "TOTAL_CONSUMPTION") & F.col("value").isNotNull())
    d = F.to_date("timestamp")
    return c.groupBy(
        "region", cal.season(d).alias("season"), cal.iso_weekday(d).alias("iso_weekday"),
        F.hour("timestamp").alias("hour"),
    ).agg(F.avg("value").alias("avg_load_mw"), F.max("value").alias("peak_load_mw"),
          F.count("value").alias("n_hours"))


# Reference SQL (DuckDB), over the views of ``marts.base_views``.

SEASON_SQL = ("CASE WHEN month({d}) IN (12, 1, 2) THEN 'winter' WHEN month({d}) IN (3, 4, 5) THEN 'spring' "
              "WHEN month({d}) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END")


def _fossil_sql() -> str:
    from gridlake.operators.marts import sql_sum_or_null
    return sql_sum_or_null([source_column(s) for s in catalog.FOSSIL_SOURCES])


def _daily_summary_sql() -> str:
    from gridlake.operators.marts import base_views, sql_with
    v = base_views()
    v["d"] = f"""
  SELECT region, CAST(timestamp AS DATE) AS day, sum(total_mw) AS total_mwh, sum(renewable_mw) AS renewable_mwh,
         sum(wind_mw) AS wind_mwh, sum(solar_mw) AS solar_mwh, sum({_fossil_sql()}) AS fossil_mwh
  FROM fct_energy_generation GROUP BY ALL"""
    v["zp"] = """SELECT zone, CAST(timestamp AS DATE) AS day, avg(price_eur_mwh) AS avg_price, count(*) AS n
  FROM prices GROUP BY ALL"""
    v["daily_summary"] = """
SELECT d.region, d.day, total_mwh, renewable_mwh, wind_mwh, solar_mwh, fossil_mwh,
       CASE WHEN total_mwh = 0 THEN NULL ELSE renewable_mwh / total_mwh END AS renewable_share,
       zp.avg_price, coalesce(zp.n, 0) AS price_hours
FROM d LEFT JOIN market_areas a ON a.area_code = d.region
LEFT JOIN zp ON zp.zone = a.price_zone AND zp.day = d.day"""
    return v


def _views_sql(extra: dict[str, str], body: str) -> str:
    from gridlake.operators.marts import sql_with
    v = _daily_summary_sql()
    v.update(extra)
    return sql_with(v, body)


DAILY_SUMMARY_SQL = _views_sql({}, "SELECT * FROM daily_summary")

ENERGY_MIX_DAY_SQL = _views_sql({"e": """
  SELECT region, CAST(timestamp AS DATE) AS period_start, source, sum(generation_mw) AS energy_mwh
  FROM stg_generation GROUP BY ALL"""}, """
SELECT region, period_start, source, energy_mwh,
       CASE WHEN sum(energy_mwh) OVER (PARTITION BY region, period_start) = 0 THEN NULL
            ELSE energy_mwh / sum(energy_mwh) OVER (PARTITION BY region, period_start) END AS share
FROM e""")

SEASONAL_PROFILE_SQL = _views_sql({}, """
SELECT region, month(timestamp) AS month, source, avg(generation_mw) AS avg_mw, count(generation_mw) AS hours
FROM stg_generation GROUP BY ALL""")

PRICE_DISTRIBUTION_SQL = _views_sql({}, f"""
SELECT zone, {SEASON_SQL.format(d='timestamp')} AS season, count(*) AS n, min(price_eur_mwh) AS min,
       quantile_cont(price_eur_mwh, 0.25) AS q1, quantile_cont(price_eur_mwh, 0.5) AS median,
       quantile_cont(price_eur_mwh, 0.75) AS q3, max(price_eur_mwh) AS max
FROM prices GROUP BY ALL""")

SPREAD_SUMMARY_DAY_SQL = _views_sql({}, """
SELECT zone, CAST(timestamp AS DATE) AS period_start, count(spread) AS n_hours, avg(spread) AS mean_spread,
       count(*) FILTER (WHERE spread > 0) AS hours_home_cheaper, count(*) FILTER (WHERE spread < 0) AS hours_home_dearer,
       count(*) FILTER (WHERE spread = 0) AS hours_equal
FROM fct_price_spreads GROUP BY ALL""")

CONSUMPTION_PROFILE_SQL = _views_sql({}, f"""
SELECT region, {SEASON_SQL.format(d='timestamp')} AS season, CAST(isodow(timestamp) AS INTEGER) AS iso_weekday,
       CAST(hour(timestamp) AS INTEGER) AS hour, avg(value) AS avg_load_mw, max(value) AS peak_load_mw,
       count(value) AS n_hours
FROM current WHERE signal = 'TOTAL_CONSUMPTION' AND value IS NOT NULL GROUP BY ALL""")

SURPLUS_DEFICIT_SQL = _views_sql({"rows": """
  SELECT g.region, g.timestamp, g.renewable_mw, c.value AS consumption_mw
  FROM fct_energy_generation g JOIN current c
    ON c.region = g.region AND c.timestamp = g.timestamp AND c.signal = 'TOTAL_CONSUMPTION'
  WHERE g.renewable_mw IS NOT NULL AND c.value IS NOT NULL"""}, """
SELECT region, timestamp, renewable_mw, consumption_mw, renewable_mw - consumption_mw AS surplus_mw,
       CASE WHEN renewable_mw - consumption_mw > 0 THEN 'surplus'
            WHEN renewable_mw - consumption_mw < 0 THEN 'deficit' ELSE 'balanced' END AS state,
       row_number() OVER (PARTITION BY region, CAST(timestamp AS DATE)
                          ORDER BY consumption_mw DESC, timestamp) = 1 AS is_daily_peak
FROM rows""")

PRICE_SPIKES_SQL = _views_sql({"w": """
  SELECT zone, timestamp, price_eur_mwh, avg(price_eur_mwh) OVER x AS trailing_mean,
         stddev_samp(price_eur_mwh) OVER x AS trailing_std, count(price_eur_mwh) OVER x AS n
  FROM fct_market_prices
  WINDOW x AS (PARTITION BY zone ORDER BY timestamp
               RANGE BETWEEN INTERVAL 604800 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""}, """
SELECT zone, timestamp, price_eur_mwh, trailing_mean, trailing_std FROM w
WHERE n >= 2 AND price_eur_mwh > trailing_mean + 3 * trailing_std""")

YEARLY_TREND_SQL = _views_sql({
    "y": """SELECT region, year(timestamp) AS year,
       CASE WHEN sum(total_mw) = 0 THEN NULL ELSE sum(renewable_mw) / sum(total_mw) END AS renewable_share
       FROM fct_energy_generation GROUP BY ALL""",
    "yp": """SELECT a.area_code AS region, year(p.timestamp) AS year, avg(p.price_eur_mwh) AS avg_price
       FROM prices p JOIN market_areas a ON a.price_zone = p.zone GROUP BY ALL""",
    "cur": "SELECT y.region, y.year, y.renewable_share, yp.avg_price FROM y LEFT JOIN yp USING (region, year)",
}, """
SELECT c.region, CAST(c.year AS INTEGER) AS year, c.renewable_share, c.avg_price,
       c.renewable_share - p.renewable_share AS share_change, c.avg_price - p.avg_price AS price_change
FROM cur c LEFT JOIN cur p ON p.region = c.region AND p.year = c.year - 1""")

SHARE_VS_SEASONAL_SQL = _views_sql({"s": f"""
  SELECT region, day, {SEASON_SQL.format(d='day')} AS season, renewable_share FROM daily_summary"""}, """
SELECT region, day, season, renewable_share, seasonal_avg, renewable_share - seasonal_avg AS diff,
       renewable_share - seasonal_avg > 0 AS above_average
FROM (SELECT *, avg(renewable_share) OVER (PARTITION BY region, season ORDER BY day
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seasonal_avg FROM s)""")
