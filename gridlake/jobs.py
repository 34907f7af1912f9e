"""Jobs: each binds a folder of Parquet tables to an operator chain.

Every job takes ``(spark, root, **parameters)`` where ``root`` is a folder
holding ``<table>.parquet`` for the lake and payload tables, and returns a
DataFrame.  Jobs that write (backfills, upserts, marts, models) write under
the session's shared checkpoint folder unless given an output location.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import catalog, schemas, session
from gridlake.functions import calendar as cal
from gridlake.operators import analytics, decode, history, marts, revisions, sales, staging
from gridlake.sources.tables import Tables


# Published tables computed from the lakes, and those computed from them.
BASE_TABLES = ("stg_generation", "stg_prices", "stg_neighbour_prices", "stg_weather", "fct_energy_generation")
DERIVED_TABLES = ("fct_market_prices", "fct_price_spreads", "fct_weather_features", "fct_ml_features")


class Model:
    """The operator graph over one folder of tables, built lazily.

    Each property is a DataFrame built once per job, so a fact used in
    several branches is one plan that Spark can share; Spark plans and
    optimises the whole chain when a job's result is evaluated."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.t = Tables(spark, root)
        self._current = None
        self._weather_current = None
        self._current_kept = False

    @property
    def current(self) -> DataFrame:
        """Current market values; one plan per job, so identical branches can share exchanges."""
        if self._current is None:
            self._current = revisions.upsert_revisions(self.t.market_readings)
        return self._current

    @property
    def weather_current(self) -> DataFrame:
        if self._weather_current is None:
            self._weather_current = revisions.weather_revisions(self.t.weather_readings)
        return self._weather_current

    @classmethod
    def of_values(cls, spark: SparkSession, root: str, market: DataFrame, weather: DataFrame) -> "Model":
        """The same graph over current values that are already resolved, such as a stored lake's."""
        m = cls(spark, root)
        m._current, m._weather_current, m._current_kept = market, weather, True
        return m

    def keep_current(self, signals: list[str]) -> "Model":
        """Compute the current values of the only ``signals`` that a job uses once, if it
        reads them many times; persisted with spill to disk, without unit and load time."""
        used = self.current.where(F.col("signal").isin(signals))
        self._current = used.select("timestamp", "value", "signal", "region").persist()
        return self

    def release(self) -> None:
        """Free the kept current values, once what was built from them is stored."""
        self._current.unpersist()

    def use_saved(self, saved: dict[str, DataFrame]) -> None:
        """Build what follows on these saved tables instead of computing them again."""
        for name, table in saved.items():
            setattr(self, name, table)
        self.__dict__.pop("prices", None)

    def share_facts(self) -> "Model":
        """Write the hourly price and generation facts once to the shared
        checkpoint folder, for jobs that read them in many branches.

        Both are far smaller than the market table (one row per zone-hour
        and one per area-hour), so one pass over the lake replaces a pass
        per branch.  The checkpoint also cuts the lineage: a lost executor
        re-reads the written facts instead of re-running the revisions."""
        session.checkpoint_root(self.spark)
        prices = self.prices.checkpoint()
        self.prices = prices
        self.stg_prices = prices.where(F.col("zone") == catalog.HOME_ZONE).select("timestamp", "price_eur_mwh")
        self.stg_neighbour_prices = prices.where(F.col("zone") != catalog.HOME_ZONE).select(
            "timestamp", "zone", "price_eur_mwh")
        self.fct_energy_generation = self.fct_energy_generation.checkpoint()
        return self

    @cached_property
    def stg_generation(self) -> DataFrame:
        return staging.stg_generation(self.current)

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stg_prices(self.current)

    @cached_property
    def stg_neighbour_prices(self) -> DataFrame:
        return staging.stg_neighbour_prices(self.current)

    @cached_property
    def stg_weather(self) -> DataFrame:
        """From the landed rows at once, unless the current values are already kept."""
        if self._current_kept:
            return staging.stg_weather(self.weather_current)
        return staging.stg_weather_from_readings(self.t.weather_readings)

    @cached_property
    def prices(self) -> DataFrame:
        return marts.all_prices(self.stg_prices, self.stg_neighbour_prices)

    @cached_property
    def fct_energy_generation(self) -> DataFrame:
        """From the raw rows in one aggregation, unless the current values
        are already kept, when pivoting them is cheaper."""
        if self._current_kept:
            return marts.fct_energy_generation(self.stg_generation)
        return marts.fct_energy_generation_from_readings(self.t.market_readings)

    @cached_property
    def fct_market_prices(self) -> DataFrame:
        return marts.fct_market_prices(self.stg_prices, self.stg_neighbour_prices)

    @cached_property
    def fct_price_spreads(self) -> DataFrame:
        return marts.fct_price_spreads(self.stg_neighbour_prices, self.stg_prices)

    @cached_property
    def fct_weather_features(self) -> DataFrame:
        return marts.fct_weather_features(self.stg_weather, self.t.weather_sites)

    @cached_property
    def lag_features(self) -> DataFrame:
        return marts.lag_features(self.fct_energy_generation, self.prices, self.current,
                                  self.fct_price_spreads, self.t.market_areas)

    @cached_property
    def fct_ml_features(self) -> DataFrame:
        return marts.fct_ml_features(self.fct_energy_generation, self.lag_features, self.prices,
                                     self.fct_weather_features, self.t.market_areas)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return analytics.daily_summary(self.fct_energy_generation, self.prices, self.t.market_areas)

    def mart_tables(self) -> dict[str, DataFrame]:
        """The published staging tables and facts, without the calendar."""
        return {name: getattr(self, name) for name in (*BASE_TABLES, *DERIVED_TABLES)}

    def dim_date(self) -> DataFrame:
        lo, hi = self.t.market_readings.agg(
            F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
        return cal.dim_date(self.spark, lo, hi)

    def last_market_day(self):
        return self.t.market_readings.agg(F.max(F.to_date("timestamp"))).first()[0]


# --- revisions and staging -------------------------------------------------

def _stored_values(spark, values: DataFrame, lake_root: str | None, name: str) -> DataFrame:
    from gridlake.sources import lake
    lake_root = lake_root or session.work_dir(spark, name)
    lake.write_changed_days(values, lake_root, by_time=True)
    return lake.read_current(spark, lake_root, values.schema)


def upsert_revisions(spark, root, lake_root: str | None = None) -> DataFrame:
    """Current market values, stored by day in ``lake_root``; only days whose values changed are rewritten."""
    return _stored_values(spark, Model(spark, root).current, lake_root, "current-market")


def weather_revisions(spark, root, lake_root: str | None = None) -> DataFrame:
    """Current weather values, stored like those of ``upsert_revisions``."""
    return _stored_values(spark, Model(spark, root).weather_current, lake_root, "current-weather")


def stg_generation(spark, root) -> DataFrame:
    return Model(spark, root).stg_generation


def stg_prices(spark, root) -> DataFrame:
    return Model(spark, root).stg_prices


def stg_neighbour_prices(spark, root) -> DataFrame:
    return Model(spark, root).stg_neighbour_prices


def stg_weather(spark, root) -> DataFrame:
    return Model(spark, root).stg_weather


def dim_date(spark, root) -> DataFrame:
    return Model(spark, root).dim_date()


# --- facts -----------------------------------------------------------------

def fct_energy_generation(spark, root) -> DataFrame:
    return Model(spark, root).fct_energy_generation


def fct_market_prices(spark, root) -> DataFrame:
    return Model(spark, root).fct_market_prices


def fct_price_spreads(spark, root) -> DataFrame:
    return Model(spark, root).fct_price_spreads


def fct_weather_features(spark, root) -> DataFrame:
    return Model(spark, root).fct_weather_features


def lag_features(spark, root) -> DataFrame:
    return Model(spark, root).share_facts().lag_features


def fct_ml_features(spark, root) -> DataFrame:
    return Model(spark, root).share_facts().fct_ml_features


def resample(spark, root, resolution: str = "day") -> DataFrame:
    return marts.resample(Model(spark, root).current, resolution)


# --- analytics -------------------------------------------------------------

def _readings_for_days(m: Model, first_day, last_day, lake_root: str | None) -> DataFrame:
    """Market rows for a day range: from the day-partitioned lake when given
    (only the range's day folders are listed and read), else from the table
    with the time bounds pushed to the Parquet reader."""
    from gridlake import schemas
    from gridlake.sources import lake
    if lake_root is None:
        return m.t.market_readings
    df = lake.read_days(m.spark, lake_root, schemas.MARKET_READINGS).where(lake.day_filter(first_day, last_day))
    return df.select(*schemas.MARKET_READINGS.fieldNames())


def generation_history(spark, root, first_day=None, last_day=None, source=None,
                       lake_root: str | None = None) -> DataFrame:
    """Hourly generation on the given days (default all), optionally of one source."""
    m = Model(spark, root)
    current = revisions.upsert_revisions(_readings_for_days(m, first_day, last_day, lake_root))
    return analytics.generation_history(staging.stg_generation(current), first_day, last_day, source)


def price_history(spark, root, first_day=None, last_day=None, lake_root: str | None = None) -> DataFrame:
    """Home-zone prices on the given days (default all)."""
    m = Model(spark, root)
    current = revisions.upsert_revisions(_readings_for_days(m, first_day, last_day, lake_root))
    return analytics.price_history(staging.stg_prices(current), first_day, last_day)


def daily_summary(spark, root, day=None) -> DataFrame:
    m = Model(spark, root)
    return analytics.daily_summary(m.fct_energy_generation, m.prices, m.t.market_areas, day)


def energy_mix(spark, root, period: str = "day") -> DataFrame:
    return analytics.energy_mix(Model(spark, root).stg_generation, period)


def yearly_trend(spark, root) -> DataFrame:
    m = Model(spark, root)
    return analytics.yearly_trend(m.fct_energy_generation, m.prices, m.t.market_areas)


def seasonal_profile(spark, root) -> DataFrame:
    return analytics.seasonal_profile(Model(spark, root).stg_generation)


def price_distribution(spark, root) -> DataFrame:
    return analytics.price_distribution(Model(spark, root).prices)


def price_distribution_approx(spark, root) -> DataFrame:
    return analytics.price_distribution_approx(Model(spark, root).prices)


def market_monitor(spark, root, as_of=None, days: int = 30) -> DataFrame:
    m = Model(spark, root)
    if as_of is None:
        as_of = m.last_market_day()
    # The week before the first day feeds its seven-day price; older rows are not read.
    first = F.date_sub(F.lit(as_of).cast("date"), days + 6)
    m = Model.of_values(spark, root, m.current.where(analytics.day_range("timestamp", first, as_of)), m.weather_current)
    mix = analytics.energy_mix(m.stg_generation, "day")
    return analytics.market_monitor(mix, m.fct_market_prices, m.t.market_areas, as_of, days)


def share_vs_seasonal(spark, root) -> DataFrame:
    return analytics.share_vs_seasonal(Model(spark, root).daily_summary)


def spread_summary(spark, root, period: str = "day") -> DataFrame:
    return analytics.spread_summary(Model(spark, root).fct_price_spreads, period)


def surplus_deficit(spark, root) -> DataFrame:
    m = Model(spark, root)
    return analytics.surplus_deficit(m.fct_energy_generation, m.current)


def price_spikes(spark, root, k: float = 3.0) -> DataFrame:
    return analytics.price_spikes(Model(spark, root).fct_market_prices, k)


def consumption_profile(spark, root) -> DataFrame:
    return analytics.consumption_profile(Model(spark, root).current)


def capture_prices(spark, root) -> DataFrame:
    m = Model(spark, root)
    return sales.capture_prices(m.stg_generation, m.prices, m.t.market_areas)


def area_energy_balance(spark, root) -> DataFrame:
    m = Model(spark, root)
    return sales.area_energy_balance(m.fct_energy_generation, m.current)


def price_drivers(spark, root) -> DataFrame:
    m = Model(spark, root)
    return sales.price_drivers(m.fct_energy_generation, m.current, m.prices, m.t.market_areas)


# --- published values and forecasts over time --------------------------------

def revision_profile(spark, root) -> DataFrame:
    t = Model(spark, root).t
    return history.revision_profile(decode.series_decode(t.market_chunks), t.signal_catalog)


def value_versions(spark, root, versions_root: str | None = None) -> DataFrame:
    """Save every version of every published value as a table and return it."""
    t = Model(spark, root).t
    versions = history.value_versions(decode.series_decode(t.market_chunks), t.signal_catalog)
    return _materialize(spark, versions, versions_root or session.work_dir(spark, "value-versions"))


def weather_forecast_skill(spark, root) -> DataFrame:
    return history.weather_forecast_skill(decode.weather_rows(Model(spark, root).t.weather_responses))


def price_forecast_history(spark, root, scored_root: str | None = None) -> DataFrame:
    """Save every scored price forecast and return the errors by model and age."""
    from gridlake import schemas
    from gridlake.sources.tables import table_path
    m = Model(spark, root)
    forecasts = spark.read.schema(schemas.PRICE_FORECASTS).parquet(table_path(root, "price_forecasts"))
    scored = history.scored_price_forecasts(forecasts, m.t.training_runs, m.stg_prices)
    return history.price_forecast_history(
        _materialize(spark, scored, scored_root or session.work_dir(spark, "scored-price-forecasts")))


# --- decoding --------------------------------------------------------------

def chunk_index_scan(spark, root) -> DataFrame:
    return decode.chunk_index_scan(Model(spark, root).t.chunk_indexes)


def series_decode(spark, root) -> DataFrame:
    return decode.series_decode(Model(spark, root).t.market_chunks)


def weather_decode(spark, root) -> DataFrame:
    return decode.weather_decode(Model(spark, root).t.weather_responses)


def stitch_weather(spark, root) -> DataFrame:
    rows = decode.weather_rows(Model(spark, root).t.weather_responses)
    return revisions.stitch_weather(rows)


# --- run times derived from the payload tables ------------------------------

def run_time(m: Model):
    """Time of the latest daily run: the latest index fetch, floored to the hour."""
    return _utc(m.t.chunk_indexes.agg(F.date_trunc("hour", F.max("fetched_at"))).first()[0])


def _utc(value):
    """Collected timestamps are naive times in the driver's zone: make them aware UTC; dates stay."""
    import datetime as dt
    return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value


def _span(df: DataFrame, col: str):
    return tuple(_utc(v) for v in df.agg(F.min(col), F.max(col)).first())


# --- quality ----------------------------------------------------------------

def check_not_null(spark, root) -> DataFrame:
    from gridlake import schemas
    from gridlake.operators import quality
    m = Model(spark, root)
    return quality.check_not_null({name: getattr(m.t, name) for name in schemas.TABLES})


def check_unique(spark, root) -> DataFrame:
    from gridlake.operators import quality
    m = Model(spark, root)
    return quality.check_unique(m.t.market_readings, m.t.weather_readings)


def check_accepted_values(spark, root) -> DataFrame:
    from gridlake.operators import quality
    m = Model(spark, root)
    return quality.check_accepted_values(m.t.market_readings, m.t.weather_readings, m.t.signal_catalog,
                                         m.t.market_areas, m.t.weather_sites)


def check_freshness(spark, root, as_of=None, max_age_hours: float = 48.0) -> DataFrame:
    """Freshness at ``as_of`` (default: the latest daily run)."""
    from gridlake.operators import quality
    from gridlake.operators.planning import to_utc
    m = Model(spark, root)
    as_of = to_utc(as_of) if as_of is not None else run_time(m)
    return quality.check_freshness(m.t.market_readings, m.t.weather_readings, as_of, max_age_hours)


def series_gaps(spark, root) -> DataFrame:
    from gridlake.operators import quality
    return quality.series_gaps(Model(spark, root).current)


def ingest_profile(spark, root) -> DataFrame:
    from gridlake.operators import quality
    m = Model(spark, root)
    return quality.ingest_profile(m.t.market_readings, m.t.weather_readings)


def landed_days(spark, root) -> DataFrame:
    from gridlake.operators import quality
    m = Model(spark, root)
    return quality.landed_days(m.t.market_readings, m.t.weather_readings)


def model_history(spark, root) -> DataFrame:
    from gridlake.operators import quality
    return quality.model_history(Model(spark, root).t.training_runs)


def validate_market_rows(spark, root, checked_root: str | None = None) -> DataFrame:
    """Store valid and bad market rows apart under ``checked_root`` and return the quarantine table."""
    from gridlake.operators import validation
    from gridlake.plans import curated_lake
    t = Model(spark, root).t
    flagged = validation.flag_market_rows(t.market_readings, t.signal_catalog, t.market_areas)
    checked_root = checked_root or session.work_dir(spark, "checked-market")
    return validation.quarantine(curated_lake.separate(spark, flagged, checked_root)[1])


def validate_weather_rows(spark, root, checked_root: str | None = None) -> DataFrame:
    """Store valid and bad weather rows apart under ``checked_root`` and return the quarantine table."""
    from gridlake.operators import validation
    from gridlake.plans import curated_lake
    t = Model(spark, root).t
    flagged = validation.flag_weather_rows(t.weather_readings, t.weather_sites)
    checked_root = checked_root or session.work_dir(spark, "checked-weather")
    return validation.quarantine(curated_lake.separate(spark, flagged, checked_root)[1])


def curated_lake_build(spark, root, lake_root: str | None = None) -> DataFrame:
    """Build the clean lakes ``market`` and ``weather`` under ``lake_root``, with quarantine tables beside them.

    Returns per (dataset, region, day) how many landed rows were quarantined, superseded and kept."""
    from gridlake.operators import validation
    from gridlake.plans import curated_lake
    t, lake_root = Model(spark, root).t, lake_root or session.work_dir(spark, "clean")
    work = session.work_dir(spark, "checked")
    market = validation.flag_market_rows(t.market_readings, t.signal_catalog, t.market_areas)
    weather = validation.flag_weather_rows(t.weather_readings, t.weather_sites)
    return curated_lake.build(spark, "market", market, revisions.upsert_revisions, f"{lake_root}/market",
                              f"{work}/market").unionByName(
        curated_lake.build(spark, "weather", weather, revisions.weather_revisions, f"{lake_root}/weather", f"{work}/weather"))


def ingest_errors(spark, root) -> DataFrame:
    from gridlake.operators import errors
    m = Model(spark, root)
    return errors.ingest_errors(m.t.market_chunks, m.t.chunk_indexes, m.t.weather_responses)


# --- planning -----------------------------------------------------------------

def _chunk_range(m: Model, start, end):
    """Default market range: from the first stored chunk start to the latest run."""
    if start is None:
        start = _utc(m.t.market_chunks.agg(F.timestamp_millis(F.min("chunk_ms"))).first()[0])
    if end is None:
        end = run_time(m)
    return start, end


def chunk_select(spark, root, start=None, end=None) -> DataFrame:
    from gridlake.operators import planning
    m = Model(spark, root)
    start, end = _chunk_range(m, start, end)
    return planning.chunk_select(m.t.chunk_indexes, start, end)


def market_requests(spark, root, start=None, end=None, resolution: str = "hour") -> DataFrame:
    from gridlake.operators import planning
    m = Model(spark, root)
    start, end = _chunk_range(m, start, end)
    return planning.market_requests(m.t.chunk_indexes, start, end, resolution)


def _weather_range(m: Model, start, end, now):
    """Default weather range: the span of the stored responses, at the latest run."""
    if start is None or end is None:
        lo, hi = _span(m.t.weather_responses, "start_date")[0], _span(m.t.weather_responses, "end_date")[1]
        start = start if start is not None else lo
        end = end if end is not None else end_of_day(hi)
    if now is None:
        now = run_time(m)
    return start, end, now


def end_of_day(day):
    import datetime as dt
    return dt.datetime(day.year, day.month, day.day, 23, tzinfo=dt.timezone.utc)


def weather_requests(spark, root, start=None, end=None, now=None) -> DataFrame:
    from gridlake.operators import planning
    m = Model(spark, root)
    start, end, now = _weather_range(m, start, end, now)
    return planning.weather_requests(m.t.weather_sites, start, end, now)


def missing_days(spark, root, first_day=None, last_day=None) -> DataFrame:
    """Days still to load per dataset and region (default: the landed span)."""
    from gridlake.operators import planning, quality
    m = Model(spark, root)
    asked = analytics.day_range("timestamp", first_day, last_day)
    landed = quality.landed_days(m.t.market_readings.where(asked), m.t.weather_readings.where(asked))
    if first_day is None or last_day is None:
        lo, hi = _span(landed, "day")
        first_day = first_day if first_day is not None else lo
        last_day = last_day if last_day is not None else hi
    return planning.missing_days(landed, m.t.market_areas, m.t.weather_sites, first_day, last_day)


# --- lake ---------------------------------------------------------------------

def market_preview(spark, root, n: int = 10) -> DataFrame:
    """The first n stored market rows in time order (a top-n, not a sort of all rows)."""
    t = Model(spark, root).t.market_readings
    return t.orderBy("timestamp", "signal", "region", "ingest_seq", "loaded_at",
                     F.col("value").asc_nulls_first()).limit(n)


def land_market_lake(spark, root, lake_root: str | None = None) -> str:
    """Copy market_readings into a day-partitioned lake and return its location."""
    from gridlake import schemas
    from gridlake.sources import lake
    lake_root = lake_root or session.work_dir(spark, "market-lake")
    lake.write_days(Model(spark, root).t.market_readings.select(*schemas.MARKET_READINGS.fieldNames()), lake_root)
    return lake_root


def raw_write(spark, root, lake_root: str | None = None) -> DataFrame:
    """Write market_readings into year/month/day partitions and report them."""
    from gridlake import schemas
    from gridlake.sources import lake
    lake_root = lake_root or session.work_dir(spark, "raw-market")
    return lake.raw_write(Model(spark, root).t.market_readings, lake_root, "market", schemas.MARKET_READINGS)


def raw_scan(spark, root, start=None, end=None, lake_root: str | None = None) -> DataFrame:
    """Stored market rows in [start, end] read from the day-partitioned lake
    (default: the whole stored span; the lake is landed first when none is given)."""
    from gridlake import schemas
    from gridlake.sources import lake
    m = Model(spark, root)
    if start is None or end is None:
        lo, hi = _span(m.t.market_readings, "timestamp")
        start = start if start is not None else lo
        end = end if end is not None else hi
    lake_root = lake_root or land_market_lake(spark, root)
    return lake.raw_scan(spark, lake_root, schemas.MARKET_READINGS, start, end)


# --- range loads --------------------------------------------------------------

def market_range_load(spark, root, start=None, end=None) -> DataFrame:
    from gridlake.plans import range_load
    m = Model(spark, root)
    start, end = _chunk_range(m, start, end)
    return range_load.market_range_load(m.t.market_chunks, m.t.chunk_indexes, m.t.signal_catalog, start, end)


def weather_range_load(spark, root, start=None, end=None, now=None) -> DataFrame:
    from gridlake.plans import range_load
    m = Model(spark, root)
    start, end, now = _weather_range(m, start, end, now)
    return range_load.weather_range_load(m.t.weather_responses, m.t.weather_sites, start, end, now)


# --- backfills and upserts ------------------------------------------------------

def market_backfill(spark, root, first_day=None, last_day=None, lake_root: str | None = None) -> DataFrame:
    """Backfill the market lake from stored chunk payloads (default: the days
    the payloads cover).  Without a lake, market_readings is landed into a
    fresh one first."""
    from gridlake.plans import backfill
    m = Model(spark, root)
    if first_day is None or last_day is None:
        lo, hi = m.t.market_chunks.agg(F.to_date(F.timestamp_millis(F.min("chunk_ms"))),
                                       F.to_date(F.timestamp_millis(F.max("chunk_ms") + 7 * 86_400_000 - 1))).first()
        first_day = first_day if first_day is not None else lo
        last_day = last_day if last_day is not None else hi
    lake_root = lake_root or land_market_lake(spark, root)
    return backfill.market_backfill(spark, lake_root, m.t.market_chunks, m.t.signal_catalog, first_day, last_day,
                                    errors_root=f"{lake_root}_errors")


def land_weather_lake(spark, root, lake_root: str | None = None) -> str:
    from gridlake import schemas
    from gridlake.sources import lake
    lake_root = lake_root or session.work_dir(spark, "weather-lake")
    lake.write_days(Model(spark, root).t.weather_readings.select(*schemas.WEATHER_READINGS.fieldNames()), lake_root)
    return lake_root


def weather_backfill(spark, root, first_day=None, last_day=None, lake_root: str | None = None) -> DataFrame:
    """Backfill the weather lake from stored responses (default: the days they cover)."""
    from gridlake.plans import backfill
    m = Model(spark, root)
    if first_day is None or last_day is None:
        lo, hi = _span(m.t.weather_responses, "start_date")[0], _span(m.t.weather_responses, "end_date")[1]
        first_day = first_day if first_day is not None else lo
        last_day = last_day if last_day is not None else hi
    lake_root = lake_root or land_weather_lake(spark, root)
    return backfill.weather_backfill(spark, lake_root, m.t.weather_responses, first_day, last_day,
                                     errors_root=f"{lake_root}_errors")


def market_incremental_upsert(spark, root, lake_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream market_chunks into a current-value market lake initialised from market_readings."""
    from gridlake.sources.tables import table_path
    from gridlake.streaming import upsert
    m = Model(spark, root)
    work = session.work_dir(spark, "market-upsert")
    lake_root = lake_root or f"{work}/lake"
    checkpoint = checkpoint or f"{work}/checkpoint"
    return upsert.market_incremental_upsert(
        spark, table_path(root, "market_chunks"), m.t.signal_catalog, lake_root, checkpoint,
        errors_root=f"{work}/errors", stored=m.t.market_readings)


def weather_incremental_upsert(spark, root, lake_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream weather_responses into a current-value weather lake initialised from weather_readings."""
    from gridlake.sources.tables import table_path
    from gridlake.streaming import upsert
    m = Model(spark, root)
    work = session.work_dir(spark, "weather-upsert")
    lake_root = lake_root or f"{work}/lake"
    checkpoint = checkpoint or f"{work}/checkpoint"
    return upsert.weather_incremental_upsert(
        spark, table_path(root, "weather_responses"), lake_root, checkpoint,
        errors_root=f"{work}/errors", stored=m.t.weather_readings)


# --- forecasting ------------------------------------------------------------------

def forecast_metrics(spark, root) -> DataFrame:
    """Error measures of the published generation forecasts against actuals."""
    from gridlake.operators import forecast
    m = Model(spark, root)
    return forecast.forecast_metrics(m.current, m.fct_energy_generation)


def default_cutoff(m: Model):
    """Default training cutoff: the day after the last landed market day."""
    import datetime as dt
    return m.last_market_day() + dt.timedelta(days=1)


def _models_root(spark, models_root):
    return models_root or session.work_dir(spark, "models")


def _price_examples(m: Model) -> DataFrame:
    from gridlake.plans import retrain
    days = m.stg_prices.select(F.to_date("timestamp").alias("day")).distinct()
    weather = staging.stg_weather_from_readings(m.t.weather_readings, retrain.PRICE_WEATHER)
    return retrain.price_features(days, m.current, retrain.daily_weather(weather))


def train_price_model(spark, root, cutoff=None, models_root: str | None = None) -> DataFrame:
    """Fit the daily price model up to ``cutoff``, save it, log the run and
    return the holdout predictions."""
    return _train_price(spark, root, cutoff, models_root)[0]


def _train_price(spark, root, cutoff, models_root):
    from gridlake.plans import retrain
    m = Model(spark, root)
    cutoff = cutoff or default_cutoff(m)
    models_root = _models_root(spark, models_root)
    holdout = metrics = None
    try:
        m.keep_current([catalog.HOME_ZONE, *catalog.NEIGHBOUR_ZONES, "TOTAL_CONSUMPTION"])
        examples = _materialize(spark, _price_examples(m), f"{models_root}/examples/price")
        m.release()
        fit = retrain.fit_price_model(examples, cutoff)
        if fit.holdout is not None:
            holdout = _materialize(spark, fit.holdout, f"{models_root}/holdout/price")
            metrics = _price_metrics(holdout, examples)
    except AnalysisException as error:  # an input table is missing
        fit = retrain.Fit("price_forecast", catalog.HOME_ZONE, None, None, None, None, 0, str(error))
    artifact = retrain.save_fit(fit, models_root, cutoff)
    _log_price(spark, m, models_root, fit, artifact, metrics, cutoff)
    if holdout is None:
        raise RuntimeError(f"price model not trained: {fit.error}")
    return holdout, models_root


def _materialize(spark, df: DataFrame, path: str) -> DataFrame:
    """Write a small result once and read it back, so later steps and the
    caller see the same rows without recomputing the model."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _price_metrics(holdout: DataFrame, examples: DataFrame):
    from gridlake.operators import forecast
    prev = examples.select(F.date_add("day", 1).alias("day"), F.col("label").alias("prev"))
    rows = holdout.join(prev, "day", "left").select(
        F.lit(1).alias("g"), F.col("actual_avg_price").alias("actual"),
        F.col("predicted_avg_price").alias("predicted"), "prev")
    return forecast.error_metrics(rows, ["g"]).first()


def _log_price(spark, m: Model, models_root: str, fit, artifact, metrics, cutoff) -> None:
    """Append the price model's run, fitted or failed, to the training log."""
    import datetime as dt
    from gridlake.plans import retrain
    log_root = f"{models_root}/training_runs"
    measures = metrics and {k: (float(metrics[k]) if metrics[k] is not None else None)
                            for k in ["mae", "rmse", "mape", "r2", "directional_accuracy"]}
    train_to = fit.train_to or (retrain.split_days(cutoff)[0] - dt.timedelta(days=1))
    retrain.append_runs(spark, log_root, [{
        "run_id": retrain.next_run(spark, m.t.training_runs, log_root), "model": fit.model_name, "scope": fit.scope,
        "trained_at": dt.datetime.now(dt.timezone.utc).replace(microsecond=0),
        "train_from": fit.train_from or train_to, "train_to": train_to, "rows_used": fit.rows_used if artifact else None,
        "metrics": measures, "artifact": artifact, "status": "succeeded" if artifact else "failed"}])


def _log_series(spark, m: Model, models_root: str, scopes: DataFrame, saved: DataFrame, metrics: DataFrame, before):
    """Append one run per (model, scope), fitted or failed, to the training log."""
    from gridlake.plans import retrain
    log_root = f"{models_root}/training_runs"
    retrain.series_runs(scopes, saved, metrics, before, retrain.next_run(spark, m.t.training_runs, log_root)).write.mode(
        "append").parquet(log_root)


def _train_generation(spark, root, cutoff, models_root):
    """Train the wind and solar models of all areas in one job; return the scored holdout and the models' folder."""
    from gridlake.operators import series_models
    from gridlake.plans import retrain
    m = Model(spark, root)
    cutoff = cutoff or default_cutoff(m)
    hold_from, hold_to = retrain.split_days(cutoff)
    models_root = _models_root(spark, models_root)
    try:
        features = m.share_facts().fct_ml_features
        examples = retrain.generation_examples(_materialize(spark, features, f"{models_root}/features")).where(
            "label IS NOT NULL")
    except AnalysisException as error:  # an input table is missing: log every area's models as failed
        scopes = m.t.market_areas.select(F.col("area_code").alias("scope")).distinct().select(
            F.explode(F.array(*map(F.lit, retrain.GENERATION.values()))).alias("model"), "scope")
        none = spark.createDataFrame([], series_models.MODELS + ", artifact string")
        unmeasured = scopes.select("model", "scope", *[F.lit(None).alias(f.name) for f in schemas.METRICS.fields])
        _log_series(spark, m, models_root, scopes, none, unmeasured, hold_from)
        raise RuntimeError(f"generation models not trained: {error}") from error
    saved = retrain.save_series_models(series_models.train(examples, hold_from, lowest=0.0), models_root, cutoff)
    held_out = examples.where((F.col("day") >= F.lit(hold_from)) & (F.col("day") < F.lit(hold_to)))
    scored = _materialize(spark, series_models.score(held_out, saved, lowest=0.0).drop("features"),
                          f"{models_root}/holdout/generation")
    _log_series(spark, m, models_root, examples.select("model", "scope").distinct(), saved,
                retrain.series_metrics(scored, examples), hold_from)
    return scored.select("target", F.col("scope").alias("region"), "timestamp", F.col("label").alias("actual"),
                         F.col("forecast").alias("predicted")), models_root


def train_generation_models(spark, root, cutoff=None, models_root: str | None = None) -> DataFrame:
    """Fit wind and solar models per area up to ``cutoff``, save them, log
    the runs and return the holdout predictions."""
    return _train_generation(spark, root, cutoff, models_root)[0]


def current_with_payloads(m: Model) -> DataFrame:
    """Current market values including the stored chunk payloads (payload
    rows rank after every stored batch), as the incremental upsert leaves them."""
    from gridlake.operators.revisions import MARKET_KEY
    from gridlake.streaming import upsert
    rows = upsert.stored_market_rows(m.t.market_readings).unionByName(
        upsert.chunk_market_rows(m.t.market_chunks, m.t.signal_catalog))
    return upsert.resolve(rows, MARKET_KEY).select("timestamp", "value", "signal", "unit", "region", "loaded_at")


def forecast_weather(m: Model) -> DataFrame:
    """Per site and hour, one column per variable, from forecast-endpoint rows
    of the stitched responses."""
    from gridlake.operators import decode
    st = revisions.stitch_weather(decode.weather_rows(m.t.weather_responses)).where(F.col("endpoint") == "forecast")
    return staging.stg_weather(st.withColumnRenamed("location", "region"))


def _target_days(m: Model, first_day, last_day):
    if first_day is None:
        first_day = run_time(m).date()
    if last_day is None:
        last_day = m.t.weather_responses.agg(F.max("end_date")).first()[0]
    return first_day, last_day


def predict_price(spark, root, first_day=None, last_day=None, models_root: str | None = None) -> DataFrame:
    """Score target days with the latest successful saved price model.

    Weather comes from forecast responses, lags from the current market data
    including payloads.  Without ``models_root`` the model is trained first
    into a fresh folder.  A missing model raises ``ModelMissing``."""
    from gridlake.plans import retrain
    m = Model(spark, root)
    if models_root is None:
        models_root = _train_price(spark, root, None, None)[1]
    first_day, last_day = _target_days(m, first_day, last_day)
    log = retrain.training_log(spark, m.t.training_runs, f"{models_root}/training_runs")
    latest = retrain.latest_model(log, "price_forecast", catalog_home()).first()
    model = retrain.load_model(latest["artifact"] if latest else None, "price_forecast", catalog_home())
    days = spark.createDataFrame([(first_day, last_day)], "a date, b date").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    # The week before the first day gives its earlier prices; other days reach no feature.
    week_before = F.date_sub(F.lit(first_day).cast("date"), 7)
    known = current_with_payloads(m).where(analytics.day_range("timestamp", week_before, last_day))
    feats = retrain.price_features(days, known, retrain.daily_weather(forecast_weather(m)))
    return model.transform(feats).select(F.col("day").alias("target_day"),
                                         F.col("forecast").alias("predicted_price"))


def catalog_home() -> str:
    from gridlake import catalog
    return catalog.HOME_ZONE


def predict_generation(spark, root, first_day=None, last_day=None, models_root: str | None = None,
                       errors_root: str | None = None) -> DataFrame:
    """Score wind and solar per area and hour of the target days from
    forecast weather with each area's latest successful saved model.

    An area whose model is missing is reported in the error table (and
    skipped); the others are scored."""
    from gridlake.operators import series_models
    from gridlake.plans import retrain
    m = Model(spark, root)
    if models_root is None:
        models_root = _train_generation(spark, root, None, None)[1]
    first_day, last_day = _target_days(m, first_day, last_day)
    weather = forecast_weather(m).where(F.to_date("timestamp").between(F.lit(first_day), F.lit(last_day)))
    # Features are the values of the day before, so only those days are resolved.
    day_before = [F.date_sub(F.lit(day).cast("date"), 1) for day in (first_day, last_day)]
    known = current_with_payloads(m).where(analytics.day_range("timestamp", *day_before))
    fct = marts.fct_energy_generation(staging.stg_generation(known))
    lags = fct.select(F.col("region").alias("area_code"), (F.col("timestamp") + marts.one_day()).alias("timestamp"),
                      F.col("wind_mw").alias("prev_day_wind"), F.col("solar_mw").alias("prev_day_solar"))
    unknown = F.lit(None).cast("double")
    hours = marts.fct_weather_features(weather, m.t.weather_sites).join(lags, ["area_code", "timestamp"], "left").withColumns(
        {"wind_mw": unknown, "solar_mw": unknown})
    # Hours with forecast weather at the sites of a purpose, whatever its values; missing ones are imputed.
    served = weather.withColumnRenamed("region", "location").join(
        m.t.weather_sites.select("location", F.col("area_code").alias("scope"), F.col("purpose").alias("target")),
        "location").select("scope", "timestamp", "target")
    rows = retrain.generation_examples(hours).join(served, ["scope", "timestamp", "target"], "left_semi")
    models = retrain.latest_series_models(spark, models_root)
    trained = retrain.training_log(spark, m.t.training_runs, f"{models_root}/training_runs").where(
        (F.col("status") == "succeeded") & F.col("model").isin(list(retrain.GENERATION.values()))).select(
        "model", "scope").distinct()
    trained.join(models, ["model", "scope"], "left_anti").select(
        "model", "scope", F.format_string("no saved %s model for %s", "model", "scope").alias("error")).write.mode(
        "append").parquet(errors_root or f"{models_root}/prediction_errors")
    return series_models.score(rows, models.join(trained, ["model", "scope"], "left_semi"), lowest=0.0).select(
        F.col("scope").alias("region"), "timestamp", "target", F.col("forecast").alias("predicted_mw"))


def hourly_price_forecast(spark, root, first_day=None, last_day=None, models_root: str | None = None) -> DataFrame:
    """Forecast the home zone's price for each hour of the target days and rank each day's hours, dearest first.

    The last days before the target days test the model: their prices are forecast too, by a
    model trained on the days before them, and its errors are logged with the run."""
    from gridlake.operators import series_models
    from gridlake.plans import price_hours, retrain
    m = Model(spark, root)
    first_day, last_day = _target_days(m, first_day, last_day)
    models_root = _models_root(spark, models_root)
    weather = price_hours.hourly_weather(m.stg_weather.where(F.to_date("timestamp") < F.lit(first_day)).unionByName(
        forecast_weather(m).where(F.to_date("timestamp") >= F.lit(first_day))))
    examples = _materialize(spark, price_hours.examples(
        staging.stg_prices(current_with_payloads(m)), weather, first_day, last_day), f"{models_root}/examples/price_hours")
    known = examples.where((F.col("day") < F.lit(first_day)) & F.col("label").isNotNull())
    test_from = price_hours.first_test_day(known, first_day)
    tested = _materialize(spark, series_models.score(
        known.where(F.col("day") >= F.lit(test_from)), series_models.train(known, test_from)), f"{models_root}/tested/price_hours")
    saved = retrain.save_series_models(series_models.train(known, first_day), models_root, first_day)
    _log_series(spark, m, models_root, known.select("model", "scope").distinct(), saved,
                retrain.series_metrics(tested, known), first_day)
    ahead = series_models.score(examples.where(F.col("day") >= F.lit(first_day)), saved)
    return price_hours.ranked(tested.unionByName(ahead))


def forecast_band(spark, root, models_root: str | None = None) -> DataFrame:
    """Price forecast with the 10th-90th percentile band of holdout residuals."""
    from gridlake.operators import forecast
    holdout, models_root = _train_price(spark, root, None, models_root)
    preds = predict_price(spark, root, models_root=models_root)
    return forecast.forecast_band(holdout, preds)


def baseline_comparison(spark, root, models_root: str | None = None) -> DataFrame:
    """Generation models against the published forecasts on the holdout hours."""
    from gridlake.operators import forecast
    m = Model(spark, root)
    holdout = _train_generation(spark, root, None, models_root)[0]
    # Only the held-out days are compared, so forecasts of other days are not resolved.
    first, last = holdout.agg(F.min("timestamp"), F.max("timestamp")).first()
    held_out = m.current.where(F.col("timestamp").between(F.lit(_utc(first)), F.lit(_utc(last))))
    return forecast.baseline_comparison(holdout, forecast.published_baseline(held_out))


def weekly_retrain(spark, root, cutoff=None, models_root: str | None = None) -> DataFrame:
    """Retrain every model up to ``cutoff`` (default: the Monday of the
    latest run), save dated and latest copies, log each run, and report the
    holdout metrics of the models trained now."""
    import datetime as dt
    m = Model(spark, root)
    if cutoff is None:
        r = run_time(m).date()
        cutoff = r - dt.timedelta(days=r.weekday())
    models_root = _models_root(spark, models_root)
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    try:
        _train_price(spark, root, cutoff, models_root)
    except RuntimeError:
        pass  # logged as a failed run; the others go on
    try:
        _train_generation(spark, root, cutoff, models_root)
    except RuntimeError:
        pass
    log = spark.read.parquet(f"{models_root}/training_runs").where(
        (F.col("status") == "succeeded") & (F.col("trained_at") >= F.lit(started)))
    return log.select("model", "scope", "train_to", F.col("metrics.mae").alias("mae"),
                      F.col("metrics.rmse").alias("rmse"), F.col("metrics.mape").alias("mape"),
                      F.col("metrics.r2").alias("r2"), F.col("metrics.directional_accuracy").alias("directional_accuracy"),
                      "artifact")


# --- orchestration ------------------------------------------------------------------

def quality_suite(spark, root, as_of=None, report_root: str | None = None) -> DataFrame:
    """Run the quality checks on the landed tables and summarise failures."""
    from gridlake.operators.planning import to_utc
    from gridlake.plans import quality_suite as qs
    m = Model(spark, root)
    as_of = to_utc(as_of) if as_of is not None else run_time(m)
    report_root = report_root or session.work_dir(spark, "quality")
    return qs.quality_suite(m.t.market_readings, m.t.weather_readings, m.t.signal_catalog, m.t.market_areas,
                            m.t.weather_sites, as_of, report_root)


def marts_build(spark, root, warehouse: str | None = None) -> DataFrame:
    """Publish the ten staging, calendar and fact tables and report their row counts.

    The other facts are built from the saved staging tables and generation fact, so the lakes are resolved once."""
    from gridlake.plans import marts_build as mb
    m = Model(spark, root)
    warehouse = warehouse or session.work_dir(spark, "warehouse")
    report = mb.publish(spark, {name: getattr(m, name) for name in BASE_TABLES}, warehouse)
    m.use_saved({name: spark.read.parquet(f"{warehouse}/{name}") for name in BASE_TABLES})
    derived = {name: getattr(m, name) for name in DERIVED_TABLES} | {"dim_date": m.dim_date()}
    report = report.unionByName(mb.publish(spark, derived, warehouse))
    mb.check_published(spark, warehouse, [*BASE_TABLES, *derived]).write.mode("overwrite").parquet(f"{warehouse}/_checks")
    return report


class Refresh:
    """One run of the daily refresh in a ``work`` folder, which holds both lakes, the saved tables and what was applied.

    The first run builds the lakes and tables from the landed rows.  Then all payloads
    not yet seen are upserted.  What they changed counts as new until ``finish``,
    so a run that was stopped is caught up by the next."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        from gridlake.sources import lake
        from gridlake.sources.tables import table_path
        from gridlake.streaming import upsert
        self.spark, self.root, self.work, self.lands = spark, root, work, Model(spark, root)
        t = self.lands.t
        self.applied = (-1, -1)
        if session.path_exists(spark, f"{work}/applied"):
            self.applied = tuple(spark.read.parquet(f"{work}/applied").agg(F.max("market"), F.max("weather")).first())
        else:
            upsert.init_lake(upsert.stored_market_rows(t.market_readings), revisions.MARKET_KEY, f"{work}/market_lake")
            upsert.init_lake(upsert.stored_weather_rows(t.weather_readings), revisions.WEATHER_KEY, f"{work}/weather_lake")
            self._build_tables()
            self.finish(self.applied)
        upsert.market_incremental_upsert(spark, table_path(root, "market_chunks"), t.signal_catalog, f"{work}/market_lake",
                                         f"{work}/market", errors_root=f"{work}/errors/market")
        upsert.weather_incremental_upsert(spark, table_path(root, "weather_responses"), f"{work}/weather_lake",
                                          f"{work}/weather", errors_root=f"{work}/errors/weather")
        self.batches = (upsert.last_batch(spark, f"{work}/market"), upsert.last_batch(spark, f"{work}/weather"))
        self.changed_market = _materialize(spark, upsert.changed_since(
            spark, self.market, f"{work}/market", revisions.MARKET_KEY, self.applied[0]), f"{work}/changed/market")
        self.changed_weather = _materialize(spark, upsert.changed_since(
            spark, self.weather, f"{work}/weather", revisions.WEATHER_KEY, self.applied[1]), f"{work}/changed/weather")

    def market(self, days=None) -> DataFrame:
        from gridlake.streaming import upsert
        return upsert.current_market(self.spark, f"{self.work}/market_lake", days)

    def weather(self, days=None) -> DataFrame:
        from gridlake.streaming import upsert
        return upsert.current_weather(self.spark, f"{self.work}/weather_lake", days)

    def finish(self, batches: tuple[int, int]) -> None:
        """Note that the changes of all batches up to these are in the saved tables."""
        self.spark.createDataFrame([batches], "market long, weather long").coalesce(1).write.mode("append").parquet(
            f"{self.work}/applied")

    def calendar(self) -> DataFrame:
        first, last = self.market().agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
        return cal.dim_date(self.spark, first, last)

    def _build_tables(self) -> None:
        """Save all tables; the derived ones are built from the saved others, so no fact is kept twice."""
        from gridlake.plans import marts_refresh as mr
        m, warehouse = Model.of_values(self.spark, self.root, self.market(), self.weather()), f"{self.work}/warehouse"
        mr.save_days(m.stg_generation, "stg_generation", warehouse, by_day=True)
        m.use_saved({"stg_generation": mr.read_table(self.spark, warehouse, "stg_generation")})
        for name in BASE_TABLES[1:]:
            mr.save_days(getattr(m, name), name, warehouse)
        m.use_saved({name: mr.read_table(self.spark, warehouse, name) for name in BASE_TABLES})
        for name in DERIVED_TABLES:
            mr.save_days(getattr(m, name), name, warehouse)
        mr.save_days(self.calendar(), "dim_date", warehouse)

    @staticmethod
    def days_of(changed: DataFrame) -> set:
        return {r[0] for r in changed.select(F.to_date("timestamp")).distinct().collect()}

    def refresh_tables(self) -> DataFrame:
        """Bring the saved tables up to date and report what changed in them."""
        import datetime as dt
        from gridlake.plans import marts_refresh as mr
        spark, warehouse = self.spark, f"{self.work}/warehouse"
        market, weather = self.days_of(self.changed_market), self.days_of(self.changed_weather)
        if not market and not weather:
            return spark.createDataFrame([], mr.REPORT)
        saved = mr.read_table(spark, warehouse, "fct_energy_generation").select("region", "timestamp")
        landed = self.market(market).where(F.col("signal").isin(catalog.GENERATION_SOURCES)).select("region", "timestamp")
        spans = mr.region_spans(saved.union(landed))
        days = mr.affected_days(market, weather, mr.gained_days(mr.region_spans(saved), spans))
        reached = set().union(*days.values())
        read = reached | {day - dt.timedelta(days=n) for day in reached for n in range(1, 8)}
        m = Model.of_values(spark, self.root, self.market(read), self.weather(read)).share_facts()
        features = marts.fct_ml_features(m.fct_energy_generation, m.lag_features, m.prices, m.fct_weather_features,
                                         m.t.market_areas, mr.hours_on(spans, days["fct_ml_features"]))
        tables = m.mart_tables() | {"fct_ml_features": features, "dim_date": self.calendar()}
        return mr.refresh(spark, tables, days, warehouse, f"{self.work}/refresh/{self.batches[0]}-{self.batches[1]}")


def marts_refresh(spark, root, work: str | None = None) -> DataFrame:
    """Upsert new payloads and bring the ten saved tables up to date for the days they touch.

    Returns the changed rows per table and day.  A further run with the same
    ``work`` folder and no new payloads rewrites nothing and returns no rows."""
    run = Refresh(spark, root, work or session.work_dir(spark, "marts-refresh"))
    report = run.refresh_tables()
    run.finish(run.batches)
    return report


def nightly_refresh(spark, root, work: str | None = None) -> DataFrame:
    """Upsert new payloads, refresh the saved tables for the days they touch and check both lakes.

    Returns the changed keys per (dataset, region, day).  A rerun with the same
    ``work`` folder finds no new payloads and reports nothing."""
    from gridlake.plans import nightly
    run = Refresh(spark, root, work or session.work_dir(spark, "nightly"))
    report = _materialize(spark, nightly.changed_region_days(
        run.changed_market, run.market(run.days_of(run.changed_market)), "market").unionByName(
        nightly.changed_region_days(run.changed_weather, run.weather(run.days_of(run.changed_weather)), "weather")),
        f"{run.work}/reports/{run.batches[0]}-{run.batches[1]}-{run.applied[0]}-{run.applied[1]}")
    run.refresh_tables()
    nightly.post_checks(run.market(), run.weather(), run_time(run.lands), f"{run.work}/checks")
    run.finish(run.batches)
    return report
