"""Reference SQL of the queries whose result plain SQL can state.

Each statement runs in DuckDB over views named after the input tables and
is compared with the Spark job in the tests.  The statements live beside
the operators they check; this module only gathers them by query name.
"""

from __future__ import annotations

from gridlake.operators import analytics, forecast, history, marts, quality, revisions, staging

ORACLES: dict[str, str] = {
    "upsert_revisions": revisions.UPSERT_REVISIONS_SQL,
    "weather_revisions": revisions.WEATHER_REVISIONS_SQL,
    "stg_generation": staging.STG_GENERATION_SQL,
    "stg_prices": staging.STG_PRICES_SQL,
    "stg_neighbour_prices": staging.STG_NEIGHBOUR_PRICES_SQL,
    "stg_weather": staging.STG_WEATHER_SQL,
    "fct_energy_generation": marts.FCT_ENERGY_GENERATION_SQL,
    "fct_market_prices": marts.FCT_MARKET_PRICES_SQL,
    "fct_price_spreads": marts.FCT_PRICE_SPREADS_SQL,
    "fct_weather_features": marts.FCT_WEATHER_FEATURES_SQL,
    "lag_features": marts.LAG_FEATURES_SQL,
    "resample": marts.RESAMPLE_DAY_SQL,
    "daily_summary": analytics.DAILY_SUMMARY_SQL,
    "energy_mix": analytics.ENERGY_MIX_DAY_SQL,
    "seasonal_profile": analytics.SEASONAL_PROFILE_SQL,
    "price_distribution": analytics.PRICE_DISTRIBUTION_SQL,
    "spread_summary": analytics.SPREAD_SUMMARY_DAY_SQL,
    "consumption_profile": analytics.CONSUMPTION_PROFILE_SQL,
    "surplus_deficit": analytics.SURPLUS_DEFICIT_SQL,
    "price_spikes": analytics.PRICE_SPIKES_SQL,
    "yearly_trend": analytics.YEARLY_TREND_SQL,
    "share_vs_seasonal": analytics.SHARE_VS_SEASONAL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "landed_days": quality.LANDED_DAYS_SQL,
    "ingest_profile": quality.INGEST_PROFILE_SQL,
    "series_gaps": quality.SERIES_GAPS_SQL,
    "check_freshness": quality.CHECK_FRESHNESS_SQL,
    "model_history": quality.MODEL_HISTORY_SQL,
    "price_forecast_history": history.PRICE_FORECAST_HISTORY_SQL,
    "forecast_metrics": forecast.FORECAST_METRICS_SQL,
}
