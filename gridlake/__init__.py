"""gridlake: an electricity-market and weather data lake on Spark.

Hourly generation, consumption, price and weather series are decoded from
stored API payloads, landed into a day-partitioned Parquet lake, resolved
into current values and turned into staging tables, analytics facts,
quality reports and forecasts.  Every operator is a function from
DataFrames to a DataFrame; jobs in :mod:`gridlake.jobs` bind them to a
folder of Parquet tables.
"""

__all__ = ["session", "schemas", "catalog", "jobs"]
