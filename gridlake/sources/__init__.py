"""Readers and writers: the Parquet tables, the day-partitioned lake and the
live market and weather APIs."""
