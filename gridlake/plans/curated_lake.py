"""The clean lake: valid rows only, resolved to current values and stored by day, with a quarantine beside it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from gridlake.operators import validation
from gridlake.sources import lake

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def separate(spark: SparkSession, flagged: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store checked rows once, valid ones apart from bad ones, and return (valid, bad with their reasons).

    The rules are evaluated in this one pass over the landed rows.  Each task keeps
    a file of either kind open, so that its rows need not be sorted first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "2")
    try:
        flagged.withColumn("valid", F.size("reasons") == 0).write.mode("overwrite").partitionBy("valid").parquet(root)
    finally:
        spark.conf.set(OPEN_FILES, before)
    checked = spark.read.schema(StructType([*flagged.schema, StructField("valid", BooleanType())])).parquet(root)
    return checked.where("valid").drop("valid", "reasons"), checked.where("not valid").drop("valid")


def build(spark: SparkSession, dataset: str, flagged: DataFrame, resolve: Callable[[DataFrame], DataFrame],
          lake_root: str, checked_root: str) -> DataFrame:
    """Store one dataset's current values by day and count its landed rows per (region, day).

    ``resolve`` turns the valid rows into one row per key, so a bad revision never
    replaces a valid value.  The quarantine table lies beside the clean lake; only
    days whose clean rows differ from the stored ones are rewritten."""
    valid, bad = separate(spark, flagged, checked_root)
    validation.quarantine(bad).write.mode("overwrite").parquet(f"{lake_root}_quarantine")
    clean = resolve(valid)
    lake.write_changed_days(clean, lake_root, by_time=True)
    by = ["region", F.to_date("timestamp").alias("day")]
    landed = valid.groupBy(*by).agg(F.count("*").alias("valid"), F.lit(0).cast("long").alias("bad")).union(
        bad.groupBy(*by).agg(F.lit(0).cast("long"), F.count("*"))).groupBy("region", "day").agg(
        F.sum("valid").alias("valid"), F.sum("bad").alias("bad"))
    kept = lake.read_current(spark, lake_root, clean.schema).groupBy(*by).agg(F.count("*").alias("kept"))
    kept_rows = F.coalesce("kept", F.lit(0))
    return landed.join(kept, ["region", "day"], "left").select(
        F.lit(dataset).alias("dataset"), "region", "day", (F.col("valid") + F.col("bad")).alias("rows_landed"),
        F.col("bad").alias("rows_quarantined"), (F.col("valid") - kept_rows).alias("rows_superseded"),
        kept_rows.alias("rows_kept"))
