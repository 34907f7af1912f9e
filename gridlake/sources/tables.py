"""Read the lake and payload tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a folder of ``<name>.parquet`` tables.

    Known tables are read with their declared schema, so types never depend
    on what a writer inferred; columns are selected in declared order."""
    schema = schemas.TABLES.get(name)
    path = table_path(root, name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).market_readings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
