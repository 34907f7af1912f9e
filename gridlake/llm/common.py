"""Helpers shared by the training-data operators: stored steps, table reading, held-out rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlake.session import work_dir

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes within the block when the block ends, except tables stored with ``keep``.

    Nothing that is used after the block may still read from the others.
    """
    paths: list[str] = []
    outer = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in paths:
            spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its own tasks, and what is read twice is computed once.
    """
    path = work_dir(df.sparkSession, name)
    if _temporary.get() is not None and not keep:
        _temporary.get().append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _table_name(path: str) -> str:
    return path.rpartition("/")[2].replace("-", "_")


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Store ``df`` like ``stored``, in buckets of ``key``, one for each shuffle partition.

    Joins on ``key`` then shuffle only their other side.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if _temporary.get() is not None:
        _temporary.get().append(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).mode("overwrite").saveAsTable(_table_name(path))
    return spark.table(_table_name(path))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
