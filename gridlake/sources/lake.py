"""The day-partitioned Parquet lake: ``<root>/year=YYYY/month=MM/day=DD/``.

Partition values are always recomputed from each row's own timestamp, as
zero-padded strings, so a multi-day frame lands in the right days and a
rewrite never creates ``month=1`` beside ``month=01``.  Writes use dynamic
partition overwrite: rewriting a day replaces only that day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators.planning import to_utc
from gridlake.session import path_exists, settings, work_dir

PARTITIONS = ["year", "month", "day"]
PARTITION_FIELDS = [T.StructField(p, T.StringType()) for p in PARTITIONS]

# Whole microseconds are much cheaper to write and read than Spark's default of 12-byte times, and have statistics.
STORED_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def with_partitions(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add year, month and day strings of the UTC day of ``ts_col``, empty without a time.

    As they are never null, Spark writes rows sorted by them as they are, without sorting them again."""
    year = F.year(ts_col)
    # Padding numbers is cheaper than formatting times; only years of other than four digits need the latter.
    parts = (F.when(year.between(1000, 9999), year.cast("string")).otherwise(F.date_format(ts_col, "yyyy")),
             F.lpad(F.month(ts_col).cast("string"), 2, "0"), F.lpad(F.dayofmonth(ts_col).cast("string"), 2, "0"))
    return df.withColumns({name: F.coalesce(part, F.lit("")) for name, part in zip(PARTITIONS, parts)})


def partition_key(dataset: str, prefix: str = "raw"):
    """Object key of a row's day partition: ``raw/<dataset>/year=YYYY/month=MM/day=DD``."""
    return F.format_string(f"{prefix}/{dataset}/year=%s/month=%s/day=%s", "year", "month", "day")


def write_days(df: DataFrame, root: str, mode: str = "overwrite", by_time: bool = False) -> None:
    """Write rows into their day partitions.

    Rows are clustered by day, so a day gets one file, or several if it is
    large, however many regions there are.  Inside each file they are sorted by
    time for good row-group statistics.
    With ``overwrite`` only the days present in ``df`` are replaced.  ``by_time``
    says that the rows are dealt out by time already, as resolved ones are, so
    they are written where they lie."""
    rows = with_partitions(df)
    rows = (rows if by_time else rows.hint("rebalance", *PARTITIONS)).sortWithinPartitions(*PARTITIONS, "timestamp")
    with settings(df.sparkSession, STORED_TIMES):
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(root))


DIGESTS = "day date, rows long, digest decimal(38,0), version long"


def day_digests(rows: DataFrame) -> DataFrame:
    """(day, rows, digest) per UTC day; equal rows in any order and any number of files give an equal digest."""
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).alias("digest"))


def stored_digests(spark: SparkSession, root: str) -> DataFrame:
    """The latest digest of every day that ``write_changed_days`` keeps in the lake."""
    if not path_exists(spark, f"{root}/_digests"):
        return spark.createDataFrame([], DIGESTS)
    latest = spark.read.schema(DIGESTS).parquet(f"{root}/_digests").groupBy("day").agg(
        F.max_by(F.struct("rows", "digest", "version"), "version").alias("d")).select("day", "d.*")
    return latest.where("rows > 0")


def write_changed_days(df: DataFrame, root: str, by_time: bool = False) -> DataFrame:
    """Make the lake hold exactly the rows of ``df``, rewriting only the days whose rows differ.

    Returns (day, rows) of the days written, with 0 rows for days that ``df`` no longer has; their
    files stay, but ``read_current`` leaves them out.  Digests are noted after the
    rows, so after a crash the next run writes the same days again.

    A new lake gets its rows at once; for an older one they are staged and compared
    first.  ``by_time`` is as for ``write_days``."""
    spark = df.sparkSession
    first = not exists(spark, root)
    if first:
        write_days(df, root, by_time=by_time)
        df = read_days(spark, root, df.schema).select(*df.columns)
    else:
        staged = work_dir(spark, "changed-days")
        df.write.mode("overwrite").parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
    before = stored_digests(spark, root)
    versions = before.agg(F.max("version")).first()[0]
    new = day_digests(df).alias("new").join(before.alias("old"), "day", "full").where(
        ~F.col("new.digest").eqNullSafe(F.col("old.digest")) | ~F.col("new.rows").eqNullSafe(F.col("old.rows")))
    changed = new.select("day", F.coalesce("new.rows", F.lit(0)).alias("rows"), "new.digest").collect()  # a row per day
    if changed:
        days = [r.day for r in changed if r.rows]
        if days and not first:
            write_days(df if versions is None else df.where(F.to_date("timestamp").isin(days)), root)
        noted = [(r.day, r.rows, r.digest, 0 if versions is None else versions + 1) for r in changed]
        spark.createDataFrame(noted, DIGESTS).coalesce(1).write.mode("append").parquet(f"{root}/_digests")
    return spark.createDataFrame([(r.day, r.rows) for r in changed], "day date, rows long")


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_changed_days`` last stored."""
    days = [r.day for r in stored_digests(spark, root).select("day").collect()]
    return read_days(spark, root, schema).where(partition_day().isin(days)).select(*schema.fieldNames())


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a lake root holds data.  Only a missing path means 'not stored'."""
    if "://" not in root or root.startswith("file:"):
        local = root.replace("file:", "", 1)
        return os.path.isdir(local) and any(not n.startswith(("_", ".")) for n in os.listdir(local))
    try:
        spark.read.parquet(root).limit(0).collect()
        return True
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a lake with its declared schema plus the string partition columns."""
    full = T.StructType(list(schema.fields) + PARTITION_FIELDS)
    if not exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def partition_day():
    """The day a row is stored under, from the partition columns alone, so that filters on it prune folders."""
    return F.to_date(F.concat_ws("-", "year", "month", "day"))


def day_filter(first_day, last_day):
    """Predicate on the partition columns only, so Spark prunes whole days; a bound of None is open."""
    d = partition_day()
    after = d >= F.lit(first_day).cast("date") if first_day is not None else F.lit(True)
    return after & (d <= F.lit(last_day).cast("date")) if last_day is not None else after


def raw_scan(spark: SparkSession, root: str, schema: T.StructType, start, end) -> DataFrame:
    """Rows with start <= timestamp <= end, as stored, reading only the days
    the range touches (partition filter) and pushing the exact bounds to the
    Parquet reader."""
    s, e = to_utc(start), to_utc(end)
    df = read_days(spark, root, schema).where(day_filter(s.date(), e.date()))
    df = df.where((F.col("timestamp") >= F.lit(s)) & (F.col("timestamp") <= F.lit(e)))
    return df.select(*[f.name for f in schema.fields])


def raw_write(df: DataFrame, root: str, dataset: str = "market", schema: T.StructType | None = None) -> DataFrame:
    """Write rows into day partitions and report the partitions written:
    (year, month, day, key, rows), read back from the lake itself."""
    spark = df.sparkSession
    days = with_partitions(df).select(*PARTITIONS).distinct()
    write_days(df, root)
    schema = schema or T.StructType([f for f in df.schema.fields])
    back = read_days(spark, root, schema)
    written = back.join(days, PARTITIONS, "left_semi")
    return written.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows")).select(
        *PARTITIONS, partition_key(dataset).alias("key"), "rows")
