"""Refreshing the saved tables against building them anew, and the nightly report."""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from gridlake import jobs, session
from tests.conftest import data


def rows_of(df):
    def plain(value):
        return f"{value:.8g}" if isinstance(value, float) else str(value)
    return sorted(tuple(plain(v) for v in row) for row in df.select(*sorted(df.columns)).collect())


def files(work):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{work}/warehouse/*/*/*.parquet")}


def test_nightly_report_counts_changed_keys(spark, tmp_dir):
    root = data("odd")
    report = jobs.nightly_refresh(spark, root, tmp_dir).collect()
    before = jobs.upsert_revisions(spark, root).select("timestamp", "signal", "region", F.col("value").alias("old"))
    after = jobs.market_incremental_upsert(spark, root).join(before, ["timestamp", "signal", "region"], "left")
    known = {(r.timestamp, r.signal, r.region) for r in before.collect()}
    expected: dict = {}
    for r in after.collect():
        n = expected.setdefault((r.region, r.timestamp.date()), [0, 0])
        n[0] += (r.timestamp, r.signal, r.region) not in known or r.value != r.old
        n[1] += 1
    assert {(r.region, r.day): [r.changed_keys, r.keys] for r in report if r.dataset == "market"} == {
        k: n for k, n in expected.items() if n[0]}


def test_shuffle_files_go_once_a_table_is_stored(spark, tmp_dir):
    session.configure(spark)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*")}

    before = shuffled()
    spark.range(1000).repartition("id").write.parquet(f"{tmp_dir}/rows")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
