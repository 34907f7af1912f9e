"""The clean lake: counts, quarantine, and rewriting only the days that change."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from gridlake import jobs, schemas
from gridlake.operators import validation
from gridlake.sources import lake
from gridlake.sources.tables import read_table
from tests.conftest import data

T = dt.datetime(2024, 1, 15, 10)


def files(root):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/**/day=*/*.parquet", recursive=True)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_lake_holds_the_latest_valid_values(spark, tmp_dir, folder):
    root = data(folder)
    report = jobs.curated_lake_build(spark, root, tmp_dir).collect()
    assert all(r.rows_landed == r.rows_quarantined + r.rows_superseded + r.rows_kept for r in report)
    t = {name: read_table(spark, root, name) for name in schemas.TABLES}
    flagged = {"market": validation.flag_market_rows(t["market_readings"], t["signal_catalog"], t["market_areas"]),
               "weather": validation.flag_weather_rows(t["weather_readings"], t["weather_sites"])}
    for dataset, rows in flagged.items():
        name = "signal" if dataset == "market" else "signal_type"
        landed, bad, latest = Counter(), Counter(), {}
        for r in rows.collect():
            landed[r.region, r.timestamp.date()] += 1
            bad[r.region, r.timestamp.date()] += bool(r.reasons)
            if not r.reasons:  # a value before null, then the later batch, then the larger value
                rank = (r.value is not None, r.ingest_seq, r.value or 0.0)
                key = (r.timestamp, r.region, r[name])
                latest[key] = max(latest.get(key, ((False, -1), None)), (rank, r.value), key=lambda v: v[0])
        columns = {"market": "timestamp timestamp, value double, signal string, unit string, region string, loaded_at timestamp",
                   "weather": "timestamp timestamp, region string, signal_type string, value double, unit string"}[dataset]
        stored = lake.read_current(spark, f"{tmp_dir}/{dataset}", spark.createDataFrame([], columns).schema).collect()
        assert {(r.timestamp, r.region, r[name]): r.value for r in stored} == {k: v[1] for k, v in latest.items()}
        kept = Counter((r.region, r.timestamp.date()) for r in stored)
        assert {(r.region, r.day): (r.rows_landed, r.rows_quarantined, r.rows_kept) for r in report if r.dataset == dataset} \
            == {key: (n, bad[key], kept[key]) for key, n in landed.items()}
        assert spark.read.parquet(f"{tmp_dir}/{dataset}_quarantine").count() == sum(
            len(r.reasons) for r in rows.select("reasons").collect())
    before = files(tmp_dir)
    assert sorted(map(str, jobs.curated_lake_build(spark, root, tmp_dir).collect())) == sorted(map(str, report))
    assert files(tmp_dir) == before


def test_only_changed_days_are_rewritten(spark, tmp_dir):
    def rows(*values):
        return spark.createDataFrame([(T + dt.timedelta(days=d), v) for d, v in values], "timestamp timestamp, value double")
    root = f"{tmp_dir}/lake"
    first = rows((0, 1.0), (1, 2.0), (1, 2.0), (2, None))
    assert lake.write_changed_days(first, root).count() == 3
    before = files(root)
    assert lake.write_changed_days(first.repartition(3), root).count() == 0 and files(root) == before
    changed = lake.write_changed_days(rows((0, 1.0), (1, 2.0), (3, 5.0)), root)
    assert [(r.day.day, r.rows) for r in changed.orderBy("day").collect()] == [(16, 1), (17, 0), (18, 1)]
    assert {p for p, time in before.items() if files(root).get(p) == time} == {
        p for p in before if "day=15" in p or "day=17" in p}
    assert sorted(tuple(r) for r in lake.read_current(spark, root, first.schema).collect()) == [
        (T, 1.0), (T + dt.timedelta(days=1), 2.0), (T + dt.timedelta(days=3), 5.0)]
