"""Revisions by age, versions of values and forecast weather, on small built rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from gridlake import jobs
from gridlake.operators import decode, history
from gridlake.sources.tables import read_table
from tests.conftest import data

HOUR = dt.datetime(2024, 1, 15, 10)
CATALOG = [(1, "SOLAR"), (2, "HYDROPOWER")]


def decoded(spark, rows):
    return spark.createDataFrame(rows, "chunk_id long, signal_id long, region string, fetched_at timestamp, "
                                       "timestamp timestamp, value double")


def after(hours):
    return HOUR + dt.timedelta(hours=hours)


def test_three_fetches_of_one_hour(spark):
    rows = decoded(spark, [
        (1, 1, "A", after(1), HOUR, 5.0), (1, 1, "A", after(1), HOUR, 4.0),   # one fetch repeats the hour
        (2, 1, "A", after(30), HOUR, 7.0), (3, 1, "A", after(60), HOUR, 7.0),
        (4, 1, "A", after(90), HOUR, None), (5, 9, "A", after(1), HOUR, 1.0), (6, 9, "A", after(2), HOUR, 2.0)])
    names = spark.createDataFrame(CATALOG, "signal_id long, signal string")
    assert sorted(tuple(r) for r in history.revision_profile(rows, names).collect()) == [
        ("SOLAR", 0, 1, 1, 2.0), ("SOLAR", 1, 1, 0, 0.0)]
    versions = history.value_versions(rows, names).orderBy("signal_id", "known_from").collect()
    assert [tuple(r)[1:2] + tuple(r)[4:] for r in versions] == [
        ("SOLAR", 5.0, after(1), after(30), 1), ("SOLAR", 7.0, after(30), None, 2),
        (None, 1.0, after(1), after(2), 1), (None, 2.0, after(2), None, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_and_revisions_match_plain_versions(spark, folder):
    names = {r.signal_id: r.signal for r in read_table(spark, data(folder), "signal_catalog").collect()}
    fetches: dict = defaultdict(dict)
    for r in decode.series_decode(read_table(spark, data(folder), "market_chunks")).where("value IS NOT NULL").collect():
        own = fetches[r.signal_id, r.region, r.timestamp]
        own[r.fetched_at, r.chunk_id] = max(r.value, own.get((r.fetched_at, r.chunk_id), r.value))
    profile, versions = defaultdict(list), {}
    for (signal, region, hour), own in fetches.items():
        final = own[max(own)]
        for fetch in sorted(own)[:-1]:
            if signal in names:
                profile[names[signal], (fetch[0] - hour) // dt.timedelta(days=1)].append(abs(final - own[fetch]))
        last = None
        for at, value in sorted({at: own[at, chunk] for at, chunk in sorted(own)}.items()):
            if last is None or versions[last][0] != value:
                if last:
                    versions[last][1] = at
                last = (signal, region, hour, at)
                versions[last] = [value, None, 0]
            versions[last][2] += 1
    found = {(r.signal, r.age_days): r for r in jobs.revision_profile(spark, data(folder)).collect()}
    assert set(found) == set(profile)
    for key, changes in profile.items():
        assert (found[key].n_values, found[key].n_changed) == (len(changes), sum(c > 0 for c in changes))
        assert math.isclose(found[key].mean_abs_change, sum(changes) / len(changes), rel_tol=1e-9)
    assert {(r.signal_id, r.region, r.timestamp, r.known_from): [r.value, r.known_until, r.n_fetches]
            for r in jobs.value_versions(spark, data(folder)).collect()} == versions


def test_forecast_direction_goes_the_short_way_round(spark):
    def row(response, endpoint, asked, value, signal="wind_direction_100m"):
        return (response, "site", endpoint, asked, signal, HOUR, value)
    rows = spark.createDataFrame([
        row(1, "archive", after(200), 90.0), row(2, "archive", after(300), 350.0),     # the later response counts
        row(3, "forecast", after(-3), 10.0), row(4, "forecast", after(-3), 330.0), row(5, "forecast", after(0.5), 170.0),
        row(6, "forecast", after(1), None), row(7, "forecast", after(1), 5.0, "temperature_2m"),
    ], "response_id long, location string, endpoint string, requested_at timestamp, signal_type string, "
       "timestamp timestamp, value double")
    found = {r.lead_hours: tuple(r)[2:] for r in history.weather_forecast_skill(rows).collect()}
    assert found == {3: (2, 20.0, 20.0, 0.0), -1: (1, 180.0, 180.0, 180.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_errors_match_a_plain_version(spark, folder):
    rows = [r for r in decode.weather_rows(read_table(spark, data(folder), "weather_responses")).collect() if r.value is not None]
    archive: dict = {}
    for r in rows:
        if r.endpoint == "archive":
            key = (r.location, r.signal_type, r.timestamp)
            archive[key] = max(archive.get(key, (dt.datetime.min,)), (r.requested_at, r.response_id, r.value))
    errors = defaultdict(list)
    for r in rows:
        known = archive.get((r.location, r.signal_type, r.timestamp))
        if r.endpoint == "forecast" and known:
            error = r.value - known[2]
            if r.signal_type == "wind_direction_100m":
                error = error - 360 if error > 180 else error + 360 if error <= -180 else error
            errors[r.signal_type, (r.timestamp - r.requested_at) // dt.timedelta(hours=1)].append(error)
    found = {(r.signal_type, r.lead_hours): r for r in jobs.weather_forecast_skill(spark, data(folder)).collect()}
    assert set(found) == set(errors)
    for key, own in errors.items():
        r = found[key]
        want = (len(own), sum(map(abs, own)) / len(own), math.sqrt(sum(e * e for e in own) / len(own)), sum(own) / len(own))
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(tuple(r)[2:], want))


def test_forecast_skill_shuffles_the_archive_by_hour(spark):
    plan = jobs.weather_forecast_skill(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
