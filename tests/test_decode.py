"""Payload decoding: index lists, weekly series and weather responses."""

from __future__ import annotations

import datetime as dt
import json

from gridlake import schemas
from gridlake.operators import decode

T0 = dt.datetime(2024, 1, 1)


def _indexes(spark, bodies):
    rows = [(i, 4067, "DE", "hour", T0 + dt.timedelta(hours=i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CHUNK_INDEXES)


def _chunks(spark, bodies):
    rows = [(i, 4067, "DE", "hour", 1704063600000, T0 + dt.timedelta(hours=i), status, body, None)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.MARKET_CHUNKS)


def test_chunk_index_scan_lists_each_start(spark):
    # Summer weeks start on Sunday at 22:00 UTC; the list is not in order.
    weeks = [dt.datetime(2023, 7, 9, 22), dt.datetime(2023, 6, 25, 22), dt.datetime(2023, 7, 2, 22)]
    listed = [int(w.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for w in weeks]
    df = _indexes(spark, [(200, json.dumps({"timestamps": listed})), (200, "{}"),
                          (404, None), (200, "not json"), (200, '{"timestamps": []}')])
    rows = decode.chunk_index_scan(df).orderBy("chunk_ms").collect()
    assert [r.chunk_ms for r in rows] == sorted(listed) and [r.chunk_start for r in rows] == sorted(weeks)


def test_series_decode_tolerates_bad_cells(spark):
    # Made-up payload cells: numbers, numeric text, junk text, NaN and null.
    body = json.dumps({"series": [[1704067200000, -31.75], [1704070800000, "12.5"], [1704074400000, "x"],
                                  [1704078000000, "NaN"], [1704081600000, None], [1704085200000, "-"],
                                  [1704088800000, 7]]})
    df = _chunks(spark, [(200, body), (200, "{}"), (500, None), (200, '{"series": []}')])
    rows = decode.series_decode(df).orderBy("timestamp").collect()
    assert [r.value for r in rows] == [-31.75, 12.5, None, None, None, None, 7.0]
    assert rows[0].timestamp == dt.datetime(2024, 1, 1, 0) and rows[1].timestamp == dt.datetime(2024, 1, 1, 1)


def _responses(spark, bodies):
    rows = [(i, "wind_site_1", "archive", dt.date(2024, 1, 10), dt.date(2024, 1, 10),
             T0 + dt.timedelta(hours=i), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


WEATHER_BODY = {
    # A different value in every hour and variable, so that a value in the wrong place shows.
    "hourly": {"time": ["2023-07-04T21:00", "2023-07-04T22:00", "2023-07-04T23:00"],
               "wind_speed_100m": [31.5, 28.25, 17.75], "wind_direction_100m": [241.0, 255.0, 302.0],
               "shortwave_radiation": [88.5, 12.25, 1.5], "cloud_cover": [63.0, 71.0, 94.0],
               "temperature_2m": [23.5, 21.25, -2.5]},
    "hourly_units": {"time": "iso8601", "wind_speed_100m": "km/h", "wind_direction_100m": "°",
                     "shortwave_radiation": "W/m²", "cloud_cover": "%", "temperature_2m": "°C"},
}


def test_weather_decode_zips_parallel_arrays(spark):
    df = _responses(spark, [(200, json.dumps(WEATHER_BODY)), (500, None), (200, '{"hourly_units": {}}')])
    rows = decode.weather_decode(df).collect()
    hours = [dt.datetime.fromisoformat(t) for t in WEATHER_BODY["hourly"]["time"]]
    want = {(hour, name): value for name, values in WEATHER_BODY["hourly"].items() if name != "time"
            for hour, value in zip(hours, values)}
    assert len(rows) == 15 and {(r.timestamp, r.signal_type): r.value for r in rows} == want
    units = {r.signal_type: r.unit for r in rows}
    assert units["wind_direction_100m"] == "°" and units["shortwave_radiation"] == "W/m²"


def test_weather_decode_keeps_unknown_variable_without_unit(spark):
    body = {"hourly": {"time": ["2024-01-10T00:00"], "extra_var": ["7"], "cloud_cover": [None]},
            "hourly_units": {"cloud_cover": "%"}}
    rows = {r.signal_type: r for r in decode.weather_decode(_responses(spark, [(200, json.dumps(body))])).collect()}
    assert rows["extra_var"].value == 7.0 and rows["extra_var"].unit is None
    assert rows["cloud_cover"].value is None and rows["cloud_cover"].unit == "%"
