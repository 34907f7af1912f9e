"""Calendar attributes and the HTTP retry policy."""

from __future__ import annotations

import datetime as dt
import io
import urllib.error

from gridlake.functions import calendar as cal
from gridlake.sources import http


def test_holidays_and_seasons(spark):
    df = cal.dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    rows = {r.date: r for r in df.collect()}
    assert len(rows) == 366
    names = {d: r.holiday_name for d, r in rows.items() if r.is_holiday}
    assert names[dt.date(2024, 3, 29)] == "Good Friday"
    assert names[dt.date(2024, 4, 1)] == "Easter Monday"
    assert names[dt.date(2024, 5, 9)] == "Ascension Day"
    assert names[dt.date(2024, 5, 20)] == "Whit Monday"
    assert len(names) == 9
    assert rows[dt.date(2024, 2, 29)].season == "winter" and rows[dt.date(2024, 3, 1)].season == "spring"
    assert rows[dt.date(2024, 1, 1)].iso_weekday == 1 and rows[dt.date(2024, 1, 7)].iso_weekday == 7
    assert cal.dim_date(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).count() == 0


def test_easter_dates(spark):
    years = [2019, 2024, 2025, 2038]
    got = spark.createDataFrame([(y,) for y in years], "y int").select(cal.easter_sunday("y").alias("e")).collect()
    assert [r.e for r in got] == [dt.date(2019, 4, 21), dt.date(2024, 3, 31), dt.date(2025, 4, 20),
                                  dt.date(2038, 4, 25)]


class _Resp(io.BytesIO):
    status = 200

    def getcode(self):
        return 200


def _opener(codes):
    calls = []

    def open_(url, timeout):
        calls.append(url)
        code = codes[len(calls) - 1]
        if code == 200:
            return _Resp(b'{"ok": 1}')
        raise urllib.error.HTTPError(url, code, "err", None, None)
    return open_, calls


def test_retries_429_then_503_then_ok():
    waits = []
    open_, calls = _opener([429, 503, 200])
    status, body, error = http.get("u", sleep=waits.append, opener=open_)
    assert (status, body, error) == (200, '{"ok": 1}', None)
    assert waits == [5.0, 2.0]


def test_404_fails_at_once_and_5xx_gives_up():
    waits = []
    open_, calls = _opener([404])
    assert http.get("u", sleep=waits.append, opener=open_)[0] == 404 and len(calls) == 1 and waits == []
    open_, calls = _opener([500, 500, 500])
    status, body, error = http.get("u", sleep=waits.append, opener=open_)
    assert status == 500 and body is None and len(calls) == 3 and waits == [1.0, 2.0]
