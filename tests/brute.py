"""Plain-Python versions of the payload queries, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def number(cell):
    """A JSON number, or text holding a finite decimal number; else None."""
    if cell is None or isinstance(cell, bool):
        return None
    if isinstance(cell, (int, float)):
        x = float(cell)
    elif isinstance(cell, str) and DECIMAL.match(cell.strip()):
        x = float(cell.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def loads(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def ms_to_ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def series_rows(chunks):
    out = []
    for c in chunks:
        j = loads(c["body"]) if c["http_status"] == 200 else None
        if not isinstance(j, dict) or not isinstance(j.get("series"), list):
            continue
        for pair in j["series"]:
            out.append((c["chunk_id"], c["signal_id"], c["region"], c["fetched_at"], ms_to_ts(int(pair[0])),
                        number(pair[1] if len(pair) > 1 else None)))
    return out


def weather_rows(responses):
    out = []
    for r in responses:
        j = loads(r["body"]) if r["http_status"] == 200 else None
        if not isinstance(j, dict) or not isinstance(j.get("hourly"), dict) or not isinstance(j.get("hourly_units"), dict):
            continue
        hourly, units = j["hourly"], j["hourly_units"]
        times = hourly.get("time") or []
        for var, values in hourly.items():
            if var == "time":
                continue
            for i, t in enumerate(times):
                ts = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M").replace(tzinfo=UTC)
                v = number(values[i]) if values is not None and i < len(values) else None
                out.append(dict(response_id=r["response_id"], location=r["location"], endpoint=r["endpoint"],
                                requested_at=r["requested_at"], timestamp=ts, signal_type=var, value=v,
                                unit=units.get(var)))
    return out


def stitch(rows):
    best = {}
    for r in rows:
        key = (r["timestamp"], r["location"], r["signal_type"])
        rank = (r["value"] is None, r["endpoint"] != "archive", -r["requested_at"].timestamp(), -r["response_id"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return [(k[0], k[1], k[2], r["value"], r["unit"], r["endpoint"]) for k, (_, r) in best.items()]


def latest_index(indexes):
    latest = {}
    for r in indexes:
        j = loads(r["body"]) if r["http_status"] == 200 else None
        if not isinstance(j, dict) or not j.get("timestamps"):
            continue
        key = (r["signal_id"], r["region"])
        order = (r["fetched_at"], r["index_id"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, sorted(set(int(x) for x in j["timestamps"])))
    return {k: v for k, (_, v) in latest.items()}


def chunk_select(indexes, start_ms: int, end_ms: int):
    out = []
    for (sid, region), starts in latest_index(indexes).items():
        before = [s for s in starts if s <= start_ms]
        first = before[-1] if before else starts[0]
        out += [(sid, region, s) for s in starts if first <= s <= end_ms]
    return out


def range_load(chunks, indexes, catalog, start: dt.datetime, end: dt.datetime):
    s_ms, e_ms = int(start.timestamp() * 1000), int(end.timestamp() * 1000)
    chosen = set(chunk_select(indexes, s_ms, e_ms))
    best = {}
    for c in chunks:
        j = loads(c["body"]) if c["http_status"] == 200 else None
        if not isinstance(j, dict) or not j.get("series"):
            continue
        key = (c["signal_id"], c["region"], c["chunk_ms"])
        if key in chosen and (key not in best or (c["fetched_at"], c["chunk_id"]) > best[key][0]):
            best[key] = ((c["fetched_at"], c["chunk_id"]), j["series"])
    names = {r["signal_id"]: (r["signal"], r["unit"]) for r in catalog}
    out = []
    for (sid, region, _), (_, series) in best.items():
        if sid not in names:
            continue
        for pair in series:
            ts = ms_to_ts(int(pair[0]))
            if start <= ts <= end:
                out.append((ts, number(pair[1] if len(pair) > 1 else None), names[sid][0], names[sid][1], region))
    return out
