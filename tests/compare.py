"""Compare query results row by row with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from gridlake import schemas

UTC = dt.timezone.utc


def norm(v):
    """A comparable plain value: instants as naive UTC text, dates as text,
    NaN as None, numpy scalars as Python numbers."""
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, float(f"{float(v):.6g}")))
        else:
            out.append((3, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_sort_key)


def same_value(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(same_value(x, y) for x, y in zip(g, w)):
            problems.append(f"got {g}\n want {w}")
            if len(problems) >= limit:
                break
    return problems


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*schemas.TABLES, "price_forecasts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    picked = rel.select(*[f'"{c}"' for c in columns]) if cols != columns else rel
    return rows_of(picked.fetchall())


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())
