"""Row comparison between Spark results and DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "user_ratings", "movie_catalog", "member_profiles", "genre_picks", "member_vectors",
    "movie_vectors", "served_lists", "age_limits", "api_requests", "viewing_history",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(value, places: int = 6):
    """A value made comparable across engines: rounded floats, UTC instants, plain containers."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isinf(f):
            return f
        return round(f, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def _sort_key(row) -> str:
    return repr(norm(row, 4))


def spark_rows(df) -> list:
    return sorted((tuple(norm(v, 12) for v in row) for row in df.collect()), key=_sort_key)


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(f"SELECT {', '.join(f'\"{c}\"' for c in columns)} FROM ({sql}) q")
    return sorted((tuple(norm(v, 12) for v in row) for row in rel.fetchall()), key=_sort_key)


def close(a, b, tol: float = 1e-9) -> bool:
    """Equal, with floats compared to a relative and absolute tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list, expected: list) -> None:
    assert len(actual) == len(expected)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert close(a, e), f"row {i}: {a} != {e}"
