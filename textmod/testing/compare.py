"""Compare a Spark result with rows that DuckDB computes from the same Parquet tables.

Values are normalised before comparing: floats to 9 significant digits (NaN and null kept
apart), maps to sorted key/value lists, timestamps to UTC microseconds, dates to ISO strings.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame

TABLES = ["train_comments", "test_comments", "test_labels", "posts", "post_splits", "tweet_source",
          "scored_source", "annotations", "requests", "model_scores", "assignments", "label_map",
          "reviewer_actions", "chat_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when both row lists agree, else a short description of the first differences."""
    if len(left) != len(right):
        ls, rs = set(left), set(right)
        return (f"row counts differ: {len(left)} vs {len(right)}; only left: {list(ls - rs)[:limit]}; "
                f"only right: {list(rs - ls)[:limit]}")
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
