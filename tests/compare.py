"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "ad_events",
    "ad_log_lines",
    "app_dict_lines",
    "device_dict_lines",
    "stop_word_lines",
    "geocode_responses",
    "profile_store",
    "published_apps",
    "graph_vertices",
    "graph_edges",
    "ad_impressions",
    "ad_clicks",
    "documents",
    "labels",
    "benchmark",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, order-free normal form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, float):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(norm(v) for v in r))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when the multisets match; otherwise a short description."""
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa == sb:
        return ""
    from collections import Counter

    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in reference: {only_b}"
