"""Joining a lookup table whose size is only known at run time.

Dictionaries (app names, device codes, stop words) are usually small, but
they are files that can grow.  A lookup is broadcast only after a bounded
row count proves it small; beyond the bound the join is left to the planner
(sort-merge join with AQE), so nothing unbounded is ever shipped to every
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_ROWS_CONF = "spark.adlytics.broadcast.maxRows"
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_HOT_MIN_ROWS = 100_000


def broadcast_max_rows(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(raw) if raw else DEFAULT_BROADCAST_MAX_ROWS


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is.

    The check runs ``df`` until ``max_rows + 1`` rows are found; an aggregate
    is computed as a whole for that.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    row_key: str,
    lookup_key: str,
    how: str = "left",
    max_rows: int | None = None,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot_min_rows: int = DEFAULT_HOT_MIN_ROWS,
) -> DataFrame:
    """Join ``rows`` to a lookup holding at most one row per key.

    A lookup proven small is broadcast.  Otherwise the join is split: keys
    that carry more than ``max(hot_min_rows, rows / max_hot_keys)`` rows (so
    at most ``max_hot_keys`` of them) are joined against a broadcast of just
    their lookup entries, and all other rows go through a sort-merge join.
    A key holding a large share of the rows therefore never lands in one
    join task.  ``how`` is any join type that keeps ``rows`` as the left side
    (``inner``, ``left``, ``left_semi``, ``left_anti``).
    """
    limit = broadcast_max_rows(lookup) if max_rows is None else max_rows
    if lookup.limit(limit + 1).count() <= limit:
        small = F.broadcast(lookup)
        return rows.join(small, rows[row_key] == small[lookup_key], how)
    threshold = max(hot_min_rows, -(-rows.count() // max_hot_keys))
    hot_keys = F.broadcast(
        rows.groupBy(row_key)
        .count()
        .where(F.col("count") > threshold)
        .select(F.col(row_key).alias("_hot_key"))
    )
    hot_lookup = F.broadcast(lookup.join(hot_keys, lookup[lookup_key] == hot_keys["_hot_key"], "left_semi"))
    hot_rows = rows.join(hot_keys, rows[row_key] == hot_keys["_hot_key"], "left_semi")
    cold_rows = rows.join(hot_keys, rows[row_key] == hot_keys["_hot_key"], "left_anti")
    hot_part = hot_rows.join(hot_lookup, hot_rows[row_key] == hot_lookup[lookup_key], how)
    cold_part = cold_rows.join(lookup, cold_rows[row_key] == lookup[lookup_key], how)
    return hot_part.unionByName(cold_part)
