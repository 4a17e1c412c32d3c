"""Approximate reach and frequency reports.

Distinct users are estimated with Spark's HLL sketches, which stay almost exact
for small groups, hold a few kilobytes for large ones, and merge map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators.audits import keyword_token_counts
from adlytics.operators.tags import resolve_app_name, with_primary_user_id

# Base-2 logarithm of the sketch size: the relative error is about 0.8%.
SKETCH_SIZE = 14


def _users(log: DataFrame) -> DataFrame:
    return with_primary_user_id(log).where(F.col("user_id").isNotNull())


def approx_user_reach(users: DataFrame, key: str, lg_size: int = SKETCH_SIZE) -> DataFrame:
    return users.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).cast("double").alias("reach_estimate")
    )


def approx_user_reach_by_app(log: DataFrame, app_dict: DataFrame, lg_size: int = SKETCH_SIZE) -> DataFrame:
    """``(appname, reach_estimate)`` per resolved app name."""
    named = resolve_app_name(_users(log), app_dict).withColumnRenamed("appname", "logged_appname")
    return approx_user_reach(named.withColumnRenamed("resolved_appname", "appname"), "appname", lg_size)


def approx_user_reach_by_region(log: DataFrame, lg_size: int = SKETCH_SIZE) -> DataFrame:
    """``(provincename, reach_estimate)`` per province."""
    return approx_user_reach(_users(log), "provincename", lg_size)


def top_keywords(log: DataFrame, k: int = 100) -> DataFrame:
    """``(token, ct_estimate)``: the ``k`` most frequent keyword tokens.

    Token counts are exact (partially aggregated per task, so the shuffle
    carries one row per token and task); the top ``k`` is taken with a
    bounded top-k rather than a global sort.  Ties break on the token.
    """
    counts = keyword_token_counts(log)
    return (
        counts.orderBy(F.col("ct").desc(), F.col("token").asc())
        .limit(k)
        .select("token", F.col("ct").alias("ct_estimate"))
    )
