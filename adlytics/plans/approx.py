"""Approximate reach and frequency jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import approx
from adlytics.plans import inputs


def approx_user_reach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per resolved app name."""
    return approx.approx_user_reach_by_app(inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir))


def approx_user_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per province."""
    return approx.approx_user_reach_by_region(inputs.ad_log(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent keyword tokens with their counts."""
    return approx.top_keywords(inputs.ad_log(spark, data_dir), k)
