"""Streaming jobs over a data folder: each processes the whole table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.plans import inputs
from adlytics.sources import tables
from adlytics.streaming import jobs


def stream_kpi_region_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed region KPIs kept current over the log as a stream."""
    return jobs.stream_kpi_region_billed(spark, jobs.log_events_path(data_dir))


def stream_hourly_kpi_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly billed KPIs over the log stream, with a lateness limit."""
    return jobs.stream_hourly_kpi_late(spark, jobs.log_events_path(data_dir))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User profiles accumulated from the log stream."""
    return jobs.stream_user_profiles(
        spark,
        jobs.log_events_path(data_dir),
        inputs.app_dict(spark, data_dir),
        inputs.stopwords(spark, data_dir),
    )


def stream_poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running POI category counts over the geocoder stream."""
    counts, _ = jobs.stream_poi_type_counts(spark, jobs.geocode_lines_path(data_dir))
    return counts


def stream_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity components maintained over the log stream."""
    return jobs.stream_identity_components(spark, jobs.log_events_path(data_dir))


def stream_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click rates per campaign from the streams of impressions and clicks."""
    return jobs.stream_click_rate(
        spark, tables.table_path(data_dir, tables.AD_IMPRESSIONS), tables.table_path(data_dir, tables.AD_CLICKS)
    )
