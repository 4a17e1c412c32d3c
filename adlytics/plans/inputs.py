"""Loading the inputs of a job from a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.sources import dictionaries, tables


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.AD_EVENTS)


def app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.app_dict_load(tables.load_table(spark, data_dir, tables.APP_DICT_LINES))


def device_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.device_dict_load(tables.load_table(spark, data_dir, tables.DEVICE_DICT_LINES))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.stopwords_load(tables.load_table(spark, data_dir, tables.STOP_WORD_LINES))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.AD_LOG_LINES)


def geocode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.GEOCODE_RESPONSES)


def profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.PROFILE_STORE)


def published_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.PUBLISHED_APPS)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.GRAPH_VERTICES)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.GRAPH_EDGES)


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.AD_IMPRESSIONS)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, tables.AD_CLICKS)
