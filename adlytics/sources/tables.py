"""Reading the project's tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AD_EVENTS = "ad_events"
AD_LOG_LINES = "ad_log_lines"
APP_DICT_LINES = "app_dict_lines"
DEVICE_DICT_LINES = "device_dict_lines"
STOP_WORD_LINES = "stop_word_lines"
GEOCODE_RESPONSES = "geocode_responses"
PROFILE_STORE = "profile_store"
PUBLISHED_APPS = "published_apps"
GRAPH_VERTICES = "graph_vertices"
GRAPH_EDGES = "graph_edges"
AD_IMPRESSIONS = "ad_impressions"
AD_CLICKS = "ad_clicks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def log_scan(spark: SparkSession, path: str, view: str | None = "ad") -> DataFrame:
    """Read the typed ad log and, if asked, expose it to SQL under ``view``."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file (or folder of files) as ``(line_no, value)``.

    ``line_no`` orders lines as they appear: by file, then by position in
    the file.  It is a struct, which sorts field by field, so it works with
    ``max_by`` for "the last line wins" without collecting anything.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_no"),
        "value",
    )
