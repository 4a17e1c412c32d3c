"""Loaders for the tab-separated lookup files.

Each loader takes the file as ``(line_no, value)`` rows, where ``line_no``
orders the lines (see :func:`adlytics.sources.tables.read_numbered_lines`
for reading raw files).  "The last line wins" is a ``max_by`` on that
order inside an aggregation, so the loaders never depend on row order and
never pass the file through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import split_all


def _app_dict_entries(lines: DataFrame) -> DataFrame:
    fields = split_all(F.col("value"), "\t")
    return (
        lines.select("line_no", fields.alias("f"))
        .where(F.size("f") >= 5)
        .select("line_no", F.get("f", 4).alias("appid"), F.get("f", 1).alias("appname"))
    )


def app_dict_load(lines: DataFrame) -> DataFrame:
    """App dictionary: field 4 (the app ID) maps to field 1 (the app name).

    Lines with fewer than five tab-separated fields are ignored.  Both
    fields are kept untrimmed, so a trailing carriage return or space is
    part of the value, and an empty name is a valid name.  Output
    ``(appid, appname)``, one row per app ID.
    """
    entries = _app_dict_entries(lines)
    return entries.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """App IDs found on two or more usable dictionary lines, with the winner.

    Output ``(appid, lines, distinct_names, winning_name)``.
    """
    entries = _app_dict_entries(lines)
    return (
        entries.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("appname").alias("distinct_names"),
            F.max_by("appname", "line_no").alias("winning_name"),
        )
        .where(F.col("lines") >= 2)
    )


def device_dict_load(lines: DataFrame) -> DataFrame:
    """Device code dictionary: field 0 (the key) maps to field 1 (the code).

    Lines with fewer than two fields are ignored; keys and codes are exact
    and case-sensitive.  Output ``(key, code)``, one row per key.
    """
    fields = split_all(F.col("value"), "\t")
    return (
        lines.select("line_no", fields.alias("f"))
        .where(F.size("f") >= 2)
        .select("line_no", F.get("f", 0).alias("key"), F.get("f", 1).alias("code"))
        .groupBy("key")
        .agg(F.max_by("code", "line_no").alias("code"))
    )


def stopwords_load(lines: DataFrame) -> DataFrame:
    """Stop words: the first tab-separated field of each line, distinct.

    Words are untrimmed and case-sensitive; an empty line gives the empty word.
    """
    return lines.select(F.substring_index("value", "\t", 1).alias("word")).distinct()
