"""Builders for small hand-made ad-log inputs used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA


def make_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ad-log rows with every unspecified column set to '' or 0."""
    full = []
    for i, r in enumerate(rows):
        rec = []
        for name, kind in AD_LOG_FIELDS:
            if name in r:
                rec.append(r[name])
            elif name == "sessionid":
                rec.append(f"s{i}")
            else:
                rec.append("" if kind == "string" else (0 if kind == "int" else 0.0))
        full.append(tuple(rec))
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def numbered(spark: SparkSession, lines: list[str]) -> DataFrame:
    """``(line_no, value)`` rows from a list of text lines."""
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, value string")
