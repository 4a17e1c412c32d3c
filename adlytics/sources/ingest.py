"""Raw comma-separated ad-log text to the typed 85-column ad log.

A line is split on every comma with no quoting or trimming.  Lines with
fewer than 85 fields, and lines made only of commas, are rejected; extra
trailing fields are ignored.  String fields are taken as they are; a
numeric field that is not a valid number becomes 0 (see
:mod:`adlytics.functions.text` for the exact number rules).  The whole
ingest is one projection over the text, so it streams through the scan
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import (
    double_text_valid,
    int_text_valid,
    parse_double_or_zero,
    parse_int_or_zero,
    split_all,
)
from adlytics.schema import AD_LOG_FIELD_COUNT, AD_LOG_FIELDS, NUMERIC_FIELDS


def _fields(value: Column) -> Column:
    return split_all(value, ",")


def _kept(value: Column, fields: Column) -> Column:
    return (F.size(fields) >= AD_LOG_FIELD_COUNT) & ~value.rlike(r"\A,*\z")


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least 85 fields, each with all of its fields: ``(value, fields)``."""
    fields = _fields(F.col("value"))
    return lines.select("value", fields.alias("fields")).where(_kept(F.col("value"), F.col("fields")))


def dropped_log_lines(lines: DataFrame) -> DataFrame:
    """The lines ingest rejects, with their field counts: ``(value, n_fields)``."""
    fields = _fields(F.col("value"))
    return (
        lines.select("value", fields.alias("fields"))
        .where(~_kept(F.col("value"), F.col("fields")))
        .select("value", F.size("fields").cast("int").alias("n_fields"))
    )


def _typed_field(fields: Column, pos: int, kind: str) -> Column:
    raw = F.get(fields, pos)
    if kind == "int":
        return parse_int_or_zero(raw)
    if kind == "double":
        return parse_double_or_zero(raw)
    return raw


def ingest_ad_log(lines: DataFrame) -> DataFrame:
    """Typed ad log from raw lines: the first 85 fields, named and typed."""
    split = split_log_lines(lines)
    return split.select(
        *[
            _typed_field(F.col("fields"), pos, kind).alias(name)
            for pos, (name, kind) in enumerate(AD_LOG_FIELDS)
        ]
    )


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per numeric column, how many kept lines hold text that ingest turns into 0.

    One aggregation pass computes all 37 counts; the single result row is then
    unpivoted to ``(column_name, data_type, failures)``.
    """
    split = split_log_lines(lines)
    positions = {name: pos for pos, (name, _) in enumerate(AD_LOG_FIELDS)}
    aggs = []
    for name, kind in NUMERIC_FIELDS:
        raw = F.get(F.col("fields"), positions[name])
        valid = int_text_valid(raw) if kind == "int" else double_text_valid(raw)
        aggs.append(F.count_if(~valid).alias(name))
    totals = split.agg(*aggs)
    stacked = totals.unpivot(
        ids=[], values=[n for n, _ in NUMERIC_FIELDS], variableColumnName="column_name",
        valueColumnName="failures",
    )
    kinds = F.create_map(*[x for n, k in NUMERIC_FIELDS for x in (F.lit(n), F.lit(k))])
    return stacked.select(
        "column_name",
        kinds[F.col("column_name")].alias("data_type"),
        F.col("failures").cast("bigint").alias("failures"),
    )
