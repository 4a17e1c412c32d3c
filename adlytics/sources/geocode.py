"""Reverse-geocoder responses: JSON lines with a status and a list of POIs.

Lines are parsed once into Spark's semi-structured ``VARIANT`` type with
``try_parse_json``, which yields NULL for malformed text instead of failing
the job.  Loosely typed fields are read as text: ``status`` may be ``1`` or
``"1"``, and a ``businessarea`` written as an empty array reads as ``[]``.
Elements of ``regeocode.pois`` that are not JSON objects are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _status_is_one(doc: Column) -> Column:
    status = F.expr("try_variant_get(doc, '$.status', 'string')")
    as_int = F.when(status.rlike(r"\A[+-]?[0-9]+\z"), status.try_cast("int"))
    return F.coalesce(as_int == 1, F.lit(False))


def parse_responses(lines: DataFrame) -> DataFrame:
    """Every line with its parsed document: ``(value, doc, parsed, ok)``.

    ``parsed`` is false for text that is not valid JSON; ``ok`` marks a
    successful response (status 1).
    """
    parsed = lines.select("value", F.expr("try_parse_json(value)").alias("doc"))
    return parsed.select(
        "value",
        "doc",
        F.col("doc").isNotNull().alias("parsed"),
        _status_is_one(F.col("doc")).alias("ok"),
    )


def successful_responses(lines: DataFrame) -> DataFrame:
    """The successful responses with their parsed document: ``(value, doc)``."""
    return parse_responses(lines).where("ok").select("value", "doc")


def geocode_load(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with status 1, unchanged: ``(value)``.

    An object that repeats a key is ambiguous and counts as unparsable.
    """
    return successful_responses(lines).select("value")


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid JSON, for quarantine: ``(value)``."""
    return parse_responses(lines).where(~F.col("parsed")).select("value")


#: Whatever comes before the next number, strings as a whole, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'
#: A private character that marks numbers turned into strings, so that parsing leaves their digits alone.
_MARK = "\ue000"


def _as_written(text: Column) -> Column:
    """``text`` with marked numbers as they were."""
    inside = F.regexp_replace(text, f'"{_MARK}([^"]*)"', "$1")
    return F.regexp_replace(inside, f"^{_MARK}", "")


def poi_explode(responses: DataFrame, with_location: bool = False) -> DataFrame:
    """One row per POI object of each successful response: ``(businessarea, type)``.

    Accepts either raw successful lines ``(value)`` or the output of
    :func:`successful_responses`, which saves parsing the JSON twice.  Both
    fields come back as text: strings as they are, arrays and objects as
    compact JSON with their keys in order, numbers digit by digit, missing or
    null as NULL.  ``with_location`` adds the response's ``location``.
    """
    if "doc" not in responses.columns:
        responses = responses.select("value", F.expr("try_parse_json(value)").alias("doc"))
    marked = F.regexp_replace("value", _NEXT_NUMBER, f'$1"{_MARK}$2"')
    elements = F.arrays_zip(
        F.expr("try_variant_get(doc, '$.regeocode.pois', 'array<variant>')").alias("kind"),
        F.from_json(marked, "regeocode struct<pois: array<string>>")["regeocode"]["pois"].alias("text"),
    )
    location = F.expr("try_variant_get(doc, '$.regeocode.location', 'string')").alias("location")
    pois = responses.select(location, F.explode(elements).alias("poi")).where(F.startswith(F.to_json("poi.kind"), F.lit("{")))
    pois = pois.withColumn("poi", F.from_json("poi.text", "businessarea string, type string"))
    fields = [_as_written(F.col(f"poi.{c}")).alias(c) for c in ("businessarea", "type")]
    return pois.select(*fields, *(["location"] if with_location else []))
