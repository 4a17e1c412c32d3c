"""Point-of-interest counts over successful reverse-geocoding responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import not_blank, split_drop_trailing


def _usable_area(pois: DataFrame) -> DataFrame:
    area = F.col("businessarea")
    return pois.where(not_blank(area) & (area != "[]"))


def poi_area_counts(pois: DataFrame) -> DataFrame:
    """``(businessarea, ct)``: POIs per business area, skipping blank and ``[]``."""
    return _usable_area(pois).groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def _type_tokens(pois: DataFrame, *keep: str) -> DataFrame:
    return pois.where(F.col("type").isNotNull()).select(
        *keep, F.explode(split_drop_trailing(F.col("type"), ";")).alias("token")
    )


def poi_type_counts(pois: DataFrame) -> DataFrame:
    """``(type, ct)``: every ``;``-separated category token, whatever the area."""
    return (
        _type_tokens(pois)
        .groupBy(F.col("token").alias("type"))
        .agg(F.count(F.lit(1)).alias("ct"))
    )


def poi_area_type_counts(pois: DataFrame) -> DataFrame:
    """``(businessarea, type, ct)``: category tokens per usable business area."""
    return (
        _type_tokens(_usable_area(pois), "businessarea")
        .groupBy("businessarea", F.col("token").alias("type"))
        .agg(F.count(F.lit(1)).alias("ct"))
    )
