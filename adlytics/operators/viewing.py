"""How users see tracked impressions over time: viewing sessions and frequency caps.

A placeholder user ID can hold a large share of all impressions.  Time is
therefore cut into blocks first, and no step sorts all rows of one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.times import HOUR, micros_of


def viewing_sessions(impressions: DataFrame, valid_clicks: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """One row per user and session, which ends once ``gap_minutes`` have passed without an impression.

    Impressions are first joined to stretches within each hour; the second
    pass joins a user's stretches across hours.
    """
    gap = int(gap_minutes * 60_000_000)
    clicks = valid_clicks.groupBy("imp_id").agg(F.count("*").alias("clicks"))
    seen = impressions.where("user_id is not null").select(
        "user_id", "imp_id", "imp_time", "campaign", "price", micros_of(F.col("imp_time")).alias("at")
    )
    seen = seen.withColumn("hour", F.floor(F.col("at") / HOUR)).join(clicks, "imp_id", "left")
    stretches = _numbered(seen, ["user_id", "hour"], "at", "at", gap).groupBy("user_id", "hour", "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.min("imp_time").alias("session_start"), F.max("imp_time").alias("session_end"),
        F.count("*").alias("impressions"), F.collect_set("campaign").alias("campaigns"),
        F.sum("clicks").alias("clicks"), F.sum("price").alias("price"),
    )
    return _numbered(stretches, ["user_id"], "first", "last", gap).groupBy("user_id", "part").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("impressions").alias("impressions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("bigint").alias("campaigns"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        (F.coalesce(F.sum("price"), F.lit(0.0)) / 1000).alias("spend"),
    ).drop("part")


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """``rows`` with the number of their ``part``: a new one begins where ``gap`` has passed since the row before."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    fresh = F.col(start) - F.lag(end).over(order) >= gap
    return rows.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn(
        "part", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def over_frequency_cap(impressions: DataFrame, cap: int = 3, period_hours: float = 24) -> DataFrame:
    """Users who saw a campaign more than ``cap`` times within ``period_hours``, and what the surplus cost.

    Pairs of user and campaign with too few impressions leave before any
    sorting.  The rest is cut into blocks as long as the period; each block
    also gets the rows of the one before it, which is as far back as any of
    its ranks can look.
    """
    period = int(period_hours * HOUR)
    pair = ["campaign", "user_id"]
    named = impressions.where("user_id is not null").select(*pair, "imp_id", "imp_time", "price")
    often = named.groupBy(*pair).agg(F.count("*").alias("impressions")).where(F.col("impressions") > cap)
    rows = named.withColumn("at", micros_of(F.col("imp_time"))).join(often, pair)
    block = F.floor(F.col("at") / period)

    def copy(number: Column, own: bool) -> Column:
        return F.struct(number.alias("block"), F.lit(own).alias("own"))

    rows = rows.withColumn("copy", F.explode(F.array(copy(block, True), copy(block + 1, False))))
    part = Window.partitionBy(*pair, "copy.block")
    place = F.row_number().over(part.orderBy("at", "imp_id"))
    expired = F.count("*").over(part.orderBy("at").rangeBetween(Window.unboundedPreceding, -period))
    ranked = rows.withColumn("rank", place - expired).where("copy.own")
    surplus = F.col("rank") > cap
    return ranked.groupBy(*pair).agg(
        F.max("impressions").alias("impressions"), F.count_if(surplus).alias("surplus"),
        F.max("rank").cast("bigint").alias("peak"), F.min(F.when(surplus, F.col("imp_time"))).alias("first_surplus"),
        (F.coalesce(F.sum(F.when(surplus, F.col("price"))), F.lit(0.0)) / 1000).alias("surplus_spend"),
    ).where("surplus > 0")
