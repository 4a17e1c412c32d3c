"""Tracked clicks matched to the impressions they were made on.

A click is valid if its impression is known and was not shown after the click.
Every other click is set aside with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.times import HOUR, micros_of
from adlytics.sources.snapshots import ensure_checkpoint_dir

NO_ID, UNKNOWN, TOO_EARLY = "no impression id", "unknown impression", "click before impression"


def judged_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every click once: ``(click_id, click_time, imp_id, campaign, user_id, reason)``.

    ``reason`` is NULL for valid clicks.  ``campaign`` and ``user_id`` are
    those of the impression.  Clicks without an impression ID skip the join,
    so that they do not all meet in one task.
    """
    shown = impressions.select("imp_id", "imp_time", "campaign", "user_id")
    clicks = clicks.select("click_id", "click_time", "imp_id")
    matched = clicks.where("imp_id is not null").join(shown, "imp_id", "left")
    reason = F.when(F.col("imp_time").isNull(), UNKNOWN).when(F.col("click_time") < F.col("imp_time"), TOO_EARLY)
    unnamed = clicks.where("imp_id is null").select("click_id", "click_time", "imp_id", F.lit(NO_ID).alias("reason"))
    return matched.select("click_id", "click_time", "imp_id", "campaign", "user_id", reason.alias("reason")).unionByName(
        unnamed, allowMissingColumns=True
    )


def valid_clicks(judged: DataFrame) -> DataFrame:
    return judged.where("reason is null").drop("reason")


def rejected_clicks(judged: DataFrame) -> DataFrame:
    """The clicks set aside: ``(click_id, click_time, imp_id, reason)``."""
    return judged.where("reason is not null").select("click_id", "click_time", "imp_id", "reason")


def click_attribution(impressions: DataFrame, valid: DataFrame) -> DataFrame:
    """Impressions, clicks, click rate, spend and cost per click of each campaign."""
    shown = impressions.groupBy("campaign").agg(F.count("*").alias("impressions"), F.sum("price").alias("price"))
    clicked = (
        valid.groupBy("campaign", "imp_id").agg(F.count("*").alias("clicks"))
        .groupBy("campaign").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("clicked_impressions"))
    )
    both = shown.unionByName(clicked, allowMissingColumns=True).groupBy("campaign").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("impressions", "clicks", "clicked_impressions")),
        (F.coalesce(F.sum("price"), F.lit(0.0)) / 1000).alias("spend"),
    )
    return both.select(
        "campaign", "impressions", "clicks", "clicked_impressions",
        (F.col("clicked_impressions") / F.col("impressions")).alias("ctr"), "spend",
        F.when(F.col("clicked_impressions") > 0, F.col("spend") / F.col("clicked_impressions")).alias("cost_per_click"),
    )


def click_predecessors(impressions: DataFrame, valid: DataFrame) -> DataFrame:
    """For each valid click, the impression that its user had seen last before it, other than the clicked one.

    ``(click_id, campaign, previous_campaign, micros)``, the last two NULL
    without such an impression.  Of several at one time, the largest ``imp_id``
    counts.

    One sorted pass finds most predecessors within the click's own hour, so a
    user ID that a third of all devices share is split by hour.  The second
    pass sees only each hour's last impression and the clicks still open.
    """
    ensure_checkpoint_dir(impressions.sparkSession)
    seen = F.struct("at", "imp_id", "campaign")
    shown = impressions.where("user_id is not null").select("user_id", micros_of(F.col("imp_time")).alias("at"), "imp_id", "campaign")
    shown = shown.select("user_id", "at", seen.alias("seen"))
    clicks = valid.select("user_id", micros_of(F.col("click_time")).alias("at"), F.struct("click_id", "imp_id", "campaign").alias("click"))
    rows = shown.unionByName(clicks.where("user_id is not null"), allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("at") / HOUR)
    )

    # At equal times clicks come first: an impression must be earlier to count.
    order = [F.col("at"), F.col("seen").isNotNull(), F.col("seen.imp_id")]
    hour = Window.partitionBy("user_id", "hour").orderBy(*order)
    rows = (
        rows.withColumn("before", _latest("seen", hour))
        .withColumn("two", _latest(F.when(F.col("seen").isNotNull(), F.struct("seen", "before")), hour))
        .withColumn("ends_hour", F.lead("at").over(Window.partitionBy("user_id", "hour", F.col("seen").isNull()).orderBy(*order)).isNull())
        .withColumn("found", _other("two.seen", "two.before"))
        .where(F.col("click").isNotNull() | F.col("ends_hour"))
        .checkpoint()
    )
    found = rows.where("click is not null and found is not null")

    user = Window.partitionBy("user_id").orderBy(*order)
    open_rows = rows.where("click is null or found is null").withColumn("before", F.coalesce("before", _latest("seen", user)))
    carried = open_rows.withColumn("two", _latest(F.when(F.col("seen").isNotNull(), F.struct("seen", "before")), user))
    late = carried.where("click is not null").withColumn("found", _other("two.seen", "two.before"))
    unnamed = clicks.where("user_id is null").select("at", "click")
    out = found.select("at", "click", "found").unionByName(late.select("at", "click", "found")).unionByName(unnamed, allowMissingColumns=True)
    return out.select(
        "click.click_id", "click.campaign", F.col("found.campaign").alias("previous_campaign"), (F.col("at") - F.col("found.at")).alias("micros")
    )


def _latest(value, window):
    """The last value that is not NULL in the rows before this one."""
    value = F.col(value) if isinstance(value, str) else value
    return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _other(first: str, second: str):
    """The first of two impressions, unless it is the clicked one."""
    clicked = F.col("click.imp_id")
    return F.when(F.col(f"{first}.imp_id") != clicked, F.col(first)).when(F.col(f"{second}.imp_id") != clicked, F.col(second))


def click_paths(impressions: DataFrame, valid: DataFrame) -> DataFrame:
    """Clicks and mean seconds since the predecessor, by clicked and previous campaign."""
    return click_predecessors(impressions, valid).groupBy("campaign", "previous_campaign").agg(
        F.count("*").alias("clicks"), (F.avg("micros") / 1_000_000).alias("mean_seconds")
    )
