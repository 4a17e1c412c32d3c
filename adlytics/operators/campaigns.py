"""What campaigns reach: people, shared audiences, prices and the tags that go with clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.operators.lookup import sized_broadcast
from adlytics.schema import DEVICE_ID_COLUMNS
from adlytics.sources.snapshots import ensure_checkpoint_dir


def graph_id(user_id: Column) -> Column:
    """The identity graph's name for a primary user ID: the same value under the short prefix, else NULL."""
    return F.coalesce(
        *(
            F.when(user_id.startswith(long), F.concat(F.lit(short), F.substr(user_id, F.lit(len(long) + 1))))
            for _, long, short in DEVICE_ID_COLUMNS
        )
    )


def campaign_reach(impressions: DataFrame, components: DataFrame) -> DataFrame:
    """Impressions, user IDs and people per campaign, and the most that one person saw.

    ``components`` is ``(id, component)`` of the identity graph; IDs of one
    component are one person.  A user ID outside the graph is a person of its
    own.  Impressions are summed per campaign and user before the join.
    """
    seen = impressions.groupBy("campaign", "user_id").agg(F.count("*").alias("n")).withColumn("id", graph_id(F.col("user_id")))
    person = F.when(
        F.col("user_id").isNotNull(),
        F.when(F.col("component").isNotNull(), F.concat(F.lit("component "), "component")).otherwise(F.concat(F.lit("user "), "user_id")),
    )
    people = seen.join(components, "id", "left").groupBy("campaign", person.alias("person")).agg(
        F.sum("n").alias("n"), F.count("user_id").alias("users")
    )
    return people.groupBy("campaign").agg(
        F.sum("n").alias("impressions"), F.sum("users").alias("user_ids"), F.count("person").alias("people"),
        F.coalesce(F.max(F.when(F.col("person").isNotNull(), F.col("n"))), F.lit(0)).alias("max_per_person"),
    )


def campaign_overlap(impressions: DataFrame) -> DataFrame:
    """Users that every two campaigns both reached, and their share of all that either reached.

    Users are first counted by the set of campaigns they saw.  Pairs are then
    made once for each different set, however many users share it.
    """
    ensure_checkpoint_dir(impressions.sparkSession)
    sets = (
        impressions.where("user_id is not null").groupBy("user_id").agg(F.array_sort(F.collect_set("campaign")).alias("seen"))
        .groupBy("seen").agg(F.count("*").alias("n")).checkpoint()
    )
    users = sized_broadcast(sets.select(F.explode("seen").alias("campaign"), "n").groupBy("campaign").agg(F.sum("n").alias("users")))
    first = sets.select("n", "seen", F.posexplode("seen").alias("at", "campaign_a"))
    pairs = first.select("n", "campaign_a", F.explode(F.slice("seen", F.col("at") + 2, F.size("seen"))).alias("campaign_b"))
    both = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("users_both"))
    a, b = (users.select(F.col("campaign").alias(f"campaign_{k}"), F.col("users").alias(f"users_{k}")) for k in "ab")
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    return both.join(a, "campaign_a").join(b, "campaign_b").select(
        "campaign_a", "campaign_b", "users_a", "users_b", "users_both", (F.col("users_both") / either).alias("overlap")
    )


def price_ranges(impressions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile of prices per campaign, overall and by province.

    Every value is a price of its group.  Its rank is off by at most 1 /
    ``accuracy`` of the group, from sketches that each task merges before the
    shuffle.
    """
    priced = impressions.where(F.col("price").isNotNull() & ~F.isnan("price"))
    keys = [F.col("campaign"), F.col("provincename")]
    grouped = priced.groupingSets([keys, keys[:1]], *keys).agg(
        F.grouping("provincename").alias("whole"), F.count("*").alias("prices"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return grouped.select(
        "campaign", (F.col("whole") == 1).alias("whole_campaign"), "provincename", "prices",
        *(F.get("p", F.lit(k)).alias(name) for k, name in enumerate(("p50", "p90", "p99"))),
    )


def tag_click_lift(impressions: DataFrame, valid_clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Click rate of users with each tag, relative to all profiled users the campaign was shown to.

    Impressions are summed per user and campaign before they meet the user's
    tags.  Each user also carries one NULL tag, which gives the campaign's totals.
    """
    ensure_checkpoint_dir(impressions.sparkSession)
    clicked = valid_clicks.select("imp_id").distinct().withColumn("clicked", F.lit(1))
    seen = impressions.where("user_id is not null").select("imp_id", "user_id", "campaign").join(clicked, "imp_id", "left").groupBy("user_id", "campaign").agg(
        F.count("*").alias("impressions"), F.count("clicked").alias("clicked_impressions")
    )
    tags = profiles.groupBy("user_id").agg(F.collect_set("tag").alias("tags")).select(
        "user_id", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag")
    )
    sums = seen.join(tags, "user_id").groupBy("campaign", "tag").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked_impressions").alias("clicked_impressions")
    ).checkpoint()
    total = sized_broadcast(
        sums.where("tag is null").select("campaign", (F.col("clicked_impressions") / F.col("impressions")).alias("rate"))
    )
    rate = F.col("clicked_impressions") / F.col("impressions")
    return sums.where("tag is not null").join(total, "campaign").select(
        "campaign", "tag", "impressions", "clicked_impressions", F.when(F.col("rate") > 0, rate / F.col("rate")).alias("lift")
    )
