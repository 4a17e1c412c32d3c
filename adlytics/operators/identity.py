"""Identity resolution: merging profiles across device IDs seen together.

Each event lists its non-blank device IDs in priority order with short
prefixes (``IM: 8612…``).  The IDs of one event are linked by a star from
the first ID; connected components over those links are the merged
identities, labelled by their smallest ID.  ID strings are used as they
are (no hashing), so unrelated users can only merge through a real shared
ID.  Placeholder IDs that link many users are kept, as the data says; use
:func:`identity_hub_ids` to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.ids import all_device_ids
from adlytics.operators.components import DEFAULT_MAX_ROUNDS, connected_components
from adlytics.operators.lookup import sized_broadcast
from adlytics.operators.tags import event_tags


def all_user_ids(log: DataFrame) -> DataFrame:
    """``(sessionid, ids)``: every non-blank device ID of each event, in priority order."""
    return log.select("sessionid", all_device_ids().alias("ids"))


def all_device_ids_column():
    """The ``ids`` column expression of :func:`all_user_ids`."""
    return all_device_ids()


def _events_with_ids(log: DataFrame) -> DataFrame:
    return log.withColumn("ids", all_device_ids()).where(F.size("ids") > 0).withColumn(
        "first_id", F.get(F.col("ids"), 0)
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each event's first ID to each of its IDs, self-loop included."""
    ev = _events_with_ids(log)
    return ev.select(F.col("first_id").alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_vertices(
    log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, device_dict: DataFrame | None = None
) -> DataFrame:
    """``(id, tag, weight)``: an event's tags go to its first ID; every ID gets a
    weight-0 marker tag equal to itself, so each tag counts once per event."""
    ev = _events_with_ids(log)
    payload = event_tags(ev, app_dict, stopwords, device_dict, key_cols=["first_id"]).select(
        F.col("first_id").alias("id"), "tag", "weight"
    )
    markers = ev.select(F.explode("ids").alias("id")).select(
        "id", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight")
    )
    return (
        payload.unionByName(markers)
        .groupBy("id", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )


def identity_components(log: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every device ID of the log."""
    return connected_components(identity_edges(log), max_rounds=max_rounds)


def unified_profiles(
    vertices: DataFrame, components: DataFrame
) -> DataFrame:
    """Sum vertex payloads per component: ``(component, tag, weight)``.

    Vertices are already summed per ``(id, tag)`` before the join, so a
    heavy ID adds one row per distinct tag, not one per event.
    """
    return (
        vertices.join(components, "id")
        .groupBy("component", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )


def identity_merge(
    log: DataFrame,
    app_dict: DataFrame,
    stopwords: DataFrame,
    device_dict: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Merged profiles: tags of every event of a component, plus member markers."""
    vertices = identity_vertices(log, app_dict, stopwords, device_dict)
    components = identity_components(log, max_rounds)
    return unified_profiles(vertices, components)


def component_sizes(log: DataFrame, components: DataFrame) -> DataFrame:
    """``(component, members, events)`` per component.

    Events are counted through their first ID (all of an event's IDs share a
    component), pre-aggregated per ID before the join.
    """
    members = components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    per_id = _events_with_ids(log).groupBy("first_id").agg(F.count(F.lit(1)).alias("n"))
    events = (
        per_id.join(components, per_id["first_id"] == components["id"])
        .groupBy("component")
        .agg(F.sum("n").cast("bigint").alias("events"))
    )
    return members.join(events, "component", "left").select(
        "component",
        F.col("members").cast("bigint").alias("members"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
    )


def identity_hub_ids(log: DataFrame, min_neighbours: int = 50) -> DataFrame:
    """IDs that co-occur with at least ``min_neighbours`` distinct other IDs.

    An event holds at most 15 IDs, so the pairs of one event are bounded
    (at most 210); pairs are deduplicated with a partial aggregate before
    the neighbour count.
    """
    ev = _events_with_ids(log).select("ids")
    pairs = ev.select(F.explode("ids").alias("id"), "ids").select(
        "id", F.explode("ids").alias("other")
    ).where(F.col("id") != F.col("other"))
    neighbours = pairs.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    events = ev.select(F.explode("ids").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("events")
    )
    return (
        neighbours.where(F.col("neighbours") >= min_neighbours)
        .join(events, "id")
        .select(
            "id",
            F.col("neighbours").cast("bigint").alias("neighbours"),
            F.col("events").cast("bigint").alias("events"),
        )
    )


def profile_preview(
    log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, components: DataFrame, n: int = 20
) -> DataFrame:
    """Whole merged profiles of the ``n`` components with the smallest labels.

    The labels come from the ``(id, component)`` table, by a top-``n`` without
    a global sort.  Only events of their members are tagged: all IDs of an
    event share a component, so its first ID tells.
    """
    labels = components.select("component").distinct().orderBy("component").limit(n)
    members = components.join(F.broadcast(labels), "component", "left_semi").checkpoint()
    first = F.get(all_device_ids(), F.lit(0))
    theirs = log.withColumn("_first", first).join(
        sized_broadcast(members.select(F.col("id").alias("_first"))), "_first", "left_semi"
    )
    return unified_profiles(identity_vertices(theirs.drop("_first"), app_dict, stopwords), members)
