"""A property graph held as vertex and edge DataFrames, and counts over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NAME = "John Doe"
DEFAULT_ROLE = "Missing"


def graph_build(
    vertices: DataFrame,
    edges: DataFrame,
    default_name: str = DEFAULT_NAME,
    default_role: str = DEFAULT_ROLE,
) -> DataFrame:
    """Vertices plus one default vertex per edge endpoint that has no vertex row.

    Output ``(vid, name, role)`` with ``vid`` unique (given unique input vids).
    Endpoints are deduplicated with a partial aggregate, so a vertex that
    receives edges from everywhere costs one row per task.
    """
    endpoints = (
        edges.select(F.col("src").alias("vid"))
        .unionByName(edges.select(F.col("dst").alias("vid")))
        .distinct()
    )
    missing = endpoints.join(vertices.select("vid"), "vid", "left_anti").select(
        "vid", F.lit(default_name).alias("name"), F.lit(default_role).alias("role")
    )
    return vertices.select("vid", "name", "role").unionByName(missing)


def graph_vertex_count(vertices: DataFrame, role: str = "postdoc") -> DataFrame:
    """``(ct)``: vertices whose role equals ``role`` exactly."""
    return vertices.agg(F.count_if(F.coalesce(F.col("role") == role, F.lit(False))).alias("ct"))


def graph_edge_count(edges: DataFrame) -> DataFrame:
    """``(ct)``: edges whose source ID is greater than the target ID."""
    return edges.agg(F.count_if(F.coalesce(F.col("src") > F.col("dst"), F.lit(False))).alias("ct"))


def property_graph_counts(vertices: DataFrame, edges: DataFrame, role: str = "postdoc") -> DataFrame:
    """``(postdoc_vertices, descending_edges)`` in one global aggregation.

    Vertices of the built graph and edges are tagged and unioned, so both
    counts come from a single pass without joining two one-row results.
    """
    built = graph_build(vertices, edges)
    v = built.select(
        F.lit("v").alias("kind"), "role", F.lit(None).cast("bigint").alias("src"),
        F.lit(None).cast("bigint").alias("dst"),
    )
    e = edges.select(F.lit("e").alias("kind"), F.lit(None).cast("string").alias("role"), "src", "dst")
    both = v.unionByName(e)
    return both.agg(
        F.count_if((F.col("kind") == "v") & F.coalesce(F.col("role") == role, F.lit(False))).alias(
            "postdoc_vertices"
        ),
        F.count_if((F.col("kind") == "e") & F.coalesce(F.col("src") > F.col("dst"), F.lit(False))).alias(
            "descending_edges"
        ),
    )
