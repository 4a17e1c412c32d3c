"""Connected components of a large undirected graph, as DataFrame rounds.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each
step is one ``groupBy().min()`` and one join over the edge list, so no
vertex's neighbourhood is ever collected into a list.  Edges are kept
oriented ``(hi, lo)`` with ``hi > lo``.

Hub vertices (a placeholder device ID can touch a third of all edges) would
send all their edges to one join task.  The per-vertex aggregate also
counts degrees, so vertices whose degree exceeds a threshold are joined by
broadcast instead, and only the others go through the shuffle join.  The
threshold is at least ``2 * edges / max_hot_keys``, so at most
``max_hot_keys`` rows are ever broadcast.

The loop stops on an exact test, not a checksum: the graph is a set of
stars centred on their minima once every ``hi`` has exactly one ``lo`` and
no ``lo`` is itself a ``hi``.  Each round's edges are checkpointed to the
shared checkpoint folder, which bounds the lineage and lets a lost executor
be recovered from the last round.  Reaching the round limit raises instead
of returning a partial labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.sources.snapshots import ensure_checkpoint_dir

DEFAULT_MAX_ROUNDS = 60
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_HOT_MIN_DEGREE = 100_000


class ComponentsDidNotConverge(RuntimeError):
    pass


def _join_split_hot(rows: DataFrame, keyed: DataFrame, key: str, hot_degree: int | None) -> DataFrame:
    """``rows`` joined to ``keyed`` (one row per key, with its ``deg``) on ``key``.

    Keys with more than ``hot_degree`` rows are few by construction; they are
    joined by broadcast, so a hub never becomes one oversized join task.
    ``hot_degree=None`` means no key can be that large: a plain join.
    """
    if hot_degree is None:
        return rows.join(keyed.drop("deg"), key)
    hot = F.broadcast(keyed.where(F.col("deg") > hot_degree).drop("deg"))
    cold = keyed.where(F.col("deg") <= hot_degree).drop("deg")
    hot_rows = rows.join(hot, key)
    cold_rows = rows.join(hot.select(key), key, "left_anti").join(cold, key)
    return hot_rows.unionByName(cold_rows)


def _large_star(edges: DataFrame, hot_degree: int | None) -> DataFrame:
    # Every vertex links its strictly larger neighbours to its smallest
    # neighbour (itself included).
    sym = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = sym.groupBy("u").agg(F.min("v").alias("mv"), F.count(F.lit(1)).alias("deg"))
    m = m.select("u", F.least(F.col("u"), F.col("mv")).alias("m"), "deg")
    larger = sym.where(F.col("v") > F.col("u"))
    return (
        _join_split_hot(larger, m, "u", hot_degree)
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame, hot_degree: int | None) -> DataFrame:
    # Every vertex links itself and its smaller neighbours to the smallest
    # of them.
    m = edges.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("deg"))
    joined = _join_split_hot(edges, m, "hi", hot_degree)
    m = m.drop("deg")
    linked = joined.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return (
        linked.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _star_check(edges: DataFrame) -> tuple[bool, int]:
    """``(converged, edge count)`` from one aggregation over the edges.

    Converged means the edges form stars centred on their minima: no vertex
    points to more than one smaller vertex, and none is both a leaf and a
    centre.
    """
    as_leaf = edges.select(
        F.col("hi").alias("node"), F.col("lo").alias("lo"), F.lit(1).alias("leaf"),
        F.lit(0).alias("centre"),
    )
    as_centre = edges.select(
        F.col("lo").alias("node"), F.lit(None).cast(edges.schema["lo"].dataType).alias("lo"),
        F.lit(0).alias("leaf"), F.lit(1).alias("centre"),
    )
    per_node = as_leaf.unionByName(as_centre).groupBy("node").agg(
        F.min("lo").alias("a"), F.max("lo").alias("b"), F.sum("leaf").alias("leaves"),
        F.max("centre").alias("centre"),
    )
    bad = (F.col("a") != F.col("b")) | ((F.col("leaves") > 0) & (F.col("centre") > 0))
    row = per_node.agg(
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad"),
        F.coalesce(F.sum("leaves"), F.lit(0)).alias("edges"),
    ).collect()[0]
    return row["bad"] == 0, int(row["edges"])


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot_min_degree: int = DEFAULT_HOT_MIN_DEGREE,
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` are read as undirected; any orderable key type works (strings
    compare in binary order).  Output ``(id, component)``, one row per
    vertex that appears in any edge, self-loops included.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Materialise the input edges once: both the rounds and the final vertex
    # list read this copy, so the source (for example the log) is scanned once.
    pairs = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    vertices = (
        pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    )
    current = (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    converged, n_edges = _star_check(current)
    rounds = 0
    while not converged:
        if rounds >= max_rounds:
            raise ComponentsDidNotConverge(
                f"connected components did not converge within {max_rounds} rounds"
            )
        # At most max_hot_keys vertices can have more than this many edge
        # ends; when even all edge ends together stay below it, no vertex can,
        # and the plain join is used.
        hot_degree = max(hot_min_degree, -(-2 * n_edges // max_hot_keys))
        split = hot_degree if 2 * n_edges > hot_degree else None
        current = _small_star(_large_star(current, split), split).checkpoint()
        rounds += 1
        converged, n_edges = _star_check(current)
    leaves = current.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return vertices.join(leaves, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
