"""Near-duplicate embeddings, by products of small integers with proven error bounds.

Unit vectors are rounded to 8-bit integers and compared block by block.  The
rounding error of each vector is known, which bounds the error of every
product.  Only pairs that may reach the threshold are computed again in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import map_arrow, saved
from adlytics.operators.components import connected_components

BLOCK_ROWS = 1024


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``vectors`` holds ``(vec_id, embedding, label)``.  One row per input row:
    ``(vec_id, n_links, component_id)``.  Vectors that are null, zero or hold
    null or non-finite components, and rows without label or id, link with
    nothing.  Vectors of different sizes are never alike.
    """
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = given.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    # Equal vectors are one node, so a large group of copies is one row here.
    key = ["label", "embedding"]
    nodes = saved(usable.groupBy(key).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "near_vectors")
    found = saved(_compared(nodes, least), "near_vectors")
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null"), "a", "b").withColumnRenamed("id", "node")
    by_key = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        *key,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = usable.join(by_key, key).select("vec_id", "n_links", "component_id")
    alone = given.join(usable.select("vec_id"), "vec_id", "left_anti")
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def _compared(nodes: DataFrame, least: float) -> DataFrame:
    """Rows ``(a, null, links)`` with link counts of a node, and ``(a, b, null)`` that join it to a group."""
    group = ["label", "size"]
    sized = nodes.withColumn("size", F.size("embedding"))
    blocks = sized.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = sized.join(F.broadcast(blocks) if blocks.count() <= 100_000 else blocks, group)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    packed = saved(
        dealt.groupBy(*group, "blocks", "block").agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("rows")),
        "near_vectors",
    )
    # Every block meets every other block of its group once, and itself.
    meets = packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = meets.groupBy(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("block", "rows")).alias("sides")
    )
    return map_arrow(tiles.select("sides"), lambda b: _tile_links(b, least), "a long, b long, links long", rows=1)


def _tile_links(batch: pa.RecordBatch, least: float) -> dict:
    out: list[tuple] = []
    for sides in batch.column(0):
        parts = sorted(((s["block"].as_py(), _read(s["rows"].values)) for s in sides.values), key=lambda p: p[0])
        (ids, copies, x), (ids_y, copies_y, y) = parts[0][1], parts[-1][1]
        alike = _alike(x, y, least)
        if len(parts) == 1:
            np.fill_diagonal(alike, False)
            out += [(i, None, n) for i, n in zip(ids.tolist(), (alike @ copies).tolist()) if n]
        else:
            out += [(i, None, n) for i, n in zip(ids.tolist(), (alike @ copies_y).tolist()) if n]
            out += [(i, None, n) for i, n in zip(ids_y.tolist(), (copies @ alike).tolist()) if n]
        out += [(a, b, None) for a, b in _stars(alike, ids, ids_y)]
    a, b, links = zip(*out, strict=True) if out else ((), (), ())
    return {"a": a, "b": b, "links": links}


def _read(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, vectors = (rows.field(k) for k in range(3))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids.to_numpy(), copies.to_numpy(), flat.reshape(len(ids), -1)


def _alike(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows have a cosine of ``least`` or more."""
    (qx, sx, ex, ux), (qy, sy, ey, uy) = _quantised(x), _quantised(y)
    products = (qx @ qy.T) * sx[:, None] * sy[None, :]
    # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|.
    error = ex[:, None] + (1 + ex[:, None]) * ey[None, :] + 1e-5
    alike = np.zeros(products.shape, bool)
    rows, columns = np.nonzero(products + error >= least)
    for k in range(0, len(rows), 100_000):
        i, j = rows[k : k + 100_000], columns[k : k + 100_000]
        alike[i, j] = np.einsum("ij,ij->i", ux[i], uy[j]) >= least
    return alike


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows (held as floats, whose products are exact), their scale and error, and the unit vectors."""
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - small * scale[:, None], axis=1)
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return small.astype(exact), scale, error, unit


def _stars(alike: np.ndarray, ids: np.ndarray, ids_y: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join what ``alike`` connects, one fewer than its members."""
    out, left = [], alike.any(axis=1)
    while left.any():
        first = int(np.argmax(left))
        rows, columns = np.zeros(len(ids), bool), alike[first].copy()
        rows[first] = True
        while True:
            more = left & ~rows & alike[:, columns].any(axis=1)
            if not more.any():
                break
            rows |= more
            columns |= alike[more].any(axis=0)
        left &= ~rows
        members = {*ids[rows].tolist(), *ids_y[columns].tolist()} - {int(ids[first])}
        out += [(int(ids[first]), m) for m in members]
    return out
