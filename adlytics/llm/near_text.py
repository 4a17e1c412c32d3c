"""Near-duplicate documents, by a MinHash LSH forest.

Each document has one MinHash signature.  Several orders sort the documents
by that signature, each starting at another place in it, and near duplicates
share a prefix in some order.  Documents that share one form a region, and all
pairs of a region are looked at.  A crowded region is split into blocks of
bounded size, and every two blocks meet in a task of their own.  Candidates are
confirmed on full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import forget_kept, id_and_text, map_arrow, saved
from adlytics.llm.shingles import shingle_sets, signatures, words_in_line
from adlytics.operators.components import connected_components

FUNCTIONS, ORDERS = 128, 16
#: Signature values that the documents of a region share.
DEPTH = 4
#: Most documents of a region that one task compares whole; larger regions are split into blocks.
REGION = 64
#: Documents and shingles of a block, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 1_000_000
#: Estimates this far below the wanted similarity are still confirmed; from SURE on they hardly ever fail.
SLACK, SURE = 0.13, 0.95
_BROADCAST_IDS = 5_000_000


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are alike by ``percent`` or more.

    One row per input row: ``(doc_id, n_shingles, component_id)``, the
    smallest ``doc_id`` reachable over links.  Texts without words are linked
    with nothing, nor are rows without an id.  Rows that share an id count as
    one document.
    """
    texts = id_and_text(docs)
    signed = saved(map_arrow(texts, lambda b: _signed(b, words), _SIGNED), "near_duplicates")
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal word sequences are one node: copies never meet in a region or a join.
    classes = usable.groupBy("words_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")
    )
    nodes = saved(classes, "near_duplicates")
    shared = saved(_regions(nodes), "near_duplicates")
    found = saved(_candidates(shared, nodes, percent), "near_duplicates")
    links = saved(_confirmed(texts, found, words, percent), "near_duplicates")
    groups = connected_components(links, "a", "b").withColumnRenamed("id", "node")
    apart = saved(_still_apart(shared.where(F.col("size") > REGION), groups), "near_duplicates")
    if not apart.isEmpty():
        more = saved(_crowded_links(apart, texts, words, percent), "near_duplicates")
        groups = connected_components(links.unionByName(more), "a", "b").withColumnRenamed("id", "node")
    by_key = nodes.select("words_key", "node").join(groups, "node", "left").select(
        "words_key", F.coalesce("component", "node").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("words_key")).alias("words_key")).join(
        by_key, "words_key", "left"
    ).select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


_SIGNED = "doc_id long, n_shingles long, words_key binary, signature binary"


def _signed(batch: pa.RecordBatch, words: int) -> dict:
    forget_kept()
    lines = [words_in_line(t) for t in batch.column(1).to_pylist()]
    hashes, bounds = shingle_sets(lines, words)
    return {
        "doc_id": batch.column(0), "n_shingles": np.diff(bounds),
        "words_key": [hashlib.md5(line).digest() for line in lines],
        "signature": [s.tobytes() for s in signatures(hashes, bounds, FUNCTIONS)],
    }


def _regions(nodes: DataFrame) -> DataFrame:
    """``(node, order, key, size, first)`` for each region of two nodes or more that a node is in."""
    turn = 2 * FUNCTIONS // ORDERS
    rotated = F.expr(f"concat(substring(signature, {turn} * order + 1), substring(signature, 1, {turn} * order))")
    placed = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"), "signature").select(
        "node", "order", F.xxhash64(F.substring(rotated, 1, 2 * DEPTH)).alias("key")
    )
    sizes = placed.groupBy(_REGION).agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    return placed.join(sizes, _REGION).select("node", *_REGION, "size", "first")


_REGION = ["order", "key"]


def _candidates(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, alike)`` with ``a < b``: near ones in small regions, those with the first node in crowded ones."""
    small = (
        shared.where(F.col("size") <= REGION)
        .join(nodes.select("node", "signature"), "node")
        .groupBy(_REGION)
        .agg(F.collect_list(F.struct("node", "signature")).alias("members"))
        .select("members")
    )
    found = map_arrow(small, lambda b: _near_pairs(b, percent / 100 - SLACK), "a long, b long, alike double")
    star = shared.where((F.col("size") > REGION) & (F.col("node") != F.col("first"))).select(
        F.col("first").alias("a"), F.col("node").alias("b"), F.lit(SURE).alias("alike")
    )
    return found.unionByName(star).groupBy("a", "b").agg(F.max("alike").alias("alike"))


def _still_apart(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """``(node, order, key, group)`` of the regions whose nodes are not all in one group yet."""
    members = crowded.join(groups, "node", "left").select("node", *_REGION, F.coalesce("component", "node").alias("group"))
    mixed = members.groupBy(_REGION).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members.join(mixed.select(_REGION), _REGION)


def _crowded_links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` that join the groups of each region, from all pairs of its nodes.

    A group that fills a block has blocks of its own, which need not meet each other.
    """

    def sets(batch: pa.RecordBatch) -> dict:
        hashes, bounds = shingle_sets([words_in_line(t) for t in batch.column(1).to_pylist()], words)
        return {
            "node": batch.column(0), "n": np.diff(bounds),
            "signature": [s.tobytes() for s in signatures(hashes, bounds, FUNCTIONS)],
            "shingles": [hashes[i:j].tobytes() for i, j in zip(bounds, bounds[1:])],
        }

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    one_text = texts.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    known = saved(map_arrow(one_text, sets, "node long, n long, signature binary, shingles binary"), "near_duplicates")

    sized = members.join(known.select("node", "n"), "node")
    by_group = sized.groupBy(*_REGION, "group").agg(F.count("*").alias("docs"), F.sum("n").alias("n"))
    by_group = by_group.withColumn("own", F.col("docs") > BLOCK_DOCS)
    by_group = by_group.withColumn("owner", F.when(F.col("own"), F.col("group")).otherwise(0))
    owner = [*_REGION, "own", "owner"]
    blocks = by_group.groupBy(owner).agg(
        F.ceil(F.greatest(F.sum("docs") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = members.join(by_group.select(*owner, "group"), [*_REGION, "group"]).join(blocks, owner)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    packed = saved(
        dealt.join(known, "node")
        .groupBy(*owner, "block")
        .agg(F.collect_list(F.struct("node", "group", "signature", "shingles")).alias("rows"))
        .select(*_REGION, F.struct("own", "owner", "block").alias("name"), "rows"),
        "near_duplicates",
    )
    names = packed.select(*_REGION, F.col("name").alias("x"))
    meets = names.join(names.withColumnRenamed("x", "y"), _REGION).where(
        "x <= y and not (x.own and y.own and x.owner = y.owner)"
    )
    for side in ("x", "y"):
        rows = packed.select(*_REGION, F.col("name").alias(side), F.col("rows").alias(f"rows_{side}"))
        meets = meets.join(rows, [*_REGION, side])
    tiles = meets.select(F.expr("x = y").alias("same"), "rows_x", "rows_y")
    return map_arrow(tiles, lambda b: _tile_links(b, percent), "a long, b long", rows=1).distinct()


def _tile_links(batch: pa.RecordBatch, percent: int) -> dict:
    out: dict[str, list] = {"a": [], "b": []}
    for same, *sides in zip(*batch.columns):
        (ids, of, signs, sets), (ids_y, of_y, signs_y, sets_y) = (_members(s.values) for s in sides)
        alike = np.stack([(signs_y == s).mean(axis=1) for s in signs])
        near = (alike >= percent / 100 - SLACK) & (of[:, None] != of_y[None, :])
        rows, columns = np.nonzero(np.triu(near, 1) if same.as_py() else near)
        root = _Groups()
        for k in np.argsort(-alike[rows, columns], kind="stable"):
            i, j = int(rows[k]), int(columns[k])
            low, high = sorted((root(int(of[i])), root(int(of_y[j]))))
            if low != high and _reaches(sets[i], sets_y[j], percent):
                root.parent[high] = low
                out["a"].append(min(ids[i], ids_y[j]))
                out["b"].append(max(ids[i], ids_y[j]))
    return out


def _members(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, groups, signs, sets = (rows.field(k) for k in range(4))
    matrix = np.frombuffer(b"".join(signs.to_pylist()), np.uint16).reshape(len(rows), -1)
    return ids.to_numpy(), groups.to_numpy(), matrix, [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]


class _Groups:
    """Groups that merge: called with a member, it gives what stands for its group."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def __call__(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x


def _near_pairs(batch: pa.RecordBatch, least: float) -> dict:
    out: dict[str, list] = {"a": [], "b": [], "alike": []}
    for members in batch.column(0).to_pylist():
        members.sort(key=lambda m: m["node"])
        signs = np.frombuffer(b"".join(m["signature"] for m in members), np.uint16).reshape(len(members), -1)
        alike = (signs[:, None, :] == signs[None, :, :]).mean(axis=2)
        rows, columns = np.nonzero(np.triu(alike >= least, 1))
        for i, j in _spanning(rows, columns, alike[rows, columns]):
            out["a"].append(members[i]["node"])
            out["b"].append(members[j]["node"])
            out["alike"].append(alike[i, j])
    return out


def _spanning(rows: np.ndarray, columns: np.ndarray, alike: np.ndarray) -> list[tuple[int, int]]:
    """Pairs to confirm, the most alike first: all but those inside a group that sure pairs join."""
    if len(rows) == 1:
        return [(int(rows[0]), int(columns[0]))]
    root, out = _Groups(), []
    for k in np.lexsort((columns, rows, -np.minimum(alike, SURE))):
        i, j = int(rows[k]), int(columns[k])
        low, high = sorted((root(i), root(j)))
        if low == high:
            continue
        out.append((i, j))
        if alike[k] >= SURE:
            root.parent[high] = low
    return out


def _confirmed(texts: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """The links among ``found`` that full shingle sets confirm.

    First each document's likeliest pair is confirmed; then every pair that
    would still join two groups.
    """
    ids = found.select(F.col("a").alias("doc_id")).union(found.select("b")).distinct()
    if ids.count() <= _BROADCAST_IDS:
        ids = F.broadcast(ids)
    needed = saved(texts.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "near_duplicates")
    best = found.groupBy("b").agg(F.max_by("a", F.struct("alike", -F.col("a"))).alias("a")).select("a", "b")
    first = saved(_alike(best, needed, words, percent), "near_duplicates")
    groups = connected_components(first, "a", "b")
    apart = found.select("a", "b").join(best, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        label = groups.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
        apart = apart.join(label, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    rest = apart.where("of_a != of_b").select("a", "b")
    return first.unionByName(_alike(rest, needed, words, percent))


def _alike(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def confirm(batch: pa.RecordBatch) -> dict:
        a, b, text_a, text_b = (c.to_pylist() for c in batch.columns)
        hashes, bounds = shingle_sets([words_in_line(t) for t in text_a + text_b], words)
        sets = [hashes[i:j] for i, j in zip(bounds, bounds[1:])]
        ok = [_reaches(sets[k], sets[k + len(a)], percent) for k in range(len(a))]
        return {"a": [v for v, yes in zip(a, ok) if yes], "b": [v for v, yes in zip(b, ok) if yes]}

    return map_arrow(both.select("a", "b", "text_a", "text_b"), confirm, "a long, b long", rows=256)


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles are alike by ``percent`` or more."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)
