"""How quality filters interact: what each removes in every possible order.

Documents are counted once, by part and by which of the five filters they
fail.  A part's counts form a tensor with one axis of length two (pass, fail)
for each filter.  Every figure of every order is then a contraction of that
tensor: along each axis it takes the passes, the failures, or both.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import map_arrow, saved

FILTERS = "ABCDE"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
_PASS, _FAIL, _BOTH = np.array([[1, 0], [0, 1], [1, 1]])
_COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Which texts fail filters A to D: too few words, too few different ones, many capitals, symbols."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [n < 50, 100 * different < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``AUDIT_SCHEMA``: for each part (``source``), order of the filters and step, what the step's filter does.

    Filter E removes every copy of a text but the one with the smallest
    ``doc_id``; of several rows with that id, one is kept.  Rows without an id
    come after all others.  A null text is empty, and so is a null part.  A
    document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    code = sum((fails.cast("int") * 2 ** (4 - k) for k, fails in enumerate(text_failures(text))), F.lit(0))
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), code.alias("cell"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    rows = saved(
        rows.join(judged, "doc_id", "left").select(
            "doc_id", "part", "cell", "digest", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))
        ),
        "filter_audit",
    )
    # All documents fail E here, except that the first of each text is moved to those that pass.
    late = F.col("doc_id").isNull()
    firsts = rows.groupBy("digest").agg(F.min(F.struct(late, "doc_id", "part", "cell", "good", "toxic")).alias("first")).select("first.*")
    cells = _counted(rows, F.col("cell") + 1, 1).unionByName(_counted(firsts, F.col("cell"), 1)).unionByName(
        _counted(firsts, F.col("cell") + 1, -1)
    )
    cells = cells.groupBy("part", "cell").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("cell", *_COUNTS)).alias("cells"))
    return map_arrow(tensors, _audited, AUDIT_SCHEMA)


def _counted(rows: DataFrame, cell: Column, sign: int) -> DataFrame:
    sums = (sign * F.count("*"), sign * F.sum("good"), sign * F.sum("toxic"))
    return rows.groupBy("part", cell.alias("cell")).agg(*(s.alias(c) for s, c in zip(sums, _COUNTS, strict=True)))


def audit_orders(tensor: np.ndarray) -> list[tuple]:
    """The figures of every order and step from counts ``[n, good, toxic][A][B][C][D][E]``, in the order of ``AUDIT_SCHEMA``."""

    def take(own: np.ndarray, first: str, before: np.ndarray, after: np.ndarray, name: str) -> np.ndarray:
        axes = [own if f == name else before if f in first else after for f in FILTERS]
        return np.einsum("kabcde,a,b,c,d,e->k", tensor, *axes)

    steps: dict[tuple[str, str], tuple] = {}
    orders = ["".join(p) for p in permutations(FILTERS)]
    for order in orders:
        for k, name in enumerate(order):
            before = "".join(sorted(order[:k]))
            if (before, name) not in steps:
                removed = take(_FAIL, before, _PASS, _BOTH, name)
                kept = take(_PASS, before, _PASS, _BOTH, name)
                fails = take(_FAIL, "", _PASS, _BOTH, name)
                alone = take(_FAIL, "", _PASS, _PASS, name)
                steps[before, name] = (kept[0], removed[0], fails[0] - removed[0], alone[0], removed[1], removed[2])
    total = {
        name: sum(steps["".join(sorted(o[: o.index(name)])), name][1] for o in orders) for name in FILTERS
    }
    return [
        (order, k + 1, *steps["".join(sorted(order[:k])), name], total[name])
        for order in orders
        for k, name in enumerate(order)
    ]


def _audited(batch: pa.RecordBatch) -> dict:
    names = ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    out: dict[str, list] = {"part": [], **{c: [] for c in names}}
    for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        tensor = np.zeros((3, 32), np.int64)
        for cell in cells:
            tensor[:, cell["cell"]] = [cell[c] for c in _COUNTS]
        rows = audit_orders(tensor.reshape(3, 2, 2, 2, 2, 2))
        out["part"] += [part] * len(rows)
        for name, values in zip(names, zip(*rows, strict=True), strict=True):
            out[name] += values
    return out
