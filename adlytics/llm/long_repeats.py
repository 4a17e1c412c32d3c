"""Removal of long passages that stand anywhere else too, by recompression.

Every text starts as the sequence of its words' names.  Each round names
something larger: first runs of one word, then pairs of neighbours, where a
symbol's own name says whether it may open or close a pair.  A name is a hash
of what it stands for, so all tasks name alike and equal passages get equal
symbols, except at their edges.

For each window, the largest symbol that only the window's own words decide is
the same wherever the window occurs.  So a window can only repeat if that
symbol does.  Symbols are counted over all documents; around shared ones, the
words themselves are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import id_and_text, map_arrow, saved
from adlytics.llm.shingles import mixed
from adlytics.llm.word_names import joined, window_names, word_names
from adlytics.operators.lookup import sized_broadcast

OUT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
#: Windows looked at together; bounds memory, whatever the length of a text.
_WINDOWS = 1 << 17
#: Larger tables are joined by a shuffle.
_BROADCAST_ROWS, _BROADCAST_INTS = 2_000_000, 16_000_000
_GROUPS = "row long, name long, around long, first int, last int"
_MARKED = "row long, spans array<int>, open array<int>"
_COMPARED = "name long, row long, start int, end int"


def remove_long_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start anywhere else.

    ``OUT_SCHEMA`` for every row.  Words are what ASCII blanks part, compared
    unchanged; ``kept_sha256`` describes the kept ones with one blank between
    them.  A null text has no words.  Every row counts as a document, so rows
    that repeat an earlier one, or share its id, are compared like any others.
    """
    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    groups = saved(map_arrow(texts, lambda b: _grouped(b, window), _GROUPS), "long_repeats")

    # If all that surrounds a shared symbol is alike, its windows repeat; otherwise they are compared one by one.
    names = groups.groupBy("name").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    names = saved(names.where("n > 1").select("name", (F.col("a") != F.col("b")).alias("open")), "long_repeats")
    shared = groups.join(sized_broadcast(names, _BROADCAST_ROWS), "name")
    by_row = shared.groupBy("row").agg(F.collect_list(F.struct("first", "last", "open")).alias("found"))
    marked = saved(map_arrow(by_row, lambda b: _marked(b, window), _MARKED), "long_repeats")

    unsure = marked.where(F.size("open") > 0).select("row", "open")
    compared = saved(map_arrow(texts.join(_small(unsure, "open"), "row"), lambda b: _compared(b, window), _COMPARED), "long_repeats")
    left = compared.where(F.col("name").isNotNull())
    again = left.groupBy("name").agg(F.sum(F.when(F.col("row").isNull(), 2).otherwise(1)).alias("n")).where("n > 1")
    repeats = compared.where(F.col("name").isNull()).drop("name").unionByName(
        left.where(F.col("row").isNotNull()).join(again.select("name"), "name").drop("name")
    )
    found = marked.select("row", F.col("spans").alias("found")).unionByName(
        repeats.groupBy("row").agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("found"))
    )
    spans = found.groupBy("row").agg(F.flatten(F.collect_list("found")).alias("spans"))
    spans = saved(map_arrow(spans, _united, "row long, spans array<int>"), "long_repeats")
    return map_arrow(texts.join(_small(spans, "spans"), "row", "left"), _kept, OUT_SCHEMA)


def _small(lists: DataFrame, column: str) -> DataFrame:
    """``lists``, to be broadcast if it holds few integers; a larger one is joined by a shuffle."""
    size = lists.agg(F.sum(F.size(column) + 8)).first()[0] or 0
    return F.broadcast(lists) if size <= _BROADCAST_INTS else lists


def _names(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of ``texts``, and how many each text has."""
    lines = [b" ".join(t.encode().split()) for t in texts]
    counts = np.array([line.count(b" ") + 1 if line else 0 for line in lines], np.int64)
    return word_names(b" ".join(line for line in lines if line)), counts


def _grouped(batch: pa.RecordBatch, window: int) -> dict:
    """Neighbouring windows with one symbol, as one row with a hash of all their words."""
    words, counts = _names(batch.column(1).to_pylist())
    ends = np.cumsum(counts)
    full = np.maximum(counts - window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    starts = np.arange(len(owner)) + np.repeat(ends - counts - np.cumsum(full) + full, full)
    out: dict[str, list] = {c: [] for c in ("row", "name", "around", "first", "last")}
    for k in range(0, len(starts), _WINDOWS):
        own, at = owner[k : k + _WINDOWS], starts[k : k + _WINDOWS]
        part = words[at[0] : at[-1] + window]
        name, place = window_symbols(part, at - at[0], window)
        new = np.append(True, (np.diff(place) != 0) | (name[1:] != name[:-1]) | (np.diff(own) != 0))
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(at)) - 1
        whole = window_names(part, window)[at - at[0]]
        around = joined(joined(whole[head], whole[tail]), (tail - head).astype(np.uint64))
        begin = (ends - counts)[own[head]]
        out["row"].append(batch.column(2).to_numpy()[own[head]])
        out["name"].append(name[head].view(np.int64))
        out["around"].append(around.view(np.int64))
        out["first"].append(at[head] - begin)
        out["last"].append(at[tail] - begin)
    return {c: np.concatenate([*parts, np.empty(0, np.int64)]) for c, parts in out.items()}


def window_symbols(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the name and place of the largest symbol that its own words decide.

    ``[left, right)`` are the symbols that are sure: what stands beside the
    window cannot change them.  Each round may cost one at either edge.
    """
    names, begin = words, np.arange(len(words))
    name, place = words[starts], starts.copy()
    live, left, right = np.arange(len(starts)), starts, starts + window
    level = 0
    while len(live):
        if level == 0:  # runs of one word; those at the edges may go on outside
            heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            length = np.diff(np.append(heads, len(names)))
            run = np.repeat(np.arange(len(heads)), length)
            left, right = run[left] + 1, run[right - 1]
            made = names[heads]
            made = np.where(length > 1, joined(made, length.astype(np.uint64)), made)
        else:
            opens = (mixed(names + np.uint64(level)) & np.uint64(1)).astype(bool)
            pair = opens[:-1] & ~opens[1:]
            heads = np.flatnonzero(np.append(True, ~pair))
            index = np.zeros(len(names) + 1, np.int64)
            index[heads] = 1
            index = np.cumsum(index) - 1
            index[-1] = len(heads)
            left = index[left + ~opens[left]]
            right = index[right - 1] + ~opens[right - 1]
            made, both = names[heads], np.append(pair, False)[heads]
            made[both] = joined(made[both], names[heads[both] + 1])
        names, begin = made, begin[heads]
        sure = left < right
        live, left, right = live[sure], left[sure], right[sure]
        name[live], place[live] = names[left], begin[left]
        level += 1
    return name, place


def _marked(batch: pa.RecordBatch, window: int) -> dict:
    """Each row's repeated words as spans, and the first words of windows still to be compared as ranges."""
    spans, still = [], []
    for found in batch.column(1):
        first, last, unsure = (found.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        spans.append(united(first[~unsure], last[~unsure] + window))
        still.append(united(first[unsure], last[unsure] + 1))
    return {"row": batch.column(0), "spans": spans, "open": still}


def _compared(batch: pa.RecordBatch, window: int) -> dict:
    """The windows to be compared, by the name of all their words.

    Those that meet an equal one here are settled: they come back as spans
    without a name, and one row without an owner tells other tasks of them.
    """
    given = dict(zip(batch.schema.names, batch.columns, strict=True))
    names, owner, places = [], [], []
    for k, (text, ranges) in enumerate(zip(given["text"].to_pylist(), given["open"], strict=True)):
        ranges = ranges.values.to_numpy().reshape(-1, 2)
        at = np.concatenate([np.arange(a, b) for a, b in ranges])
        names.append(window_names(_names([text])[0], window)[at])
        places.append(at)
        owner.append(np.full(len(at), k))
    name, place, own = (np.concatenate([*x, np.empty(0, t)]) for x, t in ((names, np.uint64), (places, np.int64), (owner, np.int64)))
    known, which, times = np.unique(name, return_inverse=True, return_counts=True)
    met = times[which] > 1
    row = given["row"].to_numpy()
    heads, tails = runs(own[met], place[met])
    settled = (row[own[met][heads]], place[met][heads], place[met][tails] + window)
    alone, told = (row[own[~met]], place[~met], place[~met] + window), known[times > 1].view(np.int64)
    blank = [None] * len(told)
    return {
        "name": pa.concat_arrays([pa.nulls(len(heads), pa.int64()), pa.array(name[~met].view(np.int64)), pa.array(told)]),
        **{
            c: pa.concat_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(blank, pa.int64())])
            for c, a, b in zip(("row", "start", "end"), settled, alone, strict=True)
        },
    }


def runs(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive places of one owner begin and end."""
    if not len(place):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    breaks = (np.diff(place) != 1) | (np.diff(owner) != 0)
    return np.flatnonzero(np.append(True, breaks)), np.flatnonzero(np.append(breaks, True))


def united(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The union of half-open spans, flat and in order."""
    if not len(starts):
        return np.empty(0, np.int32)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return np.stack([starts[new], ends[np.append(new[1:], True)]], axis=1).reshape(-1)


def _united(batch: pa.RecordBatch) -> dict:
    spans = [x.values.to_numpy().reshape(-1, 2) for x in batch.column(1)]
    return {"row": batch.column(0), "spans": [united(x[:, 0], x[:, 1]) for x in spans]}


def _kept(batch: pa.RecordBatch) -> dict:
    given = dict(zip(batch.schema.names, batch.columns, strict=True))
    out: dict = {"doc_id": given["doc_id"], "n_words": [], "n_removed": [], "kept_sha256": []}
    for text, spans in zip(given["text"].to_pylist(), given["spans"].to_pylist(), strict=True):
        words, kept, at = text.encode().split(), [], 0
        for start, end in zip((spans or [])[::2], (spans or [])[1::2], strict=True):
            kept += words[at:start]
            at = end
        kept += words[at:]
        out["n_words"].append(len(words))
        out["n_removed"].append(len(words) - len(kept))
        out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
    return out
