"""Removal of passages that an earlier document already has, by suffix order.

Every string of ``length`` bytes has one anchor: the least hash among its
short substrings.  Equal strings have equal anchors, so strings can be
compared anchor by anchor.  Only anchors that several documents share are
followed up.  For these the text around the anchor is gathered, and its
suffixes are sorted.  Suffixes that share ``length`` bytes are neighbours in
that order; all but those of the smallest document are later copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import arrow_schema, id_and_text, map_arrow, record_batch, saved
from adlytics.llm.shingles import range_hashes

ANCHOR = 20
OUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<int>"
_BROADCAST_DOCS, _BROADCAST_INTS = 500_000, 4_000_000


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first, last)``: runs of windows of ``length`` bytes, by first and last start, with one anchor."""
    n = len(text) - length + 1
    if n < 1:
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text) - ANCHOR + 1)
    hashes = range_hashes(data, starts, starts + ANCHOR).view(np.int64)
    least, width = hashes, 1
    span = length - ANCHOR + 1
    while 2 * width <= span:  # minima over windows, doubling their width
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: n], least[span - width :][:n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], n) - 1


def remove_repeats(docs: DataFrame, length: int = 50, sorted_bytes: int = 4_000_000) -> DataFrame:
    """Find each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``OUT_SCHEMA`` for every row; ``spans`` are the removed runs as ``[start,
    end, ...]`` in UTF-8 bytes.  A null text is empty.  Rows without an id are
    kept whole, and rows that share an id are not compared with each other.
    An anchor with more than ``sorted_bytes`` of different text around it is
    compared string by string, over many tasks.
    """
    texts = id_and_text(docs)
    long_enough = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))

    # Whole copies of an earlier document go at once; only first copies are searched.
    digests = saved(
        long_enough.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").alias("end")), "repeats"
    )
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    whole = saved(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(0).alias("start"), "end"), "repeats")
    usable = long_enough.join(_small(whole.select("doc_id"), _BROADCAST_DOCS), "doc_id", "left_anti")

    def listed(batch: pa.RecordBatch) -> dict:
        found = [np.unique(anchors(t.encode(), length)[0]) for t in batch.column(1).to_pylist()]
        ids = np.repeat(batch.column(0).to_numpy(), [len(a) for a in found])
        return {"anchor": np.concatenate([*found, np.empty(0, np.int64)]), "doc_id": ids}

    held = map_arrow(usable, listed, _HELD).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    shared = held.mapInArrow(_shared_anchors(arrow_schema(docs.sparkSession, _HELD)), _HELD)
    wanted = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"anchor": [], "doc_id": [], "start": [], "slice": []}
        for key, text, marks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            raw = text.encode()
            found, first, last = anchors(raw, length)
            use = np.isin(found, marks.values.to_numpy())
            out["anchor"] += found[use].tolist()
            out["start"] += first[use].tolist()
            out["slice"] += [raw[a : b + length] for a, b in zip(first[use].tolist(), last[use].tolist())]
            out["doc_id"] += [key] * int(use.sum())
        return out

    slices = map_arrow(usable.join(wanted, "doc_id"), cut, "anchor long, doc_id long, start int, slice binary", rows=256)
    ordered = slices.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    compare = _later_copies(arrow_schema(docs.sparkSession, _COMPARED), length, sorted_bytes)
    compared = saved(ordered.mapInArrow(compare, _COMPARED), "repeats")
    copies = compared.where("slice is null").drop("slice").unionByName(_equal_strings(compared.where("slice is not null"), length))
    by_doc = copies.unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    spans = saved(map_arrow(by_doc, _merged, "doc_id long, spans array<int>"), "repeats")
    size = spans.agg(F.sum(F.size("spans") + 8)).first()[0] or 0
    return map_arrow(texts.join(F.broadcast(spans) if size <= _BROADCAST_INTS else spans, "doc_id", "left"), _kept, OUT_SCHEMA)


_HELD = "anchor long, doc_id long"
_COMPARED = "doc_id long, start int, end int, slice binary"


def _equal_strings(slices: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end)`` of each string of ``length`` bytes that a smaller document has in its slices."""

    def windows(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"string": [], "doc_id": [], "start": []}
        for doc, start, text in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
            n = len(text) - length + 1
            out["string"] += [text[k : k + length] for k in range(n)]
            out["doc_id"] += [doc] * n
            out["start"] += range(start, start + n)
        return out

    strings = map_arrow(slices, windows, "string binary, doc_id long, start int", rows=16)
    firsts = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return strings.join(firsts, "string").where("doc_id > first").select("doc_id", "start", (F.col("start") + length).alias("end"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be broadcast if it has at most ``rows`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def _shared_anchors(schema: pa.Schema):
    """From ``(anchor, doc_id)`` in order to the rows whose anchor another document has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for its successor, and remembers whether its predecessor matched.
        anchor, doc = np.empty(0, np.int64), np.empty(0, np.int64)
        matched = False
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
            doc = np.concatenate([doc, batch.column(1).to_numpy()])
            same = anchor[1:] == anchor[:-1]
            use = np.append(same, False) | np.append(matched, same)
            yield record_batch({"anchor": anchor[:-1][use[:-1]], "doc_id": doc[:-1][use[:-1]]}, schema)
            matched, anchor, doc = bool(use[-1]), anchor[-1:], doc[-1:]
        use = np.full(len(anchor), matched)
        yield record_batch({"anchor": anchor[use], "doc_id": doc[use]}, schema)

    return run


def _later_copies(schema: pa.Schema, length: int, sorted_bytes: int):
    """From slices sorted by anchor and document to the spans that an earlier document has.

    Slices of an anchor with more than ``sorted_bytes`` of them are passed on, to be compared elsewhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, {}  # slices of this anchor, each with the first document that has it
        held: list[tuple[int, int, bytes]] = []
        size = own = 0  # bytes held, and those of this anchor
        for batch in batches:
            out: list[tuple] = []
            for mark, doc, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if mark != anchor:
                    if len(seen) < 2 and held:  # nothing to compare the only slice with
                        while held and held[-1][3] == anchor:
                            size -= len(held.pop()[2])
                    if size > sorted_bytes:
                        out += sorted_copies(held, length)
                        held, size = [], 0
                    anchor, seen, own = mark, {}, 0
                if own > sorted_bytes:
                    out.append((doc, start, start + len(text), text))
                    continue
                first = seen.setdefault(text, doc)
                if first < doc:
                    out.append((doc, start, start + len(text)))
                else:
                    held.append((doc, start, text, mark))
                    size += len(text)
                    own += len(text)
                    if own > sorted_bytes:
                        seen = {}
                        while held and held[-1][3] == anchor:
                            doc, start, text, _ = held.pop()
                            size -= len(text)
                            out.append((doc, start, start + len(text), text))
            yield _spans(out, schema)
        yield _spans(sorted_copies(held, length), schema)

    return run


def _spans(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Spans ``(doc, start, end)``, some followed by their bytes."""
    columns = zip(*((*r, None)[:4] for r in rows), strict=True) if rows else ((),) * 4
    return record_batch(dict(zip(("doc_id", "start", "end", "slice"), columns, strict=True)), schema)


def sorted_copies(slices: list[tuple], length: int) -> list[tuple[int, int, int]]:
    """``(doc, start, end)`` where a string of ``length`` bytes also lies in a slice of a smaller document.

    ``slices`` are ``(doc, start in doc, bytes, ...)``.  The suffix order is
    needed to ``length`` bytes only: ranks of short prefixes are doubled.
    """
    if len(slices) < 2:
        return []
    sizes = np.array([len(s[2]) for s in slices])
    data = np.frombuffer(b"".join(s[2] for s in slices) + bytes(8), np.uint8)
    owner = np.repeat(np.arange(len(slices)), sizes)
    begin = np.cumsum(sizes) - sizes
    rank = np.ascontiguousarray(sliding_window_view(data, 8)[:-1]).view(">u8").reshape(-1).astype(np.uint64)
    known = 8
    while known < length:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        step = min(known, length - known)
        rank = (rank[:-step] << np.uint64(32)) | rank[step:]
        known += step
    place = np.arange(len(rank))
    place = place[place + length <= (begin + sizes)[owner[: len(rank)]]]
    doc = np.array([s[0] for s in slices])[owner[place]]
    order = np.lexsort((doc, rank[place]))
    place, doc = place[order], doc[order]
    # Neighbours of equal rank share ``length`` bytes; the first of them is the smallest document.
    fresh = np.concatenate([[True], np.diff(rank[place]) != 0])
    earliest = doc[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    copy = np.sort(place[doc > earliest])
    if not len(copy):
        return []
    breaks = (np.diff(copy) > 1) | (np.diff(owner[copy]) > 0)
    heads, tails = copy[np.append(True, breaks)], copy[np.append(breaks, True)]
    return [
        (slices[o][0], slices[o][1] + a, slices[o][1] + b + length)
        for o, a, b in zip(owner[heads].tolist(), (heads - begin[owner[heads]]).tolist(), (tails - begin[owner[heads]]).tolist())
    ]


def _merged(batch: pa.RecordBatch) -> dict:
    """The union of each document's spans, flat and in order."""
    out = []
    for found in batch.column(1):
        starts, ends = (found.values.field(k).to_numpy() for k in (0, 1))
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        new = np.append(True, starts[1:] > ends[:-1])
        out.append(np.stack([starts[new], ends[np.append(new[1:], True)]], axis=1).reshape(-1))
    return {"doc_id": batch.column(0), "spans": out}


def _kept(batch: pa.RecordBatch) -> dict:
    out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")}
    for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
        raw, spans, at, digest = text.encode(), spans or [], 0, hashlib.sha256()
        for start, end in zip(spans[::2], spans[1::2], strict=True):
            digest.update(raw[at:start])
            at = end
        digest.update(raw[at:])
        out["n_bytes"].append(len(raw))
        out["n_removed"].append(sum(spans[1::2]) - sum(spans[::2]))
        out["n_spans"].append(len(spans) // 2)
        out["kept_sha256"].append(digest.hexdigest())
        out["spans"].append(spans)
    return out | {"doc_id": batch.column(0)}
