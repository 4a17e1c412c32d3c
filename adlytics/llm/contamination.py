"""Benchmark passages in training documents, by Wu-Manber search over words.

The patterns are all runs of ``window`` consecutive words of the benchmark
items.  The search looks at the last two words of a possible place: a shift
table says how far it may jump, most often nearly a whole window.  Where the
shift is zero, those two words select a bucket of patterns, and comparing the
whole run confirms the find.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import map_arrow, saved

#: Bytes to blanks, all but digits, letters and non-ASCII; A-Z to a-z.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
FOUND_SCHEMA = "doc_id long, n_words long, n_hit long, hits array<int>, items array<string>"
_PASS_SCHEMA = f"{FOUND_SCHEMA}, text string"


def folded_words(text: str) -> list[bytes]:
    """Words of digits, ASCII letters in lower case and any other characters."""
    return text.encode().translate(_FOLD).split()


class PassageSearch:
    """Search tables for the windows of ``items`` (id and text).

    An item shorter than ``window`` is one window of its own length; each
    length has its own tables.  Items without words have no windows.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items = [key for key, _ in items]
        by_length: dict[int, dict[tuple, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, (_, text) in enumerate(items):
            words = folded_words(text)
            size = min(window, len(words))
            for at in range(len(words) - size + 1) if size else ():
                by_length[size][tuple(words[at : at + size])].add(k)
        self._tables = [(size, *self._table(size, runs)) for size, runs in sorted(by_length.items())]

    @staticmethod
    def _table(size: int, runs: dict[tuple, set[int]]) -> tuple[dict, dict]:
        shift: dict = {}
        buckets: dict = defaultdict(dict)
        for run, items in runs.items():
            pairs = list(zip(run, run[1:])) if size > 1 else list(run)
            for k, pair in enumerate(pairs):
                shift[pair] = min(shift.get(pair, size), len(pairs) - 1 - k)
            buckets[pairs[-1]][run] = items
        return shift, dict(buckets)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """``(start, end)`` of every place where a window occurs, and the items found."""
        spans, items = [], set()
        for size, shift, buckets in self._tables:
            if size > len(words):
                continue
            pairs = list(zip(words, words[1:])) if size > 1 else words
            back = size - 2 if size > 1 else 0
            at, end, jump, look = back, len(pairs), max(size - 1, 1), shift.get
            while at < end:
                step = look(pairs[at], jump)
                if step:
                    at += step
                    continue
                first = at - back
                if hit := buckets[pairs[at]].get(tuple(words[first : first + size])):
                    spans.append((first, first + size))
                    items |= hit
                at += 1
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """The union of half-open spans, flat and in order."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 20_000_000
) -> DataFrame:
    """Mark the words of every document that lie inside a benchmark window.

    Returns ``FOUND_SCHEMA``: ``hits`` are merged runs of word positions,
    ``items`` the sorted ids of the items found.  Null texts have no words.
    An item without an id still marks words but is not listed.

    The tables of one block of items (about ``block_chars`` characters) go to
    every task.  A larger benchmark takes one pass for each block.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    found = docs.select(
        "doc_id", F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"), "text",
    )
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        tables = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in block])
        last = k + 1 == blocks
        found = map_arrow(found, _searcher(tables, window), FOUND_SCHEMA if last else _PASS_SCHEMA)
        if not last:
            found = saved(found, "benchmark_passages")
    return found


def _searcher(items, window: int):
    made: list[PassageSearch] = []

    def search(batch: pa.RecordBatch) -> dict:
        if not made:
            made.append(PassageSearch(items.value, window))
        given = dict(zip(batch.schema.names, batch.columns, strict=True))
        out = given | {"n_words": [], "n_hit": [], "hits": [], "items": []}
        for text, hits, names in zip(*(given[c].to_pylist() for c in ("text", "hits", "items")), strict=True):
            words = folded_words(text or "")
            spans, found = made[0].find(words)
            out["n_words"].append(len(words))
            spans = merged([*zip(hits[::2], hits[1::2]), *spans])
            out["hits"].append(spans)
            out["n_hit"].append(sum(spans[1::2]) - sum(spans[::2]))
            out["items"].append(sorted({*names, *(made[0].items[i] for i in found)} - {None}))
        return out

    return search
