"""Packing of tokenized documents into fixed-length training sequences.

The number of pieces of each length is all that a plan needs, and there are
at most ``capacity`` lengths.  So the plan is made once from that small
histogram, whatever the size of the corpus, and every piece finds its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.encoding import shared_encoder
from adlytics.llm.frames import arrow_schema, id_and_text, map_arrow, saved

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, for ``counts`` pieces by length.

    Pieces above a third of the capacity are matched greedily: the longest
    left takes the longest other that still fits, and at most two of them
    share a sequence.  Then the shorter ones, longest first, go to the
    smallest gap that holds them.

    Rows ``(length, first rank, first sequence, offset, copies)``: from that
    rank on, each sequence in turn takes ``copies`` pieces from ``offset`` on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    rows: list[tuple[int, int, int, int, int]] = []
    taken = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, count)
    sequences = 0

    def place(length: int, first: int, count: int, offset: int, copies: int = 1) -> None:
        rows.append((length, taken[length], first, offset, copies))
        taken[length] += count * copies
        left[length] -= count * copies

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            other = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            count = left[n] if other is None else left[n] // 2 if other == n else min(left[n], left[other])
            place(n, sequences, count, 0)
            if other is not None:
                place(other, sequences, count, n)
            if rest := capacity - n - (other or 0):
                gaps.setdefault(rest, []).append((sequences, count))
            sequences += count
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = min((g for g in gaps if g >= n), default=None)
            if gap is None:
                count = -(-left[n] // (capacity // n))
                gaps[gap := capacity] = [(sequences, count)]
                sequences += count
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            copies = min(gap // n, left[n])
            full = min(count, left[n] // copies)
            place(n, first, full, capacity - gap, copies)
            if rest := gap - copies * n:
                gaps.setdefault(rest, []).append((first, full))
            if full < count:
                gaps.setdefault(gap, []).append((first + full, count - full))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut only where they exceed ``capacity``.

    A longer document gives pieces of ``capacity`` ids; only its first may be shorter.
    """
    schema = arrow_schema(docs.sparkSession, PIECE_SCHEMA)
    end = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                out = []
                found = encoder.encode(rows.column(1).to_pylist())
                for key, ids in zip(rows.column(0).to_pylist(), found, strict=True):
                    ids = np.concatenate([ids, end])
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    raw = memoryview(ids).cast("B")
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        out.append((key, k, a, b - a, zlib.crc32(raw[4 * a : 4 * b])))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return id_and_text(docs).mapInArrow(run, PIECE_SCHEMA)


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, rows_per_block: int = 200_000
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the matching finds.

    One row per piece: ``PLACE_SCHEMA``.  A null text is empty and takes one
    place for its end id.  Repeated rows are packed as often as they occur.
    """
    pieces = saved(token_pieces(docs, tokenizer, end_id, capacity), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_bins(counts, capacity)

    # A rank within a length: one length can hold a third of all pieces, so each is
    # numbered in blocks, and a block starts after the pieces of the blocks before it.
    blocks = -(-sum(counts.values()) // rows_per_block) or 1
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("length", "block").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "block"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank"))
    return map_arrow(ranked, _placer(plan), PLACE_SCHEMA, rows=100_000)


def _placer(plan: np.ndarray) -> Callable[[pa.RecordBatch], dict]:
    # One sorted key of length and rank finds the row of the plan; ranks stay far below 2**48.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        length, rank = (columns[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        _, first_rank, sequence, offset, copies = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
        turn = rank - first_rank
        columns["sequence_id"] = sequence + turn // copies
        columns["offset"] = offset + turn % copies * length
        return columns

    return place
