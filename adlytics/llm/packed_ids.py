"""A binary format for token ids: patched frame-of-reference blocks.

A shard holds whole documents.  Its ids are cut into blocks of 256.  Each
block stores its smallest id once and the differences to it at the bit width
that ``PERCENTILE`` percent of them need.  The high bits of the others go to
an exception list.  An index of block starts lets a reader unpack any range
of ids without touching the rest.

Layout, little-endian: header; lengths of the documents; then for each block
its minimum, width, number of exceptions and start; then the exceptions
(place in the block, high bits); then the packed bits.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 256
PERCENTILE = 90
_MAGIC = b"PFR1"
_HEADER = struct.Struct("<4sQQQ")


def pack(documents: list[np.ndarray]) -> bytes:
    """One shard with the ids (unsigned, 32 bits) of ``documents`` in their order."""
    lengths = np.array([len(d) for d in documents], dtype="<u8")
    ids = np.concatenate([*documents, np.empty(0, "<u4")]).astype("<u4", copy=False)
    n = len(ids)
    blocks = -(-n // BLOCK)
    if blocks * BLOCK > n:
        ids = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1], "<u4")])
    ids = ids.reshape(blocks, BLOCK)
    least = ids.min(axis=1) if blocks else np.empty(0, "<u4")
    over = ids - least[:, None]
    at = BLOCK * PERCENTILE // 100 - 1
    common = np.partition(over, at, axis=1)[:, at] if blocks else least
    width = np.where(common > 0, np.floor(np.log2(np.maximum(common, 1))).astype(np.int64) + 1, 0)
    high = (over.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype("<u4")
    row, place = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(width * (BLOCK // 8))]).astype("<u8")
    bits = np.empty(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        flat = np.unpackbits(over[rows].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - w :]
        packed = np.packbits(flat.reshape(len(rows), -1), axis=1)
        bits[starts[rows].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(documents), n, len(row)),
            lengths.tobytes(),
            least.astype("<u4").tobytes(),
            width.astype(np.uint8).tobytes(),
            np.bincount(row, minlength=blocks).astype("<u2").tobytes(),
            starts.tobytes(),
            place.astype(np.uint8).tobytes(),
            high[row, place].tobytes(),
            bits.tobytes(),
        ]
    )


class Shard:
    """Reads a packed shard: ``lengths`` of its documents, and any range of its ids."""

    def __init__(self, data: bytes):
        magic, documents, self.n_ids, exceptions = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a shard of packed token ids")
        blocks, at = -(-self.n_ids // BLOCK), _HEADER.size

        def part(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.lengths = part("<u8", documents).astype(np.int64)
        self._least, self._width = part("<u4", blocks), part("u1", blocks)
        self._exceptions = np.concatenate([[0], np.cumsum(part("<u2", blocks), dtype=np.int64)])
        self._starts = part("<u8", blocks + 1).astype(np.int64)
        self._place, self._high = part("u1", exceptions), part("<u4", exceptions)
        self._bits = part("u1", int(self._starts[-1]) if blocks else 0)

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``end``, unpacking only the blocks that hold them."""
        end = self.n_ids if end is None else min(end, self.n_ids)
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, -(-end // BLOCK)
        over = np.zeros((last - first, BLOCK), "<u4")
        width = self._width[first:last]
        for w in np.unique(width[width > 0]).tolist():
            rows = np.flatnonzero(width == w)
            packed = self._bits[self._starts[first + rows][:, None] + np.arange(w * BLOCK // 8)]
            flat = np.zeros((len(rows) * BLOCK, 32), np.uint8)
            flat[:, 32 - w :] = np.unpackbits(packed, axis=1).reshape(-1, w)
            over[rows] = np.packbits(flat, axis=1).view(">u4").reshape(-1, BLOCK)
        a, b = self._exceptions[first], self._exceptions[last]
        row = np.repeat(np.arange(last - first), np.diff(self._exceptions[first : last + 1]))
        high = self._high[a:b].astype(np.uint64) << width[row].astype(np.uint64)
        over[row, self._place[a:b]] |= high.astype("<u4")
        return (over + self._least[first:last, None]).reshape(-1)[start - first * BLOCK : end - first * BLOCK]

    def document(self, k: int) -> np.ndarray:
        """The ids of the ``k``-th document."""
        start = int(self.lengths[:k].sum())
        return self.ids(start, start + int(self.lengths[k]))
