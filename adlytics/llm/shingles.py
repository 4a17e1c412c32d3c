"""Sets of word shingles and their MinHash signatures, for many texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PRIME = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def words_in_line(text: str) -> bytes:
    """The words of ``text``, A-Z in lower case, with one blank between them."""
    return b" ".join(text.encode().translate(_LOWER).split())


#: Bytes hashed at once, and powers up and down for that many: memory does not grow with a text.
_BLOCK = 1 << 18
_UP, _DOWN = (
    np.multiply.accumulate(np.append(np.uint64(1), np.full(_BLOCK, base, np.uint64)))
    for base in (_PRIME, pow(_PRIME, -1, 2**64))
)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges, in order of ``starts``: equal bytes give equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    longest = _BLOCK // 2
    for k in np.flatnonzero(ends - starts > longest):
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    short = np.flatnonzero(ends - starts <= longest)
    if len(short) < len(starts):
        out[short] = range_hashes(data, starts[short], ends[short])
        return out
    at = 0
    while at < len(starts):
        upto = int(np.searchsorted(starts, starts[at] + longest, "right"))
        a, b = starts[at:upto] - starts[at], ends[at:upto] - starts[at]
        block = data[starts[at] : starts[at] + b.max()]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * _UP[: len(block)], out=sums[1:])
        out[at:upto] = mixed((sums[b] - sums[a]) * _DOWN[a])
        at = upto
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(lines: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each line, and where each line's begin.

    A line with fewer words is one shingle as a whole; an empty line has none.
    """
    data = np.frombuffer(b" ".join(lines), np.uint8)
    lengths = np.array([len(line) for line in lines], dtype=np.int64)
    begin = np.cumsum(lengths + 1) - lengths - 1
    blanks = np.flatnonzero(data == 32)
    starts = np.unique(np.concatenate([begin[lengths > 0], blanks + 1]))
    owner = np.searchsorted(begin, starts, "right") - 1
    real = (starts < begin[owner] + lengths[owner]) if len(starts) else np.zeros(0, bool)
    starts, owner = starts[real], owner[real]
    n_words = np.bincount(owner, minlength=len(lines))
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(starts)) - first[owner]
    heads = np.flatnonzero((place + size <= n_words[owner]) | ((place == 0) & (n_words[owner] < size)))
    lasts = np.minimum(heads + size, first[owner[heads]] + n_words[owner[heads]])
    own = owner[heads]
    at_end = lasts == first[own] + n_words[own]
    following = starts[np.minimum(lasts, len(starts) - 1)] - 1 if len(starts) else lasts
    ends = np.where(at_end, begin[own] + lengths[own], following)
    hashes = range_hashes(data, starts[heads], ends)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    counts = np.bincount(own[new], minlength=len(lines))
    return hashes[new], np.concatenate([[0], np.cumsum(counts)])


def signatures(hashes: np.ndarray, bounds: np.ndarray, functions: int) -> np.ndarray:
    """``functions`` MinHash values of 16 bits for each set; sets without shingles have zeros."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, functions), np.uint16)
    if len(full):
        keys = mixed(np.arange(1, functions + 1, dtype=np.uint64) * np.uint64(_PRIME)) | np.uint64(1)
        for k, key in enumerate(keys):
            least = np.minimum.reduceat((hashes ^ (key >> np.uint64(1))) * key, bounds[full])
            out[full, k] = (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return out
