"""64-bit names of words and of runs of words, for many texts at once.

Equal words get equal names in every task, so nothing has to be looked up.
"""

from __future__ import annotations

import numpy as np

from adlytics.llm.shingles import mixed, range_hashes

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_names(line: bytes) -> np.ndarray:
    """The name of each word of ``line``, whose words are parted by single blanks."""
    if not line:
        return np.empty(0, np.uint64)
    data = np.frombuffer(line, np.uint8)
    blanks = np.flatnonzero(data == 32)
    return range_hashes(data, np.append(0, blanks + 1), np.append(blanks, len(data)))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of what ``left`` and ``right`` name, one after the other."""
    return mixed(left * _BASE + (right ^ (right >> np.uint64(29))))


def window_names(words: np.ndarray, window: int) -> np.ndarray:
    """The name of each run of ``window`` words, by its first word."""
    names, width = words, 1
    while 2 * width <= window:
        names = joined(names[:-width], names[width:])
        width *= 2
    rest = window - width
    return joined(names[:-rest], names[rest:]) if rest else names
