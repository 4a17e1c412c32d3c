"""Toxic documents, by how well two kinds of zstandard dictionaries compress them.

One dictionary is filled from ordinary text, the other with what toxic text
says far more often.  The windows compared are runs of a few letters that
together cover every word of a text.  Each letter is widened to four bytes: a
match of one letter is then long enough to count, and the compressed length
grows with the number of pieces a window must be put together from.  A text is
toxic if too large a share of its windows gets shorter with the toxic
dictionary; the shares that count are calibrated on texts that the dictionary
did not see.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import id_and_text, kept, map_arrow

_WORD = re.compile(r"[^\W\d_]+")
#: Letters of a window, and of the step to the next window of the same word.
_SIZE, _STEP = 6, 3
#: Words with more letters are not remembered.
_LONG = 40
#: Bytes saved that are told apart, and those from which shares of windows are taken.
_GAINS, _LEVELS = 8, [1, 2, 3, 5, 7]
#: A window is typical of toxic text if it is surely this many times as frequent there.
_TIMES = 5.0


class ToxicityModel(NamedTuple):
    """For each half of the learning texts an ordinary and a toxic dictionary, and the weights of the shares.

    ``known`` holds what the windows of the learning texts save, so that no task compresses them again.
    """

    halves: tuple[tuple[bytes, bytes], ...]
    weights: np.ndarray
    known: dict[str, int]

    @classmethod
    def fit(
        cls, toxic: list[str], ordinary: list[str], toxic_share: float, max_windows: int = 60_000
    ) -> ToxicityModel:
        """Fill dictionaries from each half of the texts and calibrate them on the other."""
        places: dict[str, int] = {}
        texts = [
            np.unique([places.setdefault(w, len(places)) for w in windows(t)], return_counts=True)
            for t in toxic + ordinary
        ]
        texts = [(ids.astype(np.int64), n) for ids, n in texts]
        y = np.repeat([1, 0], [len(toxic), len(ordinary)])
        half = np.concatenate([np.arange(len(toxic)) % 2, np.arange(len(ordinary)) % 2])
        names, halves = list(places), []
        x, saved = np.zeros((len(texts), len(_LEVELS) + 2)), np.zeros(len(names), dtype=np.int64)
        for k in (0, 1):
            learnt = [[texts[i] for i in np.flatnonzero((half == k) & (y == c))] for c in (0, 1)]
            halves.append(_dictionaries(names, learnt, max_windows))
            lengths = [_compressor(d) for d in halves[k]]
            gains = np.array([_gain(lengths, w) for w in names], dtype=np.int64)
            saved = saved * _GAINS + gains
            for i in np.flatnonzero(half != k):
                ids, n = texts[i]
                x[i] = _shares(np.bincount(gains[ids], weights=n, minlength=_GAINS))
        importance = np.array([1 - toxic_share, toxic_share]) / np.bincount(y, minlength=2).clip(1)
        return cls(tuple(halves), _logistic(x, y, importance[y] * len(y)), dict(zip(names, saved.tolist(), strict=True)))


class Scorer:
    """Scores texts with a model; remembers what the windows of up to ``max_words`` words save."""

    def __init__(self, model: ToxicityModel, max_words: int = 400_000):
        self._weights, self._max_words = model.weights, max_words
        self._lengths = [[_compressor(d) for d in half] for half in model.halves]
        self._learnt, self._windows = model.known, {}
        self._words: dict[str, bytes] = {}

    def score(self, text: str) -> float:
        """0 to 1: how likely ``text`` is toxic."""
        if len(self._words) > self._max_words:
            self._words, self._windows = {}, {}
        known = self._words
        found = b"".join([known[w] if w in known else self._gains(w) for w in _WORD.findall(text.lower())])
        both = np.bincount(np.frombuffer(found, np.uint8), minlength=_GAINS**2).reshape(_GAINS, _GAINS)
        at = (_shares(both.sum(axis=1)) + _shares(both.sum(axis=0))) @ self._weights / 2
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))

    def _gains(self, word: str) -> bytes:
        """What each window of ``word`` saves with both halves' dictionaries, one byte a window."""
        if len(word) > _LONG:  # hardly ever recurs
            return bytes(map(self._gain, _word_windows(word)))
        return self._words.setdefault(word, bytes([self._gain(w) for w in _word_windows(word)]))

    def _gain(self, window: str) -> int:
        saved = self._learnt.get(window, self._windows.get(window))
        if saved is None:
            first, second = (_gain(lengths, window) for lengths in self._lengths)
            saved = first * _GAINS + second
            if len(self._windows) < self._max_words:
                self._windows[window] = saved
        return saved


def windows(text: str) -> list[str]:
    """Overlapping runs of letters that cover every word, repeats included; blanks mark where words begin and end."""
    return [w for word in _WORD.findall(text.lower()) for w in _word_windows(word)]


def _word_windows(word: str) -> list[str]:
    word = f" {word} "
    return [word[i : i + _SIZE] for i in range(0, max(len(word) - _STEP, 1), _STEP)]


def _dictionaries(names: list[str], learnt: list[list], max_windows: int) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary; ``learnt`` holds the windows and counts of both classes' texts."""
    often, texts = np.zeros((2, len(names))), np.zeros((2, len(names)))
    for c in (0, 1):
        for ids, n in learnt[c]:
            often[c, ids] += n
            texts[c, ids] += 1
    rate = (often + [[1], [0]]) / often.sum(axis=1, keepdims=True).clip(1)
    with np.errstate(divide="ignore"):
        # Windows of few texts may be frequent by chance: two standard errors are taken off.
        times = np.log(rate[1] / rate[0]) - 2 * np.sqrt(1 / texts[1] + 1 / (texts[0] + 1))
    typical = (texts[1] >= 3) & (times >= np.log(_TIMES))
    apart = [i for i in np.argsort(times, kind="stable") if typical[i]]
    rest = [i for i in np.argsort(often[0], kind="stable") if often[0, i] and not typical[i]]
    # The last come first in a search, so they are the most telling and the most frequent.
    return tuple(b"".join(_wide(names[i]) for i in part[-max_windows:]) for part in (rest, apart))


def _gain(lengths: list, window: str) -> int:
    wide = _wide(window)
    ordinary, toxic = (len(compress(wide)) for compress in lengths)
    return min(max(ordinary - toxic, 0), _GAINS - 1)


def _shares(gains: np.ndarray) -> np.ndarray:
    """What the calibration weighs: 1, the shares of windows that save so many bytes, and the length."""
    total = gains.sum() + 50
    reached = np.cumsum(gains[::-1])[::-1][_LEVELS]
    return np.array([1.0, *np.sqrt(100 * reached / total), np.log(total)])


def _wide(window: str) -> bytes:
    # Letters that open a word are other letters than those inside one.
    return b"".join([_letter(c, window[0] == " ") for c in window])


@lru_cache(10_000)
def _letter(letter: str, opens: bool) -> bytes:
    return hashlib.blake2b(f"{letter}{opens}".encode(), digest_size=4).digest()


def _compressor(content: bytes):
    tables = 21 if len(content) > 100_000 else 16
    params = zstandard.ZstdCompressionParameters(
        window_log=24, hash_log=tables - 1, chain_log=tables, search_log=7, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False,
        write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=params).compress
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=params).compress


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    keep = ridge * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (importance * (p * (1 - p) + 1e-6))[:, None]).T @ x + keep
        w = w + np.linalg.solve(curve, x.T @ (importance * (y - p)) - keep @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit on the whole texts of at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``(doc_id, toxic)``; nulls are not used.  The choice
    follows a hash of ``doc_id``, so it is the same in every run.  Without
    toxic or ordinary examples every text gets a score near the known share.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    total, bad = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    place = F.xxhash64("doc_id").alias("place")
    chosen = [
        known.where(F.col("toxic") == c).select("*", place).orderBy("place", "doc_id").limit(per_class)
        for c in (1, 0)
    ]
    rows = id_and_text(docs).join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id").collect()
    rows.sort(key=lambda r: (r["place"], r["text"]))
    by_class = [[r["text"] for r in rows if r["toxic"] == c] for c in (1, 0)]
    return ToxicityModel.fit(*by_class, toxic_share=(bad + 1) / (total + 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row, over whole texts; a null text counts as empty."""
    shared, key = docs.sparkSession.sparkContext.broadcast(tuple(model)), uuid.uuid4().hex

    def score(batch: pa.RecordBatch) -> dict:
        scorer = kept(key, lambda: Scorer(ToxicityModel(*shared.value)))
        return {"doc_id": batch.column(0), "score": [scorer.score(t) for t in batch.column(1).to_pylist()]}

    return map_arrow(id_and_text(docs), score, "doc_id long, score double")
