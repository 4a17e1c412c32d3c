"""The language of a text, by cross-parsing against labelled text of each language.

A suffix automaton of a language's sample accepts exactly the strings that
occur in it.  A text's words are cut greedily into the longest such strings.
The language that needs the fewest pieces for each letter wins.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.frames import id_and_text, map_arrow

#: Longer words are cut here, so that one endless word costs no more than its letters.
_LONGEST = 64


def suffix_automaton(words: list[str], letters: dict[str, int]) -> np.ndarray:
    """Transitions ``[state, letter]`` of the automaton of all strings inside ``words``.

    State 0 is the start and, as a target, means that no such string occurs.
    Letter 0 stands for any letter outside ``letters`` and never leads on.
    """
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    for word in dict.fromkeys(words):
        last = 0
        for c in (letters[c] for c in word):
            if c in step[last]:  # known from an earlier word
                known = step[last][c]
                if length[known] != length[last] + 1:
                    known = _split(step, link, length, last, c, known)
                last = known
                continue
            new = len(step)
            step.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and c not in step[at]:
                step[at][c] = new
                at = link[at]
            if at >= 0:
                known = step[at][c]
                link[new] = known if length[known] == length[at] + 1 else _split(step, link, length, at, c, known)
            last = new
    table = np.zeros((len(step), len(letters) + 1), np.int32)
    for state, out in enumerate(step):
        table[state, list(out)] = list(out.values())
    return table


def _split(step: list[dict], link: list[int], length: list[int], at: int, c: int, known: int) -> int:
    """Give the shorter strings that reach ``known`` a state of their own."""
    new = len(step)
    step.append(dict(step[known]))
    link.append(link[known])
    length.append(length[at] + 1)
    while at >= 0 and step[at].get(c) == known:
        step[at][c] = new
        at = link[at]
    link[known] = new
    return new


class LanguageModel:
    """One automaton per language, fitted on ``(lang, text)`` samples."""

    def __init__(self, samples: dict[str, list[str]], max_letters: int = 60_000):
        words = {lang: _sample_words(texts, max_letters) for lang, texts in sorted(samples.items())}
        used = sorted({c for found in words.values() for w in found for c in w})
        letters = {c: k for k, c in enumerate(used, 1)}
        self.languages = list(words)
        self.codes = np.array([ord(c) for c in used], np.uint32)
        self.tables = [suffix_automaton(found, letters) for found in words.values()]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without letters."""
        coded = [np.frombuffer((t or "").lower().encode("utf-32-le", "replace"), np.uint32) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
        codes = np.concatenate([*coded, np.empty(0, np.uint32)])
        is_letter = _letters()[codes]
        letters = np.bincount(owner[is_letter], minlength=len(texts))
        place = np.searchsorted(self.codes, codes).clip(max=max(len(self.codes) - 1, 0))
        known = self.codes[place] == codes if len(self.codes) else np.zeros(len(codes), bool)
        symbols = np.where(known, place + 1, 0).astype(np.int32)
        starts, sizes = _runs(is_letter, owner)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        still = np.searchsorted(-sizes, -np.arange(1, _LONGEST + 1), "right")  # words of that length or more
        pieces = np.array(
            [
                np.bincount(owner[starts], _pieces(table, symbols, starts, still), minlength=len(texts))
                for table in self.tables
            ]
        ).reshape(len(self.tables), len(texts))
        found = letters > 0
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        best = pieces.argmin(axis=0)
        costs = np.sort(pieces / np.maximum(letters, 1), axis=0)
        rival = costs[1] if len(costs) > 1 else np.ones(len(texts))
        score = np.where(found, 1 - 0.5 * costs[0] / np.maximum(rival, 1e-9), 0.0).clip(0, 1)
        return [self.languages[k] if ok else "und" for k, ok in zip(best, found, strict=True)], score


def _pieces(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, still: np.ndarray) -> np.ndarray:
    """Into how many longest matches each word falls; all words advance by one letter together."""
    count, state = np.ones(len(starts), np.int32), np.zeros(len(starts), np.int32)
    flat, width = table.reshape(-1), table.shape[1]
    for k, n in enumerate(still):
        if not n:
            break
        letter = symbols[starts[:n] + k]
        new = flat[state[:n] * width + letter]
        stuck = new == 0
        if k:
            count[:n] += stuck
        state[:n] = np.where(stuck, flat[letter], new)
    return count


def _runs(is_letter: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words: runs of letters of one text, cut at ``_LONGEST``."""
    same = np.zeros(len(owner) + 1, bool)
    same[1:-1] = is_letter[1:] & is_letter[:-1] & (owner[1:] == owner[:-1]) if len(owner) else False
    starts = np.flatnonzero(is_letter & ~same[:-1])
    sizes = np.flatnonzero(is_letter & ~same[1:]) + 1 - starts
    parts = -(-sizes // _LONGEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cut = np.repeat(starts, parts) + nth * _LONGEST
    return cut, np.minimum(_LONGEST, np.repeat(sizes, parts) - nth * _LONGEST)


def _sample_words(texts: list[str], max_letters: int) -> list[str]:
    words, n = [], 0
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            words.append(word[:_LONGEST])
            n += len(words[-1])
            if n >= max_letters:
                return words
    return words


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def fit_languages(docs: DataFrame, per_language: int = 100, max_chars: int = 2_000) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language and ``max_chars`` of each text.

    Rows without a language or text are not used; the choice follows a hash
    of the text, so it is the same in every run.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", F.substring("text", 1, max_chars).alias("text")
    )
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        samples.setdefault(r["lang"], []).append(r["text"])
    return LanguageModel(samples)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, over whole texts; ``und`` where there is no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        langs, score = shared.value.predict(batch.column(1).to_pylist())
        return {"doc_id": batch.column(0), "lang_pred": langs, "score": score}

    return map_arrow(id_and_text(docs), predict, "doc_id long, lang_pred string, score double", rows=256)
