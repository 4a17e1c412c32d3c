"""Whole texts to token ids, with the ids of words already met kept at hand.

The public tokenizers first cut a text into small pieces and then merge
inside each piece.  A blank between two other characters is always such a
cut, so each blank-separated word can be encoded once and its ids joined.
The result equals encoding the whole text.  Texts that hold one of the
tokenizer's added tokens, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from functools import lru_cache

import numpy as np

from adlytics.llm.frames import kept

#: Lone surrogates cannot occur in a column of text, so they mark words that need their own entry.
_FIRST, _WIDE = "\ud800", "\ud801"
#: How byte-level vocabularies write a blank.
_BLANK = "\u0120"
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with the tokenizer file ``path``; its special strings get their special ids.

    ``max_words`` bounds the words kept; beyond it the longer half, which recurs least, is forgotten.
    """

    def __init__(self, path: str, max_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._rule = _blank_rule(path)
        self._blank_first = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._blank_first[[k for token, k in self._tokenizer.get_vocab().items() if token[0] == _BLANK]] = True
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._closes = np.zeros(len(self._blank_first), bool)
        if suffix:
            self._closes[[k for token, k in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._max_words = max_words
        self._ids: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if self._rule is None:
            return [np.array(e.ids, dtype="<u4") for e in self._batch(texts)]
        whole = [any(a in t for a in self._added) for t in texts]
        words = [[] if as_one else self._words(t) for t, as_one in zip(texts, whole, strict=True)]
        self._learn(set().union(*words))
        out = []
        for text, parts, as_one in zip(texts, words, whole, strict=True):
            if as_one:
                out.append(np.array(self._batch([text])[0].ids, dtype="<u4"))
                continue
            try:
                joined = b"".join(map(self._ids.__getitem__, parts))
            except TypeError:  # a run of blanks: cut only where a single blank stands alone
                first, *rest = _BETWEEN.split(text)
                parts = [_FIRST + _WIDE + first, *(_WIDE + w for w in rest)]
                self._learn({*parts}, keep=True)
                joined = b"".join(map(self._ids.__getitem__, parts))
            out.append(np.frombuffer(joined, dtype="<u4"))
        return out

    def piece_sizes(self, pieces: list[str]) -> list[int]:
        """The number of ids of each piece of a text that was cut before single blanks."""
        if self._rule != "kept":
            return [len(ids) for ids in self.encode(pieces)]
        keys = [w[1:] if w[:1] == " " and w[1:2] != " " else _FIRST + _WIDE + w for w in pieces]
        keys = [_WIDE + k if k[:1] != _FIRST and (" " in k or _touches_blank(k)) else k for k in keys]
        self._learn({*keys}, keep=True)
        return [len(self._ids[k]) // 4 for k in keys]

    def _words(self, text: str) -> list[str]:
        if self._rule == "dropped":
            return text.replace("\n", " ").split(" ")
        words = text.split(" ")
        words[0] = _FIRST + words[0]
        return words

    def _learn(self, words: set[str], keep: bool = False) -> None:
        if len(self._ids) > self._max_words and not keep:
            middle = sorted(map(len, self._ids))[len(self._ids) // 2]
            self._ids = {w: ids for w, ids in self._ids.items() if len(w) < middle}
        new = [w for w in words if w not in self._ids]
        if self._rule == "dropped":
            self._learn_joined(self._learn_lettered(new) if self._closes.any() else new)
            return
        marked = [w for w in new if w[:1] == _FIRST or w[:1] == _WIDE]
        wide = [w for w in marked if _WIDE in w[:2] or not _touches_blank(w)]
        for word, e in zip(wide, self._batch([_as_written(w) for w in wide]), strict=True):
            self._ids[word] = np.array(e.ids, dtype="<u4").tobytes()
        unusable = {w for w in new if not w or w.strip() != w}.union(marked)
        self._ids.update(dict.fromkeys(unusable.difference(wide)))
        self._learn_joined([w for w in new if w not in unusable] if unusable else new)

    def _learn_lettered(self, words: list[str]) -> list[str]:
        """Learn the words that are letters with or without punctuation behind them; returns the others.

        Letters and punctuation are always cut apart, so each is encoded once, whatever it stands with.
        """
        parts, others = {}, []
        for word in words:
            letters = word.rstrip(string.punctuation)
            if letters.isascii() and letters.isalpha():
                parts[word] = letters.lower(), word[len(letters) :]
            elif letters.isalpha() and _stays_letter(letters[-1]):
                parts[word] = letters, word[len(letters) :]
            else:
                others.append(word)
        self._learn_joined([w for w in {tail for _, tail in parts.values()} if w not in self._ids])
        new = [w for w in {letters for letters, _ in parts.values()} if w not in self._ids]
        for k in range(0, len(new), 512):
            part = new[k : k + 512]
            ids = np.array(self._batch([" ".join(part)])[0].ids, dtype="<u4")
            ends = np.flatnonzero(self._closes[ids]) + 1
            if len(ends) != len(part):  # normalising took a letter apart
                self._learn_joined(part)
                continue
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            self._ids.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        known = self._ids
        known.update({word: known[letters] + known[tail] for word, (letters, tail) in parts.items()})
        return others

    def _learn_joined(self, words: list[str], at_once: int = 512) -> None:
        """Encode many words as one text and give each the ids that start in it."""
        for k in range(0, len(words), at_once):
            part = words[k : k + at_once]
            text = " " + " ".join(part)
            if self._rule == "kept":  # only a word's first id can begin with a blank
                ids = np.array(self._batch([text])[0].ids, dtype="<u4")
                bounds = np.append(np.flatnonzero(self._blank_first[ids]), len(ids))
            else:
                e = self._tokenizer.encode(text, add_special_tokens=False)
                ids = np.array(e.ids, dtype="<u4")
                starts = np.array(e.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
                bounds = np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in part)]))
            raw, bounds = ids.tobytes(), (4 * bounds).tolist()
            self._ids.update(zip(part, map(raw.__getitem__, map(slice, bounds, bounds[1:])), strict=True))

    def _batch(self, texts: list[str]):
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that words are learnt once."""
    return kept(path, lambda: TextEncoder(path))


@lru_cache(10_000)
def _stays_letter(letter: str) -> bool:
    """Whether no mark comes off ``letter`` in normalising; punctuation would join that mark."""
    return unicodedata.normalize("NFC", letter).lower().isalpha()


def _as_written(word: str) -> str:
    """The text that a word stands for: all but the first follow a blank."""
    if word.startswith(_FIRST):
        return word.lstrip(_FIRST + _WIDE)
    return " " + word.lstrip(_WIDE)


def _touches_blank(word: str) -> bool:
    word = word.lstrip(_FIRST)
    return not word or word[0].isspace() or word[-1].isspace()


def _blank_rule(path: str) -> str | None:
    """``kept``: a word's ids include its leading blank; ``dropped``: blanks leave no ids; None: unknown."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec.get("pre_tokenizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
        return "kept" if not spec.get("normalizer") else None
    steps = before.get("pretokenizers") or [{}]
    if steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert"):
        pattern = steps[0]["pattern"].get("Regex", "")
        return "dropped" if r"[^\s\p{L}\p{N}]+" in pattern and " " not in pattern else None
    return None
