"""Token counts of texts that change, without encoding them anew.

A text is kept as the leaves of a tree: pieces that the tokenizer encodes
independently.  Each node knows the characters and tokens below it.  An edit
finds its leaves from the top, encodes only those and their neighbours again
and corrects the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlytics.llm.encoding import TextEncoder, shared_encoder
from adlytics.llm.frames import id_and_text, map_arrow
from adlytics.llm.secrets import secret_areas

_CUT = re.compile(r"(?<=\S)(?= \S)")
COUNT_SCHEMA = "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_encoded_chars long"


class TokenTree:
    """The token count of a text under edits; ``encoded`` counts the characters encoded for them."""

    def __init__(self, text: str, encoder: TextEncoder):
        self._encoder, self.encoded = encoder, 0
        self._leaves = _CUT.split(text)
        self._first = 1 << max(len(self._leaves) - 1, 0).bit_length()
        self._sums = np.zeros((2 * self._first, 2), np.int64)
        here = self._sums[self._first : self._first + len(self._leaves)]
        here[:, 0] = [len(x) for x in self._leaves]
        here[:, 1] = encoder.piece_sizes(self._leaves)
        level = self._first
        while level > 1:
            self._sums[level // 2 : level] = self._sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the present text with ``new``."""
        length = int(self._sums[1, 0])
        first, before = self._find(max(start - 2, 0))
        last, _ = self._find(min(end, length - 1)) if length else (first, 0)
        old = "".join(self._leaves[first : last + 1])
        changed = old[: start - before] + new + old[end - before :]
        pieces = _CUT.split(changed)
        self.encoded += len(changed)
        # One leaf takes the new text; the others stay as empty leaves.
        self._set(first, changed, sum(self._encoder.piece_sizes(pieces)))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf begins."""
        node, begin = 1, 0
        while node < self._first:
            node *= 2
            if begin + self._sums[node, 0] <= place and self._sums[node + 1, 0]:
                begin += int(self._sums[node, 0])
                node += 1
        return node - self._first, begin

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self._leaves[leaf] = text
        node = self._first + leaf
        change = np.array([len(text), tokens]) - self._sums[node]
        while node:
            self._sums[node] += change
            node //= 2


def cleaning_edits(text: str, mask: str = "[secret]", least: int = 20) -> list[tuple[int, int, str]]:
    """Edits that clean a text, last first: secrets are masked and lines seen before are removed.

    Only lines of ``least`` characters or more are removed; a secret inside a removed line goes with it.
    """
    edits, seen, at = [], set(), 0
    for line in text.splitlines(keepends=True):
        bare = line.strip()
        if len(bare) >= least and bare in seen:
            edits.append((at, at + len(line), ""))
        seen.add(bare)
        at += len(line)
    removed = [(a, b) for a, b, _ in edits]
    for start, end in secret_areas(text):
        if not any(a < end and start < b for a, b in removed):
            edits.append((start, end, mask))
    return sorted(edits, reverse=True)


def count_cleaned_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``COUNT_SCHEMA`` for every row: tokens of the whole text, before and after cleaning.

    ``n_encoded_chars`` is what the edits made the tokenizer read again.  A
    null text is empty and has no tokens.
    """

    def count(batch: pa.RecordBatch) -> dict:
        encoder, texts = shared_encoder(tokenizer), batch.column(1).to_pylist()
        before = [len(ids) for ids in encoder.encode(texts)]
        after, n_edits, encoded = list(before), [0] * len(texts), [0] * len(texts)
        for k, text in enumerate(texts):
            if edits := cleaning_edits(text):
                tree = TokenTree(text, encoder)
                for edit in edits:
                    tree.edit(*edit)
                after[k], n_edits[k], encoded[k] = tree.n_tokens, len(edits), tree.encoded
        return {
            "doc_id": batch.column(0), "n_tokens": before, "n_edits": n_edits, "n_tokens_after": after,
            "n_encoded_chars": encoded,
        }

    return map_arrow(id_and_text(docs), count, COUNT_SCHEMA)
