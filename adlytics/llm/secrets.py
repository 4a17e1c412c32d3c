"""Secrets in texts, from key patterns and from what literals are assigned to.

Patterns find well-known forms anywhere.  The lexer reads source code and
configuration inside a text: it pairs names with the literals they are given,
follows constants from name to name, and scores every literal by the most
sensitive name it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.frames import id_and_text, map_arrow

SPAN_SCHEMA = "array<struct<kind string, start int, end int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

#: name = value, name: value, "name": value, table["name"] = value, name := value, name => value; the value is one or
#: more quoted literals or names joined by +, or a bare word.  A type may stand before the sign, as in name: type = value;
#: inside its brackets a single colon ends it, so that no part of a line is read again for every name before it.
_INSIDE = r"(?:[^=\n:]|::)*?"
_TYPE = rf"""(?:&(?:'\w+[ \t]+)?)?+[A-Za-z_][\w.]*+(?:\[{_INSIDE}\]+|<{_INSIDE}>+)?+(?:[ \t]*\|[ \t]*[\w.]+)*+\??+"""
_QUOTED = (
    r"""(?:[rbfuRBFU]{1,2}(?=["'`]))?+(?:\"{3}(?:[^"\\]|\\[\s\S]|"(?!""))*+"{3}|'{3}(?:[^'\\]|\\[\s\S]|'(?!''))*+'{3}"""
    r"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)"""
)
_OPERAND = rf"""(?:{_QUOTED}|[\w./+=$@-]+)"""
_PAIR = re.compile(
    rf"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+(?::[ \t]*+({_TYPE})[ \t]*+=(?![=>])|:=|=>|=(?!=)|:(?!:))[ \t]*({_OPERAND}(?:[ \t]*\+[ \t]*{_OPERAND})*)"""
)
_PART = re.compile(_OPERAND)
_OPENING = re.compile(r"""[rbfuRBFU]{0,2}(\"{3}|'{3}|["'`])""")
_NAME = re.compile(r"\$?[A-Za-z_][\w.-]*")
#: Pairs such as key="password" value="..." name the second literal by the first.
_TITLES, _TITLED = {"key", "name", "id"}, "value"
_BETWEEN = re.compile(r"[\s,]*")

#: How strongly a word in a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0, "authkey": 1.0, "auth": 0.6,
    "bearer": 0.8, "signature": 0.5, "key": 0.5,
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
MIN_SCORE = 0.5
#: Names that end so say where a secret is or what it is called, not what it is.
_HARMLESS = {"url", "uri", "endpoint", "host", "path", "file", "name", "type"}
#: Names this sensitive may hold secrets of several words.
_STRONG = 0.9


class Literal(NamedTuple):
    start: int
    end: int
    text: str


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then in the order of ``KINDS``.

    Positions count characters, the end excluded.  Pattern spans are always
    kept; literals are added beside them, also where they overlap.
    """
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("literal", x.start, x.end) for x, score in assigned_literals(text) if score >= MIN_SCORE]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def assigned_literals(text: str) -> list[tuple[Literal, float]]:
    """Every literal that a name is given, with the score of the most sensitive name it reaches."""
    if "=" not in text and ":" not in text:
        return []
    known: dict[str, list[Literal]] = {}
    scores: dict[Literal, float] = {}
    # Names used before they are given a value, and how sensitive what they are used for is.
    unknown: set[Literal] = set()
    awaited: dict[str, float] = {}
    title, title_end = "", 0
    for m in _PAIR.finditer(text):
        found: list[Literal] = []
        for part in _PART.finditer(m[3]):
            value, start = part[0], m.start(3) + part.start()
            if opening := _OPENING.match(value):
                first, last = opening.end(), len(value) - len(opening[1])
                found.append(Literal(start + first, start + last, value[first:last]))
            elif _NAME.fullmatch(value) and value.lstrip("$") in known:
                found += known[value.lstrip("$")]
            else:
                found.append(Literal(start, start + len(value), value))
                if _NAME.fullmatch(value):
                    unknown.add(found[-1])
        # What looks like a type can be the name itself: "settings: password = ...".
        names = [n for n in (m[1], m[2]) if n]
        if title and m[1].lower() == _TITLED and _BETWEEN.fullmatch(text, title_end, m.start()):
            names.append(title)
        title, title_end = found[0].text if found and m[1].lower() in _TITLES else "", m.end()
        weight = max(max(sensitivity(n), awaited.get(n, 0.0)) for n in names)
        known |= dict.fromkeys(names, found)
        for literal in found:
            value = "".join(literal.text.split()) if weight >= _STRONG else literal.text
            scores[literal] = max(scores.get(literal, 0.0), weight * randomness(value))
            if literal in unknown:
                name = literal.text.lstrip("$")
                awaited[name] = max(awaited.get(name, 0.0), weight)
    return list(scores.items())


def sensitivity(name: str) -> float:
    """0 to 1: how sensitive a name's words are, alone or two together (``api_key``)."""
    words = [w.lower() for w in _WORD.findall(name)]
    if words and words[-1] in _HARMLESS:
        return 0.0
    joined = [a + b for a, b in zip(words, words[1:])]
    return max((_SENSITIVE.get(w, 0.0) for w in words + joined), default=0.0)


def randomness(value: str) -> float:
    """0 to 1: how much a value looks generated rather than written."""
    if len(value) < 6 or any(c.isspace() for c in value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.isdigit, str.islower, str.isupper))
    return min(1.0, entropy / 3.5) * (1.0 if kinds > 1 or not value.isalnum() else 0.6)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row; a null text is empty and has none."""

    def find(batch: pa.RecordBatch) -> dict:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text)]
            for text in batch.column(1).to_pylist()
        ]
        return {"doc_id": batch.column(0), "spans": spans}

    return map_arrow(id_and_text(docs), find, f"doc_id long, spans {SPAN_SCHEMA}")


def secret_areas(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of the found secrets in order, overlapping spans as one."""
    areas: list[tuple[int, int]] = []
    for _, start, end in secret_spans(text):
        if areas and start < areas[-1][1]:
            areas[-1] = (areas[-1][0], max(areas[-1][1], end))
        else:
            areas.append((start, end))
    return areas


def masked(text: str, mask: str = "[secret]") -> str:
    """``text`` with every found secret replaced; overlapping spans are replaced once."""
    out, at = [], 0
    for start, end in secret_areas(text):
        out += [text[at:start], mask]
        at = end
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``; other columns and null texts stay as they are."""
    hide = F.udf(lambda text: None if text is None else masked(text), "string", useArrow=True)
    return docs.withColumn("text", hide("text"))
