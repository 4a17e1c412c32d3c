"""The text and number rules agree with plain Python versions on generated strings."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics.functions.text import (
    is_blank,
    parse_double_or_zero,
    parse_int_or_zero,
    split_drop_trailing,
    utf16_length,
)

ALPHABET = st.sampled_from(list("ab|;, \t") + ["　", " ", "😀", "é", "7", "-", "+", ".", "e", "x"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_java(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def blank_like_java(s):
    return s is None or all(ch.isspace() or ch in " 　" for ch in s)


def int_like_java(s: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) < 2**31:
        return int(s)
    return 0


def double_like_java(s: str) -> float:
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)", t):
        return float(t.rstrip("fFdD").replace("Infinity", "inf"))
    return 0.0


def _rows(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "s string")


@SETTINGS
@given(TEXTS)
def test_split_and_length_match_python(spark, texts):
    df = _rows(spark, texts).select(
        "s",
        split_drop_trailing(F.col("s"), "|").alias("pipes"),
        split_drop_trailing(F.col("s"), ";").alias("semis"),
        utf16_length(F.col("s")).alias("n"),
        is_blank(F.col("s")).alias("blank"),
    )
    for r in df.collect():
        s = r["s"]
        assert r["pipes"] == split_like_java(s, "|")
        assert r["semis"] == split_like_java(s, ";")
        assert r["n"] == len(s.encode("utf-16-be")) // 2
        assert r["blank"] == blank_like_java(s)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789+-. eEdfxN")), max_size=12), min_size=1, max_size=25))
def test_number_rules_match_python(spark, texts):
    df = _rows(spark, texts).select(
        "s", parse_int_or_zero(F.col("s")).alias("i"), parse_double_or_zero(F.col("s")).alias("d")
    )
    for r in df.collect():
        assert r["i"] == int_like_java(r["s"])
        want = double_like_java(r["s"])
        assert (math.isnan(r["d"]) and math.isnan(want)) or r["d"] == want
