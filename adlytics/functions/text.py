"""String expressions with the exact semantics the ad jobs rely on.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular-expression class for all but "whitespace": Java's own
# whitespace set (tab, line breaks, separators) and every Unicode space
# separator such as U+3000 and the no-break spaces.
_NON_WHITESPACE = r"[^\p{javaWhitespace}\p{Z}]"


def is_blank(c: Column) -> Column:
    """True when the value is NULL, empty or made only of whitespace."""
    return F.coalesce(~c.rlike(_NON_WHITESPACE), F.lit(True))


def not_blank(c: Column) -> Column:
    """True when the value holds at least one non-whitespace character."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_whitespace_only(c: Column) -> Column:
    """True for a non-empty value made only of whitespace."""
    return F.coalesce((F.length(c) > 0) & ~c.rlike(_NON_WHITESPACE), F.lit(False))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")


def split_drop_trailing(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping inner empty tokens but dropping
    trailing ones: ``a;b;`` gives ``[a, b]``, ``;`` gives ``[]`` and the empty
    string gives ``['']``.  NULL stays NULL."""
    sep_re = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    stripped = F.regexp_replace(c, f"(?:{sep_re})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def split_all(c: Column, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping every field."""
    sep_re = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    return F.split(c, sep_re, -1)


# Integer text as accepted by the log ingest: an optional sign and ASCII
# digits, nothing else (no spaces, no decimal point).
_INT_TEXT = r"\A[+-]?[0-9]+\z"

# Floating-point text as accepted by Java's Double.parseDouble after trimming
# control characters and spaces: decimal or hexadecimal literals with an
# optional exponent and an optional f/F/d/D suffix, or NaN / Infinity.
_DOUBLE_TEXT = (
    r"\A[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)


def _trim_control(c: Column) -> Column:
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def int_text_valid(c: Column) -> Column:
    """True when the text parses as a 32-bit integer under the ingest rules."""
    return F.coalesce(c.rlike(_INT_TEXT) & _try_cast(c, "int").isNotNull(), F.lit(False))


def double_text_valid(c: Column) -> Column:
    """True when the text parses as a double under the ingest rules."""
    t = _trim_control(c)
    return F.coalesce(t.rlike(_DOUBLE_TEXT) & _try_cast(t, "double").isNotNull(), F.lit(False))


def parse_int_or_zero(c: Column) -> Column:
    """Text to 32-bit integer; anything that is not a plain integer in range is 0."""
    return F.when(c.rlike(_INT_TEXT), F.coalesce(_try_cast(c, "int"), F.lit(0))).otherwise(F.lit(0))


def parse_double_or_zero(c: Column) -> Column:
    """Text to double; anything that is not a Java floating-point literal is 0.0."""
    t = _trim_control(c)
    return F.when(t.rlike(_DOUBLE_TEXT), F.coalesce(_try_cast(t, "double"), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)
