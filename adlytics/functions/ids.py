"""Device-ID expressions: which events identify a user and which IDs they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.text import not_blank
from adlytics.schema import DEVICE_ID_COLUMNS


def has_any_device_id() -> Column:
    """True when any of the 15 ID columns is a non-empty string, for ``where``.

    Deliberately a plain OR of comparisons so the optimizer can push it into
    the Parquet scan (NULL counts as false in a filter).  Whitespace-only IDs
    pass here and are resolved later.
    """
    cond = None
    for name, _, _ in DEVICE_ID_COLUMNS:
        test = F.col(name) != ""
        cond = test if cond is None else (cond | test)
    return cond


def primary_user_id() -> Column:
    """First non-blank device ID in priority order with its long prefix, else NULL."""
    return F.coalesce(
        *[
            F.when(not_blank(F.col(name)), F.concat(F.lit(prefix), F.col(name)))
            for name, prefix, _ in DEVICE_ID_COLUMNS
        ]
    )


def all_device_ids() -> Column:
    """Every non-blank device ID in priority order, each with its short prefix.

    Blank columns become NULL and ``array_except`` drops them; it also drops
    repeats, but the IDs of one row never repeat because every column has
    its own prefix.
    """
    ids = F.array(
        *[
            F.when(not_blank(F.col(name)), F.concat(F.lit(prefix), F.col(name)))
            for name, _, prefix in DEVICE_ID_COLUMNS
        ]
    )
    return F.array_except(ids, F.array(F.lit(None).cast("string")))
