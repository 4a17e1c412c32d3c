"""Arithmetic on timestamps without a time zone, which no clock change disturbs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    span = end - start

    def part(field: str, size: int) -> Column:
        return F.extract(F.lit(field), span) * F.lit(size).cast("bigint")

    return (part("DAY", DAY) + part("HOUR", HOUR) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)).cast("bigint")


def micros_of(time: Column) -> Column:
    """Microseconds from the start of 1970 to ``time``, as a number that windows can range over."""
    return micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def hour_start(time: Column) -> Column:
    """The full hour that ``time`` lies in."""
    minutes, seconds = (F.extract(F.lit(field), time) for field in ("MINUTE", "SECOND"))
    return time - F.make_dt_interval(F.lit(0), F.lit(0), minutes, seconds)
