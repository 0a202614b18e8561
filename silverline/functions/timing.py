"""Elapsed-time expressions over wall-clock timestamps.

Differences are taken in whole microseconds, so they are exact whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` including fractions."""
    return micros_between(start, end).cast("double") / F.lit(MICROS_PER_MINUTE)


def days_between(start: Column, end: Column) -> Column:
    """Elapsed days from ``start`` to ``end`` including fractions."""
    return micros_between(start, end).cast("double") / F.lit(MICROS_PER_DAY)
