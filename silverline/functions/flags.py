"""Quality flags: boolean columns that mark bad rows without dropping them.

Several flags follow SQL three-valued logic and can be NULL, so filtering on
``~flag`` silently loses rows; count NULL flags as unknown.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest gap between a stated and a computed total that still counts as equal.
AMOUNT_TOLERANCE = Decimal("0.01")


def flag_missing(c: Column) -> Column:
    """True when the value is missing; never NULL."""
    return c.isNull()


def flag_state_conflict(status: Column, state: str, evidence: Column) -> Column:
    """Status equals ``state`` although ``evidence`` of a later state exists."""
    return (status == F.lit(state)) & evidence.isNotNull()


def flag_out_of_order(earlier: Column, later: Column) -> Column:
    """Both times exist and ``later`` is strictly before ``earlier``; never NULL."""
    return F.coalesce(later < earlier, F.lit(False))


def flag_code_mismatch(actual: Column, expected: Column) -> Column:
    """Two normalised codes differ; NULL when either is missing."""
    return actual != expected


def flag_amount_mismatch(stated: Column, computed: Column, tolerance: Decimal = AMOUNT_TOLERANCE) -> Column:
    """No computed amount, or the absolute gap exceeds the tolerance.

    The tolerance is a decimal literal so decimal money is compared exactly.
    """
    return computed.isNull() | (F.abs(stated - computed) > F.lit(tolerance))


def flag_zero(c: Column) -> Column:
    """Value is zero; NULL when the value is NULL."""
    return c == F.lit(0)


def flag_negative(c: Column) -> Column:
    """Value is below zero; NULL when the value is NULL."""
    return c < F.lit(0)
