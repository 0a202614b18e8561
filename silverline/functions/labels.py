"""Normalisation of hand-typed labels and codes.

``trim`` strips U+0020 spaces only; tabs, no-break spaces and other white space
stay, so a label typed with a tab keeps it. Runs of separators are not merged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order type spellings that mean eating in, after separators became spaces.
DINE_IN_SYNONYMS = ("dine in", "dinein")
DINE_IN = "dine-in"


def normalize_label(c: Column, separators: str = "_-") -> Column:
    """Each separator becomes a space, then end spaces are stripped, then lower case."""
    return F.lower(F.trim(F.translate(c, separators, " " * len(separators))))


def canonicalize(c: Column, synonyms: Iterable[str] = DINE_IN_SYNONYMS, value: str = DINE_IN) -> Column:
    """Replace any exact synonym by ``value``; other values pass through."""
    return F.when(c.isin(*list(synonyms)), F.lit(value)).otherwise(c)


def clean_order_type(c: Column) -> Column:
    """The cleaned order type: normalised label with dine-in spellings merged."""
    return canonicalize(normalize_label(c))


def normalize_status(c: Column) -> Column:
    """End spaces stripped and lower case; separators kept, no synonyms merged."""
    return F.lower(F.trim(c))


def normalize_code(c: Column) -> Column:
    """A currency code with end spaces stripped, in upper case."""
    return F.upper(F.trim(c))
