"""Reconciling parent rows against the totals of their child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_total(quantity: Column, price: Column) -> Column:
    """Signed, unrounded product; NULL when either factor is NULL."""
    return quantity * price


def child_totals(
    lines: DataFrame,
    keys: Sequence[str],
    amount: Column,
    total_name: str = "computed_items_total",
    priced_name: str | None = None,
    rows_name: str | None = None,
) -> DataFrame:
    """Sum ``amount`` per key, skipping NULL amounts; NULL when none is present.

    A partial aggregate runs before the shuffle, so a key holding a large share
    of the lines is combined on the map side and shuffles one row per task.
    """
    aggs = [F.sum(amount).alias(total_name)]
    if priced_name:
        aggs.append(F.count(amount).alias(priced_name))
    if rows_name:
        aggs.insert(0, F.count(F.lit(1)).alias(rows_name))
    return lines.groupBy(*keys).agg(*aggs)


def lookup(facts: DataFrame, dim: DataFrame, on: Sequence[str], attributes: dict[str, Column]) -> DataFrame:
    """Left-join ``facts`` to the chosen ``attributes`` of ``dim`` on ``on``.

    Every fact row stays; a key repeated in ``dim`` repeats its facts.
    """
    picked = dim.select(*[F.col(k) for k in on], *[c.alias(n) for n, c in attributes.items()])
    return facts.join(picked, list(on), "left")


def attach_totals(parents: DataFrame, totals: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join per-key totals to their parents; parents without children stay."""
    return parents.join(totals, list(on), "left")
