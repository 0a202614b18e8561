"""Newest-version selection for tables that receive repeated exports of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Written as a ``max`` over a struct led by ``order_by``, so it is one
    aggregate with a map-side partial step: no sort of the whole table and no
    window, and a key exported many times is reduced before it is shuffled.
    Rows tied on ``order_by`` are broken by the remaining columns, so the
    result does not depend on row order.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_newest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_newest.{c}").alias(c) for c in [order_by, *rest]]
    ).select(*df.columns)
