"""Why an order's stated total differs from its lines.

An order's gap is often the amount of a few lines: they were left out of the
stated total, or counted twice. Only the lines of orders with a gap are gathered,
and the fewest that explain it are sought among each order's own lines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from silverline.plans.orders import ORDER_KEY, newest_orders, priced_line_amount, reconcile_amounts

LEFT_OUT, COUNTED_TWICE = "left_out", "counted_twice"
#: Stated and computed totals that differ by a cent agree.
TOLERANCE = 1


def fewest_summing_to(amounts: list[int], low: int, high: int) -> list[int] | None:
    """The places of the fewest amounts whose sum lies between ``low`` and ``high``; None if there are none.

    Sets of up to 1, 2, 4, ... amounts are tried in turn. For every sum that can
    still reach the range, the smallest set with that sum is kept.
    """
    order = sorted(range(len(amounts)), key=lambda k: -abs(amounts[k]))
    more, less = [0], [0]  # what the amounts still to come can add and take away
    for k in reversed(order):
        more.append(more[-1] + max(amounts[k], 0))
        less.append(less[-1] + min(amounts[k], 0))
    limit = 1
    while True:
        sums: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
        for done, k in enumerate(order, 1):
            add, take = more[len(order) - done], less[len(order) - done]
            found = dict(sums)
            for total, (count, chosen) in sums.items():
                own = total + amounts[k]
                if count < limit and (own not in found or found[own][0] > count + 1):
                    found[own] = (count + 1, (k, chosen))
            sums = {s: v for s, v in found.items() if s + take <= high and s + add >= low}
        fitting = [v for s, v in sums.items() if low <= s <= high and v[0]]
        if fitting:
            _, chosen = min(fitting, key=lambda v: v[0])
            places = []
            while chosen:
                places.append(chosen[0])
                chosen = chosen[1]
            return places
        if limit >= len(amounts):
            return None
        limit *= 2


def explain_gap(gap: int, amounts: list[int]) -> tuple[str | None, list[int] | None]:
    """The word for what happened to the fewest amounts that explain ``gap``, and their places."""
    best: tuple[str | None, list[int] | None] = (None, None)
    for word, sum_sought in ((LEFT_OUT, -gap), (COUNTED_TWICE, gap)):
        places = fewest_summing_to(amounts, sum_sought - TOLERANCE, sum_sought + TOLERANCE)
        if places is not None and (best[1] is None or len(places) < len(best[1])):
            best = word, places
    return best


@F.pandas_udf(StructType([StructField("explanation", StringType()), StructField("places", ArrayType(IntegerType()))]))
def _explained(gaps: pd.Series, amounts: pd.Series) -> pd.DataFrame:
    found = [explain_gap(int(g), [int(a) for a in own]) for g, own in zip(gaps, amounts)]
    return pd.DataFrame(found, columns=["explanation", "places"])


def explain_amount_gaps(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order whose newest stated total differs from its lines by more than a cent.

    ``explanation`` is ``left_out`` if taking the lines ``line_nos`` off the
    computed total gives the stated one, ``counted_twice`` if adding them once
    more does; it is NULL where no lines fit. Every line row counts, repeated
    ones too, except those without an amount or with an amount of 0. The lines
    of one order have to fit a task.
    """
    totals = reconcile_amounts(newest_orders(orders, ("total_amount",)), items)
    gaps = totals.where("has_amount_mismatch AND total_amount IS NOT NULL AND computed_items_total IS NOT NULL").select(
        ORDER_KEY, "total_amount", "computed_items_total",
        (F.col("total_amount") - F.col("computed_items_total")).cast("decimal(38,2)").alias("gap"),
    )
    cents = (priced_line_amount() * 100).cast("long")
    lines = items.select(ORDER_KEY, "line_no", cents.alias("cents")).where("cents <> 0")
    own = lines.join(gaps.select(ORDER_KEY), [ORDER_KEY], "left_semi").groupBy(ORDER_KEY).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "cents"))).alias("lines")
    )
    amounts = F.transform(F.coalesce("lines", F.array().cast("array<struct<line_no:int,cents:long>>")), lambda x: x["cents"])
    found = gaps.join(own, [ORDER_KEY], "left").withColumn("found", _explained((F.col("gap") * 100).cast("long"), amounts))
    line_nos = F.array_sort(F.transform("found.places", lambda k: F.get("lines", k)["line_no"]))
    return found.select(
        ORDER_KEY, "total_amount", F.col("computed_items_total").cast("decimal(38,2)").alias("computed_items_total"), "gap",
        "found.explanation",
        F.when(F.col("found.explanation").isNotNull(), F.size("found.places")).cast("long").alias("line_rows"),
        F.when(F.col("found.explanation").isNotNull(), line_nos).alias("line_nos"),
    )
