"""How many different guests an outlet served, over any range of dates.

Each outlet and date has one stored summary: its orders and a sketch of its
guests. Sketches of several dates merge into that of all of them, so a range is
answered from its summaries alone and a guest who came on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.orders import newest_orders
from silverline.sources.sinks import publish_partitions, read_published

#: A sketch has up to 2 ** PRECISION registers: a standard error of 0.3 %. Small ones stay small, and all but exact.
PRECISION = 16
SUMMARIES = "outlet_id long, orders long, guests binary, order_date date"


def daily_summaries(orders: DataFrame) -> DataFrame:
    """Per outlet and order date: the orders placed and a sketch of the registered guests among them."""
    placed = newest_orders(orders, ("outlet_id", "customer_id", "order_placed_at")).where("outlet_id IS NOT NULL AND order_placed_at IS NOT NULL")
    return placed.groupBy("outlet_id", F.to_date("order_placed_at").alias("order_date")).agg(
        F.count("order_id").alias("orders"), F.hll_sketch_agg("customer_id", PRECISION).alias("guests")
    )


def store_summaries(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Store the summaries of all dates in ``orders`` at ``path``, other dates as they were, and read the table."""
    publish_partitions(daily_summaries(orders), path, "order_date")
    return read_published(spark, path, SUMMARIES)


def _reached(summaries: DataFrame, keys: list[str | Column]) -> DataFrame:
    guests = F.hll_sketch_estimate(F.hll_union_agg("guests"))
    return summaries.groupBy(*keys).agg(F.sum("orders").alias("orders"), guests.alias("guests"))


def guests_between(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Orders and estimated guests of each outlet from ``first_day`` to ``last_day``, both included."""
    return _reached(summaries.where(F.col("order_date").between(F.lit(first_day), F.lit(last_day))), ["outlet_id"])


def rolling_guest_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each outlet and date with orders, those of the ``days`` up to it and the different guests among them.

    Every summary is sent to the dates that it counts for, where sketches are
    merged before they are shuffled.
    """
    later = F.sequence("order_date", F.date_add("order_date", days - 1))
    counted = summaries.select("outlet_id", "orders", "guests", F.explode(later).alias("order_date"))
    rolling = _reached(counted, ["outlet_id", "order_date"])
    return rolling.join(summaries.select("outlet_id", "order_date"), ["outlet_id", "order_date"], "left_semi").select(
        "outlet_id", "order_date", F.col("orders").alias(f"orders_{days}d"), F.col("guests").alias(f"guests_{days}d")
    )
