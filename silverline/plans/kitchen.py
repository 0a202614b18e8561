"""How busy outlets' kitchens are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.plans.orders import newest_orders


def peak_kitchen_load(orders: DataFrame) -> DataFrame:
    """Per outlet and day of placing, the most orders in preparation at once and the earliest such moment.

    An order is in preparation from when it was placed until just before it was
    ready; orders without both times, or ready no later than placed, don't count.
    Loads are looked at whenever an order is placed, as only then can they rise.

    Starts and ends are added up per instant, then put in order within each day.
    What was still in preparation when a day began comes from the days' sums, so
    no task has to hold all orders of a busy outlet.
    """
    cooked = newest_orders(orders, ("outlet_id", "order_placed_at", "order_ready_at")).where(
        "outlet_id IS NOT NULL AND order_ready_at > order_placed_at"
    )
    steps = F.array(
        F.struct(F.col("order_placed_at").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("placed")),
        F.struct(F.col("order_ready_at").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("placed")),
    )
    changes = (
        cooked.select("outlet_id", F.inline(steps))
        .groupBy("outlet_id", "at")
        .agg(F.sum("change").alias("change"), F.max("placed").alias("placed"))
        .withColumn("order_date", F.to_date("at"))
    )
    earlier_days = Window.partitionBy("outlet_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("outlet_id", "order_date").agg(F.sum("change").alias("change"))
    opening = days.select("outlet_id", "order_date", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("opening"))
    in_day = Window.partitionBy("outlet_id", "order_date").orderBy("at")
    loads = changes.withColumn("since_midnight", F.sum("change").over(in_day)).where("placed")
    load = (F.col("opening") + F.col("since_midnight")).alias("load")
    peaks = loads.join(opening, ["outlet_id", "order_date"]).select("outlet_id", "order_date", "at", load)
    peak = F.min(F.struct((-F.col("load")).alias("load"), "at")).alias("peak")
    return peaks.groupBy("outlet_id", "order_date").agg(peak).select(
        "outlet_id", "order_date", (-F.col("peak.load")).alias("peak_orders"), F.col("peak.at").alias("peak_at")
    )
