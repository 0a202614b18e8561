"""Checks of orders against their own history and against the staff list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import labels
from silverline.plans.orders import ORDER_KEY, newest_orders


def order_lifecycle_violations(orders: DataFrame) -> DataFrame:
    """The first impossible step in each order's exports.

    ``reopened``: completed after it was cancelled. ``cancelled_after_delivery``:
    newly cancelled although an earlier export had a delivery time.
    ``delivery_withdrawn``: the delivery time of the export before is gone.
    Exports of one order that share ``exported_at`` are copies and count once.
    """
    status = labels.normalize_status(F.col("order_status"))
    exports = orders.groupBy(ORDER_KEY, "exported_at").agg(
        F.max(F.struct(status.alias("status"), F.col("order_delivered_at").isNotNull().alias("delivered"))).alias("export")
    ).select(ORDER_KEY, "exported_at", "export.*")
    in_time = Window.partitionBy(ORDER_KEY).orderBy("exported_at")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    steps = exports.select(
        "*",
        F.lag("status").over(in_time).alias("old_status"),
        F.lag("delivered").over(in_time).alias("was_delivered"),
        F.lag(cancelled).over(in_time).alias("was_cancelled"),
        F.max(cancelled).over(before).alias("ever_cancelled"),
        F.max("delivered").over(before).alias("ever_delivered"),
    )
    rule = (
        F.when((F.col("status") == "completed") & F.col("ever_cancelled"), "reopened")
        .when(cancelled & ~F.col("was_cancelled") & F.col("ever_delivered"), "cancelled_after_delivery")
        .when(~F.col("delivered") & F.col("was_delivered"), "delivery_withdrawn")
    )
    broken = steps.withColumn("rule", rule).where("rule IS NOT NULL")
    first = F.min(F.struct(F.col("exported_at").alias("violated_at"), "rule", "old_status", F.col("status").alias("new_status")))
    return broken.groupBy(ORDER_KEY).agg(first.alias("first")).select(ORDER_KEY, "first.*")


def staff_employed(staff: DataFrame, days: DataFrame) -> DataFrame:
    """How many are employed at each outlet on each of ``days`` (outlet_id, order_date), both ends of a job included.

    People starting and leaving are added up per outlet and day before they are
    put in order, so an outlet has at most one row a day there.
    """
    jobs = staff.where("left_on IS NULL OR left_on >= hired_on")
    changes = jobs.select("outlet_id", F.col("hired_on").alias("order_date"), F.lit(1).alias("change")).unionByName(
        jobs.where("left_on IS NOT NULL").select("outlet_id", F.date_add("left_on", 1).alias("order_date"), F.lit(-1).alias("change"))
    )
    asked = days.select("outlet_id", "order_date", F.lit(0).alias("change"))
    daily = changes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    daily = daily.groupBy("outlet_id", "order_date").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    so_far = F.sum("change").over(Window.partitionBy("outlet_id").orderBy("order_date"))
    return daily.withColumn("staff_employed", so_far).where("asked").select("outlet_id", "order_date", "staff_employed")


def orders_by_absent_staff(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Orders booked under someone who wasn't employed on the order's day, with the outlet's staff that day."""
    booked = newest_orders(orders, ("staff_id", "outlet_id", "order_placed_at")).where("staff_id IS NOT NULL AND order_placed_at IS NOT NULL")
    dated = booked.select(ORDER_KEY, "staff_id", "outlet_id", F.to_date("order_placed_at").alias("order_date"))
    people = staff.select("staff_id", "hired_on", "left_on", F.lit(True).alias("known"))
    finding = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("order_date") < F.col("hired_on"), "not_hired_yet")
        .when(F.col("order_date") > F.col("left_on"), "already_left")
    )
    absent = dated.join(people, ["staff_id"], "left").withColumn("finding", finding).where("finding IS NOT NULL")
    employed = staff_employed(staff, absent.where("outlet_id IS NOT NULL").select("outlet_id", "order_date"))
    return absent.join(employed, ["outlet_id", "order_date"], "left").select(
        ORDER_KEY, "staff_id", "outlet_id", "order_date", "finding",
        F.coalesce("staff_employed", F.lit(0)).cast("long").alias("staff_employed"),
    )
