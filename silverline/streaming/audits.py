"""Continuous versions of the order, line and rate jobs.

Every stream here appends through Spark's file sink or an idempotent
foreachBatch, with a checkpoint, so it can be stopped and restarted anywhere
and still process each input row exactly once. Each function drains what is
available and returns; schedule it, or call it again, to keep results current.

Exact per-key totals that late rows must still change (order totals, distinct
orders per hour) are kept as narrow appended rows and aggregated when read:
an exact distinct count cannot live in streaming state without a watermark,
and a watermark would drop the late exports these reports must count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.functions import flags
from silverline.plans import orders as order_plan
from silverline.plans import rates as rate_plan
from silverline.sources.sinks import publish_partitions, read_published


def drain(frame: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Append the available rows of a streaming frame to a Parquet sink, then stop."""
    writer = frame.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_clean_order_items(lines: DataFrame, sink: str, checkpoint: str) -> None:
    """Audit a stream of order lines into ``sink``; the audit is row-local, so no state."""
    drain(order_plan.audit_order_items(lines), sink, checkpoint, "clean_order_items")


def stream_order_audit(
    orders: DataFrame, lines: DataFrame, outlets: DataFrame, state_root: str
) -> None:
    """Advance the order audit by the available order and line rows.

    Orders are cleaned and flagged as they arrive (the outlet table joins as
    a static side); lines append their signed amounts. Lines may arrive after
    their order: the totals and the amount flag are settled when the audit is
    read.
    """
    cleaned = orders.withColumns(order_plan.order_label_columns()).withColumns(order_plan.order_flag_columns())
    audited = order_plan.with_outlet_currency(cleaned, outlets).select(
        *[c for c in order_plan.ORDER_AUDIT_COLUMNS if c not in ("computed_items_total", "has_amount_mismatch")]
    )
    amounts = lines.select(order_plan.ORDER_KEY, order_plan.priced_line_amount().alias("amount"))
    drain(audited, f"{state_root}/orders", f"{state_root}/checkpoints/orders", "audit_orders")
    drain(amounts, f"{state_root}/line_amounts", f"{state_root}/checkpoints/line_amounts", "audit_line_amounts")


def read_order_audit(spark: SparkSession, state_root: str, orders_schema, amounts_schema) -> DataFrame:
    """The current order audit: stored audited orders with totals of every line seen so far."""
    audited = spark.read.schema(orders_schema).parquet(f"{state_root}/orders")
    amounts = spark.read.schema(amounts_schema).parquet(f"{state_root}/line_amounts")
    totals = amounts.groupBy(order_plan.ORDER_KEY).agg(F.sum("amount").alias("computed_items_total"))
    return (
        audited.join(totals, [order_plan.ORDER_KEY], "left")
        .withColumn(
            "has_amount_mismatch",
            flags.flag_amount_mismatch(F.col("total_amount"), F.col("computed_items_total")),
        )
        .select(*order_plan.ORDER_AUDIT_COLUMNS)
    )


def _hour_of(wall_clock: Column) -> Column:
    """The hour a wall-clock time lies in, whatever the session's time zone."""
    parts = [F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock), F.hour(wall_clock)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def stream_outlet_hours(orders: DataFrame, state_root: str) -> None:
    """Append each placed order export's outlet, hour and order id; late exports included."""
    placed = orders.where(F.col("outlet_id").isNotNull() & F.col("order_placed_at").isNotNull()).select(
        "outlet_id",
        _hour_of(F.col("order_placed_at")).alias("window_start"),
        order_plan.ORDER_KEY,
    )
    drain(placed, f"{state_root}/hours", f"{state_root}/checkpoints/hours", "outlet_hours")


def read_outlet_hourly_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """Distinct orders and export rows per outlet and hour of placing."""
    hours = spark.read.schema("outlet_id bigint, window_start timestamp_ntz, order_id bigint").parquet(
        f"{state_root}/hours"
    )
    return hours.groupBy("outlet_id", "window_start").agg(
        F.count_distinct(order_plan.ORDER_KEY).alias("orders"), F.count(F.lit(1)).alias("export_rows")
    )


FETCH_LOG_SCHEMA = "base_code string, rate_date date, fetched_at timestamp, payload string"


def stream_daily_rates(payloads: DataFrame, state_root: str, published: str) -> None:
    """Republish the days touched by newly fetched payloads.

    Each micro-batch appends its fetches to a fetch log, then recomputes the
    winning fetch of every day it touches from the whole log and replaces just
    those days of the published table. A replayed batch only repeats fetches,
    which cannot change a day's winner, so the result is exactly-once. The
    log is partitioned by day, so each batch reads back only the days it
    touched, not the whole history of fetches.
    """
    log_path = f"{state_root}/fetches"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        fetched = batch.select("base_code", "rate_date", "fetched_at", "payload")
        fetched.write.mode("append").partitionBy("rate_date").parquet(log_path)
        days = fetched.select("rate_date").distinct()
        log = batch.sparkSession.read.schema(FETCH_LOG_SCHEMA).parquet(log_path)
        touched = log.join(F.broadcast(days), ["rate_date"], "left_semi")
        publish_partitions(rate_plan.daily_rates(touched), published, "rate_date", one_file_per_partition=True)

    query = (
        payloads.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{state_root}/checkpoints/rates")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_rates(spark: SparkSession, published: str) -> DataFrame:
    return read_published(spark, published, rate_plan.PUBLISHED_RATES_SCHEMA)
