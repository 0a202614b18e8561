"""The daily refresh: ingest, order and line cleaning, lead capture and diff, rates.

Orders and lines are cleaned from what the ingest loaded, and only where newly
loaded files change something: lines by the batch that loaded them, orders by their
day. Every step replaces what it covers, so a day can be run again: the same files,
orders, lines, snapshot and changes are stored once. The run returns one summary
row per output.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.snapshots import snapshot_at
from silverline.plans import leads as lead_plan
from silverline.plans import orders as order_plan
from silverline.plans import rates as rate_plan
from silverline.sources.sinks import publish_partitions
from silverline.sources.tables import scan_table
from silverline.streaming import ingest


@dataclass(frozen=True)
class DailyLayout:
    """Inputs and outputs of the daily refresh."""

    raw_root: str
    landing_root: str
    state_root: str
    lead_history: str
    silver_root: str


#: Raw money columns, which are audited as decimals.
MONEY = {"orders": "total_amount", "order_items": "unit_price"}
PUBLISHED = "table_name string, batch long"


def _money_table(spark: SparkSession, layout: ingest.IngestLayout, table: str, batches: list[int] | None = None) -> DataFrame:
    """A raw table, or some of its batches, with money as decimals, NULL where it has too many digits."""
    amount = F.col(MONEY[table]).try_cast("decimal(14,2)")
    return ingest.read_raw_table(spark, layout, table, batches).withColumn(MONEY[table], amount)


def ingested_orders(
    spark: SparkSession, layout: ingest.IngestLayout, known_outlets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The loaded orders, lines and outlets, money as decimals; ``known_outlets`` if no outlets were exported."""
    loaded = known_outlets is None or ingest.has_raw_table(spark, layout, "outlets")
    outlets = ingest.read_raw_table(spark, layout, "outlets") if loaded else known_outlets
    return _money_table(spark, layout, "orders"), _money_table(spark, layout, "order_items"), outlets


def _published(spark: SparkSession, path: str) -> set[tuple[str, int]]:
    """(table, batch) of everything that earlier runs have published."""
    try:
        return {(r.table_name, r.batch) for r in spark.read.schema(PUBLISHED).parquet(path).collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def publish_audits(
    spark: SparkSession, layout: ingest.IngestLayout, silver_root: str, known_outlets: DataFrame | None = None, full: bool = False
) -> None:
    """Audit what was loaded since the last run and store it as ``clean_orders`` and ``clean_order_items``.

    Lines are stored by the batch that loaded them. Orders are stored by day; a
    day is audited anew if an order of it, or a line of such an order, was loaded.
    New outlets can change any order's flags, so then, and if ``full``, all days
    are. Ask for ``full`` after a change to ``known_outlets``. Batches are noted as
    published at the end, so a run that stops early is made up for by the next.
    """
    log = f"{silver_root}/published_batches"
    done = set() if full else _published(spark, log)
    new = {
        table: [n for n in ingest.loaded_batches(spark, layout, table) if (table, n) not in done]
        for table in ("orders", "order_items", "outlets")
    }
    if not any(new.values()):
        return
    for number in new["order_items"]:
        lines = _money_table(spark, layout, "order_items", [number])
        order_plan.audit_order_items(lines).write.mode("overwrite").parquet(f"{silver_root}/clean_order_items/batch={number}")

    orders, items, outlets = ingested_orders(spark, layout, known_outlets)
    orders = orders.withColumn("order_date", F.to_date("order_placed_at"))
    if done and not new["outlets"]:
        touched = [ingest.read_raw_table(spark, layout, table, new[table]).select("order_id") for table in MONEY]
        days = orders.join(touched[0].unionByName(touched[1]), ["order_id"], "left_semi").select(F.col("order_date").alias("day")).distinct()
        orders = orders.join(days, F.col("order_date").eqNullSafe(F.col("day")), "left_semi")
        items = items.join(orders.select("order_id"), ["order_id"], "left_semi")
    audited = order_plan.audit_orders(orders, items, outlets, keep=("order_date",))
    publish_partitions(audited, f"{silver_root}/clean_orders", "order_date")
    noted = [(table, n) for table, numbers in new.items() for n in numbers]
    spark.createDataFrame(noted, PUBLISHED).coalesce(1).write.mode("append").parquet(log)


def _captured(spark: SparkSession, history_path: str, at: datetime) -> list:
    """A row of the snapshot captured at ``at``, if the history has one."""
    return snapshot_at(spark.read.parquet(history_path), at).take(1)


def run_daily_refresh(spark: SparkSession, layout: DailyLayout, captured_at: datetime | None = None, full: bool = False) -> DataFrame:
    """Run every step of the day in order and summarise what each output holds; ``full`` audits all orders anew."""
    summary: list[tuple[str, str, int]] = []

    ingest_layout = ingest.IngestLayout(layout.landing_root, layout.state_root)
    ingest.ingest_landed(spark, ingest_layout)
    logged = ingest.logged_tables(spark, ingest_layout, ingest.EXPORT_TABLES)
    for row in ingest.load_report(spark, ingest_layout, logged).collect():
        summary.append(("ingest", row.table_name, int(row.rows_loaded)))

    publish_audits(spark, ingest_layout, layout.silver_root, scan_table(spark, layout.raw_root, "outlets"), full)
    for name in ("clean_orders", "clean_order_items"):
        summary.append((name, name, spark.read.parquet(f"{layout.silver_root}/{name}").count()))

    leads = scan_table(spark, layout.raw_root, "leads")
    captured = [] if captured_at is None else _captured(spark, layout.lead_history, captured_at)
    if not captured:
        lead_plan.capture_snapshot(leads, layout.lead_history, captured_at)
    history = spark.read.parquet(layout.lead_history)
    changes = lead_plan.diff_latest_snapshots(history)
    stamp = lead_plan.latest_pair(history)[1]
    todays = f"{layout.silver_root}/lead_changes/captured_us={stamp}"
    changes.write.mode("overwrite").parquet(todays)
    for row in lead_plan.snapshot_change_summary(spark.read.parquet(todays)).collect():
        summary.append(("lead_diff", row.change_type, int(row.row_count)))

    payloads = scan_table(spark, layout.raw_root, "rate_payloads")
    publish_partitions(rate_plan.daily_rates(payloads), f"{layout.silver_root}/rates", "rate_date", one_file_per_partition=True)
    summary.append(("rates", "rates", spark.read.parquet(f"{layout.silver_root}/rates").count()))

    return spark.createDataFrame(summary, "step string, output string, rows bigint")
