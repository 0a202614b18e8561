"""Order and order-line jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.dependencies import column_dependencies
from silverline.plans import amount_gaps, kitchen, order_checks
from silverline.plans import order_reports as reports
from silverline.plans import orders as plan
from silverline.sources.tables import RAW_TABLES, scan_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order audit: cleaned labels, five flags and the reconciled total per order row."""
    return plan.audit_orders(_t(spark, root, "pos_orders"), _t(spark, root, "order_items"), _t(spark, root, "outlets"))


def clean_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order audit over each order's newest exported state."""
    latest = plan.newest_orders(_t(spark, root, "pos_orders"), plan.AUDIT_INPUT_COLUMNS)
    return plan.audit_orders(latest, _t(spark, root, "order_items"), _t(spark, root, "outlets"))


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The line audit: zero and negative quantity flags and the line total."""
    return plan.audit_order_items(_t(spark, root, "order_items"))


def order_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stated total, total from lines and the mismatch flag per exported order row."""
    return plan.reconcile_amounts(_t(spark, root, "pos_orders"), _t(spark, root, "order_items"))


def order_items_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line rows, priced lines and exact line total per order in the lines."""
    return plan.order_items_totals(_t(spark, root, "order_items"))


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each order's newest exported row."""
    return plan.newest_orders(_t(spark, root, "pos_orders"))


def order_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_type_mapping(_t(spark, root, "pos_orders"))


def order_status_mapping(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_mapping(_t(spark, root, "pos_orders"))


def currency_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.currency_code_audit(_t(spark, root, "pos_orders"), _t(spark, root, "outlets"))


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.quality_flag_summary(
        _t(spark, root, "pos_orders"), _t(spark, root, "order_items"), _t(spark, root, "outlets")
    )


def outlet_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.outlet_quality_scorecard(
        _t(spark, root, "pos_orders"), _t(spark, root, "order_items"), _t(spark, root, "outlets")
    )


def daily_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_quality_trend(
        _t(spark, root, "pos_orders"), _t(spark, root, "order_items"), _t(spark, root, "outlets")
    )


def amount_gap_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return reports.amount_gap_by_currency(_t(spark, root, "pos_orders"), _t(spark, root, "order_items"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_order_lines(_t(spark, root, "order_items"), _t(spark, root, "pos_orders"))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.orders_without_lines(_t(spark, root, "pos_orders"), _t(spark, root, "order_items"))


def duplicate_order_exports(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_order_exports(_t(spark, root, "pos_orders"))


def late_order_exports(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_order_exports(_t(spark, root, "pos_orders"))


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_lifecycle_durations(_t(spark, root, "pos_orders"))


def duplicate_outlet_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_outlet_keys(_t(spark, root, "outlets"))


def unknown_menu_item_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.unknown_menu_item_lines(_t(spark, root, "order_items"), _t(spark, root, "menu_items"))


def item_sales_by_menu_item(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_sales_by_menu_item(_t(spark, root, "order_items"), _t(spark, root, "menu_items"))


def staff_order_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.staff_order_activity(_t(spark, root, "pos_orders"), _t(spark, root, "staff"))


def outlet_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.outlet_category_mix(
        _t(spark, root, "order_items"), _t(spark, root, "pos_orders"), _t(spark, root, "menu_items")
    )


def guest_spend_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return reports.guest_spend_by_currency(_t(spark, root, "pos_orders"), _t(spark, root, "guests"))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.signup_cohort_retention(_t(spark, root, "guests"), _t(spark, root, "pos_orders"))


def menu_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    return reports.menu_price_deviation(
        _t(spark, root, "order_items"), _t(spark, root, "pos_orders"), _t(spark, root, "menu_items")
    )


def item_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_pair_counts(_t(spark, root, "order_items"))


def approx_distinct_guests_per_outlet(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_guests_per_outlet(_t(spark, root, "pos_orders"))


def approx_prep_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_prep_time_quantiles(_t(spark, root, "pos_orders"))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Items on at least one percent of all order lines.

    The line count comes from the Parquet footers, so the total costs no scan.
    """
    items = _t(spark, root, "order_items")
    return reports.frequent_items(items, items.count())


def raw_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each raw table: one global count per table, unioned."""
    counts = [
        _t(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


CLEAN_ORDERS_PUBLISHED_SCHEMA = (
    "order_id bigint, order_type string, order_type_clean string, order_status string, "
    "order_status_clean string, has_missing_placed_time boolean, has_cancelled_but_delivered boolean, "
    "has_illogical_lifecycle_times boolean, has_currency_mismatch boolean, total_amount decimal(14,2), "
    "computed_items_total decimal(38,2), has_amount_mismatch boolean, order_date date"
)


def publish_orders(spark: SparkSession, audited: DataFrame, path: str) -> DataFrame:
    """Store audited orders partitioned by order day and return the table read back.

    Only the days present in ``audited`` are replaced; rows without a placed
    time go to the NULL-day partition.
    """
    from silverline.sources.sinks import publish_partitions, read_published

    publish_partitions(audited, path, "order_date")
    return read_published(spark, path, spark.createDataFrame([], CLEAN_ORDERS_PUBLISHED_SCHEMA).schema)


def audited_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The order audit with each row's order day, the calendar date of its placed time."""
    audited = plan.audit_orders(
        _t(spark, root, "pos_orders"), _t(spark, root, "order_items"), _t(spark, root, "outlets"),
        keep=("order_placed_at",),
    )
    return audited.withColumn("order_date", F.to_date("order_placed_at")).drop("order_placed_at")


def publish_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Publish the order audit by order day into a new folder of this run and read it back."""
    from silverline.session import work_area

    return publish_orders(spark, audited_orders_by_day(spark, root), work_area(spark, "clean-orders"))


def order_export_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_export_status_changes(_t(spark, root, "pos_orders"))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_close_restatement(_t(spark, root, "pos_orders"))


def explain_amount_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The fewest lines that explain why an order's stated total differs from its lines."""
    return amount_gaps.explain_amount_gaps(_t(spark, root, "pos_orders"), _t(spark, root, "order_items"))


def order_lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    """The first impossible step in each order's exports."""
    return order_checks.order_lifecycle_violations(_t(spark, root, "pos_orders"))


def orders_by_absent_staff(spark: SparkSession, root: str) -> DataFrame:
    """Orders booked under staff who weren't employed that day."""
    return order_checks.orders_by_absent_staff(_t(spark, root, "pos_orders"), _t(spark, root, "staff"))


def peak_kitchen_load(spark: SparkSession, root: str) -> DataFrame:
    """Each outlet's busiest moment of each day."""
    return kitchen.peak_kitchen_load(_t(spark, root, "pos_orders"))


def order_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Order columns that decide another, with the rows that break the rule counted."""
    return column_dependencies(_t(spark, root, "pos_orders"))
