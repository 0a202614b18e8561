"""The order and order-line audit.

Raw orders are cleaned and audited in one lazy plan: two labels are
normalised, five quality flags are added and each order's stated total is
reconciled with the sum of its lines. Bad rows are flagged, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions import flags, labels
from silverline.operators.reconcile import attach_totals, child_totals, line_total, lookup
from silverline.operators.versions import latest_versions

ORDER_KEY = "order_id"

# Columns of the order audit report, in order.
ORDER_AUDIT_COLUMNS = (
    "order_id",
    "order_type",
    "order_type_clean",
    "order_status",
    "order_status_clean",
    "has_missing_placed_time",
    "has_cancelled_but_delivered",
    "has_illogical_lifecycle_times",
    "has_currency_mismatch",
    "total_amount",
    "computed_items_total",
    "has_amount_mismatch",
)

# Order columns the audit reads; the newest-version step can drop the rest first.
AUDIT_INPUT_COLUMNS = (
    "order_id",
    "outlet_id",
    "order_type",
    "order_status",
    "order_placed_at",
    "order_ready_at",
    "order_delivered_at",
    "currency",
    "total_amount",
)

# The five order flags and the two line flags, by column name.
ORDER_FLAGS = (
    "has_missing_placed_time",
    "has_cancelled_but_delivered",
    "has_illogical_lifecycle_times",
    "has_currency_mismatch",
    "has_amount_mismatch",
)
LINE_FLAGS = ("has_zero_quantity", "has_negative_quantity")

# Columns of the line audit report, in order.
LINE_AUDIT_COLUMNS = (
    "order_id",
    "item_id",
    "quantity",
    "unit_price",
    "has_zero_quantity",
    "has_negative_quantity",
    "line_total",
)


def newest_orders(orders: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each order's newest exported state: the row with the greatest ``exported_at``.

    With ``columns``, only those (plus the key and ``exported_at``) are
    carried through the aggregate, so the scan reads no others. Exports of
    one order that share ``exported_at`` are whole-row equal, so pruning
    first picks the same values.
    """
    if columns is not None:
        keep = [ORDER_KEY, "exported_at", *[c for c in columns if c not in (ORDER_KEY, "exported_at")]]
        orders = orders.select(*keep)
    return latest_versions(orders, [ORDER_KEY], "exported_at")


def priced_line_amount() -> Column:
    """A line's signed amount, quantity times unit price."""
    return line_total(F.col("quantity"), F.col("unit_price"))


def order_items_totals(items: DataFrame) -> DataFrame:
    """Per order in the lines: line rows, priced lines and the exact total of priced lines."""
    return child_totals(
        items,
        [ORDER_KEY],
        priced_line_amount(),
        priced_name="priced_lines",
        rows_name="line_rows",
    ).select(ORDER_KEY, "line_rows", "priced_lines", "computed_items_total")


def order_label_columns() -> dict[str, Column]:
    """The cleaned order type and status."""
    return {
        "order_type_clean": labels.clean_order_type(F.col("order_type")),
        "order_status_clean": labels.normalize_status(F.col("order_status")),
    }


def order_flag_columns() -> dict[str, Column]:
    """Flags that need only the order row and its cleaned labels."""
    return {
        "has_missing_placed_time": flags.flag_missing(F.col("order_placed_at")),
        "has_cancelled_but_delivered": flags.flag_state_conflict(
            F.col("order_status_clean"), "cancelled", F.col("order_delivered_at")
        ),
        "has_illogical_lifecycle_times": flags.flag_out_of_order(
            F.col("order_ready_at"), F.col("order_delivered_at")
        ),
    }


def with_outlet_currency(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Attach each order's outlet home currency and flag a different order currency.

    The outlet table is a small dimension; the optimiser broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    joined = lookup(
        orders,
        outlets,
        ["outlet_id"],
        {"outlet_home_currency": labels.normalize_code(F.col("currency"))},
    )
    return joined.withColumn(
        "has_currency_mismatch",
        flags.flag_code_mismatch(labels.normalize_code(F.col("currency")), F.col("outlet_home_currency")),
    )


def audit_orders(orders: DataFrame, items: DataFrame, outlets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and audit orders, keeping every row.

    One row per order row and matching outlet row (an unmatched order appears
    once). Line totals are aggregated before the join, so the join shuffles
    one row per order on the totals side; the aggregate's output is already
    partitioned by ``order_id``. Extra order columns named in ``keep`` follow
    the report columns.
    """
    cleaned = orders.withColumns(order_label_columns()).withColumns(order_flag_columns())
    with_currency = with_outlet_currency(cleaned, outlets)
    totals = child_totals(items, [ORDER_KEY], priced_line_amount())
    reconciled = attach_totals(with_currency, totals, [ORDER_KEY]).withColumn(
        "has_amount_mismatch",
        flags.flag_amount_mismatch(F.col("total_amount"), F.col("computed_items_total")),
    )
    return reconciled.select(*ORDER_AUDIT_COLUMNS, *keep)


def audit_order_items(items: DataFrame) -> DataFrame:
    """Flag zero and negative quantities and add each line's signed total; no shuffle."""
    return items.withColumns(
        {
            "has_zero_quantity": flags.flag_zero(F.col("quantity")),
            "has_negative_quantity": flags.flag_negative(F.col("quantity")),
            "line_total": priced_line_amount(),
        }
    ).select(*LINE_AUDIT_COLUMNS)


def reconcile_amounts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order row: stated total, total from lines and the mismatch flag."""
    totals = child_totals(items, [ORDER_KEY], priced_line_amount())
    return (
        attach_totals(orders.select(ORDER_KEY, "total_amount"), totals, [ORDER_KEY])
        .withColumn(
            "has_amount_mismatch",
            flags.flag_amount_mismatch(F.col("total_amount"), F.col("computed_items_total")),
        )
        .select(ORDER_KEY, "total_amount", "computed_items_total", "has_amount_mismatch")
    )
