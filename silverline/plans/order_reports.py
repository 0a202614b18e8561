"""Reports over the order audit and the raw order exports.

Every report is one aggregate over the audit or the raw rows, so each runs
with a map-side partial aggregate; a hot outlet or item is combined before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import labels
from silverline.functions.timing import MICROS_PER_DAY, days_between, micros_between, minutes_between
from silverline.plans.orders import (
    LINE_FLAGS,
    ORDER_FLAGS,
    ORDER_KEY,
    audit_order_items,
    audit_orders,
    newest_orders,
    priced_line_amount,
    reconcile_amounts,
)
from silverline.operators.reconcile import child_totals, attach_totals
from silverline.functions import flags

# Short names of the order flags in per-group scorecards.
FLAG_COUNT_NAMES = {
    "has_missing_placed_time": "missing_placed",
    "has_cancelled_but_delivered": "cancelled_but_delivered",
    "has_illogical_lifecycle_times": "illogical_lifecycle",
    "has_currency_mismatch": "currency_mismatch",
    "has_amount_mismatch": "amount_mismatch",
}


def count_true(c: Column) -> Column:
    """Rows where the flag is true; NULL counts as not true."""
    return F.count_if(F.coalesce(c, F.lit(False)))


def label_mapping(orders: DataFrame, raw: str, clean_name: str, clean: Column) -> DataFrame:
    """Every distinct raw label (exact text, NULL one group), its cleaned form and its rows."""
    return (
        orders.groupBy(raw)
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .select(raw, clean.alias(clean_name), "order_rows")
    )


def order_type_mapping(orders: DataFrame) -> DataFrame:
    return label_mapping(orders, "order_type", "order_type_clean", labels.clean_order_type(F.col("order_type")))


def order_status_mapping(orders: DataFrame) -> DataFrame:
    return label_mapping(orders, "order_status", "order_status_clean", labels.normalize_status(F.col("order_status")))


def currency_code_audit(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Raw currency codes typed on orders and outlets, normalised, with their frequency."""

    def codes(df: DataFrame, source: str) -> DataFrame:
        return (
            df.groupBy(F.col("currency").alias("raw_code"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(source).alias("source"),
                "raw_code",
                labels.normalize_code(F.col("raw_code")).alias("code"),
                "row_count",
            )
        )

    return codes(orders, "pos_orders").unionByName(codes(outlets, "outlets"))


def flag_counts(df: DataFrame, flag_names: Sequence[str]) -> DataFrame:
    """One row per flag with its true, false and NULL counts, from one global aggregate."""
    aggs = []
    for name in flag_names:
        c = F.col(name)
        aggs += [
            F.count_if(c).alias(f"{name}__t"),
            F.count_if(~c).alias(f"{name}__f"),
            F.count_if(c.isNull()).alias(f"{name}__n"),
        ]
    totals = df.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__t`, `{n}__f`, `{n}__n`" for n in flag_names)
    return totals.selectExpr(
        f"stack({len(flag_names)}, {stacked}) AS (flag, true_rows, false_rows, null_rows)"
    )


def quality_flag_summary(orders: DataFrame, items: DataFrame, outlets: DataFrame) -> DataFrame:
    """True, false and NULL counts of the five order flags and the two line flags."""
    return flag_counts(audit_orders(orders, items, outlets), ORDER_FLAGS).unionByName(
        flag_counts(audit_order_items(items), LINE_FLAGS)
    )


def flag_scorecard(audit: DataFrame, group: Column, group_name: str) -> DataFrame:
    """Per group: rows and the number of rows where each order flag is true."""
    return audit.groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("order_rows"),
        *[count_true(F.col(flag)).alias(short) for flag, short in FLAG_COUNT_NAMES.items()],
    )


def outlet_quality_scorecard(orders: DataFrame, items: DataFrame, outlets: DataFrame) -> DataFrame:
    audit = audit_orders(orders, items, outlets, keep=("outlet_id",))
    return flag_scorecard(audit, F.col("outlet_id"), "outlet_id")


def daily_quality_trend(orders: DataFrame, items: DataFrame, outlets: DataFrame) -> DataFrame:
    audit = audit_orders(orders, items, outlets, keep=("order_placed_at",))
    return flag_scorecard(audit, F.to_date(F.col("order_placed_at")), "order_date")


def amount_gap_by_currency(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mismatch counts and the signed total gap per normalised billing currency."""
    latest = newest_orders(orders, ("total_amount", "currency"))
    totals = child_totals(items, [ORDER_KEY], priced_line_amount())
    rec = attach_totals(latest, totals, [ORDER_KEY]).withColumn(
        "has_amount_mismatch", flags.flag_amount_mismatch(F.col("total_amount"), F.col("computed_items_total"))
    )
    return rec.groupBy(labels.normalize_code(F.col("currency")).alias("currency_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("has_amount_mismatch")).alias("mismatched"),
        F.count_if(F.col("has_amount_mismatch").isNull()).alias("unknown"),
        F.sum(F.col("total_amount") - F.col("computed_items_total")).cast("decimal(38,2)").alias("gap_total"),
    )


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order_id is on no exported order."""
    known = orders.select(ORDER_KEY)
    return items.join(known, [ORDER_KEY], "left_anti").select(
        ORDER_KEY, "line_no", "item_id", "quantity", "unit_price"
    )


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Exported orders that no line points to, with their number of export rows."""
    per_order = orders.groupBy(ORDER_KEY).agg(F.count(F.lit(1)).alias("export_rows"))
    return per_order.join(items.select(ORDER_KEY), [ORDER_KEY], "left_anti")


def duplicate_order_exports(orders: DataFrame) -> DataFrame:
    """Orders with more than one export row: rows, versions, first and last export time."""
    return (
        orders.groupBy(ORDER_KEY)
        .agg(
            F.count(F.lit(1)).alias("export_rows"),
            F.count_distinct("exported_at").alias("versions"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .where(F.col("export_rows") > 1)
    )


def late_order_exports(orders: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Exports that arrived more than ``max_delay_days`` after the order was placed."""
    delay = micros_between(F.col("order_placed_at"), F.col("exported_at"))
    return (
        orders.where(F.col("order_placed_at").isNotNull() & (delay > F.lit(int(max_delay_days * MICROS_PER_DAY))))
        .select(ORDER_KEY, "exported_at", "order_placed_at")
        .dropDuplicates([ORDER_KEY, "exported_at"])
        .withColumn("delay_days", days_between(F.col("order_placed_at"), F.col("exported_at")))
    )


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Minutes from placing to ready to delivery for each order's newest state."""
    latest = newest_orders(orders, ("outlet_id", "order_placed_at", "order_ready_at", "order_delivered_at"))
    return latest.select(
        ORDER_KEY,
        "outlet_id",
        minutes_between(F.col("order_placed_at"), F.col("order_ready_at")).alias("prep_minutes"),
        minutes_between(F.col("order_ready_at"), F.col("order_delivered_at")).alias("handoff_minutes"),
        minutes_between(F.col("order_placed_at"), F.col("order_delivered_at")).alias("total_minutes"),
    )


def duplicate_outlet_keys(outlets: DataFrame) -> DataFrame:
    """Outlet ids on more than one row, with how many distinct full rows they have."""
    whole_row = F.struct(*[F.col(c) for c in outlets.columns])
    return (
        outlets.groupBy("outlet_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def unknown_menu_item_lines(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Order lines whose item is not on the menu."""
    return items.join(menu.select("item_id"), ["item_id"], "left_anti").select(ORDER_KEY, "line_no", "item_id")


def item_sales_by_menu_item(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Per item on the lines: its menu name, line rows, net units and distinct orders."""
    per_item = items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct(ORDER_KEY).alias("orders"),
    )
    names = menu.select("item_id", "item_name")
    return per_item.join(names, ["item_id"], "left").select("item_id", "item_name", "line_rows", "units", "orders")


def staff_order_activity(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff member on the newest order states: orders, cancellations, first and last order."""
    latest = newest_orders(orders, ("staff_id", "order_status", "order_placed_at")).where(
        F.col("staff_id").isNotNull()
    )
    per_staff = latest.groupBy("staff_id").agg(
        F.count_distinct(ORDER_KEY).alias("orders"),
        F.count_if(labels.normalize_status(F.col("order_status")) == F.lit("cancelled")).alias("cancelled_orders"),
        F.min("order_placed_at").alias("first_order_at"),
        F.max("order_placed_at").alias("last_order_at"),
    )
    return per_staff.join(staff.select("staff_id", "outlet_id", "role"), ["staff_id"], "left").select(
        "staff_id", "outlet_id", "role", "orders", "cancelled_orders", "first_order_at", "last_order_at"
    )


def outlet_category_mix(items: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Per outlet and menu category: line rows, net units and distinct orders."""
    latest = newest_orders(orders, ("outlet_id",)).select(ORDER_KEY, "outlet_id")
    lines = items.select(ORDER_KEY, "item_id", "quantity").join(latest, [ORDER_KEY], "inner")
    lines = lines.join(menu.select("item_id", "category"), ["item_id"], "left")
    return lines.groupBy("outlet_id", "category").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct(ORDER_KEY).alias("orders"),
    )


def guest_spend_by_currency(orders: DataFrame, guests: DataFrame) -> DataFrame:
    """Per registered guest and billing currency: orders, stated total, first and last order."""
    needed = ("customer_id", "currency", "total_amount", "order_placed_at")
    latest = newest_orders(orders, needed).join(guests.select("customer_id"), ["customer_id"], "left_semi")
    return latest.groupBy("customer_id", labels.normalize_code(F.col("currency")).alias("currency_code")).agg(
        F.count_distinct(ORDER_KEY).alias("orders"),
        F.sum("total_amount").cast("decimal(24,2)").alias("stated_total"),
        F.min("order_placed_at").alias("first_order_at"),
        F.max("order_placed_at").alias("last_order_at"),
    )


def month_index(c: Column) -> Column:
    return F.year(c) * F.lit(12) + F.month(c)


def signup_cohort_retention(guests: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month and month offset: cohort size and guests ordering at that offset."""
    members = guests.select(
        "customer_id",
        F.trunc(F.col("signup_at"), "month").alias("cohort_month"),
        month_index(F.col("signup_at")).alias("signup_month_index"),
    )
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    placed = (
        newest_orders(orders, ("customer_id", "order_placed_at"))
        .where(F.col("order_placed_at").isNotNull())
        .select("customer_id", "order_placed_at")
    )
    active = (
        placed.join(members, ["customer_id"], "inner")
        .select(
            "cohort_month",
            (month_index(F.col("order_placed_at")) - F.col("signup_month_index")).cast("int").alias("months_since_signup"),
            "customer_id",
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count_distinct("customer_id").alias("active_guests"))
    )
    return active.join(sizes, ["cohort_month"], "inner").select(
        "cohort_month", "months_since_signup", "cohort_size", "active_guests"
    )


def menu_price_deviation(items: DataFrame, orders: DataFrame, menu: DataFrame, currency: str = "INR") -> DataFrame:
    """Unit prices charged on orders billed in ``currency`` against each item's base price."""
    billed = (
        newest_orders(orders, ("currency",))
        .where(labels.normalize_code(F.col("currency")) == F.lit(currency))
        .select(ORDER_KEY)
    )
    lines = (
        items.where(F.col("unit_price").isNotNull())
        .select(ORDER_KEY, "item_id", "unit_price")
        .join(billed, [ORDER_KEY], "left_semi")
        .join(menu.select("item_id", "base_price"), ["item_id"], "inner")
    )
    return lines.groupBy("item_id", "base_price").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.count_if(F.col("unit_price") != F.col("base_price")).alias("off_price_lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def item_pair_counts(items: DataFrame) -> DataFrame:
    """Orders containing both items, for every unordered pair of items that meet.

    Lines are first reduced to distinct (order, item) pairs, so an order's item
    set is bounded by the menu, not by its line count. Each item
    is then exploded with the items after it in its sorted set (no self-join),
    so no row ever holds an order's pairs, and pairs are counted map-side first.
    """
    baskets = (
        items.select(ORDER_KEY, "item_id")
        .distinct()
        .groupBy(ORDER_KEY)
        .agg(F.sort_array(F.collect_list("item_id")).alias("basket"))
        .where(F.size("basket") > 1)
    )
    first = baskets.select("basket", F.posexplode("basket").alias("place", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))


def approx_distinct_guests_per_outlet(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct registered guests per outlet and month."""
    latest = newest_orders(orders, ("outlet_id", "order_placed_at", "customer_id")).where(
        F.col("outlet_id").isNotNull() & F.col("order_placed_at").isNotNull()
    )
    return latest.groupBy("outlet_id", F.trunc(F.col("order_placed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("guests"),
    )


def approx_prep_time_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and estimated median and 90th-percentile preparation minutes per outlet."""
    latest = newest_orders(orders, ("outlet_id", "order_placed_at", "order_ready_at")).where(
        F.col("outlet_id").isNotNull()
        & F.col("order_placed_at").isNotNull()
        & F.col("order_ready_at").isNotNull()
        & (F.col("order_ready_at") >= F.col("order_placed_at"))
    )
    minutes = minutes_between(F.col("order_placed_at"), F.col("order_ready_at"))
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return latest.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "outlet_id", "n", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes")
    )


def frequent_items(items: DataFrame, total_lines: int, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of ``total_lines`` lines, with their line counts.

    Counts are exact (one partial aggregate per item), which is within any
    approximation bound.
    """
    threshold = min_share * total_lines
    return (
        items.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
        .where(F.col("approx_lines") >= F.lit(threshold))
    )


def order_exports(orders: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each order's distinct exports with ``columns``; rows that share order and export time are copies."""
    return orders.select(ORDER_KEY, "exported_at", *columns).dropDuplicates([ORDER_KEY, "exported_at"])


def order_export_status_changes(orders: DataFrame) -> DataFrame:
    """How often each cleaned status follows another from one export of an order to the next.

    Unchanged statuses count too, and NULL is a status of its own. The window
    holds one order's exports, a few rows.
    """
    by_time = Window.partitionBy(ORDER_KEY).orderBy("exported_at")
    status = labels.normalize_status(F.col("order_status"))
    pairs = order_exports(orders, ("order_status",)).select(
        F.lag(status).over(by_time).alias("old_status"),
        status.alias("new_status"),
        F.lag("exported_at").over(by_time).isNotNull().alias("_follows"),
    )
    return pairs.where("_follows").groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("transitions"))


def month_close_restatement(orders: DataFrame) -> DataFrame:
    """Monthly completed-order revenue as known when the month closed and as known now.

    An export is in its month's closed book if it is the order's last one
    before the next month begins, and in the current book if it is the last of
    all. One pass over each order's exports decides both.
    """
    exports = order_exports(orders, ("outlet_id", "order_placed_at", "order_status", "currency", "total_amount"))
    month = F.trunc("order_placed_at", "month")
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    following = F.lead("exported_at").over(Window.partitionBy(ORDER_KEY).orderBy("exported_at"))
    placed = exports.select(
        "outlet_id",
        month.alias("month"),
        labels.normalize_code(F.col("currency")).alias("currency_code"),
        "total_amount",
        labels.normalize_status(F.col("order_status")).alias("_status"),
        ((F.col("exported_at") < closes) & (following.isNull() | (following >= closes))).alias("_closed"),
        following.isNull().alias("_current"),
    )
    counted = placed.where("_status = 'completed' AND month IS NOT NULL AND (_closed OR _current)")

    def total(book: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(book), F.col("total_amount"))), F.lit(0)).cast("decimal(24,2)")

    return (
        counted.groupBy("outlet_id", "month", "currency_code")
        .agg(
            F.count_if("_closed").alias("closed_orders"),
            F.count_if("_current").alias("current_orders"),
            total("_closed").alias("closed_total"),
            total("_current").alias("current_total"),
        )
        .withColumn("restated_total", (F.col("current_total") - F.col("closed_total")).cast("decimal(25,2)"))
    )
