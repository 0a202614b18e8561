"""Order and line audit on small hand-built rows with hand-derived answers."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.functions.labels import clean_order_type
from silverline.plans.orders import audit_order_items, audit_orders

D = Decimal
ITEMS = [
    (1, 1, 2, D("50.00")),
    (2, 1, 3, D("50.00")),
    (2, 2, -1, D("50.00")),
    (3, 1, 0, D("50.00")),
    (3, 2, 1, D("10.00")),
    (3, 3, None, D("10.00")),
    (4, 1, 1, D("10.00")),
    (6, 1, 1, None),
    (99, 1, 1, D("5.00")),
]
ITEM_SCHEMA = "order_id bigint, item_id bigint, quantity bigint, unit_price decimal(12,2)"


def t(hm: str | None):
    return None if hm is None else datetime(2024, 1, 1, int(hm[:2]), int(hm[3:]))


ORDERS = [
    (1, 1, "Dine_In", "Completed ", t("10:00"), t("10:20"), t("10:45"), "inr ", D("100.00")),
    (2, 2, " DINEIN ", " CANCELLED", None, t("10:20"), t("10:10"), "AED", D("100.01")),
    (3, 2, "take-away", "canceled", t("10:00"), t("10:20"), t("10:20"), "QAR", D("10.02")),
    (4, 9, "dine__in", None, t("10:00"), None, t("09:00"), "INR", None),
    (5, 3, None, None, t("10:00"), t("10:20"), None, "INR", None),
    (6, 1, "DELIVERY_", "cancelled", t("10:00"), None, None, None, D("0.00")),
]
ORDER_SCHEMA = (
    "order_id bigint, outlet_id bigint, order_type string, order_status string, order_placed_at timestamp_ntz, "
    "order_ready_at timestamp_ntz, order_delivered_at timestamp_ntz, currency string, total_amount decimal(14,2)"
)
OUTLETS = [(1, "INR"), (2, " aed "), (3, None)]

# order_id: (type_clean, status_clean, missing, cancelled_delivered, illogical, currency, computed, amount)
EXPECTED = {
    1: ("dine-in", "completed", False, False, False, False, D("100.00"), False),
    2: ("dine-in", "cancelled", True, True, True, False, D("100.00"), False),
    3: ("take away", "canceled", False, False, False, True, D("10.00"), True),
    4: ("dine  in", None, False, None, False, None, D("10.00"), None),
    5: (None, None, False, False, False, None, None, True),
    6: ("delivery", "cancelled", False, False, False, None, None, True),
}


@pytest.fixture()
def frames(spark):
    return (
        spark.createDataFrame(ORDERS, ORDER_SCHEMA),
        spark.createDataFrame(ITEMS, ITEM_SCHEMA),
        spark.createDataFrame(OUTLETS, "outlet_id bigint, currency string"),
    )


def test_order_audit_rows(frames):
    orders, items, outlets = frames
    got = {
        r.order_id: (
            r.order_type_clean, r.order_status_clean, r.has_missing_placed_time, r.has_cancelled_but_delivered,
            r.has_illogical_lifecycle_times, r.has_currency_mismatch, r.computed_items_total, r.has_amount_mismatch,
        )
        for r in audit_orders(orders, items, outlets).collect()
    }
    assert got == EXPECTED


def test_repeated_outlet_repeats_its_orders(spark, frames):
    orders, items, outlets = frames
    doubled = outlets.unionByName(spark.createDataFrame([(1, "INR")], outlets.schema))
    ids = sorted(r.order_id for r in audit_orders(orders, items, doubled).collect())
    assert ids == [1, 1, 2, 3, 4, 5, 6, 6]


def test_line_audit(frames):
    _, items, _ = frames
    got = [(r.order_id, r.item_id, r.has_zero_quantity, r.has_negative_quantity, r.line_total)
           for r in audit_order_items(items).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, 1, False, False, D("100.00")),
        (2, 1, False, False, D("150.00")),
        (2, 2, False, True, D("-50.00")),
        (3, 1, True, False, D("0.00")),
        (3, 2, False, False, D("10.00")),
        (3, 3, None, None, None),
        (4, 1, False, False, D("10.00")),
        (6, 1, False, False, None),
        (99, 1, False, False, D("5.00")),
    ], key=repr)


def test_line_audit_needs_no_shuffle(frames):
    _, items, _ = frames
    plan = audit_order_items(items)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_order_audit_runs_without_python(frames):
    orders, items, outlets = frames
    plan = audit_orders(orders, items, outlets)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


LABEL_ALPHABET = st.text(alphabet=list("abDIN _-\t ‑e"), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(LABEL_ALPHABET, min_size=1, max_size=20))
def test_type_cleaning_is_idempotent(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "order_type string")
    once = df.select(clean_order_type(F.col("order_type")).alias("c"))
    twice = once.select(F.col("c"), clean_order_type(F.col("c")).alias("cc"))
    assert all(r.c == r.cc for r in twice.collect())
