"""Sales facts with their dimensions, and merged guest records, by rows written by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from silverline.plans import sales_facts
from silverline.plans.guests import merge_repeat_guests

ORDERS = (
    "order_id long, exported_at timestamp_ntz, outlet_id long, customer_id long, order_type string, "
    "order_status string, order_placed_at timestamp_ntz, currency string, total_amount decimal(14,2)"
)


def order(order_id, exported, outlet, customer, currency="USD", placed=datetime(2024, 5, 3, 23, 59)):
    return order_id, datetime(2024, 6, exported), outlet, customer, "Dine_In ", " OPEN", placed, currency, Decimal("1.00")


def test_facts_find_their_dimensions(spark, scratch):
    orders = spark.createDataFrame([order(1, 1, 5, 70), order(1, 2, 6, 71), order(2, 1, None, None, "inr"), order(3, 1, 5, 72, "EUR")], ORDERS)
    lines = [(1, 1, 9, 2, "3.50"), (1, 1, 9, 2, "3.50"), (1, 2, 8, -1, "1.00"), (2, 1, 9, 0, "4.00"), (3, 1, 9, 1, "2.00"), (4, 1, 9, None, "1.00")]
    items = spark.createDataFrame(
        [(o, n, i, q, Decimal(p)) for o, n, i, q, p in lines], "order_id long, line_no int, item_id long, quantity long, unit_price decimal(12,2)"
    )
    rates = spark.createDataFrame([("USD", 80.0, date(2024, 5, 1)), ("USD", 90.0, date(2024, 5, 4))], "currency_code string, rate_to_inr double, rate_date date")
    sources = {
        "outlets": spark.createDataFrame([(5, "Old"), (5, "Pier"), (4, "Quay")], "outlet_id long, city string"),
        "menu_items": spark.createDataFrame([(9, ["hot"])], "item_id long, tags array<string>"),
        "guests": spark.createDataFrame([], "customer_id long, full_name string"),
    }
    facts = sales_facts.publish_sales_facts(spark, sales_facts.sales_facts(orders, items, rates), sources, scratch)
    assert dict(facts.dtypes)["line_total"] == "decimal(33,2)"
    got = {(r.order_id, r.line_no): (r.outlet_id, r.customer_id, r.item_id, r.line_total and float(r.line_total), r.line_total_inr) for r in facts.collect()}
    assert got == {
        (1, 1): (6, 71, 9, 7.0, 560.0), (1, 2): (6, 71, 8, -1.0, -80.0), (2, 1): (None, None, 9, 0, 0.0),
        (3, 1): (5, 72, 9, 2.0, None), (4, 1): (None, None, 9, None, None),
    }
    assert {(r.order_date, r.order_status_clean) for r in facts.where("order_id < 4").collect()} == {(date(2024, 5, 3), "open")}
    stored = {name: {tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").collect()} for name in ("outlets", "guests")}
    assert stored == {"outlets": {(5, "Pier"), (4, "Quay"), (6, None)}, "guests": {(71, None), (72, None)}}
    with pytest.raises(ValueError, match="outlet_id"):
        sales_facts.check_dimension(facts, sources["outlets"], "outlet_id")


def test_repeat_guests_become_one(spark, scratch):
    address = ("1 Quay", None, "x")
    guests = spark.createDataFrame(
        [
            (1, "Ann", "0123456789", None, "Ulm", True, address, datetime(2024, 1, 1)),
            (2, "Anne", "+49 0123456789", "a@example.org", None, None, None, datetime(2024, 2, 1)),
            (3, "Anna", None, "A@example.org ", None, False, None, datetime(2024, 2, 1)),
            (4, "Bo", None, None, None, None, None, datetime(2024, 3, 1)),
        ],
        "customer_id long, full_name string, phone string, email string, city string, marketing_opt_in boolean, "
        "address struct<line1:string,city:string,postcode:string>, signup_at timestamp_ntz",
    )
    orders = spark.createDataFrame([order(1, 1, 5, 2), order(1, 2, 5, 3), order(2, 1, 5, 1), order(3, 1, 5, 99), order(4, 1, 5, None)], ORDERS)
    got = {tuple(r) for r in merge_repeat_guests(spark, guests, orders, scratch).collect()}
    assert got == {
        (1, "Anna", "+49 0123456789", "A@example.org ", "Ulm", False, address, datetime(2024, 1, 1), 3, 2),
        (4, "Bo", None, None, None, None, None, datetime(2024, 3, 1), 1, 0),
    }
    assert {(r.order_id, r.guest_id) for r in spark.read.parquet(f"{scratch}/orders").collect()} == {(1, 1), (2, 1), (3, None), (4, None)}
