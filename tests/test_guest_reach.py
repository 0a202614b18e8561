"""Rolling guest counts against exact ones over the same orders, and answers for other ranges."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from silverline.operators.outliers import unusual_values
from silverline.plans import guest_reach

SCHEMA = "order_id long, exported_at int, outlet_id long, customer_id long, order_placed_at timestamp_ntz"


def made_up_orders():
    rng = random.Random(8)
    start = datetime(2024, 1, 1, 12)
    rows = [
        (k, 1, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(1500)]), start + timedelta(days=rng.randrange(60)))
        for k in range(12_000)
    ]
    return rows + rows[:50] + [(5, 2, 2, 3, start), (20_000, 1, 3, None, start), (20_001, 1, 3, 4, None)]


def newest(rows):
    return {r[0]: r for r in sorted(rows, key=lambda r: r[1])}.values()


def test_guests_of_any_range(spark, scratch):
    rows = made_up_orders()
    orders = spark.createDataFrame(rows, SCHEMA)
    summaries = guest_reach.store_summaries(spark, orders, scratch)
    kept = [(r[2], r[4].date(), r[3]) for r in newest(rows) if r[2] is not None and r[4] is not None]

    def exact(outlet, first, last):
        own = [g for o, d, g in kept if o == outlet and first <= d <= last]
        return len(own), len({g for g in own if g is not None})

    got = guest_reach.rolling_guest_reach(summaries).collect()
    assert {(r.outlet_id, r.order_date) for r in got} == {(o, d) for o, d, _ in kept} and len(got) > 100
    for r in got:
        count, guests = exact(r.outlet_id, r.order_date - timedelta(days=27), r.order_date)
        assert r.orders_28d == count and abs(r.guests_28d - guests) <= 0.05 * guests
    for r in guest_reach.guests_between(summaries, date(2024, 1, 10), date(2024, 2, 20)).collect():
        count, guests = exact(r.outlet_id, date(2024, 1, 10), date(2024, 2, 20))
        assert r.orders == count and abs(r.guests - guests) <= 0.05 * guests


def test_outliers_in_a_row(spark):
    values = [10.0 + k % 3 * 0.1 for k in range(40)]
    values[30] = values[31] = 20.0
    days = [date(2024, 1, 1) + timedelta(days=k) for k in range(40)]
    rows = [("a", d, v) for d, v in zip(days, values)] + [("b", d, v * 2) for d, v in zip(days[:7], values)] + [("a", date(2024, 5, 1), 99.0)]
    found = unusual_values(spark.createDataFrame(rows, "name string, day date, value double"), ["name"]).collect()
    assert sorted((r.name, r.day, r.value) for r in found) == [("a", days[30], 20.0), ("a", days[31], 20.0)]
    assert all(abs(r.expected - 10.1) < 1e-9 for r in found)
