"""The estimating reports stay within their stated error of exact pandas answers."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from silverline.jobs.orders import approx_distinct_guests_per_outlet, approx_prep_time_quantiles, approx_top_items
from tests.conftest import data_root

DATA_SETS = ["sf0.001", "odd", "sf0.01"]


def _root(data_set: str) -> str:
    root = os.path.join(data_root(), data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no data set {data_set}")
    return root


def newest_orders(root: str) -> pd.DataFrame:
    """Each order's row with the greatest exported_at, by sorting and keeping the last."""
    orders = pd.read_parquet(os.path.join(root, "pos_orders.parquet"))
    return orders.sort_values(["order_id", "exported_at"], kind="stable").drop_duplicates("order_id", keep="last")


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_guests_within_five_percent(spark, data_set):
    root = _root(data_set)
    latest = newest_orders(root)
    latest = latest[latest.outlet_id.notna() & latest.order_placed_at.notna()].copy()
    latest["month"] = latest.order_placed_at.dt.to_period("M").dt.start_time.dt.date
    exact = latest.groupby(["outlet_id", "month"]).agg(orders=("order_id", "size"), guests=("customer_id", "nunique"))
    want = {(int(o), m): (int(r.orders), int(r.guests)) for (o, m), r in exact.iterrows()}
    got = {(r.outlet_id, r.month): (r.orders, r.guests) for r in approx_distinct_guests_per_outlet(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (orders, guests) in want.items():
        got_orders, got_guests = got[key]
        assert got_orders == orders, key
        assert abs(got_guests - guests) <= 0.05 * guests, key
        assert (got_guests == 0) == (guests == 0), key


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_prep_quantiles_are_values_of_near_rank(spark, data_set):
    root = _root(data_set)
    latest = newest_orders(root)
    ok = (
        latest.outlet_id.notna()
        & latest.order_placed_at.notna()
        & latest.order_ready_at.notna()
        & (latest.order_ready_at >= latest.order_placed_at)
    )
    latest = latest[ok].copy()
    micros = (latest.order_ready_at - latest.order_placed_at) // pd.Timedelta(microseconds=1)
    latest["minutes"] = micros.astype("float64") / 60_000_000.0
    values = {int(o): sorted(g.minutes.tolist()) for o, g in latest.groupby("outlet_id")}
    got = {r.outlet_id: r for r in approx_prep_time_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for outlet, ordered in values.items():
        n = len(ordered)
        row = got[outlet]
        assert row.n == n
        for q, estimate in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, estimate, rel_tol=0, abs_tol=1e-9)]
            assert ranks, (outlet, q, estimate)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (outlet, q)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_top_items_bounds(spark, data_set):
    root = _root(data_set)
    items = pd.read_parquet(os.path.join(root, "order_items.parquet"), columns=["item_id"])
    total = len(items)
    counts = items.item_id.value_counts(dropna=False)
    got = {r.item_id: r.approx_lines for r in approx_top_items(spark, root).collect()}
    for item, c in counts.items():
        key = None if pd.isna(item) else int(item)
        if c >= 0.01 * total:
            assert key in got, key
        if c < 0.009 * total:
            assert key not in got, key
        if key in got:
            assert abs(got[key] - c) <= 0.001 * total, key
    assert counts.max() >= 0.05 * total
