"""Guest clusters equal a brute-force union-find over the same keys."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from decimal import Decimal

from silverline.jobs.guests import guest_duplicate_spend, guest_identity_clusters
from silverline.jobs.orders import guest_spend_by_currency
from silverline.plans.guests import guest_duplicate_spend as cluster_spend
from silverline.plans.guests import guest_identity_clusters as cluster_frame
from tests.conftest import data_root


def _email(e):
    if e is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", e).lower()
    return s or None


def _phone(p):
    if p is None:
        return None
    d = re.sub("[^0-9]", "", p)
    return d[-10:] if len(d) >= 10 else None


def brute_force(guests: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent = {int(c): int(c) for c in guests.customer_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners: dict[str, int] = {}
    for c, e, p in zip(guests.customer_id, guests.email, guests.phone):
        for k in (("e", _email(e)), ("p", _phone(p))):
            if k[1] is None:
                continue
            if k in owners:
                a, b = find(int(c)), find(owners[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = int(c)
    members: dict[int, list[int]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for group in members.values():
        for c in group:
            out[c] = (min(group), len(group))
    return out


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_set):
    root = os.path.join(data_root(), data_set)
    guests = pd.read_parquet(os.path.join(root, "guests.parquet"), columns=["customer_id", "email", "phone"])
    guests = guests.astype(object).where(guests.notna(), None)
    want = brute_force(guests)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in guest_identity_clusters(spark, root).collect()}
    assert got == want


def test_chains_link_transitively_and_ignore_case(spark):
    # Made-up guests: 1 and 2 share a phone, 2 and 3 share an e-mail written in other case.
    rows = [
        (1, "+91 98765 43210", "a@x.org"),
        (2, "098765-43210", " B@x.org"),
        (3, None, "b@X.ORG "),
        (4, "12345", ""),
        (5, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, phone string, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in cluster_frame(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_guest_on_two_rows_is_one_guest(spark):
    # Made-up guests: 7 is listed twice with the same phone; 8 shares that phone.
    rows = [(7, "5550002222", None), (7, "5550002222", None), (8, "+1 555 000 2222", None), (None, None, "x@y.org")]
    df = spark.createDataFrame(rows, "customer_id bigint, phone string, email string")
    got = sorted((r.customer_id, r.cluster_id, r.cluster_size) for r in cluster_frame(df).collect())
    assert got == [(7, 7, 2), (8, 7, 2)]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_cluster_spend_sums_member_spend(spark, data_set):
    root = os.path.join(data_root(), data_set)
    guests = pd.read_parquet(os.path.join(root, "guests.parquet"), columns=["customer_id", "email", "phone"])
    guests = guests.astype(object).where(guests.notna(), None)
    clusters = brute_force(guests)
    want: dict = {}
    for r in guest_spend_by_currency(spark, root).collect():
        cluster_id, size = clusters[r.customer_id]
        acc = want.setdefault((cluster_id, r.currency_code), [size, 0, 0, Decimal(0), None, None])
        acc[1] += 1
        acc[2] += r.orders
        acc[3] += r.stated_total if r.stated_total is not None else Decimal(0)
        acc[4] = r.first_order_at if acc[4] is None else min(acc[4], r.first_order_at or acc[4])
        acc[5] = r.last_order_at if acc[5] is None else max(acc[5], r.last_order_at or acc[5])
    got = {
        (r.cluster_id, r.currency_code): [
            r.cluster_size, r.ordering_guests, r.orders, r.stated_total or Decimal(0), r.first_order_at, r.last_order_at
        ]
        for r in guest_duplicate_spend(spark, root).collect()
    }
    assert got == want


def test_cluster_spend_merges_sign_ups(spark):
    # Made-up guests: 1 and 2 share an e-mail; guest 3 is alone and listed twice; 9 is not a guest.
    guests = spark.createDataFrame(
        [(1, "a@x.org", None), (2, " A@x.org", None), (3, None, "5550001111"), (3, None, "5550001111")],
        "customer_id bigint, email string, phone string",
    )
    orders = spark.createDataFrame(
        [
            ("o1", 1, "inr", "10.00", "2025-01-01 10:00:00", "2025-01-01 11:00:00"),
            ("o2", 2, "INR ", "5.50", "2025-01-03 10:00:00", "2025-01-03 11:00:00"),
            ("o2", 2, "INR", "6.50", "2025-01-03 10:00:00", "2025-01-04 11:00:00"),
            ("o3", 2, "USD", "2.00", "2025-01-05 10:00:00", "2025-01-05 11:00:00"),
            ("o4", 3, "INR", None, "2025-01-06 10:00:00", "2025-01-06 11:00:00"),
            ("o5", 9, "INR", "99.00", "2025-01-07 10:00:00", "2025-01-07 11:00:00"),
        ],
        "order_id string, customer_id bigint, currency string, total_amount string, "
        "order_placed_at string, exported_at string",
    ).selectExpr(
        "order_id", "customer_id", "currency", "CAST(total_amount AS DECIMAL(14,2)) AS total_amount",
        "CAST(order_placed_at AS TIMESTAMP_NTZ) AS order_placed_at", "CAST(exported_at AS TIMESTAMP_NTZ) AS exported_at",
    )
    got = {
        (r.cluster_id, r.currency_code): (r.cluster_size, r.ordering_guests, r.orders, r.stated_total)
        for r in cluster_spend(orders, guests, cluster_frame(guests)).collect()
    }
    assert got == {
        (1, "INR"): (2, 2, 2, Decimal("16.50")),
        (1, "USD"): (2, 1, 1, Decimal("2.00")),
        (3, "INR"): (1, 1, 1, None),
    }
