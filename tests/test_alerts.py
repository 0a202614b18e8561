"""Alerts for undelivered orders: the same however exports are cut into batches, and over restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from silverline.streaming import alerts

START = datetime(2024, 3, 1)
SCHEMA = "order_id long, outlet_id long, order_status string, order_delivered_at timestamp_ntz, exported_at timestamp_ntz"


def exports():
    """Made-up exports: hours after START, status, delivered."""
    rng = random.Random(6)
    rows = [(1, 7, "Open", None, 0), (1, 8, " CANCELLED ", None, 168), (2, 7, None, None, 0), (2, 8, "completed", 1, 169)]
    rows += [(3, 7, "open", None, 5), (3, 8, "open", None, 300), (3, 8, "cancelled", None, 400), (3, 9, "open", None, 401)]
    for order in range(10, 60):
        for at in sorted(rng.sample(range(600), rng.randrange(1, 5))):
            rows.append((order, rng.randrange(3), rng.choice(["open", "cancelled", "completed"]), rng.choice([None, None, 1]), at))
    rows.append((99, 1, "open", 1, 601))
    return sorted(rows + rows[::5], key=lambda r: r[4])


def plain(rows):
    found, orders, clock = set(), {}, max(r[4] for r in rows)
    for order, outlet, status, delivered, at in sorted(set(rows), key=lambda r: r[4]):
        orders.setdefault(order, []).append((at, outlet, delivered is None and (status or "").strip().lower() != "cancelled"))
    for order, steps in orders.items():
        for k, (at, outlet, is_open) in enumerate(steps):
            if is_open and not (k and steps[k - 1][2]):
                end = next((t for t, _, still in steps[k:] if not still), None)
                if at + 168 <= clock and (end is None or end > at + 168):
                    found.add((order, START + timedelta(hours=at), START + timedelta(hours=at + 168), outlet))
    return found


@pytest.mark.parametrize("cuts", [[], [100, 168, 300], [5, 6, 400, 402, 600]])
def test_alerts_in_any_batches(spark, scratch, cuts):
    rows = exports()
    layout = alerts.AlertLayout(os.path.join(scratch, "state"))
    source = os.path.join(scratch, "source")
    for low, high in zip([-1, *cuts], [*cuts, 10_000]):
        wave = [
            (o, u, s, d and START, START + timedelta(hours=at)) for o, u, s, d, at in rows if low < at <= high
        ]
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        session = spark.newSession()
        alerts.stream_undelivered_alerts(session.readStream.schema(SCHEMA).parquet(source), layout)
    got = [tuple(r) for r in alerts.read_alerts(spark, layout).select("order_id", "open_since", "alert_at", "outlet_id").collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == plain(rows)


def test_no_exports_no_alerts(spark, scratch):
    assert alerts.read_alerts(spark, alerts.AlertLayout(scratch)).collect() == []


def test_small_batches_make_few_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "150")
    batch = session.createDataFrame([(k, 7, "open", None, START) for k in range(9)], SCHEMA).coalesce(2)
    state = session.createDataFrame([], alerts.STATE_SCHEMA).coalesce(1)
    found = alerts.open_stretches(batch, state)
    assert found.count() == 9 and found.rdd.getNumPartitions() <= 3
