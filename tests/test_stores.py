"""Stored outputs: history appends, partitioned publishes and keyed merges."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from silverline.jobs.orders import audited_orders_by_day, publish_orders
from silverline.operators import merge
from silverline.operators.snapshots import snapshot_at
from silverline.plans.leads import capture_snapshot, diff_leads

LEADS = "Id string, FirstName string, LastName string, Company string, Email string, Phone string, Status string"


def test_history_survives_a_new_session(spark, scratch):
    path = os.path.join(scratch, "history")
    # Made-up lead rows for the test.
    leads = spark.createDataFrame([("a", "A", "B", "C", "a@x", None, "Open"), (None, None, "B", "C", "b@x", "", "Open")], LEADS)
    capture_snapshot(leads, path, datetime(2025, 1, 1, tzinfo=timezone.utc))
    capture_snapshot(leads, path, datetime(2025, 1, 8, tzinfo=timezone.utc))
    history = spark.newSession().read.parquet(path)
    assert history.count() == 4
    assert history.select("snapshot_taken_at").distinct().count() == 2


def test_version_filter_reaches_the_scan(spark, scratch):
    path = os.path.join(scratch, "history")
    leads = spark.createDataFrame([("a", "A", "B", "C", "a@x", None, "Open")], LEADS)
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    capture_snapshot(leads, path, at)
    plan = snapshot_at(spark.read.parquet(path), at)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_taken_at), EqualTo(snapshot_taken_at" in plan


def test_self_diff_is_unchanged(spark, small_root):
    history = spark.read.parquet(os.path.join(small_root, "lead_snapshots.parquet"))
    newest = history.agg(F.max("snapshot_taken_at")).first()[0]
    one = snapshot_at(history, newest).where(F.col("Id").isNotNull()).dropDuplicates(["Id"])
    assert {r.change_type for r in diff_leads(one, one).collect()} == {"UNCHANGED"}


def test_publishing_days_again_replaces_only_those_days(spark, small_root, scratch):
    audited = audited_orders_by_day(spark, small_root)
    full = publish_orders(spark, audited, scratch)
    assert Counter(tuple(r) for r in full.collect()) == Counter(tuple(r) for r in audited.collect())
    some_day = audited.where(F.col("order_date").isNotNull()).agg(F.min("order_date")).first()[0]
    rewritten = audited.where(F.col("order_date") == F.lit(some_day)).limit(1)
    after = publish_orders(spark, rewritten, scratch)
    kept = Counter(tuple(r) for r in after.where(F.col("order_date").isNull() | (F.col("order_date") != F.lit(some_day))).collect())
    assert kept == Counter(tuple(r) for r in audited.where(F.col("order_date").isNull() | (F.col("order_date") != F.lit(some_day))).collect())
    assert after.where(F.col("order_date") == F.lit(some_day)).count() == 1
    assert after.where(F.col("order_date").isNull()).count() == audited.where(F.col("order_date").isNull()).count()


ROWS = "k bigint, v string, at timestamp_ntz"


def d(day: int) -> datetime:
    return datetime(2024, 1, day)


def _rows(store, spark):
    return sorted(tuple(r) for r in merge.read_store(spark, store).select("k", "v", "at").collect())


def test_merge_keeps_newest_and_ignores_order_and_repeats(spark, scratch):
    b1 = spark.createDataFrame([(1, "a", d(1)), (2, "b", d(1)), (2, "b", d(1))], ROWS)
    b2 = spark.createDataFrame([(1, "a2", d(5)), (3, "c", d(5))], ROWS)
    b3 = spark.createDataFrame([(1, "stale", d(3))], ROWS)
    forward, backward = os.path.join(scratch, "f"), os.path.join(scratch, "b")
    for i, b in enumerate((b1, b2, b3)):
        merge.merge_newest(spark, b, forward, ["k"], "at", f"batch{i}", buckets=4)
    merge.merge_newest(spark, b2, forward, ["k"], "at", "again", buckets=4)
    for i, b in enumerate((b3, b2, b1)):
        merge.merge_newest(spark, b, backward, ["k"], "at", f"batch{i}", buckets=4)
    want = [(1, "a2", d(5)), (2, "b", d(1)), (3, "c", d(5))]
    assert _rows(forward, spark) == want
    assert _rows(backward, spark) == want
    assert merge.committed_batches(spark, forward) == {"batch0", "batch1", "batch2", "again"}


def test_later_batches_rarely_rewrite_stored_rows(spark, scratch):
    for k in range(10):  # each batch has 50 new keys and a newer row of key 0
        rows = [(0, f"v{k}", d(k + 1)), *((100 * k + n, "new", d(k + 1)) for n in range(1, 51))]
        merge.merge_newest(spark, spark.createDataFrame(rows, ROWS), scratch, ["k"], "at", f"batch{k}", buckets=2)
    commits = merge._commits(spark, scratch)
    assert sum(spark.read.parquet(f"{scratch}/{c.folder}").count() for c in commits) < 3 * 10 * 51
    assert len(commits) > 10  # some runs were folded
    want = [(0, "v9", d(10)), *((100 * k + n, "new", d(k + 1)) for k in range(10) for n in range(1, 51))]
    assert _rows(scratch, spark) == sorted(want)
    assert merge.committed_batches(spark, scratch) == {f"batch{k}" for k in range(10)}


def test_merge_refuses_another_bucket_count(spark, scratch):
    store = os.path.join(scratch, "s")
    merge.merge_newest(spark, spark.createDataFrame([(1, "a", d(1))], ROWS), store, ["k"], "at", "b0", buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        merge.merge_newest(spark, spark.createDataFrame([(1, "b", d(2))], ROWS), store, ["k"], "at", "b1", buckets=8)
    assert _rows(store, spark) == [(1, "a", d(1))]
