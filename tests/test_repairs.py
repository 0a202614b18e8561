"""Malformed payloads, repeated clock hours, odd file names and interrupted merges. All rows are made up for the test."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from silverline.operators import merge
from silverline.operators import snapshots as snap
from silverline.streaming import audits


def _payloads(spark, rows):
    day = datetime(2025, 1, 1)
    return spark.createDataFrame([(b, day.date(), day, p) for b, p in rows], "base_code string, rate_date date, fetched_at timestamp, payload string")


def test_versions_of_a_repeated_clock_hour_stay_apart(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/London")
    import time

    time.tzset()
    try:
        for minute, hour in ((0, 0), (1, 1)):
            at = datetime(2025, 10, 26, hour, 30, tzinfo=timezone.utc)
            rows = spark.createDataFrame([("a", "Open")], "Id string, Status string")
            snap.append_snapshot(snap.stamp_snapshot(rows, at), scratch + "/history")
        history = spark.read.parquet(scratch + "/history")
        newer, older = snap.latest_stamps(history, 2)
        assert newer - older == 3_600_000_000
        assert snap.snapshot_at(history, newer).count() == snap.snapshot_at(history, older).count() == 1
        diff = snap.diff_snapshots(snap.snapshot_at(history, older), snap.snapshot_at(history, newer), ["Id"], ["Status"])
        assert [r.change_type for r in diff.collect()] == ["UNCHANGED"]
    finally:
        monkeypatch.undo()
        time.tzset()
    files = [f for f in os.listdir(scratch + "/history") if f.endswith(".parquet")]
    written = [pq.ParquetFile(f"{scratch}/history/{f}").metadata for f in files]
    stamps = [m.row_group(0).column(2).statistics for m in written if m.num_rows]
    assert len(stamps) == 2 and all(s.min == s.max for s in stamps)


def test_hours_are_cut_as_written(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.sql("SELECT timestamp_ntz'2025-01-01 10:45:00' AS at").select(audits._hour_of(F.col("at")).cast("string"))
        assert row.first()[0] == "2025-01-01 10:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    def rows(*given):
        return spark.createDataFrame(given, "k long, at int, v string")

    merge.merge_newest(spark, rows((1, 1, "a"), (2, 1, "b")), scratch, ["k"], "at", "first", buckets=4)
    known = merge._commits(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(merge, "_commits", lambda *_: known)
        patched.setattr(merge, "COMMIT", "broken")  # the rows are written, the commit fails
        with pytest.raises(Exception):
            merge.merge_newest(spark, rows((1, 2, "c"), (3, 1, "d")), scratch, ["k"], "at", "second", buckets=4)
    assert sorted(r.v for r in merge.read_store(spark, scratch).collect()) == ["a", "b"]
    assert merge.committed_batches(spark, scratch) == {"first"}
    for _ in range(2):
        merge.merge_newest(spark, rows((1, 2, "c"), (3, 1, "d")), scratch, ["k"], "at", "second", buckets=4)
        assert sorted(r.v for r in merge.read_store(spark, scratch).collect()) == ["b", "c", "d"]
