"""The change feed by hand-written rows, and however exports are cut into batches."""

from __future__ import annotations

from datetime import datetime

from silverline.streaming import change_feed

SCHEMA = "order_id long, exported_at timestamp_ntz, order_status string, outlet_id long"


def day(n):
    return datetime(2024, 3, n)


# Made-up exports: two copies, a repeated state, changes to and from NULL, and one in case only.
EXPORTS = [
    (1, day(1), "open", 7), (1, day(1), "open", 7), (2, day(1), None, None), (1, day(2), "open", 7), (2, day(3), None, 7),
    (1, day(4), "Open", 8), (3, day(4), "open", 7), (1, day(5), "Open", 8), (2, day(6), None, None), (1, day(7), "open", 7),
]
WANT = [
    (1, day(1), "INSERT", [], "open", 7), (1, day(4), "UPDATE", ["order_status", "outlet_id"], "Open", 8),
    (1, day(7), "UPDATE", ["order_status", "outlet_id"], "open", 7), (2, day(1), "INSERT", [], None, None),
    (2, day(3), "UPDATE", ["outlet_id"], None, 7), (2, day(6), "UPDATE", ["outlet_id"], None, None), (3, day(4), "INSERT", [], "open", 7),
]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: r[:2])


def test_batches_and_restarts_change_nothing(spark, scratch):
    whole = spark.createDataFrame(EXPORTS, SCHEMA)
    nothing = change_feed.changes_after(whole, whole.limit(0)).limit(0)
    assert rows(change_feed.changes_after(whole, nothing)) == WANT
    for session, part in ((spark, EXPORTS[:4]), (spark.newSession(), EXPORTS[4:])):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/exports")
        stream = session.readStream.schema(SCHEMA).parquet(f"{scratch}/exports")
        change_feed.stream_order_changes(stream, f"{scratch}/state")
    feed = change_feed.read_order_changes(spark, f"{scratch}/state", whole)
    assert rows(feed) == WANT
    # The second batch done again, as after a failure, finds the same changes.
    earlier = change_feed.read_order_changes(spark, f"{scratch}/state", whole, 1)
    again = change_feed.changes_after(spark.createDataFrame(EXPORTS[4:], SCHEMA), earlier)
    assert rows(earlier.unionByName(again)) == WANT
