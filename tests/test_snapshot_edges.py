"""Snapshot diffs on hand-built versions with hand-derived labels."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest

from silverline.operators.snapshots import validity_intervals
from silverline.plans.leads import (
    diff_latest_snapshots,
    diff_leads,
    lead_change_history,
    lead_field_change_counts,
    lead_reappearances,
    lookup_latest_change,
)

COLS = "Id string, FirstName string, LastName string, Company string, Email string, Phone string, Status string"
OLD = [
    ("same", "A", "B", None, None, None, "Open"),
    ("edited", "A", "B", None, None, None, "Open"),
    ("removed", "A", "B", None, None, None, "Open"),
    ("blanked", "A", None, None, None, None, "Open"),
    ("shifted", "A", None, None, None, None, "Open"),
    ("all-null", None, None, None, None, None, None),
    (None, "A", "B", None, None, None, "Open"),
    ("piped", "A||B", "C", None, None, None, "Open"),
]
NEW = [
    ("same", "A", "B", None, None, None, "Open"),
    ("edited", "A", "B", None, None, None, "Closed"),
    ("added", "A", "B", None, None, None, "Open"),
    ("blanked", "A", "", None, None, None, "Open"),
    ("shifted", None, "A", None, None, None, "Open"),
    ("all-null", None, None, None, None, None, None),
    (None, "A", "B", None, None, None, "Open"),
    ("piped", "A", "B||C", None, None, None, "Open"),
]
DEFAULT = {
    "same": "UNCHANGED", "edited": "UPDATE", "added": "INSERT", "removed": "DELETE", "blanked": "UPDATE",
    "shifted": "UNCHANGED", "all-null": "UNCHANGED", "piped": "UNCHANGED",
}
STRICT = {**DEFAULT, "shifted": "UPDATE", "piped": "UPDATE"}


@pytest.mark.parametrize("strict,expected", [(False, DEFAULT), (True, STRICT)])
def test_labels(spark, strict, expected):
    old, new = spark.createDataFrame(OLD, COLS), spark.createDataFrame(NEW, COLS)
    rows = diff_leads(old, new, strict).collect()
    named = {r.Id: r.change_type for r in rows if r.Id is not None}
    assert named == expected
    assert Counter(r.change_type for r in rows if r.Id is None) == Counter({"DELETE": 1, "INSERT": 1})


def test_swapping_sides_swaps_insert_and_delete(spark):
    old, new = spark.createDataFrame(OLD, COLS), spark.createDataFrame(NEW, COLS)
    swap = {"INSERT": "DELETE", "DELETE": "INSERT"}
    forward = Counter((r.Id, swap.get(r.change_type, r.change_type)) for r in diff_leads(old, new).collect())
    backward = Counter((r.Id, r.change_type) for r in diff_leads(new, old).collect())
    assert forward == backward


def test_empty_new_side_is_all_deletes(spark):
    old = spark.createDataFrame(OLD, COLS)
    rows = diff_leads(old, old.limit(0)).collect()
    assert {r.change_type for r in rows} == {"DELETE"} and len(rows) == len(OLD)


def _history(spark, versions):
    rows = []
    for i, version in enumerate(versions):
        stamp = datetime(2025, 1, 1 + i, tzinfo=timezone.utc)
        rows += [(*r, stamp) for r in version]
    return spark.createDataFrame(rows, COLS + ", snapshot_taken_at timestamp")


def test_one_version_is_an_error(spark):
    with pytest.raises(ValueError):
        diff_latest_snapshots(_history(spark, [OLD]))


def test_history_newest_pair_equals_latest_diff(spark):
    history = _history(spark, [OLD, NEW, OLD])
    newest = max(r.snapshot_taken_at for r in history.select("snapshot_taken_at").collect())
    pairs = lead_change_history(history)
    last = Counter(tuple(r)[1:] for r in pairs.where(pairs.snapshot_taken_at == newest).collect())
    assert last == Counter(tuple(r) for r in diff_latest_snapshots(history).collect())
    assert pairs.select("snapshot_taken_at").distinct().count() == 2


def test_validity_intervals_break_on_change_and_gap(spark):
    cols = ["FirstName", "LastName", "Company", "Email", "Phone", "Status"]
    a = ("k", "A", None, None, None, None, "Open")
    b = ("k", "A", None, None, None, None, "Closed")
    other = ("z", None, None, None, None, None, None)
    history = _history(spark, [[a], [a], [b], [other], [b]])
    runs = sorted(
        (r.Status, r.valid_from.day, None if r.valid_to is None else r.valid_to.day, r.is_current)
        for r in validity_intervals(history, ["Id"], cols).collect()
        if r.Id == "k"
    )
    assert runs == [("Closed", 3, 4, False), ("Closed", 5, None, True), ("Open", 1, 3, False)]


def test_field_change_counts_per_column(spark):
    # Made-up leads over three versions; "gone" skips the middle one, so it pairs with no version.
    t1, t2, t3 = datetime(2025, 1, 1), datetime(2025, 1, 8), datetime(2025, 1, 15)
    rows = [
        (*OLD[i], t1) for i in range(len(OLD))
    ] + [
        (*NEW[i], t2) for i in range(len(NEW))
    ] + [
        ("same", "A", "B", None, None, None, "Won", t3),
        ("same", "Z", "B", None, None, None, "Won", t3),
        ("gone", "A", None, None, None, None, None, t1),
        ("gone", "Q", None, None, None, None, None, t3),
    ]
    history = spark.createDataFrame(rows, COLS + ", snapshot_taken_at timestamp_ntz")
    got = {(r.version, r.column_name): (r.paired_leads, r.changed_leads) for r in lead_field_change_counts(history).collect()}
    # t1 to t2: same, edited, blanked, shifted, all-null and piped are paired (NULL Ids never pair).
    # Status changed for edited; LastName for blanked, shifted and piped; FirstName for shifted and piped.
    want_t2 = {"FirstName": 2, "LastName": 3, "Company": 0, "Email": 0, "Phone": 0, "Status": 1}
    # t2 to t3: only "same" is paired; its least row there is ("A", "B", ..., "Won").
    want_t3 = {"FirstName": 0, "LastName": 0, "Company": 0, "Email": 0, "Phone": 0, "Status": 1}
    want = {(t2, c): (6, n) for c, n in want_t2.items()} | {(t3, c): (1, n) for c, n in want_t3.items()}
    assert got == want


def test_lookup_equals_filtered_diff(spark):
    # Made-up leads: the OLD and NEW versions above, with "edited" listed twice in the newer one.
    t1, t2 = datetime(2025, 2, 1), datetime(2025, 2, 8)
    extra = [("edited", "A", "B", None, None, None, "Lost", t2)]
    rows = [(*r, t1) for r in OLD] + [(*r, t2) for r in NEW] + extra
    history = spark.createDataFrame(rows, COLS + ", snapshot_taken_at timestamp_ntz")
    full = diff_latest_snapshots(history).collect()
    for lead in {r[0] for r in OLD + NEW if r[0] is not None} | {"unknown"}:
        want = Counter(tuple(r) for r in full if r.Id == lead)
        got = Counter(tuple(r) for r in lookup_latest_change(history, lead).collect())
        assert got == want, lead


def test_reappearances(spark):
    # Made-up leads over four versions: "back" misses one, "late" misses two, "twice" is listed twice,
    # "gone" never returns and a NULL Id is never counted.
    t = [datetime(2025, 3, d) for d in (1, 2, 3, 4)]
    present = {
        "back": (0, 2),
        "late": (0, 3),
        "twice": (0, 0, 1, 2, 3),
        "gone": (0, 1),
        None: (0, 2),
    }
    rows = [(lead, "A", "B", None, None, None, "Open", t[i]) for lead, idx in present.items() for i in idx]
    history = spark.createDataFrame(rows, COLS + ", snapshot_taken_at timestamp_ntz")
    got = sorted(tuple(r) for r in lead_reappearances(history).collect())
    assert got == [("back", t[0], t[2], 1), ("late", t[0], t[3], 2)]


def test_field_change_counts_report_zeros_when_nothing_pairs(spark):
    # Made-up leads: the second version replaces every lead, so no lead is compared.
    t1, t2 = datetime(2025, 4, 1), datetime(2025, 4, 8)
    rows = [("p", "A", None, None, None, None, "Open", t1), ("q", "A", None, None, None, None, "Open", t2)]
    history = spark.createDataFrame(rows, COLS + ", snapshot_taken_at timestamp_ntz")
    got = sorted((r.version, r.column_name, r.paired_leads, r.changed_leads) for r in lead_field_change_counts(history).collect())
    assert got == sorted((t2, c, 0, 0) for c in ("FirstName", "LastName", "Company", "Email", "Phone", "Status"))
