"""Diffs by digest tree against the diff that joins every key."""

from __future__ import annotations

import os

import pytest

from silverline.jobs import leads
from silverline.operators.digest_tree import diff_by_digests, differing_ranges, digest_tree
from silverline.operators.snapshots import diff_snapshots
from tests.compare import spark_rows
from tests.conftest import data_root

KEYS, TRACKED = ["Id"], ["Name", "City"]


def version(spark, rows):
    return spark.createDataFrame(rows, "Id string, Name string, City string, Status string")


@pytest.mark.parametrize("strict", [False, True])
def test_equals_the_full_diff(spark, strict):
    old = [(f"k{k}", f"n{k}", None if k % 3 else "x", "Open") for k in range(3000)]
    new = [r for r in old if r[0] not in ("k5", "k77")] + [("new", "a", "b", "Open")]
    new[10] = (*new[10][:3], "Won")  # only the carried column
    new[20] = (new[20][0], None, new[20][1], "Open")  # a value moved to the next column
    new[30] = (new[30][0], "changed", *new[30][2:])
    twice = [("twice", "a", "a", "Open"), ("twice", "b", "b", "Lost"), (None, "c", "c", None)]
    a, b = version(spark, old + twice), version(spark, (new + twice)[::-1])
    trees = [digest_tree(v, KEYS, [*TRACKED, "Status"]) for v in (a, b)]
    ranges = differing_ranges(*trees)
    assert 6 <= len(ranges) <= 8
    got = diff_by_digests(a, b, KEYS, TRACKED, ranges, strict=strict)
    assert spark_rows(got) == spark_rows(diff_snapshots(a, b, KEYS, TRACKED, strict=strict))


def test_equal_and_empty_versions(spark):
    a, none = version(spark, [("a", "b", None, "Open"), ("b", None, "b", "Open")]), version(spark, [])
    full, empty = (digest_tree(v, KEYS, TRACKED) for v in (a, none))
    assert differing_ranges(full, full) == differing_ranges(empty, empty) == []
    assert len(differing_ranges(empty, full)) == 2
    assert {r.change_type for r in diff_by_digests(a, a, KEYS, TRACKED, []).collect()} == {"UNCHANGED"}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_latest_lead_snapshots(spark, data_set):
    root = os.path.join(data_root(), data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no data set {data_set}")
    assert spark_rows(leads.diff_latest_by_digests(spark, root)) == spark_rows(leads.diff_latest_snapshots(spark, root))
