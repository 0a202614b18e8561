"""Snapshot diffs equal a brute-force pairing of every old row with every new row of equal key."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverline.plans.leads import diff_leads

COLS = "Id string, FirstName string, LastName string, Company string, Email string, Phone string, Status string"

# Made-up lead rows drawn from a few keys and values so that keys repeat and values collide.
ids = st.sampled_from(["a", "b", "c", "A", None])
values = st.sampled_from(["x", "y", "", None])
rows = st.lists(st.tuples(ids, values, values, values, values, values, st.sampled_from(["Open", "Won", None])), max_size=8)


def fingerprint(row) -> str:
    return hashlib.sha256("||".join(v for v in row[1:] if v is not None).encode()).hexdigest()


def brute_force(old, new, strict: bool) -> Counter:
    out: Counter = Counter()
    for o in old:
        partners = [n for n in new if o[0] is not None and n[0] == o[0]]
        if not partners:
            out[(o[0], o[6], None, "DELETE")] += 1
        for n in partners:
            differs = o[1:] != n[1:] if strict else fingerprint(o) != fingerprint(n)
            out[(o[0], o[6], n[6], "UPDATE" if differs else "UNCHANGED")] += 1
    for n in new:
        if n[0] is None or not any(o[0] == n[0] for o in old):
            out[(n[0], None, n[6], "INSERT")] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=rows, new=rows, strict=st.booleans())
def test_diff_matches_pairing(spark, old, new, strict):
    got = diff_leads(spark.createDataFrame(old, COLS), spark.createDataFrame(new, COLS), strict)
    assert Counter(tuple(r) for r in got.collect()) == brute_force(old, new, strict)
