"""Explained gaps against a search of all sets of lines, and orders written by hand."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations

from silverline.plans.amount_gaps import explain_amount_gaps, explain_gap


def plain(gap, amounts):
    """The least number of amounts for either word by trying every set."""
    found = {}
    for word, sought in (("left_out", -gap), ("counted_twice", gap)):
        for n in range(1, len(amounts) + 1):
            if any(abs(sum(c) - sought) <= 1 for c in combinations(amounts, n)):
                found[word] = n
                break
    return min(found.items(), key=lambda f: (f[1], f[0] == "counted_twice"), default=(None, None))


def test_fewest_lines_are_found():
    rng = random.Random(3)
    explained = 0
    for _ in range(500):
        amounts = [rng.choice([-1, 1, 1, 1]) * rng.choice([100, 250, 333, 999, rng.randrange(1, 2000)]) for _ in range(rng.randrange(9))]
        gap = rng.choice([-1, 1]) * (sum(rng.sample(amounts, len(amounts) // 2)) + rng.randrange(-2, 3))
        if abs(gap) < 2:
            continue  # no gap
        word, places = explain_gap(gap, amounts)
        assert (word, places and len(places)) == plain(gap, amounts)
        if places:
            explained += 1
            assert len(set(places)) == len(places)
            assert abs(sum(amounts[k] for k in places) - (gap if word == "counted_twice" else -gap)) <= 1
    assert explained > 200


def test_many_lines_of_one_price():
    assert len(explain_gap(-50 * 300, [300] * 400)[1]) == 50
    assert explain_gap(7, [300] * 400) == (None, None)


def test_orders(spark):
    orders = [(1, 1, "10.00"), (1, 2, "12.00"), (2, 1, "25.00"), (3, 1, "7.00"), (4, 1, "9.99"), (5, 1, None), (6, 1, "5.00"), (7, 1, "3.00")]
    lines = [
        (1, 1, 2, "5.00"), (1, 2, 1, "4.00"), (1, 3, 1, "2.00"), (1, 3, 1, "2.00"), (1, 4, 0, "9.00"), (1, 5, None, "9.00"),
        (2, 1, 1, "20.00"), (2, 2, 1, "5.00"), (2, 3, -1, "5.00"), (3, 1, 1, "4.00"), (4, 1, 1, "10.00"), (5, 1, 1, "1.00"),
        (7, 1, 1, "6.00"), (7, 2, 1, "-3.00"), (7, 3, 2, "1.50"),
    ]
    frame = spark.createDataFrame([(o, e, t and Decimal(t)) for o, e, t in orders], "order_id long, exported_at int, total_amount decimal(14,2)")
    items = spark.createDataFrame([(o, n, q, Decimal(p)) for o, n, q, p in lines], "order_id long, line_no int, quantity long, unit_price decimal(12,2)")
    got = {r.order_id: (float(r.gap), r.explanation, r.line_rows, r.line_nos) for r in explain_amount_gaps(frame, items).collect()}
    assert got == {
        1: (-6.0, "left_out", 2, [2, 3]),
        2: (5.0, "left_out", 1, [3]),
        3: (3.0, None, None, None),
        7: (-3.0, "left_out", 1, [3]),
    }
