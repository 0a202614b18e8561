"""Column dependencies against trying every group of rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from silverline.operators import dependencies
from silverline.operators.dependencies import column_dependencies


def plain(names, rows, percent=5):
    rows = {tuple(v.strip(" ").lower() if isinstance(v, str) else v for v in r) for r in rows}

    def exceptions(left, right):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[k] for k in left)][r[right]] += 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values())

    found = {}
    for size in (1, 2):
        for left in combinations(range(len(names)), size):
            for right in set(range(len(names))) - set(left):
                n = exceptions(left, right)
                if n * 100 <= percent * len(rows) and not any(((k,), right) in found for k in left):
                    found[left, right] = n
    return {("+".join(names[k] for k in left), names[right]): n for (left, right), n in found.items()}


def test_dependencies_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = []
    for k in range(1500):
        outlet, kind = rng.randrange(12), rng.choice(["Dine", " dine ", "DELIVERY", None])
        city = None if outlet == 3 else f"City {outlet % 5}"
        if rng.random() < 0.02:
            city = "Elsewhere"
        clean = (kind or "").strip().lower()
        price = outlet * 10 + len(clean) if rng.random() < 0.98 else rng.randrange(200)
        rows.append((rng.randrange(900), outlet, kind, city, price, k % 7))
    rows += rows[:200]
    names = ["guest", "outlet", "kind", "city.name", "price", "weekday"]
    frame = spark.createDataFrame(rows, "guest long, outlet int, kind string, `city.name` string, price int, weekday int")
    want = plain(names, rows)
    assert ("outlet", "city.name") in want and ("outlet+kind", "price") in want
    assert {(r.determinant, r.dependent): r.exceptions for r in column_dependencies(frame.repartition(3)).collect()} == want


def test_an_empty_table(spark):
    got = column_dependencies(spark.createDataFrame([], "a int, b string, c date")).collect()
    assert sorted(tuple(r) for r in got) == [(a, b, 0) for a in "abc" for b in "abc" if a != b]


def test_only_likely_sets_are_counted_over_the_whole_table(spark, monkeypatch):
    counted, count = [], dependencies._counted

    def noted(values, a, b, dependents):
        counted.append((a, b, *dependents))
        return count(values, a, b, dependents)

    monkeypatch.setattr(dependencies, "_counted", noted)
    monkeypatch.setattr(dependencies, "LARGE", 2)
    rng = random.Random(5)
    rows = [(k, rng.randrange(6), rng.randrange(6), rng.randrange(9)) for k in range(2000)]
    rows = [(*r, r[1] * r[2] if r[0] % 50 else -1) for r in rows]
    names = ["id", "left", "right", "other", "product"]
    found = column_dependencies(spark.createDataFrame(rows, names).repartition(2)).collect()
    assert {(r.determinant, r.dependent): r.exceptions for r in found} == plain(names, rows)
    assert counted == [(0, 0, 1, 2, 3, 4), (1, 2, 4)]
