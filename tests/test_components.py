"""Connected components against a sequential union-find, and on one long chain."""

from __future__ import annotations

import random

from silverline.operators import components
from silverline.operators.components import connected_components, linked_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (400, 400)]
    got = linked_components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long"), "a", "b").collect()
    assert len(got) == len({r[0] for r in got})
    assert {r[0]: r[1] for r in got} == union_find(pairs)


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    real = components._merge_targets
    monkeypatch.setattr(components, "_merge_targets", lambda p, i: rounds.append(i) or real(p, i))
    links = [(n, f"k{k}") for n in range(500) for k in (n, n + 1)]
    got = connected_components(spark.createDataFrame(links, "guest long, k string"), "guest", "k").collect()
    assert len(got) == 500 and {r["component"] for r in got} == {0}
    assert len(rounds) < 40


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "n long, k long"), "n", "k").collect() == []
