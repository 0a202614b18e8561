"""Pairs of nearly equal texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from silverline.operators.similar import similar_texts


def pieces(text):
    return {text[k : k + 3] for k in range(max(1, len(text) - 2))}


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_every_similar_pair_is_found_once(spark, least):
    rng = random.Random(7)
    names = {"a", "ab", "abc", "abcabcabc", "abcabcabcabc", "é 名前", "é 名前 b"}
    while len(names) < 250:
        name = "".join(rng.choice(["ka", "lo", "mir", "ta", "ne"]) for _ in range(rng.randrange(2, 12)))
        names |= {name, name[: rng.randrange(1, len(name))] + rng.choice("xyz") + name[2:]}
    want = {}
    for a in names:
        for b in names:
            shared = len(pieces(a) & pieces(b))
            if a < b and shared / len(pieces(a) | pieces(b)) >= least:
                want[a, b] = shared / len(pieces(a) | pieces(b))
    got = similar_texts(spark.createDataFrame([(n,) for n in names], "text string"), least).collect()
    assert len(got) == len(want) > 1
    assert {(r.text_a, r.text_b): r.similarity for r in got} == pytest.approx(want)
