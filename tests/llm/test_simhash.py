"""SimHash groups against fingerprints compared pair by pair."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from silverline.llm.simhash import Forest, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(values, radius=3):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_groups_equal_pairwise_comparison(spark):
    rng = random.Random(3)
    words = [f"w{k}É" for k in range(60)]
    texts = [None, "", " \t", "One", "one two", "ONE two"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 80, 400]))]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts += [" ".join(base), "\n".join(copy)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    got = {r.doc_id: r for r in near_duplicates(frame).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    label = components(sorted(set(prints)))
    groups = {}
    for i, p in enumerate(prints):
        groups.setdefault(label[p], i)
    assert len(got) == len(texts) and max(Counter(label[p] for p in prints).values()) > 4
    for i, p in enumerate(prints):
        assert (int(got[i].fingerprint, 16), len(got[i].fingerprint)) == (p, 16)
        assert got[i].component_id == groups[label[p]]


def test_dense_shards_are_dealt_into_several_trees(spark):
    rng = random.Random(5)
    values = {0}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(40) ^ 1 << rng.randrange(64))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = fingerprint_links(frame, tree_size=20).collect()
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 64
        label[max(root(a), root(b))] = min(root(a), root(b))
    want = components(sorted(values))
    assert {v: root(v) for v in values} == want


def test_tree_search_finds_all_within_radius():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    shard = rng.integers(0, 3, len(values))
    found = set()
    for query, node in Forest(values, shard).within(values, shard, 2):
        found |= set(zip(query.tolist(), node.tolist()))
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert found == set(zip(*np.nonzero(near & (shard[:, None] == shard))))


def test_empty_table_and_long_text(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert fingerprint("a b c " * 50_000, 3) == plain_fingerprint("a b c " * 50_000)
