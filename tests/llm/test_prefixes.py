"""The prefix trie against one built in plain Python. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from silverline.llm.prefixes import prefix_trie


def plain(conversations):
    """(conv_id, depth) and the other columns of every node of {id: [(role, text)]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    return sorted(
        (
            min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children.get(node, [])),
            leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


@pytest.mark.parametrize("shard, crowded", [(4096, 20_000), (3, 10)])
def test_trie_equals_a_plain_one(spark, shard, crowded):
    rng = random.Random(shard)
    texts = ["", "a", "é漢", "a longer text"]
    conversations = {}
    for c in range(100):
        before = rng.choice([[], *conversations.values()])
        own = [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(5))]
        conversations[c * 7] = before[: rng.randrange(9)] + own
    conversations[3000] = conversations[3001] = [("user", "x")] * 70
    for c in range(4000, 4080):
        conversations[c] = [("user", "hello"), ("assistant", str(c % 50))]
    rows = [(c, k, r, t, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "lost", 1)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(frame, ids, shard, crowded)) == plain(conversations)


def test_null_turns_repeated_rows_and_no_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    first, again = ("", ""), ("user", "b")
    assert found(prefix_trie(frame)) == plain({1: [first, again], 2: [first, again, again]})
    assert prefix_trie(frame.limit(0)).collect() == []
    assert found(prefix_trie(frame.limit(0), frame)) == plain({1: [], 2: []})
