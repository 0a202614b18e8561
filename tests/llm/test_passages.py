"""Removed bytes against a table of every string's first place."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from silverline.llm import passages
from silverline.llm.passages import repeated_passages


def plain(documents, length=100):
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in seen:
                gone[k : k + length] = [True] * length
            seen.add(raw[k : k + length])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[doc_id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return result


def test_removed_bytes_equal_a_full_table(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 3000)
    rng = random.Random(6)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé漢", k=rng.randint(1, 7))) for _ in range(n))

    shared = [words(n) for n in (9, 25, 30, 60, 200)]
    documents = [(1000, None), (1001, ""), (1002, "x" * 99), (1003, "x" * 100), (1004, "ab" * 400), (1005, "ab" * 300)]
    for doc_id in range(150):
        parts = [words(rng.randrange(40)) if rng.random() < 0.6 else rng.choice(shared) for _ in range(rng.randrange(6))]
        documents.append((doc_id, rng.choice(["", " "]).join(parts)))
    documents += [(200 + k, documents[40 + k][1]) for k in range(8)]
    want = plain(documents)
    rows = [(*d, "x") for d in documents] + [(None, shared[4], "x"), (*documents[30], "x"), (*documents[3], "x")]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, start string").repartition(5)
    got = repeated_passages(frame).collect()
    assert len(got) == len(rows) and sum(v[1] for v in want.values()) > 20_000
    for r in got:
        if r.doc_id is None:
            assert (r.n_removed, bytes(r.kept)) == (0, shared[4].encode())
        else:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_different_surroundings_of_a_common_line_stay(spark):
    # The first 32 bits of these two texts' digests are equal, and so are their anchors.
    line = "Printed for the reader, no 35320"
    documents = [(k, f"{k:034d}{line}{k * 7919:034d}") for k in (210815, 262691)]
    got = repeated_passages(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(documents)


def test_surroundings_of_a_very_common_line_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 40)
    monkeypatch.setattr(passages, "COMPARED", 150)
    rng = random.Random(8)
    line = "Printed for the reader, no 35320"
    ends = ["".join(rng.choices("abcdef ", k=80)) for _ in range(60)]
    documents = [(k, rng.choice(ends) + line + rng.choice(ends)[: rng.randrange(20, 81)]) for k in range(900)]
    frame = spark.createDataFrame(rng.sample(documents, 900), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages(frame).collect()}
    assert got == plain(documents)


def test_strings_of_a_crowded_anchor_get_keys_of_their_own():
    texts = [f"{k:080d}Printed for the reader, no 35320{k * 7919:080d}".encode() for k in range(50)]
    raw, bounds = np.frombuffer(b"".join(texts), np.uint8), np.arange(51) * len(texts[0])
    anchor, digest, text, start, count = passages.stretches(raw, bounds, 100)
    order = np.lexsort((digest.view(np.int64), anchor.view(np.int64)))
    columns = [c[order] for c in (anchor.view(np.int64), digest.view(np.int64), text, start, count)]
    found = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "doc_id", "start", "count"])
    rows = [r for b in passages._compare_stretches(100, 40, 1000)(iter([found])) for r in b.to_pylist() if r["crowded"]]
    assert len(rows) >= 50
    rows = [{**r, "piece": texts[r["doc_id"]][r["start"] : r["stop"]]} for r in rows]
    fetched = pa.RecordBatch.from_pylist(rows).select(["anchor", "doc_id", "start", "piece", "crowded"])
    dealt = [r["anchor"] for b in passages._deal_strings(100)(iter([fetched])) for r in b.to_pylist()]
    assert len(dealt) > 1000 and max(Counter(dealt).values()) == 1
