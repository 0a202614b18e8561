"""Packing against an exhaustive search, and as an exact round trip of every token."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from silverline.llm.packing import choose_cuts, pack_sequences


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(1)
    for _ in range(40):
        places = np.cumsum([0, *(rng.randint(1, 6) for _ in range(9))])
        costs = np.array([rng.choice([0, 1, 4]) for _ in places])
        cost_of = dict(zip(places.tolist(), costs.tolist()))
        size = 10

        def cost(cuts):
            return sum(size - b + a + cost_of[b] for a, b in itertools.pairwise(cuts[:-1]))

        inner = places[1:-1].tolist()
        options = [
            [0, *chosen, int(places[-1])] for n in range(len(inner) + 1) for chosen in itertools.combinations(inner, n)
        ]
        valid = [c for c in options if all(b - a <= size for a, b in itertools.pairwise(c))]
        got = choose_cuts(places, costs, size)
        assert got in valid and cost(got) == min(map(cost, valid))


def test_every_token_lies_in_one_piece(spark):
    texts = ["", None, "One. Two!\nThree", "word " * 4000, "a  b \n c\t\td \u3000 e ", "<|endoftext|> é 漢字 \x00", "a. " * 900, "One. Two!\nThree"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_sequences(frame, size=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        if i == 0:
            assert [(p.start, p.length) for p in own] == [(0, 1), (0, 1)]
            continue
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    padding = sum(256 - n for n in lengths.values() if n & (n - 1))
    assert max(lengths.values()) <= 256 and padding < 0.05 * sum(lengths.values())


def test_no_documents(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
