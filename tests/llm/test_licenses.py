"""Licence phrases against a plain search at every word, and whole notices."""

from __future__ import annotations

import random
import re

from silverline.llm.licenses import PHRASES, license_notices


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [
        (k, label) for k in range(len(words)) for label, p in PHRASES if words[k : k + len(p.split())] == p.split()
    ]
    return len(words), sorted(found)


def test_every_place_of_a_phrase_is_found(spark):
    rng = random.Random(3)
    parts = ["MIT", "License", "license,", "apache", "General Public", "public", "É", "general", "x1"]
    texts = [None, "", " .", "MIT License", "mit license mit-license", "license mit " * 9000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    rows = [(k, t, "w") for k, t in enumerate(texts)] + [(None, "Apache License", "w")]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string, words string")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "Apache License" if row.doc_id is None else texts[row.doc_id]
        assert (row.n_words, [(p.word, p.label) for p in row.phrases]) == plain(text)


def test_notices_need_their_key_phrase(spark):
    texts = {
        1: "A b. Licensed under the Apache License, Version 2.0.",
        2: "This work is licensed under the GNU General Public License, version 3.",
        3: "Licensed under CC BY-NC 4.0.",
        4: "Apache License, Version 2.0",
        5: "licensed under the apache version 2 0",
        6: "Licensed under the GNU General Public License, version 9",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.word, n.share) for n in r.notices] for r in license_notices(frame).collect()}
    assert got == {
        1: [("apache-2.0", 2, 1.0)],
        2: [("gpl-3.0", 3, 1.0)],
        3: [("cc-by-nc-4.0", 0, 1.0)],
        4: [("apache-2.0", -3, 0.625)],
        5: [],
        6: [],
    }
    assert license_notices(frame.limit(0)).collect() == []
