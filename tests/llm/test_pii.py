"""Spans by rules against plain searches, the tagger's gradient, and what it adds. All data are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from silverline.llm.crf import Tagger
from silverline.llm.pii import KINDS, all_spans, fit_tagger, passes_luhn, personal_data, redact, rule_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            keep = {
                "email": True,
                "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if keep:
                found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_rules_equal_plain_searches():
    rng = random.Random(9)
    parts = ["a@b.c", "@", "a_b", ".", "..", "1", "255", "256", "007", "+1", "(555) 010-0199", "4111 1111 1111 1111", "-", " ", "é", "x.y@", "%", "0" * 12]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert rule_spans(text) == plain(text), text
    assert rule_spans("a" * 200_000 + "9" * 200_000 + "@") == []


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(6, 3, hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    rows, tags = rng.integers(0, 6, (4, 7)), rng.integers(0, 3, (4, 7))
    _, grad = tagger.gradient(rows, tags)
    for name, weight in tagger.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        values = []
        for change in (1e-5, -2e-5):
            weight[at] += change
            values.append(tagger.gradient(rows, tags)[0])
        weight[at] += 1e-5
        assert np.isclose((values[0] - values[1]) / 2e-5, grad[name][at], atol=1e-5)


def test_tagger_adds_other_forms_and_keeps_the_rules(spark):
    rng = random.Random(1)

    def text():
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)] + ["12", "in 1999"]
        words += [f"{words[0]}.{rng.randrange(99)}@mail.example.com", f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"]
        return " ".join(rng.sample(words, len(words)))

    tagger = fit_tagger([text() for _ in range(250)], epochs=6)
    (base, every), (_, none) = all_spans(["write to bob.12 @ mail.example.com about it", "in 1999 there were 12"], tagger)
    assert base == [] and [s[0] for s in every] == ["email"] and none == []
    texts = [None, "", "a b", "call +1 (555) 555-0199 now", "x" * 200_000 + " a@b.example"]
    frame = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)] + [(3, texts[3], "s")], "doc_id long, text string, spans string")
    found = personal_data(frame, tagger).collect()
    assert [len(r.rule_spans) for r in found] == [0, 0, 0, 1, 1, 1] and found[3].rule_spans == found[3].spans
    changed = redact(frame, tagger)
    assert changed.columns == frame.columns
    assert [r.text for r in changed.collect()][:4] == [None, "", "a b", "call [phone] now"]
    assert fit_tagger(["no data"]) is None and personal_data(frame.limit(0), None).collect() == []
