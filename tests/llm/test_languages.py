"""Held-out accuracy of the language network and its gradients. Texts and languages are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np

from silverline.llm import languages
from silverline.llm.languages import document_languages, fit_languages, learn_languages

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["ber", "ung", "sch", "ein"], "xc": ["été", "eau", "que", "ça"]}


def written(rng, language, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(1)
    model = fit_languages(["ab", "cd"], ["x", "y"], steps=0)
    for name in ("inputs", "recurrent", "output", "offset"):
        setattr(model, name, rng.standard_normal(getattr(model, name).shape) * 0.3)
    rows, label = rng.integers(97, 105, (3, languages.WINDOW)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        return -np.log(model.byte_chances(model.states(rows))[:, label, np.arange(3)]).mean()

    found = languages._gradients(model, rows, label)
    for name, gradient in zip(("inputs", "recurrent", "output", "offset"), found):
        weight = getattr(model, name)
        for at in [np.unravel_index(k, weight.shape) for k in np.argsort(-np.abs(gradient).ravel())[:5]]:
            before, step = weight[at], 1e-2
            weight[at] = before + step
            more = loss()
            weight[at] = before - step
            less = loss()
            weight[at] = before
            assert abs((more - less) / (2 * step) - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-5


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(3)
    rows = []
    for k in range(400):
        language = "xa" if k % 2 else rng.choice(["xb", "xc"])
        rows.append((k, written(rng, language, rng.choice([5, 30, 300])), language))
    odd = [(1000, None, "xa"), (1001, "", "xb"), (1002, " 12 :-) ", None), (1003, "ka" * 200_000, "xa"), (None, "lomi tuka lo", None)]
    frame = spark.createDataFrame([(*r, 0.5) for r in [*rows, *odd, rows[0]]], "doc_id long, text string, lang string, score double")
    model = learn_languages(frame)
    assert model.languages == ["xa", "xb", "xc"]
    got = document_languages(frame, model).collect()
    assert len(got) == len(rows) + len(odd) + 1 and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    unseen = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert len(unseen) > 50 and np.mean([found[k] == language for k, _, language in unseen]) > 0.95
    assert [found[k] for k in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xa"]
    assert document_languages(frame.limit(0), model).collect() == []


def test_a_text_has_one_answer_whatever_stands_beside_it():
    rng = random.Random(4)
    texts = [written(rng, language, n) for language in SYLLABLES for n in (1, 9, 40, 800)] + [None, "", " "]
    model = fit_languages(texts[:12], [name for name in SYLLABLES for _ in range(4)], steps=20)
    together = model.chances(texts)
    assert np.allclose(together, np.concatenate([model.chances([t]) for t in texts]), atol=1e-5)
    assert np.allclose(together.sum(axis=1), 1, atol=1e-5)


def test_without_known_languages(spark):
    frame = spark.createDataFrame([(1, "words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in document_languages(frame, learn_languages(frame)).orderBy("doc_id").collect()] == ["und", "und"]
