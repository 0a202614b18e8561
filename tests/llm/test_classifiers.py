"""Held-out accuracy of the classifiers on texts the tests build, and their values word by word."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from silverline.llm import quality, toxicity
from silverline.llm.samples import held_out, labelled_sample
from silverline.sources.tables import scan_table

BLANKS = [None, "", " \n", "a"]


def sentence(rng, n=40):
    return " ".join("".join(rng.choice("abdeghilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def insulted(rng):
    """Made-up insults among random words."""
    words = sentence(rng).split()
    for _ in range(3):
        words[rng.randrange(len(words))] = rng.choice(["zumkopf", "vacklump", "fizzwip"])
    return " ".join(words)


def test_toxic_words_are_found_with_letters_put_in():
    rng = random.Random(1)
    texts = [insulted(rng) for _ in range(200)] + [sentence(rng) for _ in range(200)]
    model = toxicity.fit_toxicity(texts, np.repeat([1, 0], 200))
    unseen = [insulted(rng) for _ in range(100)] + [sentence(rng) for _ in range(100)]
    assert ((model.score(unseen) >= 0.5) == np.repeat([True, False], 100)).mean() > 0.97
    assert (model.score(["such a zum-kopf", "f1zzwip", "the zumkoopf it is", "f i z z w i p"]) >= 0.5).all()
    assert (model.score(BLANKS) < 0.5).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxic_documents_not_learned_from(spark, size):
    root = os.path.join(os.environ["TEST_DATA_DIR"], size)
    documents, labels = (scan_table(spark, root, name) for name in ("documents", "labels"))
    model = toxicity.learn_toxicity(documents, labels)
    unseen = documents.join(labels, ["doc_id"]).where(held_out()).select("text", "toxic").collect()
    toxic = np.array([r.toxic for r in unseen]) == 1
    found = model.score([r.text for r in unseen]) >= 0.5
    # About one toxic document in fifteen has no toxic word left in it.
    assert found[toxic].mean() > 0.85 and found[~toxic].mean() < 0.02


def test_kernel_is_the_weighted_count_of_shared_subsequences():
    def plain(word):
        found = {}
        for places in combinations(range(len(word)), 4):
            if places[3] - places[0] < toxicity.REACH:
                key = bytes(word[p] for p in places)
                found[key] = found.get(key, 0) + toxicity.DECAY ** (places[3] - places[0] - 3)
        return found

    words = [b"\x1f\1\2\3\1\2\3\4", b"\x1f\1\2\x18\3\4", b"\x1f\2\3\4", b"\x1f\7\7\7\7\7\7\7"]
    norms = toxicity.word_norms(np.array([len(w) for w in words]))
    want = [[sum(v * plain(b).get(k, 0) for k, v in plain(a).items()) for b in words] for a in words]
    assert np.allclose(toxicity._kernel_to(words, words), want / norms[:, None] / norms, atol=1e-5)


def test_poor_texts_are_told_from_good_ones():
    rng = random.Random(2)
    poor = [lambda t: t.upper() + "!!", lambda t: " ".join(w for w in t.split()[:6] for _ in range(9)), lambda t: t.replace(" ", " | ")]
    texts = [rng.choice(poor)(sentence(rng)) for _ in range(200)] + [sentence(rng) for _ in range(200)]
    model = quality.fit_quality(texts, np.repeat([0, 1], 200))
    unseen = [rng.choice(poor)(sentence(rng)) for _ in range(100)] + [sentence(rng) for _ in range(100)]
    scores = model.score(unseen)
    assert ((scores >= 0.3) == np.repeat([False, True], 100)).mean() > 0.97
    assert np.allclose([model.score([t])[0] for t in unseen], scores)


@pytest.mark.parametrize("scores, fit", [(quality.quality_scores, quality.fit_quality), (toxicity.toxicity_scores, toxicity.fit_toxicity)])
def test_odd_rows_and_missing_labels(spark, scores, fit):
    model = fit([], np.empty(0, int))
    rows = [(k, t, 1.0) for k, t in enumerate([*BLANKS, "word " * 60_000])] + [(None, "x", 1.0), (1, "", 1.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = scores(frame, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert scores(frame.limit(0), model).collect() == []


def test_held_out_documents_are_never_learned_from(spark):
    documents = spark.createDataFrame([(k, f"t{k}") for k in range(60)] + [(3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (1, None), (2, 1)], "doc_id long, toxic int")
    texts, values = labelled_sample(documents, labels, "toxic", 15)
    ids = [int(t[1:]) for t in texts]
    assert all(zlib.crc32(str(i).encode()) % 5 for i in ids) and sum(values == 0) == sum(values == 1) == 15
    assert all(v == (i % 2 or i == 2) for i, v in zip(ids, values))
    kept = {r.doc_id for r in documents.where(held_out()).collect()}
    assert kept == {k for k in range(60) if zlib.crc32(str(k).encode()) % 5 == 0}
