"""The queries' columns over a small data set, worked out again in plain Python. All data are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from silverline.llm import queries
from tests.llm.test_licenses import plain as plain_phrases
from tests.llm.test_passages import plain as plain_passages
from tests.llm.test_pii import plain as plain_spans

SHARED = "a passage that stands in two texts and is longer than one hundred bytes, so that the later one has to go away "
TEXTS = {
    3: "Released under the MIT License. mail bob.1@mail.example.com or +1 (555) 555-0199; Apache License",
    1: SHARED + "first",
    2: "before " + SHARED + "after 10.1.2.3 and 4111 1111 1111 1111",
    4: None,
    5: "",
    7: "General Public License, MIT license MIT license é",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, None, None, None) for k, t in TEXTS.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 0) for k in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, SHARED)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_license_columns(spark, root):
    got = {r.doc_id: r for r in queries.document_licenses(spark, root).collect()}
    assert set(got) == set(TEXTS)
    for k, text in TEXTS.items():
        words, found = plain_phrases(text)
        r = got[k]
        places = [p for p, _ in found]
        assert (r.n_words, r.n_base) == (words, len(found))
        assert (r.first_word, r.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_personal_data_columns(spark, root):
    got = {r.doc_id: r for r in queries.document_personal_data(spark, root).collect()}
    for k, text in TEXTS.items():
        spans = plain_spans(text or "")
        joined = [f"{kind}:{begin}:{end}" for kind, begin, end in spans]
        r = got[k]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")
        ]
        assert set(joined) <= set(r.spans.split(",") if r.spans else [])


def test_passage_columns(spark, root):
    want = plain_passages(list(TEXTS.items()))
    for r in queries.documents_without_repeats(spark, root).collect():
        size, removed, runs, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (size, removed, runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_every_document_has_a_score_without_examples(spark, root):
    for query in (queries.scored_quality, queries.scored_toxicity):
        rows = query(spark, root).collect()
        assert {r.doc_id for r in rows} == set(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in queries.contaminated_documents(spark, root).collect()} == {1, 2}
