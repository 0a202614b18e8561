"""Each stage's decisions on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeghilnorst", k=rng.randint(3, 8))) for _ in range(400)]
    texts = {k: " ".join(rng.choices(words, k=60)) for k in range(200)}
    for k in range(0, 200, 4):
        texts[k] += f" zumkopf {rng.choice(words)} vacklump"
    passage = " ".join(rng.choices(words, k=30))
    clean = [k for k in texts if k % 4]
    near, leaked, private = clean[10], clean[20], clean[30]
    texts[near] = texts[clean[3]]
    texts[leaked] += " " + passage
    texts[private] += " mail ann.1@mail.example.com"
    rows = [(k, t, "en", None, len(t)) for k, t in texts.items()] + [(500, None, None, None, None), (None, "no id", None, None, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept, columns = [], docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append({r.doc_id: r for r in docs.collect()})
    others = {500, None}
    assert set(kept[0]) == {*clean, *others}
    assert set(kept[0]) - set(kept[1]) in ({near}, {clean[3]})
    assert set(kept[2]) == set(kept[1]) - {leaked}
    assert set(kept[3]) == set(kept[2])
    changed = [k for k, r in kept[3].items() if r != kept[2][k]]
    assert changed == [private] and kept[3][private].text == texts[private].replace("ann.1@mail.example.com", "[email]")
    assert kept[3][private].n_chars == len(kept[3][private].text)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept[3])


def test_benchmark_passages_go_whatever_the_id(spark, scratch):
    passage = " ".join(f"term{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage), (None, "no id"), (7, f"so {passage}"), (7, "another text"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, "no id"), (7, "another text"), (8, None)}


def test_near_copies_with_shared_missing_and_repeated_ids(spark, scratch):
    rng = random.Random(9)
    one, two, three, four = (" ".join("".join(rng.choices("abdeghil", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(1, one, 0), (2, one, 1), (2, two, 2), (None, three, 3), (None, three, 4), (5, four, 5), (5, four, 5), (6, None, 6), (7, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert kept.columns == docs.columns
    found = sorted((r.text or "", r.row_key) for r in kept.collect())
    assert [t for t, _ in found] == sorted(["", one, two, three, four])
    assert {k for t, k in found if t in (two, four)} == {2, 5}
    assert corpus_pipeline.redact_personal_data(spark, kept, scratch).columns == docs.columns
