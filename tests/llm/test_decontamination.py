"""Contained passages against a word-by-word comparison at every place."""

from __future__ import annotations

import random
import re

from silverline.llm import decontamination
from silverline.llm.decontamination import contained_passages


def words_of(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def standing(have, want, start):
    return {k for k, w in enumerate(want) if 0 <= start + k < len(have) and have[start + k] == w}


def plain(documents, passages, share=0.8):
    found = {}
    for d, text in documents:
        have = words_of(text)
        for p, passage in passages:
            want = words_of(passage)
            if not want:
                continue
            at = {start: standing(have, want, start) for start in range(-len(want) - 5, len(have) + 5)}
            joined = {s: {k + n for k in m if {k, k + 1, k + 2, k + 3} <= m for n in range(4)} for s, m in at.items()}
            for start in range(-len(want), len(have)):
                same = at[start].union(*(joined[start + shift] for shift in range(-5, 6)))
                runs = [sum(k in same for k in range(a, a + 13)) for a in range(len(want) - 12)]
                if len(same) >= share * len(want) or max(runs, default=0) >= share * 13:
                    found[d, p] = max(found.get((d, p), 0), len(same))
    return found


def test_passages_are_found_despite_replaced_words(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 600)
    rng = random.Random(7)
    vocabulary = [f"wört{k}" if k % 3 else f"Word{k}" for k in range(300)]
    sizes = [*range(1, 14), 14, 40]
    passages = [(k, ", ".join(rng.choices(vocabulary, k=sizes[k % len(sizes)]))) for k in range(30)]
    passages += [(90, None), (91, ""), (92, "the the"), (93, passages[0][1])]
    documents = [(900, None), (901, ""), (902, passages[3][1]), (903, "the " * 9000)]
    for d in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        own = re.split(", ", passages[rng.randrange(30)][1])
        for _ in range(rng.randrange(len(own) // 4 + 1)):
            own[rng.randrange(len(own))] = "other"
        at = rng.randrange(len(text) + 1)
        documents.append((d, " ".join(text[:at] + own + text[at:])))
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item_id long")
    got = contained_passages(frame, spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.matched_words for r in got} == plain(documents, passages)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got}) > 40


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    passages = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_passages(documents, passages).count() == 1
    assert contained_passages(documents.limit(0), passages).count() == 0
    assert contained_passages(documents, passages.limit(0)).count() == 0


def test_parts_and_copies_with_a_word_more_or_less_are_found(spark):
    item = [f"word{k}" for k in range(59)]
    short = [f"term{k}" for k in range(16)]
    texts = {
        1: item[:45],
        2: ["so", *item[20:33], "it", "goes"],
        3: [*short[:8], "added", *short[8:]],
        4: [*short[:7], *short[8:]],
        5: [*item[:29], "added", *item[29:]],
        6: item[10:20],
    }
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    passages = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched_words for r in contained_passages(documents, passages).collect()}
    assert got == {(1, 1): 45, (2, 1): 13, (3, 2): 16, (4, 2): 15, (5, 1): 59}
