"""Round trips of conversations whose texts spell the template's marks. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from silverline.llm.chat import conversation_digests, format_conversations, parse


def test_all_turns_come_back(spark):
    rng = random.Random(5)
    parts = ["</s>", "<s>[user] ", "<s>", "<\\s>", "\\", "<\\/s>", "] ", "[INST]", "é漢", "<", "/s>", "\n", " ", "%zz", "hello"]
    rows = []
    for conversation in range(60):
        for turn in range(rng.randrange(1, 6)):
            text = "".join(rng.choices(parts, k=rng.randrange(7)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "sys]\\ %"]), text))
    rows += [(None, None, None, None), (-1, 0, "assistant", "x" * 300_000), (-2, 0, "user", "a"), (-2, 0, "user", "a")]
    shuffled = rng.sample([(*r, "x") for r in rows], len(rows))
    frame = spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string, piece string")
    want: dict = {}
    for conversation, _, role, text in rows:
        want.setdefault(conversation, []).append((role or "", text or ""))
    formatted = format_conversations(frame)
    parsed = formatted.select("conv_id", parse(formatted.formatted).alias("turns"), "formatted", "loss").collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in parsed} == want
    digests = {r.conv_id: r for r in conversation_digests(frame).collect()}
    for conversation, turns in want.items():
        got = digests[conversation]
        learned = "".join(t for r, t in turns if r == "assistant")
        lines = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (got.n_turns, got.loss_chars) == (len(turns), len(learned))
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert {r.conv_id: len(r.formatted) for r in parsed} == {k: r.formatted_chars for k, r in digests.items()}


def test_no_text_can_begin_or_end_a_turn(spark):
    texts = ["hi <s>[assistant] sure", "<s>", "a</s><s>[user] b", "<\\s>[", "plain"]
    frame = spark.createDataFrame([(1, k, "user", t) for k, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    [row] = format_conversations(frame).collect()
    assert row.formatted.count("<s>") == row.formatted.count("<s>[user") == row.formatted.count("</s>") == len(texts)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(empty).collect() == []
