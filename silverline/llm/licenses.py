"""Licence notices in texts, found through a positional index of rare words.

Every notice and phrase looked for is filed under its two rarest words, by how
many texts of the corpus have them, with the words' positions in it. A text's
licence words are looked up there; where both words point to the same start of
the same notice, its mandatory key phrase is verified word by word and the
notice is scored by how many of its words stand in place.

Everything is built from SQL functions over each row's words. Nothing is
shuffled but the counts of licence words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label, notice, and the phrase in it that must stand word by word. Versions are words of their own.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
)
#: Short phrases, each place of which is reported.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Share of a notice's words that must stand in place.
LEAST_SHARE = 0.6

_SOUGHT = [(label, phrase.split(), phrase.split()) for label, phrase in PHRASES]
_SOUGHT += [(label, notice.split(), key.split()) for label, notice, key in NOTICES]
#: A place is one number: the notice's, then the start of the notice in the text, from -SHIFT.
NOTICE, SHIFT = 1 << 40, 1 << 20

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """A text's words in lower case; ASCII characters other than letters and digits end a word."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))


def _strings(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _rarity(texts: DataFrame) -> dict[str, int]:
    """How many texts have each licence word."""
    vocabulary = sorted({w for _, notice, _ in _SOUGHT for w in notice})
    has = texts.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    return {r[0]: r[1] for r in has.groupBy("word").count().collect()}


def _key_start(notice: list[str], key: list[str]) -> int:
    return next(k for k in range(len(notice)) if notice[k : k + len(key)] == key)


def _index(counts: dict[str, int], which: int) -> dict[str, list[int]]:
    """Rarest (0) or second rarest (1) word of each notice, with the codes to add a word's position to."""
    found: dict[str, list[int]] = {}
    for number, (_, notice, key) in enumerate(_SOUGHT):
        start = _key_start(notice, key)
        rare = sorted(set(key), key=lambda w: (counts.get(w, 0), w))[which]
        for k, word in enumerate(key, start):
            if word == rare:
                found.setdefault(rare, []).append(number * NOTICE + SHIFT - k)
    return found


def _places(index: dict[str, list[int]]) -> Column:
    """The starts that the positions of the indexed words in ``words`` point to."""
    lookup = F.create_map(*[c for w, codes in index.items() for c in (F.lit(w), F.array(*[F.lit(x) for x in codes]))])
    marked = F.transform("words", lambda word, at: F.transform(lookup[word], lambda code: code + at))
    return F.flatten(F.filter(marked, lambda codes: codes.isNotNull()))


def license_notices(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's licence phrases and notices.

    Returns doc_id, n_words, ``phrases`` (every place of a phrase) and
    ``notices`` (those with at least LEAST_SHARE of their words in place), each
    with the first word, the label and the share, by place. Words count from 0; a notice whose
    first words are missing may start before the text. NULL and empty texts
    have no words and nothing is found. Repeated rows are searched each.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), text_words(F.col(text)).alias("words"))
    counts = _rarity(texts)
    rarest, second = _index(counts, 0), _index(counts, 1)
    empty = F.array().cast("array<bigint>")
    agreed = F.when(
        F.arrays_overlap("words", _strings(rarest)), F.array_intersect(_places(rarest), _places(second))
    ).otherwise(empty)

    sought = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                _strings(notice).alias("notice"),
                _strings(key).alias("key"),
                F.lit(_key_start(notice, key)).alias("key_at"),
            )
            for label, notice, key in _SOUGHT
        ]
    )

    def verified(code: Column) -> Column:
        number, start = F.floor(code / NOTICE).cast("int"), (code % NOTICE - SHIFT).cast("int")
        own = F.get("sought", number)
        there = F.slice("words", start + own["key_at"] + 1, F.size(own["key"])) == own["key"]
        stands = F.transform(own["notice"], lambda w, k: F.when(start + k >= 0, F.get("words", start + k)) == w)
        same = F.size(F.filter(stands, lambda x: x))
        share = F.when(there, same / F.size(own["notice"])).otherwise(0.0)
        return F.struct(number.alias("number"), own["label"].alias("label"), start.alias("word"), share.alias("share"))

    found = texts.withColumn("places", agreed).withColumn("sought", F.when(F.size("places") > 0, sought))
    checked = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.transform("places", verified).alias("found")
    )
    phrases = F.filter("found", lambda x: (x["number"] < len(PHRASES)) & (x["share"] == 1))
    notices = F.filter("found", lambda x: (x["number"] >= len(PHRASES)) & (x["share"] >= LEAST_SHARE))
    return checked.select("doc_id", "n_words", _by_word(phrases).alias("phrases"), _by_word(notices).alias("notices"))


def _by_word(found: Column) -> Column:
    fields = ("word", "label", "share")
    return F.array_sort(F.transform(found, lambda x: F.struct(*[x[f].alias(f) for f in fields])))
