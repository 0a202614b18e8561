"""Test passages inside training documents, found by spaced-seed hashing.

A fixed mask picks some of the words in a window of neighbouring words; the
words it skips may differ. Passages and documents are hashed under every mask
at every place, equal hashes are joined, and each hit is verified: passage and
document are laid over each other at the hit and compared word by word. A
document contains a passage if enough words stand at their places in any run of
RUN words of the passage, or in the passage as a whole. Substituted words thus
cost only themselves, and a quoted part counts like a full copy. Where a word was
added or left out, the passage goes on a few words further or nearer, so runs of
matching words at such neighbouring places are added up.

Passages are worked off in blocks of a fixed number of characters. A block's hashes
are sent to all tasks, so a table of passages of any size takes more blocks,
never larger ones, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.samples import byte_blocks

#: Which words of a window are hashed. With one word in six replaced, some window of a
#: passage of 14 words or more still agrees with one of the masks almost always.
MASKS = ((0, 1, 2, 4, 5), (0, 2, 3, 5, 6), (0, 1, 3, 6, 7), (0, 3, 4, 5, 8))
#: Passages of up to SHORT words are hashed under masks of two words.
SHORT_MASKS = ((0, 1), (3, 4))
SHORT = 10
#: Those of up to EXACT words have to stand word for word, so all their words are hashed.
EXACT = 4
SOUGHT = {
    **{mask: range(SHORT + 1, 1 << 62) for mask in MASKS},
    **{mask: range(EXACT + 1, SHORT + 1) for mask in SHORT_MASKS},
}
EXACTLY = {tuple(range(n)): range(n, n + 1) for n in range(1, EXACT + 1)}
#: A part of so many words is enough to report a passage.
RUN = 13
#: So many words added or left out are bridged, by at least JOINED matching words in a row.
SHIFT = 5
JOINED = 4
BLOCK_CHARACTERS = 1_000_000
FILTER = np.uint64((1 << 20) - 1)
FOUND = "doc_id long, item_id long, word_start long, matched_words long, passage_words long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64), dtype=np.uint64)


def _mix(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return numbers ^ numbers >> np.uint64(29)


def word_hashes(block: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, and where each text's words begin among them.

    A-Z are lower-cased; ASCII characters other than letters and digits end a word.
    """
    low = _LOWER[block]
    inside = _IN_WORD[low]
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(texts), int)
    place = np.flatnonzero(inside)
    own = np.searchsorted(place, begins)
    depth = np.arange(len(place)) - np.repeat(own, np.diff(np.append(own, len(place))))
    parts = (low[place].astype(np.uint64) + np.uint64(1)) * _POWERS[depth & 255]
    return _mix(np.add.reduceat(parts, own)), np.searchsorted(begins, texts)


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words from every place that has the whole window."""
    count = max(0, len(words) - mask[-1])
    total = np.full(count, len(mask) * 31 + mask[-1], np.uint64)
    for at in mask:
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count])
    return total


class PassageIndex:
    """The seeds of a block of passages, sorted, and the passages' words to verify hits with."""

    def __init__(self, ids: list[int | None], texts: list[str | None], share: float):
        self.ids, self.share = ids, share
        hashed = [word_hashes(*b) for b in byte_blocks(texts)]
        pieces = [w[a:b] for w, first in hashed for a, b in zip(first, [*first[1:], len(w)])]
        self.length = np.array([len(p) for p in pieces], int)
        self.start = np.cumsum(np.append(0, self.length))[:-1]
        self.words = np.concatenate([np.empty(0, np.uint64), *pieces])
        self.tables = []
        for mask, sizes, exact in [(m, s, e) for e, group in enumerate((SOUGHT, EXACTLY)) for m, s in group.items()]:
            found = [seeds(p, mask) if len(p) in sizes else np.empty(0, np.uint64) for p in pieces]
            keys = np.concatenate([np.empty(0, np.uint64), *found])
            owner = np.repeat(np.arange(len(pieces)), [len(f) for f in found])
            offset = np.concatenate([np.empty(0, int), *(np.arange(len(f)) for f in found)])
            order = np.argsort(keys, kind="stable")
            bits = np.zeros(int(FILTER) + 1, bool)
            bits[keys & FILTER] = True
            self.tables.append((mask, bool(exact), keys[order], owner[order], offset[order], bits))

    def find(self, texts: list[str | None]) -> Iterator[tuple]:
        """(text, passage, first word, words matched) of every passage found, its best place in the text."""
        done = 0
        for block, places in byte_blocks(texts):
            words, first = word_hashes(block, places)
            hits = []
            last = np.append(first[1:], len(words))
            for mask, exact, keys, owner, offset, bits in self.tables:
                if not len(keys):
                    continue
                sought = seeds(words, mask)
                at = np.flatnonzero(bits[sought & FILTER])
                low = np.searchsorted(keys, sought[at])
                count = np.searchsorted(keys, sought[at], "right") - low
                at, low, count = at[count > 0], low[count > 0], count[count > 0]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                entry, at = np.repeat(low, count) + step, np.repeat(at, count)
                found = np.stack([owner[entry], at - offset[entry], at])
                if exact:  # one place is as good as another, and a usual word has very many
                    text = np.searchsorted(first, at, "right") - 1
                    whole = np.flatnonzero(at + len(mask) <= last[text])
                    _, kept = np.unique(np.stack([text, found[0]])[:, whole], axis=1, return_index=True)
                    found = found[:, whole[kept]]
                hits.append(found)
            if hits:
                yield from self._verify(words, first, np.concatenate(hits, axis=1), done)
            done += len(places)

    def _verify(self, words: np.ndarray, first: np.ndarray, hits: np.ndarray, done: int) -> Iterator[tuple]:
        text = np.searchsorted(first, hits[2], "right") - 1
        laid = np.unique(np.stack([text, hits[0], hits[1]]), axis=1)
        last = np.append(first[1:], len(words))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for own, passage, begin in laid.T.tolist():
            start, length = self.start[passage], self.length[passage]
            exact, matched = in_place(words[first[own] : last[own]], self.words[start : start + length], begin - first[own])
            if holds_passage(matched, self.share):
                rank = int(matched.sum()), int(exact.sum()), int(first[own]) - begin
                best[own, passage] = max(best.get((own, passage), rank), rank)
        for (own, passage), (same, _, back) in best.items():
            yield own + done, passage, -back, same


def in_place(text: np.ndarray, passage: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the passage stand in the text if it begins at ``begin``, without and with bridged words."""
    shifts = np.arange(-SHIFT, SHIFT + 1)[:, None]
    place = begin + shifts + np.arange(len(passage))
    same = (text[np.clip(place, 0, len(text) - 1)] == passage) & (place >= 0) & (place < len(text))
    exact = same[SHIFT]
    joined = np.zeros_like(same)
    count = len(passage) - JOINED + 1
    if count > 0:
        row = np.logical_and.reduce([same[:, k : k + count] for k in range(JOINED)])
        for k in range(JOINED):
            joined[:, k : k + count] |= row
    return exact, exact | joined.any(axis=0)


def holds_passage(matched: np.ndarray, share: float) -> bool:
    """Whether ``share`` of the words match in the whole passage or in any RUN words of it."""
    if matched.sum() >= share * len(matched):
        return True
    sums = np.append(0, np.cumsum(matched))
    return len(matched) > RUN and bool((sums[RUN:] - sums[:-RUN]).max() >= share * RUN)


def contained_passages(
    documents: DataFrame,
    passages: DataFrame,
    share: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Each document and passage where ``share`` of the words stand in place, in the passage or any RUN words of it.

    One row per pair: the passage's first word in the document (negative if
    the document begins within the passage), how many words match and how many
    the passage has. NULL, empty and wordless texts contain nothing and are
    contained nowhere. Repeated rows on either side give a row each.
    """
    sizes = passages.select(F.col(item_id).alias("_id").cast("long"), F.col(item_text).alias("_text"))
    texts = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    spark = documents.sparkSession
    found, ids, held, size = [], [], [], 0
    for row in sizes.where("_text IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        held.append(row[1])
        size += len(row[1]) + 1
        if size >= BLOCK_CHARACTERS:
            found.append(_search(spark, texts, PassageIndex(ids, held, share)))
            ids, held, size = [], [], 0
    found.append(_search(spark, texts, PassageIndex(ids, held, share)))
    return reduce(DataFrame.unionAll, found)


def _search(spark, texts: DataFrame, index: PassageIndex) -> DataFrame:
    shared = spark.sparkContext.broadcast(index)  # BLOCK_CHARACTERS at most, and a passage
    names = [f.split()[0] for f in FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [
                (ids[k], own.ids[p], start, same, int(own.length[p]))
                for k, p, start, same in own.find(batch.column(1).to_pylist())
            ]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return texts.mapInArrow(run, FOUND)
