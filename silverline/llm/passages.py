"""Removal of passages that occur earlier in the corpus, exact to the byte.

A string of ``length`` bytes is looked at from every place of every document.
Equal strings share their anchor, the run of GRAM bytes in them that comes
first in a hash order, so strings are gathered by anchor and compared only
there. Neighbouring strings mostly have one anchor and travel as one stretch:

1. Stretches are compared by length and a digest of 64 bits. Later copies of a whole stretch are
   settled; a task settles its own copies first, so a passage in very many
   documents costs one row per task.
2. Stretches that share an anchor but differ, as where a copied passage ends,
   fetch their text. The strings in them are put in suffix order. A string
   whose previous or next smaller text position in that order shares all its
   bytes has an earlier match (its longest previous factor is long enough).
   Where an anchor has very many different stretches, as a line in much of the
   corpus does, their strings are instead dealt out one by one, by a digest of
   128 bits, so that no task holds all surroundings of a line.
3. Each document drops the bytes of all strings that have an earlier match.

Nothing is collected by document or passage beyond one document's own spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.session import checkpoint_root

GRAM = 32
BLOCK = 1 << 21
#: Strings that are put in suffix order at once, at least; all of an anchor's are.
SORTED = 200_000
#: An anchor with so many different stretches has their strings dealt out one by one.
CROWDED = 1000
#: Rows that are compared by digest at once, at least.
COMPARED = 500_000
#: Stands for a missing id.
NO_ID = -(1 << 63)
_STRETCH = "anchor long, digest long, doc_id long, start int, count int"
_PIECE = f"{_STRETCH}, piece binary"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).view(np.uint64)
_OTHER_BYTES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.int64).view(np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64), dtype=np.uint64)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place, by doubling."""
    size, factor = 1, _BASE
    while size < GRAM:
        codes = codes[:-size] * factor + codes[size:]
        factor, size = factor * factor, size * 2
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(29)


def _digests(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its stop, whatever their place."""
    bits = len(codes).bit_length()
    powers, inverse = (_powers(base, bits) for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64))
    digest = (sums[stop] - sums[start]) * inverse[start]
    digest = (digest ^ digest >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return digest ^ digest >> np.uint64(32)


def stretches(raw: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, digest, text, start and number of strings of every stretch of the texts that lie in ``raw``.

    ``texts`` are their bounds. Places are numbered from each text's start.
    """
    none = np.empty(0, np.int64)
    if len(raw) < length:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    codes = _BYTES[raw]
    hashes = _gram_hashes(codes)
    low = np.uint64((1 << len(raw).bit_length()) - 1)
    first = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)  # equal grams: the first place counts
    wide, size = length - GRAM + 1, 1
    while size * 2 <= wide:
        first, size = np.minimum(first[:-size], first[size:]), size * 2
    if size < wide:
        first = np.minimum(first[: size - wide], first[wide - size :])
    place = (first & low).astype(np.int64)
    ends = np.minimum(texts[1:] - length + 1, len(place))
    begins = np.minimum(texts[:-1], len(place))
    valid = np.zeros(len(place) + 1, np.int8)
    own = ends > begins
    np.add.at(valid, begins[own], 1)
    np.add.at(valid, ends[own], -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8) > 0
    new = np.append(True, place[1:] != place[:-1])
    new[begins[own]] = True
    start = np.flatnonzero(new & valid)
    after = np.append(np.flatnonzero(new | ~valid), len(place))
    count = after[np.searchsorted(after, start, "right")] - start
    digest = _digests(codes, start, start + count + length - 1)
    text = np.searchsorted(texts, start, "right") - 1
    return hashes[place[start]], digest, text, start - texts[text], count


def _merged(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and touching spans of each document joined."""
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    if not len(doc):
        return doc, begin, end
    group = np.cumsum(np.append(0, doc[1:] != doc[:-1])).astype(np.int64)
    reach = np.maximum.accumulate(end + (group << 32)) - (group << 32)
    new = np.append(True, (doc[1:] != doc[:-1]) | (begin[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], begin[new], reach[last]


def _later(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which sorted rows lie later than the first of those they equal; ``same`` tells rows equal to the one before."""
    first = np.flatnonzero(~same)[np.cumsum(~same) - 1]
    return (doc != doc[first]) | (start != start[first])


def _settle(
    anchor: np.ndarray, digest: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that repeat an earlier one, and the first of each kind, by anchor."""
    order = np.lexsort((start, doc, digest, anchor))
    a, d, n = anchor[order], digest[order], count[order]
    same = np.append(False, (a[1:] == a[:-1]) & (d[1:] == d[:-1]) & (n[1:] == n[:-1]))[: len(order)]
    return order[_later(same, doc[order], start[order])], order[~same]


def _settled(columns: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Columns of _STRETCH: the first stretch of each kind, and the spans of those that repeat it."""
    anchor, digest, doc, start, count = columns
    known, kept = _settle(anchor, digest, doc, start, count)
    spans = _merged(doc[known], start[known], start[known] + count[known] + length - 1)
    # A settled span has no strings; its anchor only spreads such rows.
    return [
        np.append(anchor[kept].view(np.int64), spans[0] * 0x5851F42D + spans[1]),
        np.append(digest[kept].view(np.int64), spans[2] - spans[1]),
        np.append(doc[kept], spans[0]),
        np.append(start[kept], spans[1]).astype(np.int32),
        np.append(count[kept], np.zeros(len(spans[0]), np.int64)).astype(np.int32),
    ]


def _compared(columns: list[np.ndarray], length: int) -> tuple[tuple[np.ndarray, ...], list[np.ndarray]]:
    """Spans that repeat earlier ones, joined, and columns of the first stretch of each kind, by anchor."""
    anchor, digest, doc, start, count = columns
    settled = count == 0
    spans = [(doc[settled], start[settled], start[settled] + digest[settled])]
    anchor, digest, doc, start, count = (c[~settled] for c in columns)
    known, kept = _settle(anchor, digest, doc, start, count)
    spans.append((doc[known], start[known], start[known] + count[known] + length - 1))
    return _merged(*(np.concatenate(c) for c in zip(*spans))), [c[kept] for c in (anchor, doc, start, count)]


def _find_stretches(length: int) -> Callable:
    def settle(held: list[tuple]) -> pa.RecordBatch:
        columns = _settled([np.concatenate(c) for c in zip(*held)], length)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _STRETCH.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for ids, raw, texts in _blocks(batches):
            anchor, digest, text, start, count = stretches(raw, texts, length)
            held.append((anchor, digest, ids[text], start, count))
            rows += len(anchor)
            if rows > 2_000_000:
                yield settle(held)
                held, rows = [], 0
        if held:
            yield settle(held)

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and bounds of texts, about BLOCK bytes at once."""
    ids, held, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            held.append(text.as_buffer() or b"")
            size += len(held[-1])
            if size >= BLOCK:
                yield np.array(ids), np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
                ids, held, size = [], [], 0
    if ids:
        yield np.array(ids), np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of sorted rows, ``least`` rows or more at once, never splitting those equal in the first column.

    Only if those alone are as many, they are split where the second column changes.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least:
            table = pa.Table.from_batches(held).combine_chunks()
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if not cut:
                second = table.column(1).to_numpy()
                cut = int(np.searchsorted(second, second[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            rows = len(key) - cut
    if rows:
        yield pa.Table.from_batches(held)


def _compare_stretches(length: int, crowded: int, least: int) -> Callable:
    names = ["doc_id", "anchor", "start", "stop", "crowded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split: list[int] = []  # the anchor that fills a whole table, so may go on in the next
        for table in _whole_groups(batches, least):
            columns = [c.to_numpy().astype(np.int64) for c in table.columns]
            merged, (anchor, doc, start, count) = _compared(columns, length)
            _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
            before, split = split, [columns[0][0]] if columns[0][0] == columns[0][-1] else []
            many = (size[group] >= crowded) | np.isin(anchor, before + split)
            unsettled = many | (size[group] > 1)
            anchor, doc, start, count, many = (c[unsettled] for c in (anchor, doc, start, count, many))
            is_span = np.repeat([False, True], [len(doc), len(merged[0])])
            columns = [
                np.append(doc, merged[0]),
                pa.array(np.append(anchor, merged[0]), mask=is_span),
                np.append(start, merged[1]),
                np.append(start + count + length - 1, merged[2]),
                np.append(many, np.zeros(len(merged[0]), bool)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def _deal_strings(length: int) -> Callable:
    """Pieces as they are, but those of crowded anchors as strings, each under its own digest."""
    names = [f.split()[0] for f in _PIECE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crowded = batch.column(4)
            whole = batch.filter(pc.invert(crowded))
            none = pa.array(np.zeros(whole.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays(
                [whole.column(0), none, whole.column(1), whole.column(2).cast("int32"), none.cast("int32"), whole.column(3)],
                names,
            )
            parted = batch.filter(crowded)
            if parted.num_rows:
                pieces = parted.column(3).to_pylist()
                doc, start = (parted.column(k).to_numpy() for k in (1, 2))
                owner, offset, begin = _strings(pieces, length)
                raw = np.frombuffer(b"".join(pieces), np.uint8)
                keys = [_digests(codes[raw], begin, begin + length) for codes in (_BYTES, _OTHER_BYTES)]
                columns = _settled([*keys, doc[owner], start[owner] + offset, np.ones(len(owner), np.int64)], length)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in columns), pa.nulls(len(columns[0]), pa.binary())], names
                )

    return run


def _strings(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, place in it and place in all pieces joined of every string of ``length`` bytes."""
    sizes = np.array([len(p) - length + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return owner, offset, np.cumsum([0, *map(len, pieces)])[owner] + offset


def earlier_matches(pieces: list[bytes], doc: np.ndarray, start: np.ndarray, length: int):
    """Piece and place of every string of ``length`` bytes that also starts earlier."""
    owner, offset, begin = _strings(pieces, length)
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(raw, length)[begin].view(f"S{length}").ravel()
    _, rank = np.unique(strings, return_inverse=True)
    doc, place = doc[owner], start[owner] + offset
    # In suffix order, ties by place, the previous smaller position that shares all bytes is a neighbour.
    order = np.lexsort((place, doc, rank))
    same = np.append(False, rank[order][1:] == rank[order][:-1])
    found = order[_later(same, doc[order], place[order])]
    return owner[found], offset[found]


def _match_suffixes(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, SORTED // 32):
            dealt = table.filter(pc.is_null(table.column(5)))
            spans, _ = _compared([c.to_numpy().astype(np.int64) for c in dealt.columns[:5]], length)
            whole = table.filter(pc.is_valid(table.column(5)))
            if whole.num_rows:
                doc, start = (whole.column(k).to_numpy().astype(np.int64) for k in (2, 3))
                piece, offset = earlier_matches(whole.column(5).to_pylist(), doc, start, length)
                begin = start[piece] + offset
                found = (doc[piece], begin, begin + length)
                spans = _merged(*(np.concatenate(c) for c in zip(spans, found)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans], ["doc_id", "start", "stop"])

    return run


def _cut_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's removed and kept bytes."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            raw = bytes(text.as_buffer() or b"")
            given = np.array([(s["start"], s["stop"]) for s in spans or []], np.int64).reshape(-1, 2)
            _, begins, ends = _merged(np.zeros(len(given), np.int64), given[:, 0], given[:, 1])
            bounds = [0, *np.stack([begins, ends], axis=1).ravel().tolist(), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            rows.append((doc_id, len(raw), len(raw) - len(kept), len(begins), kept))
        types = [pa.int64()] * 4 + [pa.binary()]
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_passages(
    documents: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or earlier in the same one;
    strings are judged on the texts given, as UTF-8. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and ``kept``, the other bytes.
    NULL and empty texts keep nothing and lose nothing. A document without an
    id is left as it is and removes nothing from others. Rows that repeat a
    document count as one document and get a row each; different texts must
    have different ids.
    """
    # Both joins below take the same rows by the same key, so their texts are shuffled once.
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id")
    texts = documents.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    checkpoint_root(documents.sparkSession)
    found = texts.where(F.col("doc_id") != NO_ID).mapInArrow(_find_stretches(length), _STRETCH)
    compared = (
        found.repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(
            _compare_stretches(length, CROWDED, COMPARED),
            "doc_id long, anchor long, start long, stop long, crowded boolean",
        )
        .checkpoint()
    )
    unsettled = compared.where("anchor IS NOT NULL")
    piece = F.expr("substring(cast(text AS binary), int(start + 1), int(stop - start))").alias("piece")
    fetched = unsettled.join(texts, ["doc_id"]).select("anchor", "doc_id", "start", piece, "crowded")
    matched = (
        fetched.mapInArrow(_deal_strings(length), _PIECE)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(_match_suffixes(length), "doc_id long, start long, stop long")
    )
    spans = compared.where("anchor IS NULL").select("doc_id", "start", "stop").unionAll(matched)
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    result = texts.join(own, ["doc_id"], "left").select("doc_id", "text", "spans").mapInArrow(_cut_text, cut)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
