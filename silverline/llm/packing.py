"""Packing of tokenised documents into training sequences of a fixed length.

Documents keep the order in which they are read. Their token ids form one long
stream per input partition, and a dynamic program chooses where the stream is
cut into sequences: it minimises the padding of all sequences plus a penalty
for every cut inside a document, lower at a sentence end than within one. The
best earlier cut of every possible cut is the minimum over a sliding window,
kept in a monotone queue, so the program is linear in the number of sentences.

Partitions are packed independently: nothing is shuffled, memory is bounded by
a block of tokens, and a lost task packs the same rows into the same sequences
again. Only the last tokens of a partition cannot fill a sequence; they are
dealt into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

#: How the rank vocabulary splits text before merging, as its publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Look-ahead only matters after white space of two characters or more; other texts split faster without it.
PLAIN_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
SPACES = re.compile(r"\s\s")
SPECIAL_TEXT = "<|endoftext|>"
DOCUMENT_END = 1

#: Cost, in tokens of padding, of a cut inside a document.
SENTENCE_CUT = 4
HARD_CUT = 24
#: Cuts within sentences are offered every so many tokens.
HARD_CUT_STEP = 64
BLOCK_TOKENS = 1 << 20


class Vocabulary:
    """Byte-level BPE ids: rank merging, or the full tokenizer where a text spells a special token."""

    def __init__(self, ranks: bytes, tokenizer: bytes):
        import tiktoken

        pairs = [line.split() for line in ranks.splitlines() if line]
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.spaced, self.plain = (
            tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=merges, special_tokens={})
            for split in (SPLIT, PLAIN_SPLIT)
        )
        self.tokenizer = tokenizer
        self.ends_sentence = np.zeros(max(merges.values()) + 2, dtype=bool)
        for token, rank in merges.items():
            self.ends_sentence[rank] = token.strip(b" ").endswith((b".", b"!", b"?", b"\n"))

    @cached_property  # few texts spell a special token
    def full(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(self.tokenizer)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids followed by the document end."""
        if SPECIAL_TEXT in text:
            found = self.full.encode(text, add_special_tokens=False).ids
        else:
            encoding = self.spaced if SPACES.search(text) else self.plain
            found = encoding.encode_to_numpy(text, disallowed_special=())
        return np.append(found, DOCUMENT_END).astype("<u4")


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Where to cut a stream into sequences of at most ``size`` tokens.

    ``places`` are the possible cuts, ascending, from 0 to the stream's length
    and at most ``size`` apart; ``costs`` are their penalties. Returns the
    chosen places. Every sequence but the last counts its padding.
    """
    at, pay = places.tolist(), costs.tolist()
    best, came = [0] * len(at), [0] * len(at)
    last = len(at) - 1
    queue: deque[int] = deque([0])  # possible starts, their best + place ascending
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > size:
            queue.popleft()
        if j == last:
            came[j] = min(queue, key=lambda i: (best[i], i))
            break
        i = queue[0]
        came[j] = i
        best[j] = value = best[i] + at[i] + size - here + pay[j]
        value += here
        while queue and best[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [at[last]], last
    while j > 0:
        j = came[j]
        cuts.append(at[j])
    return cuts[::-1]


class _Packer:
    """Takes one partition's documents in order and gives rows of PIECES."""

    def __init__(self, vocabulary: Vocabulary, size: int, first_sequence: int):
        self.vocabulary, self.size, self.sequence = vocabulary, size, first_sequence
        self.parts: list[tuple] = []  # (doc_id, tokens before, ids, tokens of the document)
        self.held = 0

    def add(self, doc_id: int | None, text: str) -> None:
        ids = self.vocabulary.ids(text)
        self.parts.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)

    def _cuts(self) -> list[int]:
        ids = np.concatenate([p[2] for p in self.parts])
        cost = np.full(len(ids) + 1, -1, dtype=np.int8)
        cost[:: min(HARD_CUT_STEP, self.size)] = HARD_CUT
        cost[1:][self.vocabulary.ends_sentence[ids]] = SENTENCE_CUT
        cost[np.cumsum([0, *(len(p[2]) for p in self.parts)])] = 0
        places = np.flatnonzero(cost >= 0)
        costs = cost[places]
        return choose_cuts(places, costs, self.size)

    def pack(self, final: bool) -> Iterator[tuple]:
        """Rows of all full sequences; the tokens after them are kept unless ``final``."""
        if not self.parts:
            return
        cuts = self._cuts()
        if final:
            left = cuts[-1] - cuts[-2]
            short = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
            cuts = cuts[:-1] + (cuts[-2] + np.cumsum(short)).tolist()
        keep_from = cuts[-1] if final else cuts[-2]
        window, at, kept = 0, 0, []
        for doc_id, before, ids, total in self.parts:
            done = 0
            while done < len(ids):
                if at >= keep_from:
                    kept.append((doc_id, before + done, ids[done:], total))
                    at += len(ids) - done
                    break
                while cuts[window + 1] <= at:
                    window += 1
                take = min(len(ids) - done, cuts[window + 1] - at)
                crc = zlib.crc32(ids[done : done + take])
                yield doc_id, before + done, take, crc, total, self.sequence + window, at - cuts[window]
                done += take
                at += take
        self.sequence += len(cuts) - 1 if final else len(cuts) - 2
        self.parts, self.held = kept, sum(len(p[2]) for p in kept)


def pack_sequences(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    size: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut the documents' token ids into sequences of at most ``size`` tokens.

    One row per piece of a document within a sequence: where the piece starts
    in its document, its length, the CRC-32 of its ids, the document's number
    of tokens, and the sequence and offset it lies at. Every id, the document
    end included, lies in exactly one piece. A NULL text is an empty one and
    gives a single document end. Repeated rows are packed once each; a NULL id
    stays NULL; no documents give no rows. ``tokenizer_dir`` (default: the
    TOKENIZER_DIR variable) is read where the job is started.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shared = documents.sparkSession.sparkContext.broadcast(files)
    names = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = _Packer(Vocabulary(*shared.value), size, TaskContext.get().partitionId() << 40)

        def rows(final: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pack(final))) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(key, value.as_py() or "")
                if packer.held >= BLOCK_TOKENS:
                    yield rows(final=False)
        yield rows(final=True)

    texts = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return texts.mapInArrow(run, PIECES)
