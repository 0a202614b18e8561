"""Bounded samples of labelled documents for fitting classifiers, and texts as blocks of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Spaces between texts in a block: runs of so many bytes never span two texts.
GAP = 4


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: CRC-32 of its id modulo FOLDS is 0. False for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str = "doc_id", text: str = "text"
) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents with label 0 and as many with 1.

    Held-out documents are never taken. Which ones are taken depends on a hash
    of the id alone; a document labelled more than once counts by its largest label.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id) & F.col(doc_id).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
    chosen = [
        known.where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].unionAll(chosen[1]))  # 2 * per_class ids at most
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(ids, ["_id"])
    rows = sorted(texts.groupBy("_id", "_label").agg(F.min("_text")).collect())
    return [r[2] or "" for r in rows], np.array([r[1] for r in rows], dtype=np.int64)


def byte_blocks(texts: list[str | None], size: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in blocks of about ``size``, GAP spaces before each text and after the last.

    Gives the block and the place of the last space before each of its texts.
    A longer text has a block of its own; NULL is an empty text.
    """
    held: list[bytes] = []
    total = 0
    for position, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        total += len(held[-1]) + GAP
        if total >= size or position == len(texts) - 1:
            starts = np.cumsum([GAP - 1, *(len(t) + GAP for t in held)])[:-1]
            space = b" " * GAP
            yield np.frombuffer(space + space.join(held) + space, dtype=np.uint8), starts
            held, total = [], 0


def score_column(score: Callable[[list[str | None]], np.ndarray], text: str) -> Column:
    """A column of numbers that ``score`` gives for batches of texts."""
    scored = F.pandas_udf(lambda texts: pd.Series(score(texts.tolist()), dtype="float64"), "double")
    return scored(F.col(text).cast("string"))
