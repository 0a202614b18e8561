"""Text quality by supervised subword embeddings.

Every word and every run of three and four bytes of a text has a learned
vector, found under a hash. The vectors' mean goes through a softmax layer that
tells good texts from bad. A word that repeats the one before it has a vector
of its own kind, whatever the word. Vectors and layer are trained together by
stochastic gradient descent.

The mean is linear, so the two classes' difference for each hash is worked out
once after training, and texts are scored by averaging those numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.samples import GAP, byte_blocks, labelled_sample, score_column

BUCKET_BITS = 17
DIMENSIONS = 12
REPEATED = 0  # bucket of a word that repeats the one before it
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def _bucket(mixed: np.ndarray, kind: int) -> np.ndarray:
    """A bucket from 1 for each 32-bit number; kinds of features are hashed apart."""
    spread = (mixed ^ np.uint32(kind * 0x9E3779B9 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    spread ^= spread >> np.uint32(15)
    return np.maximum((spread * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS), 1)


def features(block: np.ndarray, texts: np.ndarray):
    """Buckets of a block's features, and where each text's begin and end among them, for each kind of feature."""
    ends = np.append(texts[1:], len(block) - 1) - GAP + 1
    wide = block.astype(np.uint32)
    three = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    yield _bucket(three, 3), texts, ends
    yield _bucket(three[:-1] | wide[3:] << np.uint32(24), 4), texts, ends
    space = _SPACE[block]
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(begins):
        place = np.arange(len(block)) - np.repeat(np.append(0, begins), np.diff(np.append(np.append(0, begins), len(block))))
        mixed = np.where(space, np.uint32(0), (wide + np.uint32(1)) * _POWERS[place & 63])
        words = np.add.reduceat(mixed, begins, dtype=np.uint32)
        buckets = _bucket(words, 1)
        first = np.searchsorted(begins, texts)
        again = np.append(False, words[1:] == words[:-1])
        again[first[first < len(again)]] = False
        buckets[again] = REPEATED
        yield buckets, first, np.append(first[1:], len(buckets))


@dataclass
class QualityModel:
    """What each bucket speaks for label 1 rather than 0, and the offset."""

    weights: np.ndarray
    offset: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = []
        for block, places in byte_blocks(texts):
            total, count = np.zeros(len(places)), np.zeros(len(places))
            for buckets, first, last in features(block, places):
                sums = np.append(0.0, np.cumsum(self.weights[buckets], dtype=np.float64))
                total += sums[last] - sums[first]
                count += last - first
            found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.offset, -30, 30))))
        return np.concatenate(found) if found else np.empty(0)


def fit_quality(texts: list[str], good: np.ndarray, epochs: int = 8, rate: float = 0.5) -> QualityModel:
    """Learn from texts labelled 1 (good) or 0; with one class alone, every score is that class's."""
    if not len(texts) or good.min() == good.max():
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 30.0 if not len(texts) or good.min() else -30.0)
    bags = []
    for text in texts:
        block, places = next(byte_blocks([text]))
        own = np.concatenate([b[first[0] : last[0]] for b, first, last in features(block, places)])
        found, count = np.unique(own, return_counts=True)
        bags.append((found, (count / max(1, count.sum())).astype(np.float32)))
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    offset = np.zeros(2, np.float32)
    weight = len(good) / 2 / np.bincount(good, minlength=2)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            step = rate * (1 - done / steps) * weight[good[k]]
            done += 1
            found, share = bags[k]
            mean = share @ vectors[found]
            odds = mean @ layer + offset
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[good[k]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            offset -= step * 0.1 * error
            vectors[found] -= step * 10 * np.outer(share, back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(offset[1] - offset[0]))


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """A column with the score of each row's text, for use in any select or filter."""
    shared = spark.sparkContext.broadcast(model)
    return score_column(lambda texts: shared.value.score(texts), text)


def quality_scores(documents: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row: from 0, poor, to 1, good.

    A text with hardly any features, NULL and empty ones among them, gets the
    score that the model gives without evidence. Repeated rows are scored
    each; no rows give none.
    """
    score = quality_score(documents.sparkSession, model, text)
    return documents.select(F.col(doc_id).alias("doc_id"), score.alias("score"))


def learn_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Fit the model to at most ``per_class`` documents of either label that are not held out."""
    return fit_quality(*labelled_sample(documents, labels, "quality", per_class))
