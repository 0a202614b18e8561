"""Toxic documents by a support vector machine over a gap-tolerant string kernel.

Two words are alike by the kernel if they share subsequences of four letters,
each weighted down for every letter that lies between its own. An insult with
inserted or missing letters, punctuation or digits for letters thus stays
close to its plain form, and one spelled out in single letters is read as one
word. Kernel values to a few landmark words (Nystroem's approximation) are the
features of a linear support vector machine.

Labels are given for whole texts only, so training first looks for runs of letters
that toxic texts have far more often. Words with such a run are the machine's
examples of toxic words; the others are usual words, and each round adds those that
the machine took for toxic ones. A text's score follows from how many different
toxic words it has for its length. What that number means is learned from texts
that the machine has not seen.

The machine's value for a word is a sum over the word's subsequences, so the
landmarks' weights are folded into one table of subsequence weights, and whole
texts are scored by looking up that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.samples import byte_blocks, labelled_sample, score_column

START = 31
#: Letters between the first and the last of a subsequence count against it by this factor each.
DECAY = 0.8
REACH = 6
#: Words with a run of letters that is so many times as frequent in toxic texts are examples of toxic words.
TELLING = 4
#: A text's different toxic words are counted for so many words; isolated ones in a long text tell little.
SPAN = 150
STEPS = [(a, b, c) for c in range(3, REACH) for a, b in combinations(range(1, c), 2)]
#: Digits that stand in for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


def _letter_codes() -> np.ndarray:
    codes = np.zeros(256, np.uint8)  # 0: left out
    codes[[9, 10, 11, 12, 13, 32]] = START
    for k in range(26):
        codes[[ord("a") + k, ord("A") + k]] = k + 1
    for digit, letter in STAND_INS.items():
        codes[ord(digit)] = codes[ord(letter)]
    codes[0x80:0xC0] = 27 + np.arange(0x40) % 4  # the last byte tells letters outside ASCII apart
    return codes


CODES = _letter_codes()
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.int64))


def words_of(block: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's letters as codes, where words start in them (at a START code), and each word's text."""
    codes = CODES[block]
    place = np.flatnonzero(codes)
    codes = codes[place]
    space = codes == START
    kept = ~(space & np.append(space[1:], True))
    place, codes, space = place[kept], codes[kept], space[kept]
    starts = np.flatnonzero(space)
    text = np.searchsorted(texts, place[starts], "right") - 1
    single = np.diff(np.append(starts, len(codes))) == 2
    spelled = np.append(False, single[1:] & single[:-1] & (text[1:] == text[:-1]))[: len(starts)]
    kept = np.ones(len(codes), bool)
    kept[starts[spelled]] = False
    codes = codes[kept]
    return codes, np.flatnonzero(codes == START), text[~spelled]


def subsequences(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to leave out letters: the subsequences' numbers, which lie within a word, and their weight."""
    lengths = np.diff(np.append(starts, len(codes)))
    left = (np.repeat(starts + lengths, lengths) - np.arange(len(codes))).astype(np.int32)
    wide = np.append(codes, np.zeros(REACH, np.uint8)).astype(np.int32)
    n = len(codes)
    first = wide[:n] << 15
    for a, b, c in STEPS:
        yield first | wide[a : a + n] << 10 | wide[b : b + n] << 5 | wide[c : c + n], left > c, DECAY ** (c - 3)


def word_norms(lengths: np.ndarray) -> np.ndarray:
    """Square root of a word's kernel value with itself if no subsequence repeats."""
    total = np.full(len(lengths), 1e-9)
    for _, _, c in STEPS:
        total += np.maximum(lengths - c, 0) * DECAY ** (2 * (c - 3))
    return np.sqrt(np.maximum(total, 1))


@dataclass
class ToxicityModel:
    """Weights of subsequences, and how a text's toxic words become a probability."""

    weights: np.ndarray
    word_offset: float
    slope: float
    offset: float

    def word_values(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How toxic each word is: over 0 on the machine's toxic side."""
        value = np.zeros(len(codes), np.float32)
        for number, inside, weight in subsequences(codes, starts):
            value += self.weights[number] * (inside * np.float32(weight))
        return np.add.reduceat(value, starts) / word_norms(np.diff(np.append(starts, len(codes)))) + self.word_offset

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """What each text's different toxic words add up to, 1 at most for each, for SPAN words; less for fewer."""
        found = []
        for block, places in byte_blocks(texts):
            total = np.zeros(len(places))
            codes, starts, text = words_of(block, places)
            if len(starts):
                value = np.clip(2 * self.word_values(codes, starts) - 0.5, 0, 1)
                toxic = np.flatnonzero(value)
                _, first = np.unique(np.stack([text[toxic], word_hashes(codes, starts)[toxic]]), axis=1, return_index=True)
                total = np.bincount(text[toxic[first]], value[toxic[first]], len(places))
                total = total / (1 + np.bincount(text, minlength=len(places)) / SPAN)
            found.append(total)
        return np.concatenate(found) if found else np.empty(0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def word_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    return np.add.reduceat(codes * _POWERS[place & 63], starts)


def _kernel_to(landmarks: list[bytes], words: list[bytes]) -> np.ndarray:
    """Kernel values of each word with each landmark."""

    def parts(given: list[bytes]):
        codes = np.frombuffer(b"".join(given), np.uint8)
        starts = np.cumsum([0, *map(len, given)])[:-1]
        owner = np.repeat(np.arange(len(given)), list(map(len, given)))
        for number, inside, weight in subsequences(codes, starts):
            yield number[inside], owner[inside], weight

    norms = [word_norms(np.array([len(w) for w in given])) for given in (words, landmarks)]
    known = np.unique(np.concatenate([number for number, _, _ in parts(landmarks)]))
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for number, owner, weight in parts(landmarks):
        np.add.at(table, (np.searchsorted(known, number), owner), weight)
    values = np.zeros((len(words), len(landmarks)), np.float32)
    for number, owner, weight in parts(words):
        at = np.minimum(np.searchsorted(known, number), len(known) - 1)
        hit = known[at] == number
        np.add.at(values, owner[hit], weight * table[at[hit]])
    return values / norms[0][:, None] / norms[1]


def _fit_hinge(features: np.ndarray, sign: np.ndarray, weight: np.ndarray, rounds: int = 40, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine, both classes weighing the same; the last is the offset."""
    rng = np.random.default_rng(0)
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    balance = weight * np.where(sign > 0, 0.5 / weight[sign > 0].sum(), 0.5 / weight[sign < 0].sum()) * len(sign)
    weights, mean, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for epoch in range(rounds):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            wrong = sign[batch] * (x[batch] @ weights) < 1
            push = (balance[batch] * sign[batch] * wrong) @ x[batch] / len(batch)
            weights = weights * (1 - 1 / (step + 10)) + push / (penalty * (step + 1000))
            if epoch >= rounds // 2:
                mean += weights
    return mean / max(1.0, np.abs(mean).max())


def telling_runs(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """For each run of four letters, how many times as frequent it is in toxic texts, at the least.

    A run counts once for each word it is in and word that follows, which copies of a text don't raise.
    """
    counts = []
    for value in (1, 0):
        keys = [np.empty(0, np.int64)]
        for block, places in byte_blocks([t for t, y in zip(texts, toxic) if y == value]):
            codes, starts, _ = words_of(block, places)
            if len(starts):
                word = word_hashes(codes, starts)
                around = np.repeat(word * 31 + np.append(word[1:], 0), np.diff(np.append(starts, len(codes))))
                number, inside, _ = next(subsequences(codes, starts))
                keys.append(np.unique(number[inside].astype(np.int64) << 40 | around[inside] & (1 << 40) - 1))
        counts.append(np.bincount(np.unique(np.concatenate(keys)) >> 40, minlength=1 << 20))
    usual = counts[1] * counts[0].sum() / max(1, counts[1].sum())
    return (counts[0] - 2 * np.sqrt(counts[0])) / (usual + 1)


def fit_toxicity(texts: list[str], toxic: np.ndarray, landmarks: int = 240, rounds: int = 2) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0. Without examples of both, every score is 0.5 or less."""
    blank = np.zeros(1 << 20, np.float32)
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel(blank, 0.0, 0.0, 0.0 if len(texts) and toxic.min() else -30.0)
    # Every third text of either kind is kept from the machine, to learn what its values mean in unseen texts.
    place = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0))
    kept = (place % 3 == 0) if (toxic == 1).sum() > 9 else np.ones(len(toxic), bool)
    own = ~kept if not kept.all() else kept
    runs = telling_runs([t for t, y in zip(texts, own) if y], toxic[own])
    words: dict[bytes, int] = {}
    for text in (t for t, y in zip(texts, own) if y):
        codes, starts, _ = next(words_of(*b) for b in byte_blocks([text]))
        raw, ends = codes.tobytes(), [*starts.tolist()[1:], len(codes)]
        for a, b in zip(starts.tolist(), ends):
            if b - a > 3:
                words[raw[a:b]] = words.get(raw[a:b], 0) + 1
    vocabulary, frequent = list(words), np.array(list(words.values()))
    codes = np.frombuffer(b"".join(vocabulary), np.uint8)
    starts = np.cumsum([0, *map(len, vocabulary)])[:-1]
    number, inside, _ = next(subsequences(codes, starts))
    value = np.maximum.reduceat(np.where(inside, runs[number], 0), starts) if len(starts) else np.empty(0)
    telling, usual = np.flatnonzero(value >= TELLING), np.flatnonzero(value < TELLING)
    if not len(telling) or not len(usual):
        return ToxicityModel(blank, 0.0, 0.0, -30.0)
    # Many words may share a stem, so stems take turns: first one word of each, then a second one.
    order = telling[np.lexsort((-frequent[telling], value[telling]))]
    turn = np.arange(len(order)) - np.searchsorted(value[order], value[order])
    telling = order[np.lexsort((-value[order], turn))][:1000]
    _, stem = np.unique(value[telling], return_inverse=True)
    weight = 1 / np.bincount(stem)[stem]
    usual = usual[np.argsort(-frequent[usual], kind="stable")]
    against = np.union1d(usual[:1000], usual[:: max(1, len(usual) // 1000)])
    # A third each of the landmarks are the telling runs themselves, words with them and usual words.
    third = landmarks // 3
    found = np.argsort(-runs, kind="stable")[: min(third, (runs >= TELLING).sum())]
    stems = [bytes(int(run) >> shift & 31 for shift in (15, 10, 5, 0)) for run in found]
    for _ in range(rounds):
        marks = stems + [vocabulary[k] for k in (*telling[:third], *against[:: len(against) // third + 1])]
        gram = _kernel_to(marks, marks)
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        features = _kernel_to(marks, [vocabulary[k] for k in (*telling, *against)]) @ whiten
        sign = np.repeat([1, -1], [len(telling), len(against)])
        fitted = _fit_hinge(features, sign, np.append(weight, np.ones(len(against))))
        toxic_side = features[: len(telling)] @ fitted[:-1] + fitted[-1]
        fitted = fitted / max(1e-6, np.average(toxic_side, weights=weight))  # the usual toxic word is worth 1
        table = blank.copy()
        share = whiten @ fitted[:-1] / word_norms(np.array([len(m) for m in marks]))
        for mark, part in zip(marks, share):
            for subsequence, inside, decay in subsequences(np.frombuffer(mark, np.uint8), np.array([0])):
                np.add.at(table, subsequence[inside], part * decay)
        model = ToxicityModel(table, float(fitted[-1]), 0.0, 0.0)
        # The next round also learns from the usual words that this machine takes for toxic ones.
        mistaken = usual[np.argsort(-model.word_values(codes, starts)[usual], kind="stable")[:1000]]
        against = np.union1d(against, mistaken)
    slope, offset = _fit_odds(model.evidence([t for t, y in zip(texts, kept) if y]), toxic[kept])
    return ToxicityModel(table, model.word_offset, slope, offset)


def _fit_odds(evidence: np.ndarray, toxic: np.ndarray, clean_share: float = 0.65) -> tuple[float, float]:
    """Slope and offset of a logistic regression by Newton's method; clean texts weigh ``clean_share`` in all."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    balance = np.where(toxic == 1, (1 - clean_share) / toxic.sum(), clean_share / (toxic == 0).sum())
    weights, penalty = np.zeros(2), np.array([1e-3, 1e-6])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (balance * (toxic - chance)) - penalty * weights
        curve = (x.T * (balance * chance * (1 - chance))) @ x + np.diag(penalty)
        weights += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(0.0, weights[0])), float(weights[1])


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """A column with the score of each row's text, for use in any select or filter."""
    shared = spark.sparkContext.broadcast(model)
    return score_column(lambda texts: shared.value.score(texts), text)


def toxicity_scores(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row: from 0, clean, to 1, toxic.

    A text without words, NULL and empty ones among them, counts as one whose
    words are neutral. Repeated rows are scored each; no rows give none.
    """
    score = toxicity_score(documents.sparkSession, model, text)
    return documents.select(F.col(doc_id).alias("doc_id"), score.alias("score"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit the model to at most ``per_class`` clean and as many toxic documents that are not held out."""
    return fit_toxicity(*labelled_sample(documents, labels, "toxic", per_class))
