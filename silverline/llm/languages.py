"""The language of a text by a bidirectional gated recurrent network over its bytes.

A text's bytes are cut into windows. One gated recurrent unit reads each window
forwards, another backwards; both their states at a byte give that byte's
probability for every language, and a text's probabilities are the mean over all
its bytes. The network is trained by backpropagation through time on passages of
a bounded sample, each byte labelled with its text's language.

Both directions are computed together: arrays have the direction first, then the
window, then the state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.samples import GAP, byte_blocks, held_out

WINDOW = 64
STATE = 8
BATCH = 2048
SPACE = 32
UNKNOWN = "und"
#: What the network is trained on: so many passages of so many characters, evenly spread over a text.
PASSAGES = 4
PASSAGE = 200


def windows(block: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts in windows, spaces after a text's end: bytes, bytes of the text in each window, its text."""
    sizes = np.append(texts[1:], len(block) - 1) - GAP - texts
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), count)
    place = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    filled = np.minimum(sizes[owner] - place, WINDOW)
    at = (texts[owner] + 1 + place)[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < filled[:, None]
    return np.where(inside, block[np.minimum(at, len(block) - 1)], SPACE).astype(np.uint8), filled, owner


@dataclass
class LanguageModel:
    """The network's weights; gates are ordered update, reset, candidate."""

    languages: list[str]
    inputs: np.ndarray  # direction, 3 * state, byte
    recurrent: np.ndarray  # direction, 3 * state, state
    output: np.ndarray  # language, 2 * state
    offset: np.ndarray  # language

    def states(self, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Both directions' states at every byte: byte, 2 * state, window. ``trace`` gets what training needs."""
        size = self.recurrent.shape[2]
        state = np.zeros((2, size, len(rows)), np.float32)
        found = np.empty((WINDOW, 2 * size, len(rows)), np.float32)
        ahead = rows.T.astype(np.intp)
        given = np.empty((2, 3 * size, len(rows)), np.float32)
        for step in range(WINDOW):
            for way, place in enumerate((step, WINDOW - 1 - step)):
                np.take(self.inputs[way], ahead[place], axis=1, out=given[way], mode="clip")
            own = self.recurrent @ state
            gates = given[:, : 2 * size] + own[:, : 2 * size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= np.float32(0.5)
            kept, reset, own = gates[:, :size], gates[:, size:], own[:, 2 * size :]
            new = reset * own
            new += given[:, 2 * size :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((state, kept, reset, new, own))
            state = state - new
            state *= kept
            state += new
            found[step, :size], found[WINDOW - 1 - step, size:] = state
        return found

    def byte_chances(self, states: np.ndarray) -> np.ndarray:
        """Each byte's probability for every language: byte, language, window."""
        odds = self.output @ states
        odds += self.offset[:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probability for every language; the same for all where a text has no bytes."""
        parts = []
        for block, places in byte_blocks(texts):
            rows, filled, owner = windows(block, places)
            total = np.zeros((len(places), len(self.languages)))
            for k in range(0, len(rows), BATCH):
                chance = self.byte_chances(self.states(rows[k : k + BATCH]))
                chance *= (np.arange(WINDOW)[:, None] < filled[k : k + BATCH])[:, None]
                own, first = np.unique(owner[k : k + BATCH], return_index=True)
                total[own] += np.add.reduceat(chance.sum(axis=0), first, axis=1).T
            size = total.sum(axis=1, keepdims=True)
            parts.append(np.where(size > 0, total / np.maximum(size, 1e-9), 1 / len(self.languages)))
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))


def _gradients(model: LanguageModel, rows: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the bytes' mean cross-entropy, in the order of the model's weights."""
    trace: list = []
    states = model.states(rows, trace)
    size = states.shape[1] // 2
    error = model.byte_chances(states)
    error[:, language, np.arange(len(rows))] -= 1
    error /= WINDOW * len(rows)
    from_output = model.output.T @ error
    inputs, recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    back = np.zeros_like(trace[0][0])
    across = model.recurrent.transpose(0, 2, 1)
    given = np.eye(256, dtype=np.float32)[rows.T]
    for step in reversed(range(WINDOW)):
        before, kept, reset, new, own = trace[step]
        back = back + np.stack([from_output[step, :size], from_output[WINDOW - 1 - step, size:]])
        to_new = back * (1 - kept) * (1 - new * new)
        to_kept = 2 * back * (before - new) * kept * (1 - kept)
        to_reset = 2 * to_new * own * reset * (1 - reset)
        to_own = np.concatenate([to_kept, to_reset, to_new * reset], axis=1)
        recurrent += to_own @ before.transpose(0, 2, 1)
        to_input = np.concatenate([to_kept, to_reset, to_new], axis=1)
        inputs += to_input @ np.stack([given[step], given[WINDOW - 1 - step]])
        back = back * kept + across @ to_own
    return [inputs, recurrent, np.tensordot(error, states, ([0, 2], [0, 2])), error.sum(axis=(0, 2))]


def fit_languages(texts: list[str], languages: list[str], steps: int = 250, batch: int = 128, rate: float = 0.01) -> LanguageModel:
    """Train on texts of known language, each language's windows drawn as often."""
    known = sorted(set(languages))
    rng = np.random.default_rng(0)

    def drawn(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.2).astype(np.float32)

    model = LanguageModel(
        known or [UNKNOWN], drawn(2, 3 * STATE, 256), drawn(2, 3 * STATE, STATE),
        drawn(max(1, len(known)), 2 * STATE), np.zeros(max(1, len(known)), np.float32),
    )
    if len(known) < 2:
        return model
    pieces = [windows(*b) for b in byte_blocks(texts)]
    rows = np.concatenate([p[0] for p in pieces])
    text = np.concatenate([p[2] + done for p, done in zip(pieces, np.cumsum([0, *(len(b[1]) for b in byte_blocks(texts))]))])
    label = np.searchsorted(known, languages)[text]
    members = [np.flatnonzero(label == k) for k in range(len(known))]
    present = np.array([k for k, own in enumerate(members) if len(own)])
    weights = [model.inputs, model.recurrent, model.output, model.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        language = rng.choice(present, batch)
        chosen = np.array([members[k][rng.integers(len(members[k]))] for k in language])
        for weight, gradient, m, s in zip(weights, _gradients(model, rows[chosen], language), mean, square):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient * gradient - s)
            size = rate * (1 - (step - 1) / steps)
            weight -= size * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return model


def learn_languages(
    documents: DataFrame, per_language: int = 200, most_languages: int = 200,
    doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
) -> LanguageModel:
    """Fit the network to passages of at most ``per_language`` documents that are not held out.

    Which documents are taken depends on a hash of the id alone. Of more than
    ``most_languages`` languages the most frequent are learned. Rows without an
    id, a text with bytes or a language teach nothing.
    """
    known = documents.where(F.col(lang).isNotNull() & (F.length(text) > 0) & F.col(doc_id).isNotNull() & ~held_out(doc_id))
    known = known.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    frequent = known.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(most_languages).select("_lang")
    chance = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id", "_at")
    # Only ids are ranked; each task keeps its first ones before any are shuffled.
    ranked = known.select("_lang", "_id", F.xxhash64("_text").alias("_at")).withColumn("_rank", F.row_number().over(chance))
    chosen = ranked.where(F.col("_rank") <= per_language).join(F.broadcast(frequent), ["_lang"], "left_semi")
    taken = F.broadcast(chosen.select("_lang", "_id", "_at").distinct())  # per_language * most_languages at most
    starts = [F.floor(F.length("_text") * k / PASSAGES).cast("int") + 1 for k in range(PASSAGES)]
    passages = F.array(*[F.substring("_text", start, F.lit(PASSAGE)) for start in starts])
    texts = known.withColumn("_at", F.xxhash64("_text")).join(taken, ["_lang", "_id", "_at"])
    rows = texts.select("_lang", F.explode(F.array_distinct(passages)).alias("_text")).distinct().collect()
    rows = sorted((r[0], r[1]) for r in rows if r[1])
    return fit_languages([r[1] for r in rows], [r[0] for r in rows])


def document_languages(
    documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; the score is the language's mean probability over the text's bytes.

    A NULL text or one without a letter has no language: UNKNOWN, score 0.
    Repeated rows are judged each; no rows give none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            texts = [t if own else None for t, own in zip(batch.column(1).to_pylist(), lettered)]
            chance = shared.value.chances(texts)
            names = np.array([*shared.value.languages, UNKNOWN], object)
            best = np.where(lettered, chance.argmax(axis=1), len(names) - 1)
            score = np.where(lettered, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best]), pa.array(score)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string"), letters)
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
