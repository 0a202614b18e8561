"""A bidirectional LSTM with a CRF layer that tags sequences of small numbers, trained in numpy.

Sequences are given as equally long rows; everything runs over a batch of them.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Scores of ``tags`` tags for every place of rows of symbols below ``symbols``.

    ``weights`` holds, for either direction, the input of each symbol to the
    gates, the recurrent matrix, and the output matrix; then the offsets of the
    tags and the CRF's transitions.
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"offset": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in "fb":
            self.weights["in" + way] = rng.normal(0, 0.3, (symbols, 4 * hidden))
            self.weights["in" + way][:, hidden : 2 * hidden] += 1  # remember at first
            self.weights["re" + way] = rng.normal(0, 0.3 / np.sqrt(hidden), (hidden, 4 * hidden))
            self.weights["out" + way] = rng.normal(0, 0.3, (hidden, tags))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, rows: np.ndarray, way: str) -> list[tuple]:
        """Per step in reading direction: gates, cell and output."""
        h = self.hidden
        output = cell = np.zeros((len(rows), h), np.float32)
        steps = []
        for t in range(rows.shape[1]):
            raw = self.weights["in" + way][rows[:, t]] + output @ self.weights["re" + way]
            gates = _sigmoid(raw)
            fresh = np.tanh(raw[:, 3 * h :])
            before, last = cell, output
            cell = gates[:, h : 2 * h] * cell + gates[:, :h] * fresh
            output = gates[:, 2 * h : 3 * h] * np.tanh(cell)
            steps.append((gates, fresh, before, last, cell, output))
        return steps

    def scores(self, rows: np.ndarray) -> tuple[np.ndarray, dict]:
        """(rows, places, tags) scores before the CRF, and what training needs."""
        runs = {"f": self._run(rows, "f"), "b": self._run(rows[:, ::-1], "b")}
        total = self.weights["offset"]
        for way, steps in runs.items():
            output = np.stack([s[5] for s in steps], axis=1)
            total = total + (output if way == "f" else output[:, ::-1]) @ self.weights["out" + way]
        return total, runs

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The best sequence of tags for every row."""
        scores, _ = self.scores(rows)
        best, came = scores[:, 0], []
        for t in range(1, rows.shape[1]):
            options = best[:, :, None] + self.weights["move"]
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        tag = best.argmax(axis=1)
        tags = [tag]
        for back in came[::-1]:
            tag = back[np.arange(len(rows)), tag]
            tags.append(tag)
        return np.stack(tags[::-1], axis=1)

    def gradient(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags`` and its gradient."""
        scores, runs = self.scores(rows)
        n, length, kinds = scores.shape
        move = self.weights["move"]
        ahead, behind = [scores[:, 0]], [np.zeros((n, kinds))]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + scores[:, t])
            behind.append(_log_sum(move + (scores[:, length - t] + behind[-1])[:, None], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        every = np.arange(n)
        grad = {k: np.zeros_like(v) for k, v in self.weights.items()}
        error = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        right = scores[every[:, None], np.arange(length), tags].sum(1) + move[tags[:, :-1], tags[:, 1:]].sum(1)
        error[every[:, None], np.arange(length), tags] -= 1
        for t in range(1, length):
            both = ahead[t - 1][:, :, None] + move + (scores[:, t] + behind[t])[:, None] - total[:, None, None]
            grad["move"] += np.exp(both).sum(0)
        np.add.at(grad["move"], (tags[:, :-1], tags[:, 1:]), -1)
        grad["offset"] = error.sum((0, 1))
        for way, steps in runs.items():
            turned = error if way == "f" else error[:, ::-1]
            self._back(rows if way == "f" else rows[:, ::-1], way, steps, turned.astype(np.float32), grad)
        return float((total - right).mean()), {k: v / n for k, v in grad.items()}

    def _back(self, rows: np.ndarray, way: str, steps: list[tuple], error: np.ndarray, grad: dict) -> None:
        h = self.hidden
        to_output = to_cell = np.zeros((len(rows), h), np.float32)
        for t in range(rows.shape[1] - 1, -1, -1):
            gates, fresh, before, last, cell, output = steps[t]
            grad["out" + way] += output.T @ error[:, t]
            to_output = to_output + error[:, t] @ self.weights["out" + way].T
            squashed = np.tanh(cell)
            put, keep, show = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h : 3 * h]
            to_cell = to_cell + to_output * show * (1 - squashed**2)
            raw = np.hstack(
                [
                    to_cell * fresh * put * (1 - put),
                    to_cell * before * keep * (1 - keep),
                    to_output * squashed * show * (1 - show),
                    to_cell * put * (1 - fresh**2),
                ]
            )
            np.add.at(grad["in" + way], rows[:, t], raw)
            grad["re" + way] += last.T @ raw
            to_output, to_cell = raw @ self.weights["re" + way].T, to_cell * keep

    def fit(self, rows: np.ndarray, tags: np.ndarray, epochs: int = 8, rate: float = 0.01, batch: int = 64) -> None:
        """Adam over shuffled batches, the rate falling to zero."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, done = epochs * -(-len(rows) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for begin in range(0, len(rows), batch):
                chosen = order[begin : begin + batch]
                _, grad = self.gradient(rows[chosen], tags[chosen])
                norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
                done += 1
                for k, g in grad.items():
                    g = g * min(1.0, 5 / (norm + 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    change = first[k] / (1 - 0.9**done) / (np.sqrt(second[k] / (1 - 0.99**done)) + 1e-8)
                    self.weights[k] -= (rate * (1 - (done - 1) / steps) * change).astype(np.float32)
