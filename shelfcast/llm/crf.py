"""A linear-chain conditional random field in NumPy, trained and decoded in batches."""

from __future__ import annotations

import numpy as np


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array, filled up with zeros, and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), lengths.max(initial=1), *sequences[0].shape[1:]), sequences[0].dtype)
    for row, sequence in zip(out, sequences):
        row[:len(sequence)] = sequence
    return out, lengths


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class ChainField:
    """Each token has one feature number per slot; each slot has a table of tag weights."""

    def __init__(self, sizes: list[int], tags: int):
        self.tables = [np.zeros((size, tags)) for size in sizes]
        self.moves = np.zeros((tags, tags))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., slot]] for slot, table in enumerate(self.tables))

    def fit(self, features: list[np.ndarray], tags: list[np.ndarray], steps: int = 250,
            rate: float = 0.1, penalty: float = 2e-3) -> ChainField:
        """Maximise the penalised likelihood by Adam over all sequences at once."""
        x, lengths = _padded(features)
        y, _ = _padded(tags)
        inside = np.arange(x.shape[1]) < lengths[:, None]
        count = len(self.moves)
        parameters = [*self.tables, self.moves]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            node, pair = self._expected(self.scores(x), inside)
            node[inside, y[inside]] -= 1
            slopes = []
            for slot, table in enumerate(self.tables):
                slope = np.zeros_like(table)
                np.add.at(slope, x[inside][:, slot], node[inside])
                slopes.append(slope)
            both = inside[:, 1:]
            np.subtract.at(pair, (y[:, :-1][both], y[:, 1:][both]), 1)
            slopes.append(pair.reshape(count, count))
            for p, slope, m, v in zip(parameters, slopes, first, second):
                slope = slope / len(x) + penalty * p
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _expected(self, scores: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each token's tags, and summed ones of neighbouring tags."""
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, scores.shape[1]):
            new = _logsum(forward[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
            forward[:, t] = np.where(inside[:, t, None], new, forward[:, t - 1])
        total = _logsum(forward[:, -1], 1)
        pairs = np.zeros_like(self.moves)
        for t in range(scores.shape[1] - 1, 0, -1):
            after = scores[:, t] + backward[:, t]
            both = forward[:, t - 1, :, None] + self.moves + after[:, None] - total[:, None, None]
            pairs += np.exp(both[inside[:, t]]).sum(axis=0)
            backward[:, t - 1] = np.where(inside[:, t, None], _logsum(self.moves + after[:, None], 2), 0)
        node = np.exp(forward + backward - total[:, None, None])
        node[~inside] = 0
        return node, pairs

    def decode(self, sequences: list[np.ndarray], cells: int = 200_000) -> list[np.ndarray]:
        """The likeliest tags of each sequence, by Viterbi over batches of similar length."""
        found: list[np.ndarray] = [np.empty(0, np.int8)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            longest = max(len(sequences[order[-1]]), 1)
            batch = order[-max(1, cells // longest):]
            del order[-len(batch):]
            x, lengths = _padded([sequences[i] for i in batch])
            for i, tags in zip(batch, self._viterbi(self.scores(x), lengths)):
                found[i] = tags
        return found

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        rows, steps, _ = scores.shape
        came = np.zeros(scores.shape, np.int8)
        best = scores[:, 0].copy()
        for t in range(1, steps):
            options = best[:, :, None] + self.moves
            came[:, t] = options.argmax(axis=1)
            best = np.where((t < lengths)[:, None], options.max(axis=1) + scores[:, t], best)
        tags = np.zeros((rows, steps), np.int8)
        now = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            tags[:, t] = now
            if t:
                now = np.where(t < lengths, came[np.arange(rows), t, now], now)
        return [row[:length] for row, length in zip(tags, lengths)]
