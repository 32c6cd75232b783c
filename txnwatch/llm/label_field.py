"""A linear-chain conditional random field for small training tables."""

from __future__ import annotations

import numpy as np


class LabelField:
    """Scores of label sequences: one weight per feature and label, one per pair of neighbours."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, sequences: list[np.ndarray], labels: list[np.ndarray], n_labels: int, steps=300, ridge=0.02):
        """Maximise the penalised likelihood of ``labels``.

        Each sequence is a matrix with a row per token and a column per feature.
        Every step runs the forward-backward recursion over all sequences at once.
        """
        longest = max(map(len, sequences))
        n, width = len(sequences), sequences[0].shape[1]
        seen = np.zeros((n, longest, width))
        gold = np.zeros((n, longest, n_labels))
        inside = np.zeros((n, longest, 1))
        for i, (rows, own) in enumerate(zip(sequences, labels, strict=True)):
            seen[i, : len(rows)], inside[i, : len(rows)] = rows, 1
            gold[i, np.arange(len(own)), own] = 1
        both = inside[:, 1:, :, None]
        gold_moves = (gold[:, :-1, :, None] * gold[:, 1:, None, :] * both).sum((0, 1))
        theta = [np.zeros((width, n_labels)), np.zeros((n_labels, n_labels))]
        first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
        for step in range(1, steps + 1):
            chance, move_chance = cls(*theta)._marginals(seen @ theta[0], inside)
            slopes = [
                np.tensordot(seen, (gold - chance) * inside, axes=((0, 1), (0, 1))) - ridge * theta[0],
                gold_moves - move_chance - ridge * theta[1],
            ]
            for t, slope in enumerate(slopes):
                first[t] = 0.9 * first[t] + 0.1 * slope
                second[t] = 0.99 * second[t] + 0.01 * slope**2
                rise = (first[t] / (1 - 0.9**step)) / (np.sqrt(second[t] / (1 - 0.99**step)) + 1e-8)
                theta[t] = theta[t] + 0.1 * rise
        return cls(*theta)

    def _marginals(self, scores: np.ndarray, inside: np.ndarray):
        """Chance of each label at each token, and the expected count of each pair of neighbours."""
        n, longest, n_labels = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.moves, 1)
            ahead[:, t] = np.where(inside[:, t] > 0, step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1] > 0, step, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - total) * inside
        pairs = ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None, :] - total[..., None]
        return chance, (np.exp(pairs) * inside[:, 1:, :, None]).sum((0, 1))

    def decode(self, scores: np.ndarray, lengths: np.ndarray, batch: int = 1024) -> np.ndarray:
        """The best labels of many sequences by Viterbi's recursion.

        ``scores`` has a row per token, sequence after sequence. Sequences of like
        length go together, so a batch takes as many steps as its longest has tokens.
        """
        out = np.zeros(len(scores), np.int8)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            own = own[lengths[own] > 0]
            if not len(own):
                break
            steps = int(lengths[own[0]])
            # Sorted by length, so those still running at a step are the first ones.
            running = np.searchsorted(-lengths[own], -np.arange(steps), side="left")
            best = scores[starts[own]].copy()
            came = np.zeros((steps, len(own), scores.shape[1]), np.int8)
            for t in range(1, steps):
                k = running[t]
                through = best[:k, :, None] + self.moves
                came[t, :k] = through.argmax(1)
                best[:k] = through.max(1) + scores[starts[own[:k]] + t]
            label = best.argmax(1)
            for t in range(steps - 1, -1, -1):
                k = running[t]
                out[starts[own[:k]] + t] = label[:k]
                if t:
                    label[:k] = came[t, np.arange(k), label[:k]]
        return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))
