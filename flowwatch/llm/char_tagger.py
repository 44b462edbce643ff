"""Labelling characters with a bidirectional LSTM and a conditional random field, in NumPy.

Two recurrent layers read a window from both ends; their states give each
character a score for every label. The field adds scores for neighbouring
labels, and the best path through both is the result. Training maximises the
likelihood of labelled windows by back-propagation through time (Adam).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters in a window, and from one window to the next.
LENGTH, STEP = 64, 32
#: Classes of characters: ASCII as it is, everything beyond it, and nothing (past the end of a text).
BEYOND, NOTHING = 128, 129
STATES = 20


def classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(points, BEYOND).astype(np.int16)


def _read(table: np.ndarray, recurrent: np.ndarray, chars: np.ndarray, keep: bool = False):
    """States of both directions for windows as columns of ``chars``; with ``keep`` also what the way back needs.

    The first axis of all arrays after time is the direction. The second
    direction reads from the end, and its states are in the order it reads.
    """
    steps, n = chars.shape
    size = recurrent.shape[1]
    both = np.stack([chars, chars[::-1]], axis=1)
    side = np.arange(2)[:, None]
    state, cell = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
    states = np.empty((steps, 2, n, size), np.float32)
    gates, cells = (np.empty((steps, 2, n, k * size), np.float32) for k in (4, 1)) if keep else (None, None)
    for t in range(steps):
        gate = table[side, both[t]]
        gate += state @ recurrent
        np.tanh(gate, out=gate)
        gate[..., : 3 * size] = 0.5 * gate[..., : 3 * size] + 0.5  # input, forget and output gate
        cell = gate[..., size : 2 * size] * cell + gate[..., :size] * gate[..., 3 * size :]
        state = states[t] = gate[..., 2 * size : 3 * size] * np.tanh(cell)
        if keep:
            gates[t], cells[t] = gate, cell
    return states, gates, cells


def _read_back(recurrent: np.ndarray, chars: np.ndarray, kept: tuple, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the table and the recurrent weights from those of the states."""
    states, gates, cells = kept
    steps, _, n, size = states.shape
    bent = np.tanh(cells)
    enter, forget, leave, new = (gates[..., i * size : (i + 1) * size] for i in range(4))
    before = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    # A gate is half a hyperbolic tangent, so its slope is twice that of the usual form for half the input.
    by_cell = np.concatenate([2 * new * enter * (1 - enter), 2 * before * forget * (1 - forget), enter * (1 - new**2)], axis=-1)
    by_state, to_cell = 2 * bent * leave * (1 - leave), leave * (1 - bent**2)
    changes = np.empty((steps, 2, n, 4 * size), np.float32)
    turned = np.ascontiguousarray(recurrent.transpose(0, 2, 1))
    state, cell = np.zeros((2, n, size), np.float32), np.zeros((2, n, size), np.float32)
    for t in range(steps - 1, -1, -1):
        state = state + change[t]
        cell = cell + state * to_cell[t]
        gate, slopes = changes[t], by_cell[t]
        np.multiply(cell, slopes[..., :size], out=gate[..., :size])
        np.multiply(cell, slopes[..., size : 2 * size], out=gate[..., size : 2 * size])
        np.multiply(state, by_state[t], out=gate[..., 2 * size : 3 * size])
        np.multiply(cell, slopes[..., 2 * size :], out=gate[..., 3 * size :])
        state = gate @ turned
        cell = cell * forget[t]
    weights = np.stack([states[:-1, d].reshape(-1, size).T @ changes[1:, d].reshape(-1, 4 * size) for d in range(2)])
    table = np.zeros((2, NOTHING + 1, 4 * size), np.float32)
    for d, read in enumerate((chars, chars[::-1])):
        order = np.argsort(read, axis=None, kind="stable")
        present, first = np.unique(read.ravel()[order], return_index=True)
        table[d, present] = np.add.reduceat(changes[:, d].reshape(-1, 4 * size)[order], first)
    return table, weights


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _field_gradient(scores: np.ndarray, pairs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How scores and transitions must change to make ``labels`` likelier: truth minus expectation."""
    steps, n, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _logsumexp(ahead[t - 1][:, :, None] + pairs, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _logsumexp(pairs + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _logsumexp(ahead[-1], 1)
    truth = np.eye(kinds, dtype=np.float32)[labels]
    own = truth - np.exp(ahead + back - total[None, :, None])
    both = np.exp(ahead[:-1, :, :, None] + pairs + (scores + back)[1:, :, None, :] - total[None, :, None, None])
    seen = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    return own, seen - both.sum(axis=(0, 1))


class CharTagger:
    """weights: for both directions a table by character class and the recurrent weights; then output and transitions."""

    def __init__(self, kinds: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (scale * rng.normal(size=shape)).astype(np.float32)

        self.kinds = kinds
        self.weights = [start(2, NOTHING + 1, 4 * STATES, scale=0.3), start(2, STATES, 4 * STATES, scale=0.15),
                        start(2 * STATES + 1, kinds, scale=0.1), start(kinds, kinds, scale=0.01)]
        self.weights[0][..., STATES : 2 * STATES] += 1  # remember at first

    def _states(self, chars: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        kept = _read(*self.weights[:2], chars, keep)
        ones = np.ones((*chars.shape, 1), np.float32)
        return np.concatenate([kept[0][:, 0], kept[0][::-1, 1], ones], axis=2), kept

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Scores of all labels for windows as columns."""
        return self._states(chars)[0] @ self.weights[2]

    def gradients(self, chars: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Directions in which the mean likelihood of the labels grows."""
        states, kept = self._states(chars, keep=True)
        own, pairs = _field_gradient(states @ self.weights[2], self.weights[3], labels)
        change = own @ self.weights[2].T
        out = states.reshape(-1, states.shape[2]).T @ own.reshape(-1, self.kinds)
        change = np.stack([change[..., :STATES], change[::-1, :, STATES:-1]], axis=1)
        return [g / chars.shape[1] for g in (*_read_back(self.weights[1], chars, kept, change), out, pairs)]

    def fit(self, chars: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, rounds + 1):
            chosen = rng.integers(0, chars.shape[1], batch)
            pace = rate * min(1.0, 2.0 * (1 - step / (rounds + 1)))
            for i, grown in enumerate(self.gradients(chars[:, chosen], labels[:, chosen])):
                mean[i] = 0.9 * mean[i] + 0.1 * grown
                square[i] = 0.99 * square[i] + 0.01 * grown**2
                self.weights[i] = self.weights[i] + pace * (mean[i] / (1 - 0.9**step)) / (
                    np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)

    def paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best labels of many stretches (Viterbi); their scores follow one another."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        came = np.zeros((len(scores), self.kinds), np.int8)
        best = np.zeros((len(lengths), self.kinds), np.float32)
        pairs = self.weights[3]
        # Longer stretches come first, so those that are still open are always the first ones.
        open_at = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for t, n in enumerate(open_at.tolist()):
            here = starts[:n] + t
            if t:
                ways = best[:n, :, None] + pairs
                came[here] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1)
            best[:n] += scores[here]
        labels, now = np.zeros(len(scores), np.int8), best.argmax(axis=1)
        for t in range(len(open_at) - 1, -1, -1):
            here = starts[: open_at[t]] + t
            labels[here] = now[: len(here)]
            if t:
                now[: len(here)] = came[here, now[: len(here)]]
        return labels

    def label(self, stretches: list[np.ndarray], group: int = 2_048) -> Iterator[np.ndarray]:
        """The labels of stretches of any length, given as character classes.

        Windows overlap by half. Each character takes its scores from the
        window that has it nearest to the middle; one path then runs through
        the whole stretch, so the windows agree where they meet.
        """
        lengths = np.array([len(s) for s in stretches], np.int64)
        starts = np.cumsum(lengths) - lengths
        counts = np.maximum(1, -(-(lengths - STEP) // STEP))
        of = np.repeat(np.arange(len(stretches)), counts)
        at = STEP * (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
        text = np.concatenate([*stretches, np.full(LENGTH, NOTHING, np.int16)])
        scores = np.empty((int(lengths.sum()), self.kinds), np.float32)
        inside = np.arange(LENGTH)
        for first in range(0, len(of), group):
            own, begin = of[first : first + group], at[first : first + group]
            place = begin[:, None] + inside
            exists = place < lengths[own][:, None]
            chars = np.where(exists, text[starts[own][:, None] + np.minimum(place, lengths[own][:, None])], NOTHING)
            found = self.scores(np.ascontiguousarray(chars.T)).transpose(1, 0, 2)
            last = begin + LENGTH >= lengths[own]
            nearest = (((inside >= STEP // 2) | (begin == 0)[:, None]) & ((inside < STEP // 2 + STEP) | last[:, None]) & exists)
            scores[(starts[own][:, None] + place)[nearest]] = found[nearest]
        labels = self.paths(scores, lengths)
        yield from (labels[a : a + n] for a, n in zip(starts.tolist(), lengths.tolist(), strict=True))
