"""A causal self-attention language model over subword tokens, in numpy.

Tokens are grouped into classes: frequent tokens have one each, the others share
one with tokens that occur near the same frequent ones.  The model predicts the
next class from a table of pairs and one attention head over the classes before;
a token's share of its class comes from corpus counts.  Texts are cut into blocks
of ``BLOCK`` tokens.  A window holds two blocks and scores the tokens of its second,
so windows overlap by half and every token is scored once, with a context of 32 to
63 tokens where the text has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK, WIDTH, CLASSES, OWN_CLASS = 32, 16, 192, 128

#: Windows in one matrix product.
BATCH = 256

#: Places whose next classes are predicted at once, few enough for a processor's cache.
PIECE = 1024

#: How far each key lies before each query.
_GAP = np.clip(np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK), 0, 2 * BLOCK - 1)

#: Scores of keys that a query may not see: those after it.
_LATER = np.where(np.arange(2 * BLOCK) > np.arange(BLOCK)[:, None] + BLOCK, np.float32(-1e4), np.float32(0))


def own_classes(counts: np.ndarray) -> np.ndarray:
    """The class of each frequent token id, which it has to itself; ``OWN_CLASS`` for all others."""
    rank = np.full(len(counts), OWN_CLASS)
    rank[np.argsort(-counts, kind="stable")[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(counts)))
    return rank


def add_neighbours(near: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, rank: np.ndarray) -> None:
    """Count in ``near``, by token id and class, the frequent tokens up to four places from each other token of its text."""
    text, classes = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), rank[tokens]
    frequent, found = classes < OWN_CLASS, []
    for shift in (1, 2, 3, 4):
        same = text[shift:] == text[:-shift]
        for some, other in ((slice(shift, None), slice(None, -shift)), (slice(None, -shift), slice(shift, None))):
            at = np.flatnonzero(same & ~frequent[some] & frequent[other])
            found.append(tokens[some][at] * OWN_CLASS + classes[other][at])
    near += np.bincount(np.concatenate(found), minlength=near.size).reshape(near.shape)


def token_classes(counts: np.ndarray, near: np.ndarray, seed: int = 0) -> np.ndarray:
    """The class of every token id, from corpus ``counts`` and the counts of :func:`add_neighbours`."""
    order = np.argsort(-counts, kind="stable")
    classes = own_classes(counts)
    found = near.any(axis=1)
    near = near.astype(np.float32) + np.float32(0.01)
    near = np.sqrt(near / near.sum(1, keepdims=True))
    rest, random = order[OWN_CLASS:], np.random.RandomState(seed)
    seen = rest[found[rest]]
    groups = CLASSES - OWN_CLASS
    if len(seen) < groups:
        classes[rest] = OWN_CLASS + np.arange(len(rest)) % groups
        return classes
    centres = near[random.choice(seen, groups, replace=False)]
    for _ in range(8):
        nearest = np.argmax(near[seen] @ centres.T, axis=1)
        for g in np.unique(nearest):
            centre = near[seen[nearest == g]].sum(0)
            centres[g] = centre / np.linalg.norm(centre)
    classes[rest] = OWN_CLASS + np.argmax(near[rest] @ centres.T, axis=1)
    return classes


def blocks(inputs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of ``BLOCK`` tokens behind an empty row each, and the place of each token in them."""
    rows = -(-lengths // BLOCK) + 1
    first = np.cumsum(rows) - rows
    place = np.repeat((first + 1) * BLOCK - starts, lengths) + np.arange(int(lengths.sum()))
    flat = np.full(int(rows.sum()) * BLOCK, empty, inputs.dtype)
    flat[place] = inputs
    return flat.reshape(-1, BLOCK), place


def _sum_rows(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` that have the same class ``at``."""
    order = np.argsort(at.astype(np.uint8), kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    out = np.zeros((size, values.shape[1]), values.dtype)
    out[at[order[starts]]] = np.add.reduceat(values[order], starts, axis=0)
    return out


@dataclass
class AttentionLM:
    """Parameters; the last row of each table by class stands for an empty place."""

    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    pairs: np.ndarray

    def _attend(self, window: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs, queries, keys, values, weights before division by their totals, these totals, and what attention finds."""
        x = self.embedding[window]
        q, k, v = x[:, BLOCK:] @ self.query, x @ self.key, x @ self.value
        weights = q @ k.transpose(0, 2, 1)
        weights += self.distance[_GAP] + _LATER
        np.exp(np.minimum(weights, 60, out=weights), out=weights)
        gaps = np.flatnonzero((window == CLASSES).any(1))
        weights[gaps] *= (window[gaps] != CLASSES)[:, None]
        totals = weights.sum(-1, keepdims=True) + np.float32(1e-9)
        return x, q, k, v, weights, totals, weights @ v / totals

    def _logits(self, found: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
        """Scores of the next class, piece by piece: places, their range of ``last`` classes, features, and logits.

        Places are taken in the order of their last class.  A piece then needs few rows of
        ``pairs``, and one product of matrices adds them to what attention found.
        """
        order = np.argsort(last.astype(np.uint8), kind="stable")
        for i in range(0, len(order), PIECE):
            at = order[i : i + PIECE]
            few = slice(last[at[0]], last[at[-1]] + 1)
            features = np.concatenate([found[at], last[at, None] == np.arange(few.start, few.stop)], axis=1, dtype=found.dtype)
            yield at, few, features, features @ np.concatenate([self.output, self.pairs[few]])

    def log_probabilities(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of class ``targets`` after each place of ``rows`` of :func:`blocks`; zero in empty places."""
        out = np.zeros(rows.shape, np.float32)
        filled = np.flatnonzero(rows[:, 0] != CLASSES)
        for i in range(0, len(filled), BATCH):
            at = filled[i : i + BATCH]
            found = self._attend(np.concatenate([rows[at - 1], rows[at]], axis=1))[-1].reshape(-1, WIDTH)
            goals, each = targets[at].ravel(), np.empty(rows[at].size, np.float32)
            for some, _, _, logits in self._logits(found, rows[at].ravel()):
                goal = logits[np.arange(len(some)), goals[some]]
                each[some] = goal - np.log(np.exp(logits, out=logits).sum(1))
            out[at] = each.reshape(-1, BLOCK)
        return np.where(rows == CLASSES, np.float32(0), out)

    def step(self, window: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over the filled places of the windows' second blocks."""
        x, q, k, v, weights, totals, found = self._attend(window)
        last, goals, flat = window[:, BLOCK:].ravel(), targets.ravel(), found.reshape(-1, WIDTH)
        share = ((last != CLASSES) / max(1, (last != CLASSES).sum())).astype(np.float32)
        d_flat, d_output, d_pairs = np.empty_like(flat), np.zeros_like(self.output), np.zeros_like(self.pairs)
        for at, few, features, p in self._logits(flat, last):
            sums = np.exp(p, out=p).sum(1)
            p[np.arange(len(p)), goals[at]] -= sums
            scale = (share[at] / sums)[:, None]  # cheaper on the narrow factors than on p
            d_flat[at] = p @ self.output.T * scale
            d_table = (features * scale).T @ p
            d_output += d_table[:WIDTH]
            d_pairs[few] += d_table[WIDTH:]
        d_found = d_flat.reshape(found.shape)
        inner = (d_found * found).sum(-1, keepdims=True) / totals
        d_found = d_found / totals
        d_scores = d_found @ v.transpose(0, 2, 1)
        d_scores -= inner
        d_scores *= weights
        d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ d_found
        d_distance = np.bincount(_GAP.ravel(), d_scores.sum(0).ravel(), 2 * BLOCK).astype(np.float32)
        d_x = d_k @ self.key.T + d_v @ self.value.T
        d_x[:, BLOCK:] += d_q @ self.query.T
        d_embedding = _sum_rows(d_x.reshape(-1, WIDTH), window.ravel(), len(self.embedding))
        by = lambda a, b: a.reshape(-1, WIDTH).T @ b.reshape(-1, WIDTH)
        return [d_embedding, by(x[:, BLOCK:], d_q), by(x, d_k), by(x, d_v), d_distance, d_output, d_pairs]


class Adam:
    """Steps that fit ``model`` to windows."""

    def __init__(self, model: AttentionLM):
        self.model, self.steps, self.own = model, 0, list(vars(model).values())
        self.mean, self.spread = [np.zeros_like(p) for p in self.own], [np.zeros_like(p) for p in self.own]

    def step(self, rows: np.ndarray, targets: np.ndarray, some: np.ndarray, rate: float) -> None:
        """One step over ``some`` of the ``rows`` of :func:`blocks`."""
        self.steps += 1
        gradients = self.model.step(np.concatenate([rows[some - 1], rows[some]], axis=1), targets[some])
        for p, g, m, s in zip(self.own, gradients, self.mean, self.spread):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-6)


def count_pairs(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """How often each class follows each other one in ``rows`` of :func:`blocks`."""
    filled = rows != CLASSES
    return np.bincount(rows[filled] * CLASSES + targets[filled], minlength=(CLASSES + 1) * CLASSES).reshape(-1, CLASSES)


def train(rows: np.ndarray, targets: np.ndarray, counts: np.ndarray, steps: int = 400, rate: float = 0.01, seed: int = 0) -> AttentionLM:
    """A first model, fitted to some ``rows`` of :func:`blocks`; pairs start from ``counts`` of the whole corpus."""
    random = np.random.RandomState(seed)
    normal = lambda *shape: (random.randn(*shape) * 0.3).astype(np.float32)
    singles = counts.sum(0) + 0.1
    pairs = counts + 0.02 + 5 * singles / singles.sum()
    pairs = np.log(pairs / pairs.sum(1, keepdims=True)).astype(np.float32)
    square = lambda: normal(WIDTH, WIDTH)
    model = AttentionLM(normal(CLASSES + 1, WIDTH), square(), square(), square(), np.zeros(2 * BLOCK, np.float32), normal(WIDTH, CLASSES) * 0, pairs)
    adam, at = Adam(model), np.flatnonzero(rows[:, 0] != CLASSES)
    for step in range(1, steps + 1 if len(at) else 1):
        adam.step(rows, targets, random.choice(at, min(len(at), 64)), rate * min(1, 3 * (1 - step / (steps + 1))))
    return model


def train_on(adam: Adam, rows: np.ndarray, targets: np.ndarray, rate: float = 0.001, seed: int = 0) -> int:
    """Go on with training over every window of ``rows`` once, in random order; returns their number."""
    at = np.random.RandomState(seed).permutation(np.flatnonzero(rows[:, 0] != CLASSES))
    for i in range(0, len(at), BATCH):
        adam.step(rows, targets, at[i : i + BATCH], rate * min(1, len(at[i : i + BATCH]) / BATCH))
    return len(at)


def flat(model: AttentionLM) -> np.ndarray:
    """All parameters in one row."""
    return np.concatenate([p.ravel() for p in vars(model).values()])


def from_flat(values: np.ndarray, like: AttentionLM) -> AttentionLM:
    """The model whose :func:`flat` parameters are ``values``, shaped as those of ``like``."""
    shapes = [p.shape for p in vars(like).values()]
    parts = np.split(values.astype(np.float32), np.cumsum([int(np.prod(x)) for x in shapes])[:-1])
    return AttentionLM(*[p.reshape(x) for p, x in zip(parts, shapes)])
