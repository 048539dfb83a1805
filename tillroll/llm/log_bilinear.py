"""A log-bilinear language model over a small set of symbols, trained by noise-contrastive estimation.

The words before a token predict a vector, each by its own vector times a weight
for its distance; symbols whose vectors are close to it are likely. Training
tells real tokens from noise drawn by frequency, so it never sums over all
symbols. That sum is needed only for probabilities, and as the model looks back
at two tokens, it is worked out once for each pair of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CONTEXT = 2
DIMENSIONS = 32
NOISE = 64
BATCH = 1024
RATE = 0.1
BLOCK = 1 << 16


@dataclass(frozen=True)
class Model:
    """Vectors of symbols as context and as target, weights by distance (nearest last), and each symbol's bias."""

    contexts: np.ndarray
    distances: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (self.contexts, self.distances, self.targets, self.bias)])

    def filled(self, flat: np.ndarray) -> Model:
        """A model of the same shape with the numbers of :meth:`flat`."""
        parts = (self.contexts, self.distances, self.targets, self.bias)
        cut = np.split(flat.astype(np.float32), np.cumsum([part.size for part in parts])[:-1])
        return Model(*(new.reshape(old.shape) for new, old in zip(cut, parts)))

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return np.einsum("nkd,kd->nd", self.contexts[before], self.distances)


def untrained(shares: np.ndarray, seed: int = 1) -> Model:
    """A model that knows how frequent each symbol is and nothing else."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (2, len(shares), DIMENSIONS)).astype(np.float32)
    return Model(vectors[0], np.ones((CONTEXT, DIMENSIONS), np.float32), vectors[1], np.log(shares).astype(np.float32))


def _added(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sums of the rows of ``values`` that go to each of ``size`` places."""
    cells = (at[:, None] * values.shape[1] + np.arange(values.shape[1])).ravel()
    return np.bincount(cells, values.ravel(), size * values.shape[1]).reshape(size, -1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Trainer:
    """Trains a model of its own; steps get smaller for parameters that have moved much (AdaGrad)."""

    def __init__(self, model: Model, shares: np.ndarray, seed: int = 1) -> None:
        self.model = replace(model, **{name: part.copy() for name, part in vars(model).items()})
        self.moved = {name: np.full_like(part, 1e-2) for name, part in vars(model).items()}
        self.noise, self.draw = np.log(NOISE * shares).astype(np.float32), np.random.default_rng(seed)
        self.upto = np.cumsum(shares) / shares.sum()

    def _move(self, name: str, step: np.ndarray) -> None:
        moved = self.moved[name]
        moved += step * step
        getattr(self.model, name)[...] += RATE * step / np.sqrt(moved)

    def learn(self, before: np.ndarray, tokens: np.ndarray) -> None:
        """One pass over ``tokens``, given the symbols ``before`` each."""
        model, size = self.model, len(self.noise)
        for begin in range(0, len(tokens), BATCH):
            context, token = before[begin : begin + BATCH], tokens[begin : begin + BATCH]
            noise = np.minimum(np.searchsorted(self.upto, self.draw.random(NOISE)), size - 1)
            predicted = model.predicted(context)
            real = np.einsum("nd,nd->n", predicted, model.targets[token]) + model.bias[token] - self.noise[token]
            false = predicted @ model.targets[noise].T + model.bias[noise] - self.noise[noise]
            real, false = 1 - _sigmoid(real), -_sigmoid(false)
            wanted = real[:, None] * model.targets[token] + false @ model.targets[noise]
            targets = _added(token, real[:, None] * predicted, size) + _added(noise, false.T @ predicted, size)
            bias = np.bincount(token, real, size) + np.bincount(noise, false.sum(0), size)
            distances = np.einsum("nkd,nd->kd", model.contexts[context], wanted)
            contexts = sum(_added(context[:, k], wanted * model.distances[k], size) for k in range(CONTEXT))
            scale = np.float32(len(token) ** -0.5)
            for name, step in (("targets", targets), ("bias", bias), ("distances", distances), ("contexts", contexts)):
                self._move(name, scale * step.astype(np.float32))


def log_sums(model: Model) -> np.ndarray:
    """For each pair of symbols before a token, the logarithm of the sum over all symbols."""
    size = len(model.bias)
    sums = np.empty((size, size), np.float32)
    for first in range(size):
        before = np.stack([np.full(size, first), np.arange(size)], axis=1)
        scores = model.predicted(before) @ model.targets.T + model.bias
        top = scores.max(1, keepdims=True)
        sums[first] = np.log(np.exp(scores - top).sum(1)) + top[:, 0]
    return sums


def log_probabilities(model: Model, sums: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The natural logarithm of each token's probability among all symbols."""
    found = model.bias[tokens] - sums[before[:, 0], before[:, 1]]
    for begin in range(0, len(tokens), BLOCK):
        part = slice(begin, begin + BLOCK)
        found[part] += np.einsum("nd,nd->n", model.predicted(before[part]), model.targets[tokens[part]])
    return found
