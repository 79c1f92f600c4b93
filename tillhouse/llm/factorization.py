"""A second-order factorization machine (Rendle 2010) over sets of terms, with logistic loss."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import RaggedArray, sigmoid

_BATCH_SIZE = 32
_MIN_STEPS = 300
_BIAS_RATE = 0.3
_LINEAR_RATE = 2.0
_FACTOR_RATE = 0.1
_FACTOR_DECAY = 3e-3
_INIT_SCALE = 0.01
_INITIAL_ACCUMULATOR = 1.0

# Pairwise interactions grow quadratically with a text's term count, so their sum is damped above this many terms.
_UNDAMPED_TERMS = 32


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose logit sums the bias, the term weights and the pairwise dot products of term factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, num_terms: int, rank: int, base_rate: float
    ) -> FactorizationMachine:
        factors = np.random.default_rng(0).normal(0, _INIT_SCALE, (rank, num_terms))
        return cls(math.log(base_rate / (1 - base_rate)), np.zeros(num_terms), factors)

    def flatten(self) -> np.ndarray:
        return np.concatenate([[self.bias], self.weights, self.factors.ravel()])

    def with_parameters(self, params: np.ndarray) -> FactorizationMachine:
        """Return a model of the same shape whose weights and factors are views of the flat `params` vector."""
        weights, factors = np.split(params[1:], [len(self.weights)])
        return FactorizationMachine(
            params[0], weights, factors.reshape(self.factors.shape)
        )

    def predict(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability of label 1 for each row of distinct term ids."""
        return self._forward(texts)[0]

    def trained(
        self, texts: RaggedArray, labels: np.ndarray, term_rates: np.ndarray, seed: int
    ) -> FactorizationMachine:
        """Return a new model trained with AdaGrad for one epoch, or several on small datasets.

        `term_rates` scales the learning rate of each linear weight.
        """
        rng = np.random.default_rng(seed)
        epochs = math.ceil(_MIN_STEPS * _BATCH_SIZE / max(len(texts), _BATCH_SIZE))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        rates = np.concatenate(
            [
                [_BIAS_RATE],
                _LINEAR_RATE * term_rates,
                np.full(self.factors.size, _FACTOR_RATE),
            ]
        )
        params = self.flatten()
        accumulator = np.full(len(rates), _INITIAL_ACCUMULATOR)
        for batch in np.array_split(order, math.ceil(len(order) / _BATCH_SIZE)):
            indices, gradient = self.with_parameters(params)._gradient(
                texts.take(batch), labels[batch]
            )
            accumulator[indices] += gradient**2
            params[indices] -= rates[indices] * gradient / np.sqrt(accumulator[indices])
        return self.with_parameters(params)

    def _forward(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        factors = self.factors.take(texts.values, axis=1)
        factor_sums = _row_sums(factors, texts)
        damping = np.minimum(1, _UNDAMPED_TERMS / np.maximum(texts.lengths, 1))
        interactions = (
            (factor_sums**2).sum(axis=0) - _row_sums((factors**2).sum(axis=0), texts)
        ) / 2
        logits = (
            self.bias
            + _row_sums(self.weights[texts.values], texts)
            + damping * interactions
        )
        return sigmoid(logits), factors, factor_sums, damping

    def _gradient(
        self, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's sparse loss gradient as (indices into the flattened parameters, values)."""
        predictions, factors, factor_sums, damping = self._forward(texts)
        errors, rows = predictions - labels, texts.owners
        terms, term_indices = np.unique(texts.values, return_inverse=True)
        factor_grads = (errors * damping)[rows] * (
            factor_sums.take(rows, axis=1) - factors
        ) + _FACTOR_DECAY * factors
        term_grads = [
            np.bincount(term_indices, grad, len(terms))
            for grad in (errors[rows], *factor_grads)
        ]
        param_indices = (
            1 + terms + len(self.weights) * np.arange(len(term_grads))[:, None]
        )
        return np.append(0, param_indices), np.concatenate(
            [[errors.sum()], *term_grads]
        )


def _row_sums(values: np.ndarray, rows: RaggedArray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(rows)))
    non_empty = rows.lengths > 0
    sums[..., non_empty] = np.add.reduceat(
        values, rows.offsets[:-1][non_empty], axis=-1
    )
    return sums
