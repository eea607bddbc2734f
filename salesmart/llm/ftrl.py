"""Sparse multinomial logistic regression: FTRL-Proximal training and temperature scaling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from salesmart.llm.support import arrays


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            arrays.sizes_to_offsets(sizes), self.columns[indices], self.values[indices]
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from weights of shape (classes, features)."""
        rows, num_rows = self.rows, len(self.offsets) - 1
        sums = [
            np.bincount(rows, w[self.columns] * self.values, num_rows) for w in weights
        ]
        return np.stack(sums, axis=1)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with elastic net regularisation, after McMahan et al. (2013).

    ``alpha`` and ``beta`` control the per-coordinate learning rate. ``l1`` keeps the weights sparse.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        rows: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit weights of ``shape`` (classes, features) on the given ``rows`` of ``examples``."""
        z, sq_grad_sums = np.zeros(shape), np.zeros(shape)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            order = rng.permutation(rows)
            for start in range(0, len(order), self.batch_size):
                batch_rows = order[start : start + self.batch_size]
                batch = examples.take(batch_rows)
                active, local_columns = np.unique(batch.columns, return_inverse=True)
                old_sums = sq_grad_sums[:, active]
                weights = self._weights(z[:, active], old_sums)
                errors = softmax(batch._replace(columns=local_columns).logits(weights))
                errors[np.arange(len(batch_rows)), labels[batch_rows]] -= 1
                terms = errors[batch.rows].T * batch.values
                gradient = np.stack(
                    [
                        np.bincount(local_columns, class_terms, len(active))
                        for class_terms in terms
                    ]
                )
                sq_grad_sums[:, active] = new_sums = old_sums + gradient**2
                sigma = (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha
                z[:, active] += gradient - sigma * weights
        return self._weights(z, sq_grad_sums)

    def _weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed away from 0 and 1, so that a perfectly classified
    set does not drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=loss))
