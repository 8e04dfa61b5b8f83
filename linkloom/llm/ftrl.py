"""Sparse logistic regression trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). A weight stays exactly 0
until its feature's accumulated gradient exceeds ``l1`` in magnitude, and each feature's learning
rate decays with its own accumulated squared gradients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linkloom.llm.arrays import concat_ranges


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer. Hyperparameter names follow the paper."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    epochs: int = 60
    batch_size: int = 16
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        n_features: int,
    ) -> tuple[np.ndarray, float]:
        """Fit on each example's distinct features and 0/1 label; return (weights, intercept)."""
        # Model the intercept as an extra feature, present in every example, with no L1 penalty.
        features = np.insert(features, bounds[1:], n_features)
        bounds = bounds + np.arange(len(bounds))
        l1 = np.append(np.full(n_features, self.l1), 0)
        z = np.zeros(n_features + 1)
        grad_sq_sum = np.zeros(n_features + 1)

        def compute_weights(active: np.ndarray | slice) -> np.ndarray:
            thresholded = np.clip(z[active], -l1[active], l1[active]) - z[active]
            return thresholded / (
                (self.beta + np.sqrt(grad_sq_sum[active])) / self.alpha + self.l2
            )

        batches = self._batches(features, bounds, labels)
        for active, columns, rows, targets in batches * self.epochs:
            weights = compute_weights(active)
            prev_norm = np.sqrt(grad_sq_sum[active])
            errors = logistic(np.bincount(rows, weights[columns])) - targets
            gradient = np.bincount(columns, errors[rows])
            grad_sq_sum[active] += gradient**2
            z[active] += (
                gradient
                - (np.sqrt(grad_sq_sum[active]) - prev_norm) / self.alpha * weights
            )
        weights = compute_weights(slice(None))
        return weights[:-1], float(weights[-1])

    def _batches(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list[tuple]:
        order = np.random.default_rng(self.seed).permutation(len(labels))
        batches = []
        for offset in range(0, len(order), self.batch_size):
            batch_idx = order[offset : offset + self.batch_size]
            sizes = bounds[batch_idx + 1] - bounds[batch_idx]
            active, columns = np.unique(
                features[concat_ranges(bounds[batch_idx], sizes)], return_inverse=True
            )
            rows = np.repeat(np.arange(len(batch_idx)), sizes)
            batches.append((active, columns, rows, labels[batch_idx]))
        return batches
