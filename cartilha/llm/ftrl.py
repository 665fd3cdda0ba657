"""Sparse logistic regression trained with FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): each coordinate has its
own learning rate and stays exactly zero until its accumulated gradient exceeds the L1 penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(margin / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``positive_weight`` compensates for a rare positive class. ``non_negative`` disallows negative feature weights,
    so a long harmless text cannot offset a short harmful passage. Each time a positive example is seen, a
    ``dropout`` fraction of its features is dropped, so that each feature learns to be predictive on its own.
    """

    alpha: float = 4.0
    beta: float = 3.0
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 6
    positive_weight: float = 1.5
    dropout: float = 0.5
    non_negative: bool = True
    seed: int = 0

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, int]],
        feature_values: np.ndarray,
        may_hide: np.ndarray | None = None,
    ) -> tuple[np.ndarray, float]:
        """Train the model and return the feature weights and the bias, which is exempt from the L1 penalty.

        Each example is a pair of distinct active feature indices and a label. Active feature i has the value
        ``feature_values[i]`` and is subject to dropout if ``may_hide[i]`` is true.
        """
        neg_z = np.zeros(len(feature_values) + 1)
        grad_sq_sums = np.zeros(len(feature_values) + 1)
        bias_index = len(feature_values)
        feature_values = np.append(feature_values, 1.0)
        rng = np.random.RandomState(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                feature_indices, label = examples[index]
                if label and may_hide is not None:
                    droppable = rng.permutation(
                        np.flatnonzero(may_hide[feature_indices])
                    )
                    feature_indices = np.delete(
                        feature_indices, droppable[: int(self.dropout * len(droppable))]
                    )
                active = np.append(feature_indices, bias_index)
                old_sq_sums = grad_sq_sums[active]
                weights = self._weights(neg_z[active], old_sq_sums)
                error = sigmoid(weights @ feature_values[active]) - label
                gradient = (
                    (self.positive_weight if label else 1.0)
                    * error
                    * feature_values[active]
                )
                grad_sq_sums[active] = new_sq_sums = old_sq_sums + gradient**2
                neg_z[active] += (
                    np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)
                ) / self.alpha * weights - gradient
        weights = self._weights(neg_z, grad_sq_sums)
        return weights[:-1], float(weights[-1])

    def _weights(self, neg_z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Solve for the weights in closed form. ``neg_z`` is the paper's z negated; the last coordinate is the bias."""
        thresholded = np.maximum(neg_z - self.l1, 0)
        if not self.non_negative:
            thresholded += np.minimum(neg_z + self.l1, 0)
        thresholded[-1] = neg_z[-1]
        return thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )
