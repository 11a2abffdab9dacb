"""Binary linear-chain conditional random field (CRF), vectorized across sequences."""

from typing import NamedTuple

import numpy as np

from shoptrail.llm.learning import optimize_adam


class ChainModel(NamedTuple):
    """CRF parameters: emission weights for label 1 and transition scores between labels.

    All method arguments hold concatenated sequences; ``is_start`` marks the first item of each.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire sequence."""
        return self._pair_marginals(features, is_start)[:, 1].sum(0)

    def gradients(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> "ChainModel":
        """Compute the negative log-likelihood gradient (expected minus observed counts), averaged over items."""
        expected = self._pair_marginals(features, is_start)
        has_prev = ~is_start
        observed = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_prev], minlength=4
        ).reshape(2, 2)
        weight_gradient = (expected[:, 1].sum(0) - labels) @ features
        return ChainModel(
            weight_gradient / len(labels),
            (expected @ has_prev - observed) / len(labels),
        )

    def _pair_marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals with forward-backward, indexed by (previous label, label, item)."""
        potentials = np.where(is_start, 1.0, np.exp(self.transitions)[:, :, None])
        potentials[:, 1] *= np.exp(np.clip(features @ self.weights, -30, 30))
        max_length = np.diff(np.flatnonzero(np.append(is_start, True))).max(initial=0)
        forward = _prefix_products(potentials, max_length).sum(0)
        backward = _prefix_products(
            potentials.swapaxes(0, 1)[:, :, ::-1], max_length
        ).sum(0)[:, ::-1]
        joint = np.roll(forward, 1, 1)[:, None] * potentials * np.roll(backward, -1, 1)
        return joint / joint.sum((0, 1))


def fit_crf(
    features: np.ndarray, is_start: np.ndarray, labels: np.ndarray, steps: int = 120
) -> ChainModel:
    """Fit a CRF by MAP estimation with a standard normal prior. Empty labels yield an all-zero model."""
    model = ChainModel(np.zeros(features.shape[1]), np.zeros((2, 2)))

    def compute_gradients() -> list[np.ndarray]:
        nll_gradients = model.gradients(features, is_start, labels)
        return [
            gradient + params / len(labels)
            for gradient, params in zip(nll_gradients, model)
        ]

    if len(labels):
        optimize_adam(model, compute_gradients, steps, rate=0.15)
    return model


def _prefix_products(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Compute prefix products of 2x2 matrices, up to scale, over at least ``max_length - 1`` predecessors.

    Recursive doubling takes O(log(max_length)) passes. Crossing a sequence boundary only affects
    the scale, because the potential at the start of a sequence is independent of the previous label.
    """
    products, span = matrices.copy(), 1
    while span < max_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum((0, 1))
        span *= 2
    return products
