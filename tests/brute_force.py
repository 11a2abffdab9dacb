"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd


def stationary_scores(
    nodes: Sequence[str], weights: Mapping[tuple, float], damping: float
) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition_matrix[node_index[source], node_index[target]] = weight
    transition_matrix[~transition_matrix.any(axis=1)] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport_probs
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def success_without(
    removed: str | None,
    initial: Mapping,
    transitions: Mapping[tuple, float],
    success: Mapping,
) -> float:
    """Iteratively compute the probability that a Markov chain succeeds without entering state ``removed``."""
    state_probs, success_prob = Counter(initial), 0.0
    while state_probs.total() > 1e-14:
        del state_probs[removed]
        success_prob += sum(
            state_prob * success.get(state, 0)
            for state, state_prob in state_probs.items()
        )
        next_probs = Counter()
        for (state, target), probability in transitions.items():
            next_probs[target] += state_probs[state] * probability
        state_probs = next_probs
    return float(success_prob)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly; ties count as half."""
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
