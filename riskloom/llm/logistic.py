"""Sparse logistic regression for the classifiers' bounded training samples.

Samples contain thousands of narrow rows and are fitted on the driver. Running hundreds of small
iterations as Spark jobs would cost far more time and memory than the computation itself.
"""

import numpy as np


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
    steps: int = 2_000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit intercepts and feature weights for the log-odds of classes 1, 2, ... against class 0.

    Minimises the mean loss plus L1 and L2 penalties using accelerated proximal gradient descent
    (FISTA; Beck and Teboulle, 2009). Examples are first deduplicated and weighted by frequency.
    """
    indices_by_example: dict[tuple, list[int]] = {}
    for i, (row, label) in enumerate(zip(features, labels)):
        indices_by_example.setdefault((row.tobytes(), label), []).append(i)
    unique_indices = [indices[0] for indices in indices_by_example.values()]
    sample_weights = np.array(
        [[len(indices) / len(labels)] for indices in indices_by_example.values()]
    )
    targets = np.eye(labels.max() + 1)[labels[unique_indices], 1:]
    means = (sample_weights * features[unique_indices]).sum(axis=0)
    design = np.column_stack(
        [features[unique_indices] - means, np.ones(len(unique_indices))]
    )

    is_penalised = np.append(np.ones_like(means), 0)[:, None]
    step_size = 1 / (
        np.linalg.eigvalsh(design.T @ (sample_weights * design))[-1] / 2 + ridge
    )
    weights = lookahead = np.zeros((design.shape[1], targets.shape[1]))
    for step in range(steps):
        odds = np.exp(np.minimum(design @ lookahead, 500))
        errors = odds / (1 + odds.sum(axis=1, keepdims=True)) - targets
        updated = lookahead - step_size * (
            design.T @ (sample_weights * errors) + ridge * is_penalised * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso * is_penalised, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights[-1] - means @ weights[:-1], weights[:-1]
