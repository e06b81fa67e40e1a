"""Linear SVM training and probability calibration on a bounded sample."""

import numpy as np

from seatwright.llm.quality.indicators import NUM_FEATURES, IndicatorFeatures

MAX_EPOCHS = 50
GRADIENT_TOLERANCE = 0.05


def fit_linear_svm(
    examples: IndicatorFeatures,
    values: np.ndarray,
    targets: np.ndarray,
    train_rows: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM's weights and bias on ``train_rows`` by dual coordinate descent.

    This follows Hsieh et al. (2008): each step solves for one example's dual variable, between 0
    and ``cost``, and updates only the weights of that example's features.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(targets))
    hessian_diag = examples.sums(values**2) + 1
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(train_rows):
            row_slice = slice(examples.offsets[row], examples.offsets[row + 1])
            features = examples.features[row_slice]
            row_values = values[row_slice]
            gradient = (
                targets[row] * ((weights.take(features) * row_values).sum() + bias) - 1
            )
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (dual - duals[row]) * targets[row]:
                weights[features] += step * row_values
                bias += step
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < GRADIENT_TOLERANCE:
            break
    return weights, bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_calibration(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds by Platt scaling (Platt, 1999).

    Targets are smoothed away from 0 and 1 so that separable classes don't give infinite odds.
    """
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (np.logaddexp(0, logits) - targets * logits).sum()

    coefficients = np.zeros(2)
    for _ in range(MAX_EPOCHS):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (targets - probs))
        coefficients = min(
            (coefficients + newton_step / 2**k for k in range(8)), key=loss
        )
    return tuple(coefficients)
