"""L1-regularised (lasso) logistic regression for a bounded sample (Friedman, Hastie and Tibshirani, 2010).

Each Newton step builds a quadratic approximation of the loss and minimises it, plus the penalty, by
coordinate descent. Among redundant features, the first gets the weight and the others stay at zero.
"""

import numpy as np

_MAX_STEPS = 50
_MAX_SWEEPS = 100
_STEP_SCALES = (1, 0.5, 0.1, 0.01, 0)


def fit_lasso(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    tolerance: float = 1e-6,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Each row of ``features`` represents ``counts`` examples with the same label, 0 or 1. The intercept is
    not penalised. The fit converges once no KKT optimality condition is violated by more than ``tolerance``.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    sample_weights = counts / counts.sum()
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (sample_weights * (probabilities - labels)) @ design_matrix
        kkt_violations = np.where(
            weights == 0,
            np.abs(gradient) - penalties,
            np.abs(gradient + penalties * np.sign(weights)),
        )
        if kkt_violations.max() <= tolerance:
            break
        active = np.flatnonzero((weights != 0) | (kkt_violations > 0))
        active_features = design_matrix[:, active]
        hessian = (
            active_features.T
            * (sample_weights * np.maximum(probabilities * (1 - probabilities), 1e-6))
        ) @ active_features
        step = np.zeros(len(weights))
        step[active] = (
            _run_coordinate_descent(
                weights[active], gradient[active], hessian, penalties[active], tolerance
            )
            - weights[active]
        )
        weights = min((weights + scale * step for scale in _STEP_SCALES), key=loss)
    return float(weights[0]), weights[1:]


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by cyclic coordinate descent with soft thresholding."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for i, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), penalties.tolist())
        ):
            rho = curvature * weights[i] - gradient[i]
            new_weight = (
                np.copysign(abs(rho) - penalty, rho) / curvature
                if abs(rho) > penalty + 1e-12
                else 0.0
            )
            if delta := new_weight - weights[i]:
                gradient += delta * hessian[i]
                weights[i], max_change = new_weight, max(
                    max_change, curvature * abs(delta)
                )
        if max_change <= tolerance / 10:
            break
    return weights
