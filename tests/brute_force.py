"""Simple, unoptimized NumPy reference implementation of Lasso regression."""

import numpy as np

from tests.comparing import run_reference_sql


def load_training_arrays(data_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the account IDs, features and labels of the training matrix computed by the reference SQL."""
    rows = run_reference_sql("training_matrix", data_dir).to_pylist()
    features = [
        [row["channel"], row["first_player"], row["country"], *row["numeric_features"]]
        for row in rows
    ]
    return (
        [row["account_id"] for row in rows],
        np.array(features),
        np.array([row["label"] for row in rows]),
    )


def fit_coordinate_descent(
    features: np.ndarray, labels: np.ndarray, alpha: float
) -> tuple[float, np.ndarray]:
    """Fit Lasso by cyclic coordinate descent on the full feature matrix and return the intercept and weights."""
    centred = (features - features.mean(axis=0)).T.copy()
    residual = labels - labels.mean()
    variances = (centred**2).mean(axis=1)
    weights = np.zeros(features.shape[1])
    for _ in range(5000):
        prev_residual = residual.copy()
        for j in np.flatnonzero(variances > 1e-20):
            rho = centred[j] @ residual / len(labels) + variances[j] * weights[j]
            new_weight = np.sign(rho) * max(abs(rho) - alpha, 0) / variances[j]
            residual -= centred[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(residual - prev_residual).max() < 1e-7:
            break
    return labels.mean() - features.mean(axis=0) @ weights, weights


def lasso_objective(
    features: np.ndarray, labels: np.ndarray, alpha: float, weights: np.ndarray
) -> float:
    return np.var(labels - features @ weights) / 2 + alpha * np.abs(weights).sum()


def duality_gap(
    features: np.ndarray, labels: np.ndarray, alpha: float, weights: np.ndarray
) -> float:
    """Return the duality gap, an upper bound on how far the objective at `weights` is above the minimum."""
    centred = features - features.mean(axis=0)
    target = labels - labels.mean()
    residual = target - centred @ weights
    dual_point = (
        residual * alpha / max(alpha, np.abs(centred.T @ residual).max() / len(labels))
    )
    dual_objective = np.mean(dual_point * target - dual_point**2 / 2)
    return lasso_objective(features, labels, alpha, weights) - dual_objective
