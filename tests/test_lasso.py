"""Tests for the Lasso jobs against optimality conditions and brute-force results."""

from datetime import date

import numpy as np
import pytest

from playerworth.models.lasso import AlphaSearch
from playerworth.models.linear import INTERCEPT
from playerworth.models.scores import Validation, scores_by
from playerworth.queries.preparation import shuffled_folds
from playerworth.schemas import DOUBLE, FEATURES, INT, columns
from tests.brute_force import duality_gap, load_training_arrays
from tests.rows import create_df


def _assert_optimal(
    coefficients: dict[str, float], data_dir: str, alpha: float
) -> None:
    _, features, labels = load_training_arrays(data_dir)
    weights = np.array([coefficients[name] for name in FEATURES])
    assert duality_gap(features, labels, alpha, weights) < 1e-6 * labels.var()
    assert coefficients[INTERCEPT] == pytest.approx(
        np.mean(labels - features @ weights), abs=1e-6
    )
    assert not weights[np.ptp(features, axis=0) == 0].any()


def test_validation_uses_fold_totals_and_unweighted_mean(spark):
    rows = [(0, 0, 5), (0, 10, 5), (1, 10, 12), (1, 30, 32)]
    schema = columns(fold=INT, label=DOUBLE, prediction=DOUBLE)
    metrics = Validation(
        scores_by(
            create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema),
            "fold",
        )
    )
    assert (metrics.mape, metrics.rmse, metrics.mse, metrics.mean_error) == (
        5,
        3.5,
        14.5,
        1,
    )
    assert metrics.folds[1].shifted(-2).mse == 0


def test_alpha_search_prefers_larger_alpha_on_ties_and_averages_selections():
    assert AlphaSearch([1, 2, 8], {0: [5, 4, 4], 1: [3, 4, 5]}).best_alpha == 4.5
