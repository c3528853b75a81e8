"""Lasso jobs: aggregate per-fold moments (sufficient statistics) in one scan, then solve each split in its own task.

Fifty repeats of ten-fold cross-validation over a hundred alphas require 50,000 fits. Fitting from the
moments lets them share a single scan instead of rescanning the training data for each fit.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import add, attrgetter
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from playerworth.models.lasso_solver import errors, intercepts, lasso_weights
from playerworth.models.linear import LinearModel, predict_by
from playerworth.models.moments import Moments, fold_moments, merge_moments
from playerworth.models.scores import Score, Validation, scores_by
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.folds import (
    NUM_FOLDS,
    NUM_REPEATS,
    evaluation_fold,
    repeated_folds,
)
from playerworth.schemas import DOUBLE, FEATURES, INT, LONG, columns

# Regularization search grid: 100 log-spaced values from 0.0001 to 100.
ALPHAS = tuple(10 ** (-4 + 6 * step / 99) for step in range(100))
# Regularization strength used when no grid search is run.
DEFAULT_ALPHA = 0.012

Folds = dict[int, Moments]


@dataclass(frozen=True)
class LassoFit:
    """A model fitted on all rows, with its cross-validation models and scores."""

    model: LinearModel
    training: Score
    fold_models: Mapping[int, LinearModel]
    validation: Validation


@dataclass(frozen=True)
class AlphaSearch:
    """The cross-validated mean squared error of every alpha, for each repeat."""

    alphas: Sequence[float]
    cv_mse: Mapping[int, Sequence[float]]

    def chosen_step(self, repeat: int) -> int:
        """Return the index of a repeat's best alpha, breaking ties by the larger alpha (sparser model)."""
        return min(
            range(len(self.alphas)),
            key=lambda step: (self.cv_mse[repeat][step], -self.alphas[step]),
        )

    @property
    def best_alpha(self) -> float:
        """The best alpha averaged across repeats, which is more stable than that of a single repeat."""
        return fmean(self.alphas[self.chosen_step(repeat)] for repeat in self.cv_mse)


def fit_lassos(
    df: DataFrame, scope_col: str, alpha: float, folds: int = 1
) -> dict[int, LassoFit]:
    """Fit one Lasso model of `label` per value of `scope_col`, with cross-validation if `folds` > 1."""
    output_types = {
        "held_out": INT,
        "intercept": DOUBLE,
        "weights": ArrayType(DOUBLE),
        "accounts": LONG,
        "true_total": DOUBLE,
        "pred_total": DOUBLE,
        "mse": DOUBLE,
    }
    results_df = _solve_splits(
        df,
        scope_col,
        F.array(evaluation_fold(folds)),
        partial(_fit_split, alpha),
        output_types,
    )
    by_scope = attrgetter("scope")
    return {
        key: _assemble_fit(fits)
        for key, fits in groupby(sorted(results_df.collect(), key=by_scope), by_scope)
    }


def fit_lasso(df: DataFrame, alpha: float, folds: int = 1) -> LassoFit:
    """Fit a single Lasso model on all rows, with cross-validation if `folds` > 1."""
    fits = fit_lassos(_with_constant_scope(df), "scope", alpha, folds)
    if not fits:
        raise ValueError("there are no training rows")
    return fits[0]


def predict_out_of_fold(
    df: DataFrame, alpha: float, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add each row's `fold` and the `prediction` from the Lasso model fitted with that fold held out."""
    models = fit_lasso(df, alpha, folds).fold_models
    return predict_by(df.withColumn("fold", evaluation_fold(folds)), "fold", models)


def validate_with_fold_encoders(
    df: DataFrame, alpha: float, folds: int = NUM_FOLDS
) -> Validation:
    """Cross-validate on rows with unencoded categories, refitting the encoders for each fold.

    Fitting the encoders on all rows would leak the held-out labels and underestimate the error.
    """
    test_df = df.withColumn("held_out", evaluation_fold(folds))
    other_folds = F.expr(f"explode(array_remove(sequence(0, {folds - 1}), held_out))")
    train_df = test_df.withColumn("held_out", other_folds)
    encoders = CategoryEncoders.fit(train_df, "held_out")
    fits = fit_lassos(encoders.training_matrix(train_df), "held_out", alpha)
    predictions_df = predict_by(
        encoders.matrix(test_df),
        "held_out",
        {fold: fit.model for fold, fit in fits.items()},
    )
    return Validation(
        {
            fold: score
            for fold, score in scores_by(predictions_df, "held_out").items()
            if fold in fits
        }
    )


def lasso_path(df: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Compute the regularization path on all rows: training error and sparsity for each alpha."""
    output_types = {
        "step": INT,
        "alpha": DOUBLE,
        "train_mse": DOUBLE,
        "l1_norm": DOUBLE,
        "objective": DOUBLE,
        "feature_num": INT,
    }
    path_df = _solve_splits(
        _with_constant_scope(df),
        "scope",
        F.expr("array(0)"),
        partial(_compute_lasso_path, alphas),
        output_types,
    )
    return path_df.drop("scope", "split")


def search_alpha(
    df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    repeats: int = NUM_REPEATS,
    folds: int = NUM_FOLDS,
) -> AlphaSearch:
    """Cross-validate every alpha on each of `repeats` random splits."""
    validate = partial(_validate_alphas, alphas)
    splits = repeated_folds(repeats, folds)
    results_df = _solve_splits(
        _with_constant_scope(df),
        "scope",
        splits,
        validate,
        {"cv_mse": ArrayType(DOUBLE)},
    )
    cv_mse = dict(sorted((row.split, row.cv_mse) for row in results_df.collect()))
    if not cv_mse:
        raise ValueError("cross-validation needs training rows in at least two folds")
    return AlphaSearch(alphas, cv_mse)


def _with_constant_scope(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", F.lit(0))


def _solve_splits(
    df: DataFrame,
    scope_col: str,
    folds: Column,
    solve: Callable[[Folds], Iterator[tuple]],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Apply `solve` to the per-fold moments of each scope and split. It must yield rows matching `output_types`."""
    schema = columns(scope=LONG, split=LONG, **output_types)

    def solve_group(key: tuple[pa.Scalar, ...], partial_moments: pa.Table) -> pa.Table:
        by_fold = {
            fold: moments
            for (_, _, fold), moments in merge_moments(
                partial_moments.to_batches()
            ).items()
        }
        key_values = [scalar.as_py() for scalar in key]
        records = [
            dict(zip(schema.names, (*key_values, *row)))
            for row in solve(dict(sorted(by_fold.items())))
        ]
        return pa.Table.from_pylist(records, to_arrow_schema(schema))

    # Solving is CPU-bound, so distribute the splits evenly across cores rather than partitioning by data size.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    moments_df = fold_moments(df, scope_col, folds).withColumn(
        "split", F.expr("int(split)")
    )
    return (
        moments_df.repartitionById(num_partitions, "split")
        .groupBy("scope", "split")
        .applyInArrow(solve_group, schema)
    )


def _leave_one_fold_out(folds: Folds) -> Iterator[tuple[int, Moments, Moments]]:
    """Yield (held-out fold, training moments, test moments) for each fold."""
    if len(folds) > 1:
        for held_out, test_moments in folds.items():
            yield held_out, reduce(
                add, (moments for fold, moments in folds.items() if fold != held_out)
            ), test_moments


def _fit_split(alpha: float, folds: Folds) -> Iterator[tuple]:
    total_moments = reduce(add, folds.values())
    for held_out, train_moments, test_moments in [
        (None, total_moments, total_moments),
        *_leave_one_fold_out(folds),
    ]:
        weights = lasso_weights(train_moments, [alpha])
        (bias,), (mse,) = errors(train_moments, weights, test_moments)
        true_total = test_moments.mean[-1] * test_moments.count
        totals = (
            test_moments.count,
            true_total,
            true_total + bias * test_moments.count,
            mse,
        )
        yield held_out, intercepts(train_moments, weights)[0], weights[0], *totals


def _compute_lasso_path(alphas: Sequence[float], folds: Folds) -> Iterator[tuple]:
    total_moments = reduce(add, folds.values())
    weights = lasso_weights(total_moments, alphas)
    _, mses = errors(total_moments, weights, total_moments)
    for step, (alpha, mse, coefficients) in enumerate(zip(alphas, mses, weights)):
        l1_norm = np.abs(coefficients).sum()
        yield step, alpha, mse, l1_norm, mse / 2 + alpha * l1_norm, np.count_nonzero(
            coefficients
        )


def _validate_alphas(alphas: Sequence[float], folds: Folds) -> Iterator[tuple]:
    mses = [
        errors(train_moments, lasso_weights(train_moments, alphas), test_moments)[1]
        for _, train_moments, test_moments in _leave_one_fold_out(folds)
    ]
    if mses:
        yield (np.mean(mses, axis=0),)


def _assemble_fit(result_rows: Iterator[Row]) -> LassoFit:
    models, scores = {}, {}
    for row in result_rows:
        nonzero_weights = {
            name: weight for name, weight in zip(FEATURES, row.weights) if weight != 0
        }
        models[row.held_out] = LinearModel(row.intercept, nonzero_weights)
        scores[row.held_out] = Score(
            row.accounts, row.true_total, row.pred_total, row.mse
        )
    return LassoFit(models.pop(None), scores.pop(None), models, Validation(scores))
