"""Prediction error metrics for a single set of accounts and across cross-validation folds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame

from playerworth.functions.columns import to_aliased_columns


@dataclass(frozen=True)
class Score:
    """Aggregates over a non-empty set of accounts, used to derive all reported error metrics."""

    accounts: int
    true_total: float
    pred_total: float
    mse: float

    @property
    def bias(self) -> float:
        """The mean prediction minus the mean label."""
        return (self.pred_total - self.true_total) / self.accounts

    @property
    def rmse(self) -> float:
        """The account-level root mean squared error."""
        return math.sqrt(self.mse)

    @property
    def total_ape(self) -> float | None:
        """The absolute percentage error of the predicted total, which drives marketing decisions."""
        if self.true_total == 0:
            return None
        return round(100 * abs(self.pred_total - self.true_total) / self.true_total, 4)

    def shifted(self, offset: float) -> Score:
        """Return the score after adding `offset` to every prediction."""
        mse = max(0.0, self.mse + offset * (2 * self.bias + offset))
        return Score(
            self.accounts,
            self.true_total,
            self.pred_total + offset * self.accounts,
            mse,
        )


@dataclass(frozen=True)
class Validation:
    """Scores of the held-out folds, weighted equally. All means are None if there are no folds."""

    folds: Mapping[int, Score]

    @property
    def mse(self) -> float | None:
        """The mean squared error averaged across folds, used as the tuning objective."""
        return _mean(score.mse for score in self.folds.values())

    @property
    def mape(self) -> float | None:
        """The mean absolute percentage error of the fold totals."""
        return _mean((score.total_ape for score in self.folds.values()), digits=2)

    @property
    def rmse(self) -> float | None:
        """The root mean squared error averaged across folds."""
        return _mean((score.rmse for score in self.folds.values()), digits=2)

    @property
    def mean_error(self) -> float | None:
        """The absolute error in mean revenue per account, averaged across folds."""
        return _mean((abs(score.bias) for score in self.folds.values()), digits=2)


def scores_by(predictions_df: DataFrame, group_col: Column | str) -> dict[Any, Score]:
    """Evaluate `prediction` against `label` for each value of the low-cardinality `group_col`."""
    agg_exprs = {
        "accounts": "count(*)",
        "true_total": "sum(label)",
        "pred_total": "sum(prediction)",
        "mse": "avg(pow(prediction - label, 2))",
    }
    return {
        key: Score(*values)
        for key, *values in predictions_df.groupBy(group_col)
        .agg(*to_aliased_columns(agg_exprs))
        .collect()
    }


def _mean(values: Iterable[float | None], digits: int | None = None) -> float | None:
    non_null_values = [value for value in values if value is not None]
    if not non_null_values:
        return None
    return (
        fmean(non_null_values)
        if digits is None
        else round(fmean(non_null_values), digits)
    )
