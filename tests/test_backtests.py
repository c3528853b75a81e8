"""Tests for walk-forward backtests and model comparison."""

import json
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from playerworth.operators.folds import assign_contiguous_folds
from playerworth.plans.horizons import forecast_horizons
from playerworth.queries.forecasts import horizon_revenue_forecast
from playerworth.queries.settings import TEST_DATES
from playerworth.schemas import CATEGORY_FEATURES, COHORTS_SCHEMA, FEATURES
from tests.rows import make_cohort, values, write_parquet


def _read_report(report_dir) -> pd.DataFrame:
    (csv_path,) = report_dir.glob("*.csv")
    return pd.read_csv(csv_path)


@pytest.fixture
def one_month_dir(tmp_path) -> str:
    """Create a data directory with 60 training accounts (revenue 0 to 59) and one test account."""
    train_rows = [
        make_cohort(str(i), date(2021, 10, 5), revenue_180=float(i)) for i in range(60)
    ]
    write_parquet(
        tmp_path / "game_info.parquet",
        [*train_rows, make_cohort("tested", date(2022, 8, 2))],
        COHORTS_SCHEMA,
    )
    return str(tmp_path)


def test_horizon_without_revenue_column_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="no revenue column for 30 days"):
        forecast_horizons(
            spark,
            "none",
            str(tmp_path),
            str(tmp_path),
            [60, 30],
            TEST_DATES,
            TEST_DATES.end,
        )
    assert not list(tmp_path.iterdir())


def test_horizon_forecast_is_null_without_training_rows(spark, tmp_path):
    write_parquet(
        tmp_path / "game_info.parquet",
        [make_cohort("1", date(2023, 1, 3), revenue_90=4.0)],
        COHORTS_SCHEMA,
    )
    report = horizon_revenue_forecast(spark, str(tmp_path))
    assert values(
        report, "horizon", "train_rows", "revenue_so_far", "pred_test_revenue"
    ) == [(horizon, 0, 4 * (horizon == 90), None) for horizon in (60, 90, 120, 180)]
