"""Select training and test samples from the cohort table for each monthly model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import REVENUE_DAYS, BacktestCalendar, DateRange, serving_month
from playerworth.functions.calendar import week_start, in_date_range, year_month
from playerworth.functions.columns import fill_zero
from playerworth.operators.encoding import CategoryEncoders
from playerworth.schemas import (
    HORIZONS,
    LABELS,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    label_for_horizon,
)

MODEL_MONTH = "model_month"


def prepare_samples(
    cohorts: DataFrame, *extra_exprs: str, horizon: int = REVENUE_DAYS
) -> DataFrame:
    """Select the profile columns, a `numeric_features` array and the horizon's revenue as `label`.

    Missing numeric values are filled with 0. `pay_amount_7days` is also kept as a column for reporting, and
    `extra_exprs` adds SQL expressions. The array excludes the revenue label columns to prevent target leakage.
    """
    return cohorts.selectExpr(
        *extra_exprs,
        *PROFILE_COLUMNS,
        f"transform(array({', '.join(NUMERIC_FEATURES)}), value -> {fill_zero('value')}) AS numeric_features",
        f"{fill_zero('pay_amount_7days')} AS pay_amount_7days",
        f"{fill_zero(label_for_horizon(horizon))} AS label",
    )


def get_training_rows(
    cohorts: DataFrame, window: DateRange, horizon: int = REVENUE_DAYS
) -> DataFrame:
    """Return samples for accounts registered in the training window, tagged with the model's serving month."""
    return prepare_samples(
        _filter_by_registration_date(cohorts, window),
        f"{serving_month(window)} AS {MODEL_MONTH}",
        horizon=horizon,
    )


def training_matrix(
    cohorts: DataFrame, window: DateRange, horizon: int = REVENUE_DAYS
) -> tuple[DataFrame, CategoryEncoders]:
    """Return `features` and `label` for accounts registered in the window, along with the fitted encoders."""
    samples = get_training_rows(cohorts, window, horizon)
    encoders = CategoryEncoders.fit(samples, MODEL_MONTH)
    return encoders.training_matrix(samples), encoders


def get_training_rows_by_horizon(cohorts: DataFrame, window: DateRange) -> DataFrame:
    """Return one row per `horizon` for each account registered in the window, labelled with that horizon's revenue."""
    label_entries = ", ".join(
        f"{horizon}, {fill_zero(label)}" for horizon, label in zip(HORIZONS, LABELS)
    )
    samples = prepare_samples(
        _filter_by_registration_date(cohorts, window), f"map({label_entries}) AS labels"
    ).drop("label")
    return samples.selectExpr("*", "explode(labels) AS (horizon, label)").drop("labels")


def get_backtest_training_rows(
    cohorts: DataFrame, calendar: BacktestCalendar
) -> DataFrame:
    """Return one row per account and model month whose training window contains the registration date."""
    month_exprs = [
        F.when(in_date_range("register_date", window), month)
        for month, window in calendar.windows.items()
    ]
    samples = prepare_samples(
        cohorts.filter(in_date_range("register_date", calendar.training_days)),
        horizon=calendar.horizon,
    )
    return samples.withColumn(MODEL_MONTH, F.explode(F.array(*month_exprs))).filter(
        f"{MODEL_MONTH} IS NOT NULL"
    )


def get_backtest_test_rows(cohorts: DataFrame, calendar: BacktestCalendar) -> DataFrame:
    """Return samples for accounts registered in the test weeks, with `week_start` and that week's model month."""
    return (
        prepare_samples(
            cohorts.filter(in_date_range("register_date", calendar.test_days)),
            horizon=calendar.horizon,
        )
        .withColumn("week_start", week_start("register_date"))
        .withColumn(MODEL_MONTH, year_month("week_start"))
    )


def _filter_by_registration_date(cohorts: DataFrame, window: DateRange) -> DataFrame:
    return cohorts.filter(in_date_range("register_date_utc8", window))
