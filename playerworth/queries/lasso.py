"""Queries that fit, tune and validate the Lasso revenue model on the current training window."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.models import lasso
from playerworth.models.lasso import DEFAULT_ALPHA
from playerworth.models.linear import coefficient_table
from playerworth.models.scores import Validation
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.folds import NUM_FOLDS
from playerworth.operators.samples import (
    get_training_rows_by_horizon,
    training_matrix,
    get_training_rows,
)
from playerworth.plans.training import (
    SUMMARY_SCHEMA,
    get_selected_features,
    train_revenue_model,
    read_training_summary,
)
from playerworth.queries.inputs import load_cohorts
from playerworth.queries.settings import RUN_DATE, TRAINING_WINDOW
from playerworth.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    columns,
    double_types,
    column_types,
)
from playerworth.session import create_local_df, new_scratch_dir
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.reports import write_report
from playerworth.sources.tables import DataPaths


def revenue_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly training job and return the published model's terms with the training summary."""
    registry = ModelRegistry(spark, new_scratch_dir(spark, "models"))
    version_number = train_revenue_model(
        spark, DataPaths(data_dir).cohorts, registry.path, RUN_DATE
    )
    summary = read_training_summary(registry, version_number).first()
    rows = [
        (*term, *summary)
        for term in registry.version(version_number).model.terms().items()
    ]
    return create_local_df(
        spark,
        rows,
        columns(feature=STRING, coefficient=DOUBLE, **column_types(SUMMARY_SCHEMA)),
    )


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lasso coefficients at the default alpha, and write those of the selected features as CSV."""
    coefficients = coefficient_table(
        spark,
        lasso.fit_lasso(_build_training_matrix(spark, data_dir), DEFAULT_ALPHA).model,
    )
    write_report(
        get_selected_features(coefficients),
        new_scratch_dir(spark, "coefficients"),
        ["position"],
    )
    return coefficients


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lasso regularization path: fit and sparsity at each alpha in the grid."""
    return lasso.lasso_path(_build_training_matrix(spark, data_dir))


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation MSE of every alpha in each of 50 repeats, along with the best alpha overall."""
    search = lasso.search_alpha(_build_training_matrix(spark, data_dir))
    chosen_steps = {repeat: search.chosen_step(repeat) for repeat in search.cv_mse}
    best_alpha = search.best_alpha
    rows = [
        (repeat, step, alpha, mse, step == chosen_steps[repeat], best_alpha)
        for repeat, errors in search.cv_mse.items()
        for step, (alpha, mse) in enumerate(zip(search.alphas, errors))
    ]
    schema = columns(
        repeat=INT,
        step=INT,
        alpha=DOUBLE,
        cv_mse=DOUBLE,
        chosen=BOOLEAN,
        best_alpha=DOUBLE,
    )
    return create_local_df(spark, rows, schema)


def lasso_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold Lasso prediction for each training account."""
    predictions = lasso.predict_out_of_fold(
        _build_training_matrix(spark, data_dir), DEFAULT_ALPHA
    )
    return predictions.select("account_id", "fold", "label", "prediction")


def lasso_cv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage error of the total, account-level RMSE and absolute bias, per fold and on average."""
    return _compute_fold_errors(
        spark,
        lasso.fit_lasso(
            _build_training_matrix(spark, data_dir), DEFAULT_ALPHA, NUM_FOLDS
        ).validation,
    )


def lasso_leak_free_cv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `lasso_cv_errors` metrics, fitting encoders without the held-out fold to avoid target leakage."""
    training_rows = get_training_rows(load_cohorts(spark, data_dir), TRAINING_WINDOW)
    return _compute_fold_errors(
        spark, lasso.validate_with_fold_encoders(training_rows, DEFAULT_ALPHA)
    )


def horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one Lasso per revenue horizon, each with its own category encodings, and return the model terms."""
    training_rows = get_training_rows_by_horizon(
        load_cohorts(spark, data_dir), TRAINING_WINDOW
    )
    encoders = CategoryEncoders.fit(training_rows, "horizon")
    terms = [
        (horizon, *term, encoders.priors[horizon])
        for horizon, fit in lasso.fit_lassos(
            encoders.training_matrix(training_rows), "horizon", DEFAULT_ALPHA
        ).items()
        for term in fit.model.terms().items()
    ]
    return create_local_df(
        spark,
        terms,
        columns(horizon=INT, feature=STRING, coefficient=DOUBLE, label_mean=DOUBLE),
    )


def _build_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix, _ = training_matrix(load_cohorts(spark, data_dir), TRAINING_WINDOW)
    return matrix


def _compute_fold_errors(spark: SparkSession, validation: Validation) -> DataFrame:
    cv_metrics = (validation.mape, validation.rmse, validation.mean_error)
    rows = [
        (
            fold,
            score.accounts,
            score.true_total,
            score.pred_total,
            score.total_ape,
            score.rmse,
            abs(score.bias),
            *cv_metrics,
        )
        for fold, score in sorted(validation.folds.items())
    ]
    metric_columns = (
        "true_total",
        "pred_total",
        "total_ape",
        "rmse",
        "mean_error",
        "cv_mape",
        "cv_rmse",
        "cv_ae",
    )
    return create_local_df(
        spark, rows, columns(fold=INT, accounts=LONG, **double_types(metric_columns))
    )
