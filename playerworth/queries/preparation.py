"""Queries that preprocess cohort rows for modelling: encoding, scaling and fold assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.functions.calendar import in_date_range
from playerworth.operators import folds, monitoring, samples
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.samples import MODEL_MONTH
from playerworth.operators.scaling import TEST_DIGITS, MinMaxScaler
from playerworth.queries.inputs import load_cohorts
from playerworth.queries.settings import BACKTEST_CALENDAR, TRAINING_WINDOW
from playerworth.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from playerworth.session import new_scratch_dir


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric training matrix with target-encoded categories from the four latest mature months."""
    matrix, _ = samples.training_matrix(load_cohorts(spark, data_dir), TRAINING_WINDOW)
    category_exprs = [
        f"features[{index}] AS {name}" for index, name in enumerate(CATEGORY_FEATURES)
    ]
    numeric_expr = f"slice(features, {len(CATEGORY_FEATURES) + 1}, {len(NUMERIC_FEATURES)}) AS numeric_features"
    return matrix.selectExpr("account_id", *category_exprs, numeric_expr, "label")


def monthly_category_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category encoders for each backtest month."""
    training_rows = samples.get_backtest_training_rows(
        load_cohorts(spark, data_dir), BACKTEST_CALENDAR
    )
    encoders = CategoryEncoders.fit(training_rows, MODEL_MONTH)
    encoders.save(new_scratch_dir(spark, "encoders"))
    return encoders.table


def encoded_test_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test weeks with encoders fitted only on earlier cohorts, and count unseen categories."""
    cohorts = load_cohorts(spark, data_dir)
    encoders = CategoryEncoders.fit(
        samples.get_backtest_training_rows(cohorts, BACKTEST_CALENDAR), MODEL_MONTH
    )
    encoded = encoders.encode(
        samples.get_backtest_test_rows(cohorts, BACKTEST_CALENDAR)
    )
    return encoded.select(
        "account_id", "week_start", MODEL_MONTH, *CATEGORY_FEATURES, "unseen"
    )


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each backtest month's training and test rows with a min-max scaler fitted on its training rows."""
    cohorts = load_cohorts(spark, data_dir)
    training_rows = samples.get_backtest_training_rows(cohorts, BACKTEST_CALENDAR)
    scaler = MinMaxScaler.fit(training_rows, MODEL_MONTH, "numeric_features")

    def tag_split(role: str, scaled: DataFrame) -> DataFrame:
        return scaled.select(
            MODEL_MONTH, "account_id", F.lit(role).alias("role"), "numeric_features"
        )

    test_rows = samples.get_backtest_test_rows(cohorts, BACKTEST_CALENDAR)
    return tag_split("train", scaler.scale(training_rows)).union(
        tag_split("test", scaler.scale(test_rows, TEST_DIGITS))
    )


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training accounts to folds for 50 reproducible, shuffled 10-fold splits."""
    return folds.shuffled_folds(
        load_cohorts(spark, data_dir).filter(
            in_date_range("register_date_utc8", TRAINING_WINDOW)
        )
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backtest month's training accounts, ordered by account ID, into 10 folds of near-equal size."""
    training_rows = samples.get_backtest_training_rows(
        load_cohorts(spark, data_dir), BACKTEST_CALENDAR
    )
    return folds.assign_contiguous_folds(
        training_rows.select(MODEL_MONTH, "account_id"), MODEL_MONTH
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training window and each subsequent month."""
    return monitoring.compute_feature_drift(
        load_cohorts(spark, data_dir), TRAINING_WINDOW
    )
