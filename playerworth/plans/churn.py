"""Churn jobs: store behaviour snapshots, train the classifier and score churn risk."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.models.churn import ChurnClassifier, build_churn_examples
from playerworth.operators.accounts import account_profiles
from playerworth.operators.daily import daily_metrics
from playerworth.operators.ranking import number_rows
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.operators.snapshots import (
    SNAPSHOTS_SCHEMA,
    build_behaviour_snapshots,
    required_date_range,
)
from playerworth.plans.daily_metrics import DAILY_LAYOUT
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import DATE, DOUBLE, INT, STRING, columns
from playerworth.session import materialize
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable
from playerworth.sources.tables import read_events, read_users

SNAPSHOT_LAYOUT = TableLayout(
    SNAPSHOTS_SCHEMA, ("account_id", "date"), "date", PartitionPeriod.DAY
)
RISK_LAYOUT = TableLayout(
    columns(
        account_id=STRING,
        date=DATE,
        create_days=INT,
        lost=INT,
        probability=DOUBLE,
        risk_rank=INT,
    ),
    ("account_id", "date"),
    "date",
    PartitionPeriod.DAY,
)


def compute_snapshots(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    dates: DateRange,
    rules: GameRules = DEFAULT_RULES,
    observed_through: date | None = None,
) -> DataFrame:
    """Compute snapshots for `dates`. If `observed_through` is set, labels not yet known by then are null.

    `events_path` may also point to a table maintained by `refresh_daily_metrics` with the same rules, which
    avoids rescanning the same four weeks of events on every daily run.
    """
    input_range = required_date_range(dates, rules)
    profiles = account_profiles(read_users(spark, users_path), rules)
    if StoredTable.exists(spark, events_path):
        daily_df = StoredTable(spark, events_path, DAILY_LAYOUT).read(input_range)
    else:
        daily_df = daily_metrics(
            filter_events_by_date_range(
                read_events(spark, events_path), input_range, rules
            ),
            rules,
        )
    return build_behaviour_snapshots(daily_df, profiles, dates, rules, observed_through)


def store_snapshots(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    table_path: str,
    start: date,
    end: date,
    hour_offset: int = DEFAULT_RULES.hour_offset,
    observed_through: date | None = None,
) -> StoredTable:
    """Write the 260-column snapshots to a date-partitioned table, overwriting only `start` through `end`."""
    dates = DateRange(start, end)
    rules = GameRules(hour_offset=hour_offset)
    snapshots = compute_snapshots(
        spark, events_path, users_path, dates, rules, observed_through
    )
    table = StoredTable(spark, table_path, SNAPSHOT_LAYOUT)
    table.replace(snapshots, dates)
    return table


def predict_churn(
    snapshots: DataFrame,
    trained_through: date,
    model_path: str,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Train and save a classifier on snapshots through `trained_through`, then score later snapshots.

    Scoring starts only once the last training label is known, so the train and test label windows do not overlap.
    """
    spark = snapshots.sparkSession
    examples = materialize(build_churn_examples(snapshots))
    ChurnClassifier.fit(examples.filter(f"date <= DATE '{trained_through}'")).save(
        spark, model_path
    )
    test_examples = examples.filter(
        f"date > date_add(DATE '{trained_through}', {rules.absence_days})"
    )
    return (
        ChurnClassifier.load(spark, model_path)
        .predict(test_examples)
        .drop("create_days")
    )


def train_churn_model(snapshots: DataFrame, model_path: str) -> None:
    """Train a classifier on the labelled snapshots and save it with its feature list."""
    ChurnClassifier.fit(materialize(build_churn_examples(snapshots))).save(
        snapshots.sparkSession, model_path
    )


def score_churn_risk(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    model_path: str,
    table_path: str,
    scoring_dates: date | DateRange,
    observed_through: date | None = None,
    rules: GameRules = DEFAULT_RULES,
) -> StoredTable:
    """Score eligible players for a date or date range with the saved model, and store their ranked churn risk.

    The model is not retrained, and a rerun overwrites only its own dates. `lost` is null if the outcome is not
    known by `observed_through`, the last fully logged day (by default, the day before the last scoring date).
    """
    model = ChurnClassifier.load(spark, model_path)
    dates = (
        scoring_dates
        if isinstance(scoring_dates, DateRange)
        else DateRange(scoring_dates, scoring_dates)
    )
    observed_through = observed_through or dates.end - timedelta(1)
    snapshots = compute_snapshots(
        spark, events_path, users_path, dates, rules, observed_through
    )
    scores = materialize(model.predict(build_churn_examples(snapshots, model.features)))
    ranked = number_rows(scores, ["date"], [F.desc("probability"), "account_id"])
    table = StoredTable(spark, table_path, RISK_LAYOUT)
    table.replace(ranked.withColumn("risk_rank", F.col("position").cast("int")), dates)
    return table
