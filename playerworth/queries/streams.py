"""Queries that run a streaming job over the files in the data directory and return its final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.functions.features import pack_numeric_features
from playerworth.plans.cohorts import import_cohorts
from playerworth.queries.settings import FIRST_LOGGED_WEEK, LOGGED_DATES
from playerworth.schemas import COHORT_UPDATES_SCHEMA
from playerworth.session import new_scratch_dir
from playerworth.sources.tables import DataPaths, read_table
from playerworth.streaming import activity, revenue, upserts
from playerworth.streaming.base import Feed
from playerworth.streaming.churn import ChurnAlerts
from playerworth.streaming.replay import replay_batches


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's daily online time, logins, matches, quests and spending from the event stream."""
    return activity.start_daily_metrics(
        spark, Feed(DataPaths(data_dir).events), _output(spark)
    ).result()


def stream_match_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair match start and end events from the event stream, allowing up to three days of lateness."""
    return activity.start_match_durations(
        spark, Feed(DataPaths(data_dir).events), _output(spark)
    ).result()


def stream_revenue_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's cumulative revenue at horizons of 7 to 180 days from the payment stream."""
    paths = DataPaths(data_dir)
    stream = revenue.start_revenue_horizons(
        spark, Feed(paths.events), paths.users, _output(spark), LOGGED_DATES.start
    )
    return stream.result()


def stream_cohort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's ratio-based forecast of 180-day revenue from the payment stream."""
    paths = DataPaths(data_dir)
    stream = revenue.start_cohort_forecast(
        spark,
        Feed(paths.events),
        paths.users,
        paths.cohorts,
        _output(spark),
        FIRST_LOGGED_WEEK,
    )
    return stream.result()


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all events and return churn alerts for established players who were inactive for five days."""
    paths = DataPaths(data_dir)
    alerts = ChurnAlerts(spark, paths.users, _output(spark), last_day=LOGGED_DATES.end)
    alerts.start(Feed(paths.events)).wait()
    alerts.declare_complete(LOGGED_DATES.end)
    return alerts.current()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of input files and return the latest prediction per event ID."""
    stream = upserts.start_scoring(
        spark, Feed(DataPaths(data_dir).scoring_lines), data_dir, _output(spark)
    )
    return stream.result().drop("register_date_utc8")


def stream_cohort_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay cohort updates in three interleaved batches and upsert them into a copy of the cohort table."""
    paths = DataPaths(data_dir)
    output = _output(spark)
    import_cohorts(spark, paths.cohorts, f"{output}/table")
    updates = read_table(spark, paths.cohort_updates, COHORT_UPDATES_SCHEMA)
    for landing_dir in replay_batches(
        updates, F.expr("pmod(unix_date(batch_date), 3)")
    ):
        stream = upserts.start_cohort_updates(spark, Feed(landing_dir), output)
        stream.wait()
    return pack_numeric_features(stream.table.read())


def _output(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "stream")
