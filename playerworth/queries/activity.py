"""Queries for accounts, the event log and daily player activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playerworth.operators import accounts, daily, matches, monitoring
from playerworth.plans.daily_metrics import refresh_daily_metrics
from playerworth.queries.inputs import load_events, load_users
from playerworth.session import new_scratch_dir
from playerworth.sources.event_log import EventLog
from playerworth.sources.tables import DataPaths

FIRST_LOAD_RECEIVED_BEFORE = datetime(2023, 7, 1, 8)


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each real account, with its creation dates and channel flag."""
    return accounts.account_profiles(load_users(spark, data_dir))


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw events, write them partitioned by game day, and return stored and quarantined counts."""
    event_log = EventLog(spark, new_scratch_dir(spark, "event-log"))
    event_log.load(DataPaths(data_dir).events)
    return event_log.summary()


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capped online time, first login hour, login flag and levels per player and game day."""
    return daily.compute_session_metrics(load_events(spark, data_dir))


def daily_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in matches, time between starts and completed matches per player, game day and mode."""
    return daily.compute_match_metrics(load_events(spark, data_dir))


def daily_economy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate talent usage, quests, rewarded ads and diamonds spent per player and game day."""
    return daily.compute_economy_metrics(load_events(spark, data_dir))


def daily_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ranked and unranked wins per player and game day."""
    return daily.compute_win_counts(load_events(spark, data_dir))


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of all daily metrics in two runs, the second restating what late events touch."""
    events_path = DataPaths(data_dir).events
    table_path = new_scratch_dir(spark, "daily-metrics")
    refresh_daily_metrics(spark, events_path, table_path, FIRST_LOAD_RECEIVED_BEFORE)
    return refresh_daily_metrics(spark, events_path, table_path).read()


def match_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's duration, from its start event to the next end event."""
    return matches.match_durations(
        matches.extract_match_events(load_events(spark, data_dir))
    )


def match_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive match starts per player and mode."""
    return matches.match_gaps(
        matches.extract_match_events(load_events(spark, data_dir))
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active players per day and over trailing 7-day and 21-day windows."""
    return monitoring.estimate_active_players(load_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly session length quantiles and report how many sessions exceed the cap."""
    return monitoring.compute_session_quantiles(load_events(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event arrival delays and the number of earlier days affected by late events."""
    return monitoring.compute_event_lateness(load_events(spark, data_dir))
