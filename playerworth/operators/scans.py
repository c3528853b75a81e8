"""Event log filters that support partition pruning and Parquet predicate pushdown."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import (
    timestamp_ntz_literal,
    day_start,
    game_day,
    in_date_range,
)
from playerworth.rules import DEFAULT_RULES, GameRules

# Spark cannot push TIMESTAMP_NTZ predicates down to Parquet, so a stored event log adds two date columns:
# the game day (the partition column) and the calendar day the event was received.
LOG_DAY = "log_day"
RECEIVED_DAY = "received_day"
# The log may have been partitioned with a different hour offset than the reader uses.
_LOG_DAY_MARGIN = 2


def filter_events_by_date_range(
    events: DataFrame, date_range: DateRange, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Filter events to a range of game days, pruning partitions when reading a stored event log."""
    if LOG_DAY in events.columns:
        events = events.filter(
            in_date_range(LOG_DAY, date_range.widened(_LOG_DAY_MARGIN, _LOG_DAY_MARGIN))
        )
    start = day_start(date_range.start, rules)
    stop = day_start(date_range.end + timedelta(1), rules)
    event_time = F.col("event_time")
    return events.filter(
        (event_time >= timestamp_ntz_literal(start))
        & (event_time < timestamp_ntz_literal(stop))
    )


def filter_events_received_since(events: DataFrame, start_time: datetime) -> DataFrame:
    """Filter to events received at or after `start_time`, skipping earlier loads of a stored event log."""
    if RECEIVED_DAY in events.columns:
        events = events.filter(f"{RECEIVED_DAY} >= DATE '{start_time.date()}'")
    return events.filter(F.col("received_time") >= timestamp_ntz_literal(start_time))


def collect_epoch_days(df: DataFrame, date_col: str = "real_date") -> set[int]:
    """Collect a column's distinct dates as Unix epoch days, which can represent any date a device reports."""
    return {
        epoch_day
        for (epoch_day,) in df.select(F.unix_date(date_col)).distinct().collect()
    }


def filter_events_by_epoch_days(
    events: DataFrame, epoch_days: Collection[int], rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Filter events to a possibly non-contiguous set of game days, as returned by `collect_epoch_days`."""
    if LOG_DAY in events.columns:
        partition_days = {
            day + offset
            for day in epoch_days
            for offset in range(-_LOG_DAY_MARGIN, _LOG_DAY_MARGIN + 1)
        }
        events = events.filter(
            f"unix_date({LOG_DAY}) IN ({_to_sql_list(partition_days)})"
        )
    with_epoch_day = events.withColumn(
        "day_number", F.unix_date(game_day("event_time", rules))
    )
    return with_epoch_day.filter(f"day_number IN ({_to_sql_list(epoch_days)})").drop(
        "day_number"
    )


def _to_sql_list(values: Collection[int]) -> str:
    return ", ".join(map(str, sorted(values))) or "NULL"
