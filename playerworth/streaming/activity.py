"""Streaming jobs for daily metrics and match durations."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.operators import daily, matches
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import (
    BOOLEAN,
    DATE,
    EVENTS_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
)
from playerworth.session import materialize
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable
from playerworth.streaming.base import (
    Feed,
    TableStream,
    append_batch,
    quarantine_batch,
    start_foreach_batch_stream,
)

LIVE_METRICS = (
    "online_time",
    "first_hour",
    "login_counts",
    *daily.MATCH_COUNTS,
    "quest",
    "diamond_consume",
)
LIVE_METRICS_LAYOUT = TableLayout(
    daily.daily_schema(LIVE_METRICS),
    daily.DAY_KEYS,
    "real_date",
    PartitionPeriod.WEEK,
    fold=daily.combine_days,
)

MAX_DELAY_HOURS = 72
MATCHES_LAYOUT = TableLayout(
    columns(
        account_id=STRING,
        mode=STRING,
        start_time=TIMESTAMP,
        real_date=DATE,
        end_time=TIMESTAMP,
        game_time=LONG,
    ),
    ("account_id", "mode", "start_time"),
    "real_date",
    PartitionPeriod.WEEK,
    fold=matches.nearest_ends,
)
_MATCH_EVENTS_SCHEMA = columns(
    account_id=STRING, real_date=DATE, mode=STRING, instant=TIMESTAMP, is_start=BOOLEAN
)
_MATCH_EVENTS_LAYOUT = TableLayout(
    _MATCH_EVENTS_SCHEMA, (), "real_date", PartitionPeriod.DAY
)


def start_daily_metrics(
    spark: SparkSession, feed: Feed, output_dir: str, rules: GameRules = DEFAULT_RULES
) -> TableStream:
    """Start a stream that incrementally aggregates `LIVE_METRICS` for each account-day with an event."""
    table = StoredTable(spark, f"{output_dir}/table", LIVE_METRICS_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = daily.aggregate_days(batch_df, LIVE_METRICS, rules, any_event=True)
        append_batch(table, batch_id, daily_df)

    events_df = feed.rows(spark, EVENTS_SCHEMA).select(
        "account_id",
        "event_time",
        "event_name",
        "online_time",
        "diamond_consume_amount",
    )
    return start_foreach_batch_stream(events_df, feed, output_dir, table, process_batch)


def start_match_durations(
    spark: SparkSession, feed: Feed, output_dir: str, rules: GameRules = DEFAULT_RULES
) -> TableStream:
    """Start a stream that builds the matches table from start and end events, which may arrive out of order.

    A late end event may be closer to a start than the one already paired with it, so matches are recomputed
    for every account-day in the batch. Events not received within `MAX_DELAY_HOURS` are quarantined,
    which limits each batch's reprocessing to the last few days.
    """
    table = StoredTable(spark, f"{output_dir}/table", MATCHES_LAYOUT)
    state_table = StoredTable(spark, f"{output_dir}/state", _MATCH_EVENTS_LAYOUT)
    is_valid = (
        "account_id IS NOT NULL AND event_time IS NOT NULL AND event_time <= received_time"
        f" AND event_time >= received_time - INTERVAL {MAX_DELAY_HOURS} HOURS"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_batch(
            batch_df.filter(f"({is_valid}) IS NOT TRUE"), output_dir, batch_id
        )
        new_df = materialize(
            matches.extract_match_events(batch_df.filter(is_valid), rules)
        )
        append_batch(state_table, batch_id, new_df)
        append_batch(
            table,
            batch_id,
            (
                _get_affected_matches(state_table, new_df)
                if batch_id
                else matches.match_durations(new_df)
            ),
        )

    events_df = matches.match_events(feed.rows(spark, EVENTS_SCHEMA))
    stream_df = events_df.select(
        "account_id", "event_time", "event_name", "received_time"
    )
    return start_foreach_batch_stream(stream_df, feed, output_dir, table, process_batch)


def _get_affected_matches(state_table: StoredTable, new_df: DataFrame) -> DataFrame:
    """Pair all stored events of the affected account-days and return matches with a start or end in `new_df`."""
    state_df = state_table.read_partitions(state_table.partitions_of(new_df))
    events_df = materialize(
        state_df.join(
            new_df.select(*daily.DAY_KEYS).distinct(), list(daily.DAY_KEYS), "left_semi"
        )
    )
    exploded_df = matches.match_durations(events_df).selectExpr(
        "*", "explode(array(start_time, end_time)) AS instant"
    )
    return (
        exploded_df.join(new_df, ["account_id", "mode", "instant"], "left_semi")
        .drop("instant")
        .distinct()
    )
