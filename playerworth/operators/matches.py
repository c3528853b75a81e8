"""Pair each match start with the next end, or the next start, for the same player, mode and game day.

This is a forward as-of join implemented with a window: each day's starts and ends are sorted in descending
order, and a running minimum finds the next one. Shared or automated accounts can produce partitions too large
for one task. These are split into time buckets, each seeded with the next start and end and paired independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerworth.functions.calendar import game_day
from playerworth.functions.columns import to_aliased_columns
from playerworth.functions.events import (
    IS_ATTRIBUTABLE,
    MATCH_ENDS,
    MATCH_STARTS,
    MODES,
    event_name_in,
)
from playerworth.rules import DEFAULT_RULES, GameRules

# An account with more match events than this in one day is treated as skewed and split into time buckets.
MAX_DAY_EVENTS = 10_000
TIME_BUCKET_SECONDS = 5 * 60
# Above this many skewed accounts, treat all accounts as skewed instead of building an IN list.
MAX_LISTED_ACCOUNTS = 1_000

_DAY_MODE_KEYS = ("account_id", "real_date", "mode")
_LATER_ROWS_FRAME = (Window.unboundedPreceding, -1)


def match_events(events: DataFrame) -> DataFrame:
    """Filter to the start and end events of ranked and unranked matches."""
    return events.filter(event_name_in(*MATCH_STARTS, *MATCH_ENDS))


def extract_match_events(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the account, game day, `mode`, `instant` and `is_start` flag of each match event."""
    when_clauses = " ".join(
        f"WHEN {event_name_in(f'{mode}_start', f'{mode}_end')} THEN '{mode}'"
        for mode in MODES
    )
    attributable_events = match_events(events).filter(IS_ATTRIBUTABLE)
    return attributable_events.withColumn(
        "real_date", game_day("event_time", rules)
    ).selectExpr(
        "account_id",
        "real_date",
        f"CASE {when_clauses} END AS mode",
        "event_time AS instant",
        f"{event_name_in(*MATCH_STARTS)} AS is_start",
    )


def pair_match_starts(
    match_events_df: DataFrame, day_sizes: DataFrame | None = None
) -> DataFrame:
    """Pair each distinct start with the next end and next start on the same day, and the whole seconds until each.

    Pass precomputed `match_events` counts per account and day as `day_sizes` to avoid recounting them.
    """
    if day_sizes is None:
        day_sizes = match_events_df.groupBy("account_id", "real_date").agg(
            F.expr("count(*) AS match_events")
        )
    event_times = match_events_df.selectExpr(
        *_DAY_MODE_KEYS,
        "instant",
        "IF(is_start, instant, NULL) AS started",
        "IF(is_start, NULL, instant) AS ended",
    )
    is_skewed = _skewed_account_filter(day_sizes)
    if is_skewed is None:
        # Keep both modes of a day in one partition so the daily aggregation needs no second shuffle.
        event_times = event_times.repartition("account_id", "real_date")
        partition_keys = _DAY_MODE_KEYS
    else:
        bucketed = _bucket_by_time(event_times.filter(is_skewed))
        event_times = bucketed.unionByName(
            event_times.filter(~is_skewed), allowMissingColumns=True
        )
        partition_keys = (*_DAY_MODE_KEYS, "slice")

    # Starts sort first on ties, so a start's frame excludes simultaneous ends and duplicate starts can be detected.
    descending_order = (F.desc_nulls_first("instant"), F.desc_nulls_last("started"))
    lookahead_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*descending_order)
        .rowsBetween(*_LATER_ROWS_FRAME)
    )
    return (
        event_times.withColumns(
            {
                "end_time": F.min("ended").over(lookahead_window),
                "next_start_time": F.min("started").over(lookahead_window),
            }
        )
        .filter(
            "instant IS NOT NULL AND started IS NOT NULL AND next_start_time IS DISTINCT FROM instant"
        )
        .selectExpr(
            *_DAY_MODE_KEYS,
            "instant AS start_time",
            "end_time",
            "next_start_time",
            "CAST(end_time - instant AS BIGINT) AS game_time",
            "CAST(next_start_time - instant AS BIGINT) AS game_next_time",
        )
    )


def match_durations(match_events_df: DataFrame) -> DataFrame:
    """Return durations for starts with a strictly later end on the same day. Several starts may share one end."""
    completed_matches = pair_match_starts(match_events_df).filter(
        "end_time IS NOT NULL"
    )
    return completed_matches.select(
        "account_id", "mode", "start_time", "real_date", "end_time", "game_time"
    )


def nearest_ends(pairings: DataFrame) -> DataFrame:
    """Merge incremental `match_durations` results by earliest end, since new end events can only shorten a match."""
    min_cols = to_aliased_columns(
        {"end_time": "min(end_time)", "game_time": "min(game_time)"}
    )
    return pairings.groupBy("account_id", "mode", "start_time", "real_date").agg(
        *min_cols
    )


def match_gaps(match_events_df: DataFrame) -> DataFrame:
    """Return the gaps between consecutive starts on the same day. A gap includes the time spent playing."""
    starts_with_next = pair_match_starts(match_events_df.filter("is_start")).filter(
        "next_start_time IS NOT NULL"
    )
    return starts_with_next.select(
        "account_id",
        "mode",
        "start_time",
        "real_date",
        "next_start_time",
        "game_next_time",
    )


def compute_daily_match_seconds(
    match_events_df: DataFrame, day_sizes: DataFrame | None = None
) -> DataFrame:
    """Sum the seconds in matches and between starts, by mode, for each player and day with a match start."""
    agg_exprs = {
        f"{mode}_{measure}": f"sum(IF(mode = '{mode}', game_{measure}, NULL))"
        for measure in ("time", "next_time")
        for mode in MODES
    }
    return (
        pair_match_starts(match_events_df, day_sizes)
        .groupBy("account_id", "real_date")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _skewed_account_filter(day_sizes: DataFrame) -> Column | None:
    """Return a predicate matching at least the skewed accounts, or None if there are none."""
    skewed_accounts = (
        day_sizes.filter(f"match_events > {MAX_DAY_EVENTS}")
        .select("account_id")
        .distinct()
    )
    account_ids = [
        account_id for (account_id,) in skewed_accounts.take(MAX_LISTED_ACCOUNTS + 1)
    ]
    if not account_ids:
        return None
    return (
        F.col("account_id").isin(account_ids)
        if len(account_ids) <= MAX_LISTED_ACCOUNTS
        else F.lit(True)
    )


def _bucket_by_time(event_times: DataFrame) -> DataFrame:
    """Deduplicate rows, assign each a time bucket (`slice`), and add a sentinel row per bucket.

    The sentinel holds the first start and end after its bucket. Its `instant` is null, so it sorts as the latest row.
    """
    offset_seconds = "CAST(instant - CAST(real_date AS TIMESTAMP_NTZ) AS BIGINT)"
    bucketed = event_times.withColumn(
        "slice", F.expr(f"{offset_seconds} DIV {TIME_BUCKET_SECONDS}")
    )
    lookahead_window = (
        Window.partitionBy(*_DAY_MODE_KEYS)
        .orderBy(F.desc("slice"))
        .rowsBetween(*_LATER_ROWS_FRAME)
    )
    bucket_minimums = bucketed.groupBy(*_DAY_MODE_KEYS, "slice").agg(
        *to_aliased_columns({"started": "min(started)", "ended": "min(ended)"})
    )
    sentinel_rows = bucket_minimums.withColumns(
        {name: F.min(name).over(lookahead_window) for name in ("started", "ended")}
    )
    return bucketed.distinct().unionByName(sentinel_rows, allowMissingColumns=True)
