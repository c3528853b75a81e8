"""Keeping one table of all daily metrics current while events arrive late."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.functions.calendar import timestamp_ntz_literal, game_day
from playerworth.operators import daily
from playerworth.operators.joins import apply_bloom_filter
from playerworth.operators.scans import (
    collect_epoch_days,
    filter_events_by_epoch_days,
    filter_events_received_since,
)
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import INT, columns, column_types
from playerworth.session import materialize
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable
from playerworth.sources.tables import read_events

logger = logging.getLogger(__name__)

DAILY_LAYOUT = TableLayout(
    columns(**column_types(daily.daily_schema(daily.DAILY_METRICS)), last_run=INT),
    daily.DAY_KEYS,
    "real_date",
    PartitionPeriod.DAY,
)


def refresh_daily_metrics(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    received_before: datetime | None = None,
    rules: GameRules = DEFAULT_RULES,
) -> StoredTable:
    """Recompute and upsert the account-days with events received since the last run.

    Each affected day is recomputed from all its events, so a match counts even if its start and end arrive in
    different runs. `last_run` is the number of the run that last wrote the row. The log must be complete
    up to `received_before`. If it is omitted, all rows are loaded and the next run rechecks the latest
    row's minute, since more events may still arrive with that timestamp.
    """
    table = StoredTable(spark, table_path, DAILY_LAYOUT)
    events = recent_events = read_events(spark, events_path)
    run_number = table.progress.get("run", 0) + 1
    prev_watermark = _Watermark(datetime.min)
    if run_number > 1:
        prev_watermark = _Watermark(
            datetime.fromisoformat(table.progress["received_before"]),
            table.progress.get("last_rows"),
        )
        recent_events = filter_events_received_since(
            events, prev_watermark.last_instant
        )
    new_watermark = (
        _Watermark(received_before)
        if received_before
        else _get_high_watermark(recent_events)
    )
    has_late_rows = (
        prev_watermark.last_rows is not None
        and recent_events.filter(~prev_watermark.is_later).count()
        != prev_watermark.last_rows
    )
    if new_watermark.before < prev_watermark.before or (
        new_watermark.before == prev_watermark.before and not has_late_rows
    ):
        return table

    received_events = events.filter(~new_watermark.is_later)
    if run_number == 1:
        restated = daily.daily_metrics(received_events, rules)
    else:
        restated = _restate(
            received_events,
            recent_events.filter(
                ~new_watermark.is_later & (prev_watermark.is_later | has_late_rows)
            ),
            prev_watermark,
            rules,
        )
        restated = _drop_unchanged_rows(restated, table) if has_late_rows else restated
    progress = {
        "run": run_number,
        "received_before": new_watermark.before.isoformat(),
        "last_rows": new_watermark.last_rows,
    }
    table.upsert(restated.withColumn("last_run", F.lit(run_number)), progress=progress)
    logger.info(
        "run %d brought %s up to the events received before %s",
        run_number,
        table_path,
        new_watermark.before,
    )
    return table


@dataclass(frozen=True)
class _Watermark:
    """A run's exclusive `received_time` bound, plus the row count at its last timestamp if more rows may arrive."""

    before: datetime
    last_rows: int | None = None

    @property
    def last_instant(self) -> datetime:
        return self.before - timedelta.resolution

    @property
    def is_later(self) -> Column:
        return F.col("received_time") >= timestamp_ntz_literal(self.before)


def _get_high_watermark(events: DataFrame) -> _Watermark:
    latest = (
        events.groupBy("received_time").count().orderBy(F.desc("received_time")).first()
    )
    return (
        _Watermark(latest[0] + timedelta.resolution, latest[1])
        if latest and latest[0]
        else _Watermark(datetime.min)
    )


def _restate(
    received_events: DataFrame,
    incremental_events: DataFrame,
    prev_watermark: _Watermark,
    rules: GameRules,
) -> DataFrame:
    """Recompute the account-days in `incremental_events`; `is_new` flags those with an event past the watermark."""
    affected_keys = materialize(
        daily.group_by_account_day(incremental_events, rules).agg(
            F.bool_or(prev_watermark.is_later).alias("is_new")
        )
    )
    affected_day_events = filter_events_by_epoch_days(
        received_events, collect_epoch_days(affected_keys), rules
    ).withColumn("real_date", game_day("event_time", rules))
    candidates = apply_bloom_filter(
        affected_day_events, affected_keys, daily.DAY_KEYS
    ).drop("real_date")
    return daily.daily_metrics(candidates, rules).join(
        affected_keys, list(daily.DAY_KEYS)
    )


def _drop_unchanged_rows(restated: DataFrame, table: StoredTable) -> DataFrame:
    """Drop rows that are not flagged `is_new` and match the stored metrics, preserving their `last_run`."""
    restated = materialize(restated)
    metrics_struct = F.struct(
        *(F.round(metric, 9).alias(metric) for metric in daily.DAILY_METRICS)
    ).alias("values")
    stored_rows = table.read_partitions(
        table.partitions_of(restated.filter("NOT is_new"))
    )
    stored_metrics = stored_rows.select(
        *daily.DAY_KEYS, metrics_struct, F.lit(False).alias("is_new")
    )
    return restated.select("*", metrics_struct).join(
        stored_metrics, stored_metrics.columns, "left_anti"
    )
