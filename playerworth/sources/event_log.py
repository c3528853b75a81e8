"""The validated event log, partitioned by game day."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import timestamp_ntz_literal, game_day
from playerworth.operators.scans import (
    LOG_DAY,
    RECEIVED_DAY,
    filter_events_by_date_range,
)
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import DATE, EVENTS_SCHEMA, STRING, columns, column_types
from playerworth.sources.arrivals import read_parquet_stream

_STATUS_SQL = """
    CASE
        WHEN account_id IS NULL THEN 'no_account'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN event_name IS NULL THEN 'no_name'
        ELSE 'ok'
    END
"""
_STORED_SCHEMA = columns(
    **column_types(EVENTS_SCHEMA),
    **{RECEIVED_DAY: DATE, "status": STRING, LOG_DAY: DATE},
)


class EventLog:
    """Event table with valid events partitioned by game day and quarantined events by rejection reason.

    Any job can read from its `path` instead of the raw events and prune partitions to scan only the days
    it needs.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: GameRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.path = path
        self.rules = rules

    def load(self, landing_path: str) -> None:
        """Incrementally ingest new files from `landing_path`.

        Spark's file source tracks processed files and its file sink commits batches atomically, so
        each row is written exactly once across reruns and restarts.
        """
        events = read_parquet_stream(
            self.spark, landing_path, EVENTS_SCHEMA
        ).withColumn("status", F.expr(_STATUS_SQL))
        log_day = F.when(F.expr("status = 'ok'"), game_day("event_time", self.rules))
        writer = (
            events.withColumns(
                {RECEIVED_DAY: F.expr("CAST(received_time AS DATE)"), LOG_DAY: log_day}
            )
            .hint("rebalance", "status", LOG_DAY)
            .writeStream.partitionBy("status", LOG_DAY)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(availableNow=True)
        )
        writer.start(self.path, format="parquet").awaitTermination()

    def scan(
        self, start: datetime, end: datetime, event_names: Collection[str] | None = None
    ) -> DataFrame:
        """Return valid events from `start` to `end` inclusive, optionally filtered by `event_names`."""
        date_range = DateRange(start.date(), end.date()).widened(1, 1)
        events = filter_events_by_date_range(
            self._rows().filter("status = 'ok'"), date_range, self.rules
        )
        if event_names is not None:
            events = events.filter(F.col("event_name").isin(list(event_names)))
        in_range = F.col("event_time").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        return events.filter(in_range).select(*EVENTS_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        """Return quarantined rows, with the rejection reason in `status`."""
        return (
            self._rows().filter("status != 'ok'").select(*EVENTS_SCHEMA.names, "status")
        )

    def summary(self) -> DataFrame:
        """Count events and distinct accounts by status, game day and event name across the entire log."""
        group_keys = ("status", "real_date", "event_name")
        events = self._rows().withColumn(
            "real_date", game_day("event_time", self.rules)
        )
        counts_by_account = events.groupBy(*group_keys, "account_id").count()
        return counts_by_account.groupBy(*group_keys).agg(
            F.sum("count").alias("events"), F.count("account_id").alias("accounts")
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path)
