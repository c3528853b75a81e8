"""Streaming churn alerts, emitted as days complete and retracted when late sessions invalidate them."""

from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import (
    in_dates,
    timestamp_ntz_literal,
    event_clock_now,
    game_day,
)
from playerworth.functions.events import IS_SESSION
from playerworth.operators import daily
from playerworth.operators.accounts import account_profiles
from playerworth.operators.churn import compute_churn_alerts
from playerworth.operators.merging import add_up, union_results
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import (
    DATE,
    DOUBLE,
    EVENTS_SCHEMA,
    INT,
    STRING,
    columns,
    column_types,
)
from playerworth.session import materialize
from playerworth.sources.stored_table import (
    TableLayout,
    PartitionPeriod,
    Progress,
    StoredTable,
)
from playerworth.sources.tables import read_users
from playerworth.streaming.base import (
    Feed,
    TableStream,
    append_batch,
    is_batch_applied,
    start_foreach_batch_stream,
)

ALERTS = columns(account_id=STRING, date=DATE, create_days=INT, last_minutes=DOUBLE)


def _aggregate_alert_changes(changes: DataFrame) -> DataFrame:
    """Sum `change` per alert (1 to emit, -1 to retract) and drop alerts that net to zero."""
    return add_up(changes, ALERTS.names).filter("change != 0")


ALERTS_LAYOUT = TableLayout(
    columns(**column_types(ALERTS), change=INT),
    tuple(ALERTS.names),
    "date",
    PartitionPeriod.WEEK,
    fold=_aggregate_alert_changes,
)
_SESSIONS_LAYOUT = TableLayout(
    daily.daily_schema(["online_time"]),
    daily.DAY_KEYS,
    "real_date",
    PartitionPeriod.WEEK,
    fold=daily.combine_days,
)


class ChurnAlerts:
    """Maintains the churn alerts table and its underlying state of online minutes per account-day.

    A game day is complete once a session is received on a later day, up to and including `last_day`.
    A `received_time` ahead of `clock` is invalid and does not mark any day complete. Accounts are loaded
    once at startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        users_path: str,
        output: str,
        last_day: date = date.max,
        rules: GameRules = DEFAULT_RULES,
        clock: Callable[[], datetime] = event_clock_now,
    ):
        self.table = StoredTable(spark, f"{output}/table", ALERTS_LAYOUT)
        self._sessions = StoredTable(spark, f"{output}/state", _SESSIONS_LAYOUT)
        self._profiles = materialize(
            account_profiles(read_users(spark, users_path), rules)
        )
        self._output = output
        self._last_day = last_day
        self._rules = rules
        self._clock = clock
        # Offsets from an alert's date to the days whose activity it depends on.
        self._reach = [
            timedelta(offset) for offset in range(-1, rules.absence_days + 1)
        ]

    def current(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self.table.read().drop("change")

    def start(self, feed: Feed) -> TableStream:
        """Start a stream that updates alerts from incoming session events."""
        sessions_df = feed.rows(self.table.spark, EVENTS_SCHEMA).filter(IS_SESSION)
        stream_df = sessions_df.select(
            "account_id", "event_time", "event_name", "received_time", "online_time"
        )
        return start_foreach_batch_stream(
            stream_df, feed, self._output, self.table, self._apply_batch
        )

    def declare_complete(self, day: date) -> None:
        """Mark all days through `day` complete and emit any due alerts. Do not call while a stream is running."""
        self._restate(None, day, {})

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.table, batch_id):
            return
        is_eligible = (
            f"datediff(real_date, create_date) + 1 >= {self._rules.established_days}"
        )
        daily_df = daily.compute_daily_online_time(batch_df, self._rules)
        new_df = materialize(
            daily_df.join(self._profiles, "account_id")
            .filter(is_eligible)
            .select(*daily_df.columns)
        )
        append_batch(self._sessions, batch_id, new_df)

        valid_df = batch_df.filter(
            F.col("received_time") <= timestamp_ntz_literal(self._clock())
        )
        latest_day = valid_df.agg(
            F.max(game_day("received_time", self._rules))
        ).first()[0]
        self._restate(
            new_df,
            latest_day and min(latest_day - timedelta(1), self._last_day),
            {"batch": batch_id},
        )

    def _restate(
        self, new_df: DataFrame | None, cutoff: date | None, progress: Progress
    ) -> None:
        """Append alerts newly due as of `cutoff`, the last complete day, and corrections for late data in `new_df`."""
        saved_cutoff = self.table.progress.get("complete_through")
        prev_cutoff = date.fromisoformat(saved_cutoff) if saved_cutoff else None
        cutoff = max(filter(None, (prev_cutoff, cutoff)), default=None)
        if prev_cutoff is not None:
            changes = [
                *self._due(prev_cutoff, cutoff),
                *self._corrections(new_df, prev_cutoff),
            ]
        else:
            changes = [self._alerts(self._sessions.read(), cutoff)] if cutoff else []
        progress = {**progress, "complete_through": cutoff and cutoff.isoformat()}
        if changes:
            self.table.append(union_results(changes), progress)
        else:
            self.table.note(progress)

    def _due(self, prev_cutoff: date, cutoff: date) -> Iterator[DataFrame]:
        """Yield alerts for all accounts whose inactivity window ends after `prev_cutoff` and by `cutoff`."""
        if prev_cutoff < cutoff:
            daily_df = self._sessions.read(
                DateRange(prev_cutoff, cutoff).widened(before=self._rules.absence_days)
            )
            yield self._alerts(daily_df, cutoff)

    def _corrections(
        self, new_df: DataFrame | None, cutoff: date
    ) -> Iterator[DataFrame]:
        """Yield alert corrections for accounts with late sessions dated on or before `cutoff`."""
        if new_df is None:
            return
        late_df = new_df.filter(f"real_date <= DATE '{cutoff}'")
        if dates := {
            day - offset
            for (day,) in late_df.select("real_date").distinct().collect()
            for offset in self._reach
        }:
            daily_df = self._sessions.read(
                {day + offset for day in dates for offset in self._reach}
            )
            alerts_df = self._alerts(
                daily_df.join(late_df, "account_id", "left_semi"), cutoff
            ).filter(in_dates("date", dates))
            retractions_df = (
                self.table.read(dates)
                .join(late_df, "account_id", "left_semi")
                .withColumn("change", F.lit(-1))
            )
            yield _aggregate_alert_changes(alerts_df.unionByName(retractions_df))

    def _alerts(self, daily_df: DataFrame, cutoff: date) -> DataFrame:
        return compute_churn_alerts(
            daily_df, self._profiles, cutoff, self._rules
        ).withColumn("change", F.lit(1))
