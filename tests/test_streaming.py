"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from playerworth.plans.cohorts import import_cohorts
from playerworth.queries.settings import LOGGED_DATES
from playerworth.schemas import EVENTS_SCHEMA, USERS_SCHEMA
from playerworth.sources.scoring_files import HEADER
from playerworth.sources.stored_table import StoredTable
from playerworth.sources.tables import DataPaths
from playerworth.streaming import activity, revenue, upserts
from playerworth.streaming.base import Feed, TableStream
from playerworth.streaming.churn import ChurnAlerts
from tests.comparing import assert_same_rows, run_reference_sql
from tests.rows import (
    game_time,
    day,
    make_event,
    make_payment,
    make_scoring_line,
    make_session,
    make_user,
    values,
    write_parquet,
)


@pytest.fixture
def data(odd_dir) -> DataPaths:
    return DataPaths(odd_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing.parquet").mkdir()
    return tmp_path / "landing.parquet"


@pytest.fixture
def rough_ride(landing, stop_once):
    """Stream a shuffled table in three micro-batches, injecting one failure just before a commit and one just after."""

    def run_with_failures(
        table_path: str, start_stream: Callable[[Feed], TableStream]
    ) -> DataFrame:
        table = pq.read_table(table_path)
        feed = Feed(str(landing), batch_bytes=1)
        batch_size = table.num_rows // 3 + 1
        pq.write_table(table.slice(0, batch_size), landing / "0.parquet")
        start_stream(feed).wait()
        for batch_index in (1, 2):
            pq.write_table(
                table.slice(batch_index * batch_size, batch_size),
                landing / f"{batch_index}.parquet",
            )
        for fail_after_commit in (False, True):
            stop_once("table/_commits", fail_after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_stream(feed).wait()
        return start_stream(feed).result()

    return run_with_failures


def test_daily_metrics(spark, data, output, rough_ride):
    result_df = rough_ride(
        data.events, lambda feed: activity.start_daily_metrics(spark, feed, output)
    )
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("stream_daily_metrics", data.path)
    )


def test_revenue_horizons(spark, data, output, rough_ride):
    def start_stream(feed: Feed) -> TableStream:
        return revenue.start_revenue_horizons(
            spark, feed, data.users, output, LOGGED_DATES.start
        )

    result_df = rough_ride(data.events, start_stream)
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("stream_revenue_horizons", data.path)
    )


def test_churn_alerts(spark, data, output, rough_ride):
    result_df = rough_ride(
        data.events,
        lambda feed: ChurnAlerts(spark, data.users, output, LOGGED_DATES.end).start(
            feed
        ),
    )
    assert_same_rows(
        result_df.drop("change").toArrow(),
        run_reference_sql("stream_churn_alerts", data.path),
    )


def test_scoring_matches_batch_result_after_redelivery(
    spark, data, output, landing, rough_ride
):
    def start_stream(feed: Feed) -> TableStream:
        return upserts.start_scoring(spark, feed, data.path, output)

    rough_ride(data.scoring_lines, start_stream)
    (landing / "again.parquet").write_bytes((landing / "0.parquet").read_bytes())
    result_df = start_stream(Feed(str(landing))).result().drop("register_date_utc8")
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("stream_scoring", data.path)
    )


def test_later_csv_upserts_predictions_unless_header_is_invalid(
    spark, data, output, tmp_path
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()

    def ingest_file(name: str, *lines: str) -> list:
        (input_dir / name).write_text("\n".join(lines))
        predictions_df = upserts.start_scoring(
            spark, Feed(str(input_dir)), data.path, output
        ).result()
        return values(predictions_df, "account_id", "line_no")

    assert ingest_file(
        "z.csv", HEADER, make_scoring_line("1"), make_scoring_line("2")
    ) == [("1", 2), ("2", 3)]
    (input_dir / "b.csv").write_text(
        "\n".join([HEADER.upper(), make_scoring_line("3")])
    )
    assert ingest_file("a.csv", HEADER, make_scoring_line("2")) == [("1", 2), ("2", 2)]
    assert (
        values(spark.read.parquet(f"{output}/quarantine"), "status")
        == ["bad_header"] * 2
    )


def test_alert_requires_five_complete_days_and_is_retracted_by_late_session(
    spark, tmp_path, landing, output
):
    users_path = write_parquet(
        tmp_path / "users.parquet",
        [make_user("1", 1, 0), make_user("2", 1, 1)],
        USERS_SCHEMA,
    )
    alerts = ChurnAlerts(spark, users_path, output)

    def ingest_file(name: str, *rows: dict) -> list:
        write_parquet(landing / f"{name}.parquet", list(rows), EVENTS_SCHEMA)
        return values(alerts.start(Feed(str(landing))).result(), "account_id", "date")

    assert (
        ingest_file(
            "day 26 has begun",
            make_session(20),
            make_session(21, "2"),
            make_session(26, "guest"),
        )
        == []
    )
    assert ingest_file("day 26 is over", make_session(27, "guest")) == [("1", day(21))]
    assert (
        ingest_file("late", make_session(26, seconds=0, received_time=game_time(27)))
        == []
    )
    alerts.declare_complete(day(27))
    assert values(alerts.current(), "account_id", "date", "last_minutes") == [
        ("2", day(22), 10)
    ]


def test_future_received_time_does_not_advance_watermark(
    spark, tmp_path, landing, output
):
    users_path = write_parquet(
        tmp_path / "users.parquet", [make_user("1", 1)], USERS_SCHEMA
    )
    write_parquet(
        landing / "first.parquet",
        [make_session(20), make_session(21, "guest", received_time=game_time(900))],
        EVENTS_SCHEMA,
    )
    alerts = ChurnAlerts(spark, users_path, output, clock=lambda: game_time(22))
    assert alerts.start(Feed(str(landing))).result().isEmpty()
    assert alerts.table.progress["complete_through"] == day(19).isoformat()


@pytest.mark.parametrize("job", ["daily metrics", "matches", "revenue", "alerts"])
def test_small_incremental_batch_does_not_rewrite_existing_rows(
    spark, tmp_path, landing, output, job
):
    def make_player_events(account_id: str, hour: int) -> list[dict]:
        match_events = [
            make_event("game_ranked_start", game_time(20, hour), account_id),
            make_event("game_ranked_end", game_time(20, hour, 9), account_id),
        ]
        return [
            *match_events,
            make_session(20, account_id, received_time=game_time(30)),
            make_payment(game_time(20), 1, account_id),
        ]

    users_path = write_parquet(
        tmp_path / "users.parquet",
        [make_user(str(i), 1, i) for i in range(500)],
        USERS_SCHEMA,
    )
    start_stream = {
        "daily metrics": lambda feed: activity.start_daily_metrics(spark, feed, output),
        "matches": lambda feed: activity.start_match_durations(spark, feed, output),
        "revenue": lambda feed: revenue.start_revenue_horizons(
            spark, feed, users_path, output, day(1)
        ),
        "alerts": lambda feed: ChurnAlerts(spark, users_path, output).start(feed),
    }[job]
    cumulative_row_counts = []
    for i, rows in enumerate(
        [
            [
                row
                for account_id in range(500)
                for row in make_player_events(str(account_id), 1)
            ],
            make_player_events("7", 2),
        ]
    ):
        write_parquet(landing / f"{i}.parquet", rows, EVENTS_SCHEMA)
        assert start_stream(Feed(str(landing))).result().count() in (500, 501)
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(output).rglob("part-*.parquet")
            )
        )
    assert 1 <= cumulative_row_counts[1] - cumulative_row_counts[0] <= 3


def test_stream_rejects_existing_table_with_missing_checkpoint(spark, data, output):
    StoredTable(spark, f"{output}/table", activity.LIVE_METRICS_LAYOUT).note(
        {"batch": 4}
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        activity.start_daily_metrics(spark, Feed(data.events), output)


def test_running_stream_updates_match_duration_when_earlier_end_event_arrives(
    spark, landing, output
):
    stream = activity.start_match_durations(
        spark, Feed(str(landing), every="1 second"), output
    )

    def ingest_file(name: str, *rows: dict) -> list:
        Path(write_parquet(landing.parent / name, list(rows), EVENTS_SCHEMA)).rename(
            landing / name
        )
        stream.query.processAllAvailable()
        return values(stream.table.read(), "game_time")

    try:
        start_event = make_event("game_ranked_start", game_time(1))
        later_end_event = make_event("game_ranked_end", game_time(1, seconds=500))
        assert ingest_file("first.parquet", start_event, later_end_event) == [500]
        assert ingest_file(
            "second.parquet", make_event("game_ranked_end", game_time(1, seconds=80))
        ) == [80]
    finally:
        stream.query.stop()
