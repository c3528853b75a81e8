"""Hand-worked cases for game days, daily metrics and match pairing, and the stored daily table."""

from datetime import datetime

import pytest

from playerworth import GameRules
from playerworth.operators import daily, matches
from playerworth.operators.joins import apply_bloom_filter
from playerworth.plans.daily_metrics import refresh_daily_metrics
from playerworth.queries.catalog import QUERIES
from playerworth.schemas import EVENTS_SCHEMA
from playerworth.sources.stored_table import list_superseded_dirs
from playerworth.sources.tables import DataPaths
from tests.comparing import assert_same_rows, run_reference_sql
from tests.rows import (
    game_time,
    day,
    make_event,
    create_df,
    make_session,
    values,
    write_parquet,
)


@pytest.mark.parametrize(
    ("offset", "days"), [(8, [1, 2]), (0, [2]), (10, [1]), (-16, [2, 3])]
)
def test_game_day_starts_at_hour_offset(spark, offset, days):
    logins = [
        make_event("login", datetime(2023, 1, 2, 7, 59, 59, 999999)),
        make_event("login", datetime(2023, 1, 2, 8)),
    ]
    metrics = daily.compute_session_metrics(
        create_df(spark, logins, EVENTS_SCHEMA), GameRules(hour_offset=offset)
    )
    assert values(metrics, "real_date") == [day(day_number) for day_number in days]


def test_online_time_is_capped_per_session_and_ignores_invalid_durations(spark):
    rows = [
        make_session(1, seconds=seconds)
        for seconds in (600, 14_400, -5, None, float("nan"))
    ]
    rows += [make_session(2, seconds=0), make_session(3, seconds=-1)]
    metrics = daily.compute_session_metrics(create_df(spark, rows, EVENTS_SCHEMA))
    assert values(metrics, "real_date", "online_time") == [
        (day(1), 190),
        (day(2), 0),
        (day(3), None),
    ]


def test_early_login_is_counted_but_excluded_from_first_hour(spark):
    rows = [make_event("login", game_time(1, hour)) for hour in (2, 5, 9)] + [
        make_event("login", game_time(1, 2), "2")
    ]
    metrics = daily.compute_session_metrics(create_df(spark, rows, EVENTS_SCHEMA))
    assert values(metrics, "account_id", "first_hour", "login_counts") == [
        ("1", 5, 1),
        ("2", None, 1),
    ]


def test_max_level_and_max_training_level_are_computed_independently(spark):
    rows = [
        make_session(1, level=5, level_training=1),
        make_session(1, level=4, level_training=3),
    ]
    assert values(
        daily.compute_session_metrics(create_df(spark, rows, EVENTS_SCHEMA)),
        "level",
        "level_training",
    ) == [(5, 3)]


def test_match_starts_pair_with_strictly_later_events_and_can_share_an_end(spark):
    rows = [
        make_event("game_ranked_start", game_time(1, seconds=offset))
        for offset in (0, 0, 120, 300, 1200)
    ]
    rows += [
        make_event("game_ranked_end", game_time(1, seconds=offset))
        for offset in (300, 540)
    ]
    paired_starts = matches.pair_match_starts(
        matches.extract_match_events(create_df(spark, rows, EVENTS_SCHEMA))
    )
    durations_and_gaps = [
        row[1:]
        for row in values(paired_starts, "start_time", "game_time", "game_next_time")
    ]
    assert durations_and_gaps == [(300, 120), (180, 180), (240, 900), (None, None)]


def test_match_can_span_midnight_and_idle_hours_but_not_game_day_boundary(spark):
    rows = [
        make_event("game_ranked_start", game_time(1, 1, 0.9)),
        make_event("game_unranked_end", game_time(1, 2)),
        make_event("game_ranked_end", game_time(1, 17, 0.1)),
        make_event("game_ranked_start", game_time(1, 23.9)),
        make_event("game_ranked_end", game_time(2, 0.1)),
    ]
    metrics = daily.compute_match_metrics(create_df(spark, rows, EVENTS_SCHEMA))
    assert values(metrics, "real_date", "game_ranked_time", "game_ranked_counts") == [
        (day(1), 16 * 3600 - 1, 1),
        (day(2), None, 1),
    ]


@pytest.mark.parametrize(
    ("day_events", "listed"), [(30, matches.MAX_LISTED_ACCOUNTS), (1, 2)]
)
def test_skew_handling_does_not_change_match_pairs(
    spark, odd_dir, monkeypatch, day_events, listed
):
    monkeypatch.setattr(matches, "MAX_DAY_EVENTS", day_events)
    monkeypatch.setattr(matches, "MAX_LISTED_ACCOUNTS", listed)
    for query_name in ("match_durations", "match_gaps", "daily_match_metrics"):
        assert_same_rows(
            QUERIES[query_name](spark, odd_dir).toArrow(),
            run_reference_sql(query_name, odd_dir),
        )


def test_late_arriving_match_end_recomputes_only_affected_account_day(spark, tmp_path):
    rows = [
        make_event("game_ranked_start", game_time(1)),
        make_session(1, "2"),
        make_session(40),
        make_event(
            "game_ranked_end", game_time(1, seconds=90), received_time=game_time(50)
        ),
    ]
    events_path = write_parquet(tmp_path / "events.parquet", rows, EVENTS_SCHEMA)
    table_path = str(tmp_path / "daily")
    refresh_daily_metrics(spark, events_path, table_path, game_time(45))
    table = refresh_daily_metrics(spark, events_path, table_path)

    assert values(
        table.read(), "real_date", "account_id", "game_ranked_time", "last_run"
    ) == [
        (day(1), "1", 90, 2),
        (day(1), "2", None, 1),
        (day(40), "1", None, 1),
    ]
    assert len(list_superseded_dirs(spark, table_path)) == 1


def test_refresh_includes_rows_received_in_same_minute_as_previous_run(spark, tmp_path):
    events_dir = tmp_path / "events"
    table_path = str(tmp_path / "daily")
    write_parquet(
        events_dir / "first.parquet",
        [make_session(1), make_session(1, "2")],
        EVENTS_SCHEMA,
    )
    refresh_daily_metrics(spark, str(events_dir), table_path)
    write_parquet(
        events_dir / "same minute.parquet",
        [make_session(1, "2"), make_session(1, "3")],
        EVENTS_SCHEMA,
    )
    for _ in range(2):
        table = refresh_daily_metrics(spark, str(events_dir), table_path)
    assert values(table.read(), "account_id", "online_time", "last_run") == [
        ("1", 10, 1),
        ("2", 20, 2),
        ("3", 10, 2),
    ]
    assert table.progress["run"] == 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 200_000, 100)
    filtered = apply_bloom_filter(spark.range(200_000), keys, ["id"])
    assert keys.subtract(filtered).isEmpty() and filtered.count() < 2_050


def test_refresh_matches_reference_after_cutoffs_failures_and_reruns(
    spark, odd_dir, tmp_path, stop_once
):
    events_path = DataPaths(odd_dir).events
    table_path = str(tmp_path / "daily")
    refresh_daily_metrics(spark, events_path, table_path, game_time(35))
    with pytest.raises(stop_once("_commits")):
        refresh_daily_metrics(spark, events_path, table_path)
    for received_before in (None, None, game_time(35)):
        table = refresh_daily_metrics(spark, events_path, table_path, received_before)

    assert table.progress["run"] == 2
    assert_same_rows(
        table.read().drop("last_run").toArrow(),
        run_reference_sql("all_daily_metrics", odd_dir),
    )
