"""Tests that results are invariant to irrelevant changes in the input."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playerworth import DateRange
from playerworth.operators import daily, matches
from playerworth.operators.accounts import account_profiles
from playerworth.operators.cohorts import build_cohort_rows
from playerworth.operators.snapshots import to_series_arrays, build_behaviour_snapshots
from playerworth.queries.inputs import load_events, load_users
from playerworth.schemas import EVENTS_SCHEMA
from tests.comparing import assert_same_rows, run_reference_sql
from tests.rows import game_time, make_event, create_df


def _shift_timestamps(df, hours: int, *timestamp_cols: str):
    return df.withColumns(
        {name: F.expr(f"{name} + INTERVAL {hours} HOURS") for name in timestamp_cols}
    )


def test_events_on_or_after_snapshot_date_affect_only_label(spark, odd_dir):
    snapshots = run_reference_sql("churn_snapshot_table", odd_dir)
    dates = snapshots["date"].to_pylist()
    most_common_date = max(sorted(dates), key=dates.count)
    prior_events_df = load_events(spark, odd_dir).filter(
        f"event_time < TIMESTAMP_NTZ '{most_common_date} 08:00:00'"
    )
    profiles_df = account_profiles(load_users(spark, odd_dir))

    actual = to_series_arrays(
        build_behaviour_snapshots(
            daily.daily_metrics(prior_events_df),
            profiles_df,
            DateRange(most_common_date, most_common_date),
        )
    ).toArrow()
    expected = snapshots.filter(
        [snapshot_date == most_common_date for snapshot_date in dates]
    )
    assert set(actual["lost"].to_pylist()) == {1}
    assert_same_rows(actual.drop_columns("lost"), expected.drop_columns("lost"))


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 12), st.booleans()), max_size=12),
        min_size=20,
        max_size=20,
    )
)
def test_match_pairing_equals_brute_force_with_and_without_time_buckets(
    spark, account_days
):
    step = timedelta(seconds=matches.TIME_BUCKET_SECONDS / 3)
    rows, expected = [], set()
    for account_id, day_events in enumerate(account_days):
        starts, ends = (
            [
                game_time(1) + step * offset
                for offset, is_start in day_events
                if is_start == select_starts
            ]
            for select_starts in (True, False)
        )
        rows += [
            make_event("game_ranked_start", event_time, str(account_id))
            for event_time in starts
        ]
        rows += [
            make_event("game_ranked_end", event_time, str(account_id))
            for event_time in ends
        ]
        for start in starts:
            next_times = (
                min(
                    (event_time for event_time in times if event_time > start),
                    default=None,
                )
                for times in (ends, starts)
            )
            expected.add((str(account_id), start, *next_times))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matches, "MAX_DAY_EVENTS", 5)
        paired_df = matches.pair_match_starts(
            matches.extract_match_events(create_df(spark, rows, EVENTS_SCHEMA))
        )
    actual = paired_df.select(
        "account_id", "start_time", "end_time", "next_start_time"
    ).collect()
    assert (len(actual), set(map(tuple, actual))) == (len(expected), expected)
