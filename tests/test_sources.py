"""Tests for schema validation, stored tables, the event log, reports and the shared directory."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructField, StructType

from playerworth import DateRange
from playerworth.operators.merging import add_up, keep_last
from playerworth.operators.scans import (
    collect_epoch_days,
    filter_events_by_date_range,
    filter_events_by_epoch_days,
    filter_events_received_since,
)
from playerworth.schemas import (
    DATE,
    EVENTS_SCHEMA,
    INT,
    STRING,
    USERS_SCHEMA,
    SchemaError,
    columns,
    column_types,
)
from playerworth.session import materialize, new_scratch_dir, get_shared_dir
from playerworth.sources import reports, stored_table
from playerworth.sources.event_log import EventLog
from playerworth.sources.files import publish_once
from playerworth.sources.stored_table import (
    TableLayout,
    PartitionPeriod,
    StoredTable,
    list_superseded_dirs,
)
from playerworth.sources.tables import read_cohorts, read_events, read_users
from tests.rows import game_time, day, make_event, create_df, values, write_parquet

SCHEMA = columns(key=STRING, dated=DATE, value=INT)
LAYOUT = TableLayout(
    SCHEMA, ("key",), "dated", PartitionPeriod.MONTH, dates_can_change=True
)


def _rows(spark, *rows: tuple):
    return create_df(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def _read_table_rows(table: StoredTable) -> list[tuple]:
    return values(table.read(), *SCHEMA.names)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    df = _rows(
        spark, ("a", day(1), 1), ("b", day(2), 2), ("c", day(40), 3), ("d", None, 4)
    )
    return StoredTable(spark, str(tmp_path / "table"), LAYOUT).create(df)


class TestStoredTable:
    def test_upsert_moves_key_and_rewrites_only_affected_partitions(self, spark, table):
        table.upsert(_rows(spark, ("c", day(70), None)))
        assert _read_table_rows(table) == [
            ("a", day(1), 1),
            ("b", day(2), 2),
            ("c", day(70), None),
            ("d", None, 4),
        ]
        assert table.partitions() == {"2023-01-01", "2023-03-01", "undated"}
        assert [
            Path(directory).name
            for directory in list_superseded_dirs(spark, table.path)
        ] == ["period=2023-02-01"]

    def test_failure_before_commit_leaves_rows_and_progress_unchanged(
        self, spark, table, stop_once
    ):
        original_rows = _read_table_rows(table)
        with pytest.raises(stop_once("_commits")):
            table.upsert(_rows(spark, ("a", day(1), 9)), progress={"run": 1})
        reopened_table = StoredTable(spark, table.path, LAYOUT)
        assert (_read_table_rows(reopened_table), reopened_table.progress) == (
            original_rows,
            {},
        )

    def test_snapshot_is_isolated_and_new_reads_see_latest_commit(self, spark, table):
        snapshot_df = table.read()
        StoredTable(spark, table.path, LAYOUT).upsert(_rows(spark, ("a", day(1), 9)))
        assert values(snapshot_df, "value") == [1, 2, 3, 4]
        assert values(table.read(), "value") == [2, 3, 4, 9]

    def test_second_concurrent_commit_fails(self, spark, table):
        def merge_with_concurrent_commit(stored, updates):
            StoredTable(spark, table.path, LAYOUT).upsert(
                _rows(spark, ("b", day(2), 7))
            )
            return updates

        with pytest.raises(FileExistsError):
            table.upsert(_rows(spark, ("a", day(1), 9)), merge_with_concurrent_commit)
        assert values(table.read(), "value") == [1, 3, 4, 7]

    def test_replace_overwrites_entire_date_range_and_preserves_other_dates(
        self, spark, table
    ):
        table.replace(
            _rows(spark, ("e", day(3), 5), ("outside", day(99), 6)),
            DateRange(day(2), day(45)),
        )
        assert _read_table_rows(table) == [
            ("a", day(1), 1),
            ("d", None, 4),
            ("e", day(3), 5),
        ]

    def test_append_compacts_partition_only_above_folder_limit(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "MAX_APPENDED_FOLDERS", 2)
        log = StoredTable(
            spark,
            str(tmp_path / "log"),
            TableLayout(SCHEMA, (), "dated", PartitionPeriod.WEEK),
        )
        superseded_counts = []
        for value in (1, 1, 2):
            log.append(_rows(spark, ("a", day(1), value)))
            superseded_counts.append(len(list_superseded_dirs(spark, log.path)))
        assert (values(log.read(), "value"), superseded_counts) == (
            [1, 1, 2],
            [0, 0, 2],
        )

    def test_appended_rows_are_aggregated_and_compaction_skips_large_file(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "MAX_APPENDED_FOLDERS", 3)
        layout = TableLayout(
            SCHEMA,
            ("key", "dated"),
            "dated",
            PartitionPeriod.WEEK,
            fold=partial(add_up, keys=("key", "dated")),
        )
        totals_table = StoredTable(spark, str(tmp_path / "sums"), layout)
        totals_table.append(_rows(spark, *((str(i), day(1), 1) for i in range(5_000))))
        (large_file,) = totals_table.read().inputFiles()
        for expected_total in (2, 3, 4, 5):
            totals_table.append(_rows(spark, ("7", day(1), 1)))
            assert values(totals_table.read().filter("value > 1"), "key", "value") == [
                ("7", expected_total)
            ]
        assert (
            large_file in totals_table.read().inputFiles()
            and len(totals_table.read().inputFiles()) <= 3
        )

    def test_read_deduplicates_across_partitions_before_and_after_compaction(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "MAX_APPENDED_FOLDERS", 2)
        deduped_table = StoredTable(
            spark,
            table.path,
            replace(LAYOUT, fold=partial(keep_last, keys=["key"], order=["value"])),
        )
        for expect_compaction in (False, False, True):
            deduped_table.append(_rows(spark, ("a", day(70), 9), ("c", day(3), 0)))
            assert values(deduped_table.read(DateRange(day(1), day(31))), "key") == [
                "b"
            ]
            assert _read_table_rows(deduped_table) == [
                ("a", day(70), 9),
                ("b", day(2), 2),
                ("c", day(40), 3),
                ("d", None, 4),
            ]
            assert bool(list_superseded_dirs(spark, table.path)) == expect_compaction
        deduped_table.upsert(_rows(spark, ("a", day(1), 1)))
        assert values(deduped_table.read(), "value") == [1, 2, 3, 4]

    def test_date_range_read_prunes_partitions(self, table):
        filtered_df = table.read(DateRange(day(2), day(9)))
        assert values(filtered_df, "key") == ["b"]
        assert len(filtered_df.inputFiles()) == 1

    def test_empty_upsert_does_not_commit(self, spark, table):
        table.upsert(_rows(spark))
        assert len(list(Path(table.path, "_commits").glob("*.json"))) == 1

    def test_rejects_type_mismatch_and_duplicate_create(self, spark, table):
        with pytest.raises(SchemaError, match="value should be int but is string"):
            table.upsert(
                table.read().selectExpr("key", "dated", "string(value) AS value")
            )
        with pytest.raises(FileExistsError):
            table.create(_rows(spark))

    def test_rejects_partition_period_mismatch(self, spark, table):
        with pytest.raises(SchemaError, match="by month, not day"):
            StoredTable(spark, table.path, replace(LAYOUT, period=PartitionPeriod.DAY))

    def test_read_cohorts_rejects_incompatible_schema(self, spark, table):
        with pytest.raises(SchemaError, match="account_id"):
            read_cohorts(spark, table.path)

    def test_rejects_plain_parquet_directory(self, spark, tmp_path):
        write_parquet(tmp_path / "export" / "part.parquet", [], SCHEMA)
        with pytest.raises(FileExistsError, match="other files"):
            StoredTable(spark, str(tmp_path / "export"), LAYOUT)


class TestEventLog:
    @pytest.fixture
    def log(self, spark, tmp_path) -> EventLog:
        rows = [
            make_event("login", game_time(1)),
            make_event("login", game_time(1)),
            make_event("other", game_time(2)),
            make_event("login", game_time(30)),
        ]
        rows += [
            make_event(None, None, None),
            make_event(None, None),
            make_event(None, game_time(1)),
        ]
        write_parquet(tmp_path / "landing" / "first.parquet", rows, EVENTS_SCHEMA)
        log = EventLog(spark, str(tmp_path / "log"))
        log.load(str(tmp_path / "landing"))
        return log

    def test_loads_each_file_once_and_quarantines_invalid_rows(
        self, spark, log, tmp_path
    ):
        write_parquet(
            tmp_path / "landing" / "second.parquet",
            [make_event("logout", game_time(1))],
            EVENTS_SCHEMA,
        )
        for _ in range(2):
            log.load(str(tmp_path / "landing"))
        assert values(read_events(spark, log.path), "event_name") == ["login"] * 3 + [
            "logout",
            "other",
        ]
        assert values(log.quarantined(), "status") == [
            "no_account",
            "no_name",
            "no_time",
        ]

    def test_scan_uses_inclusive_bounds_and_filters_by_event_name(self, log):
        assert log.scan(game_time(1), game_time(2)).count() == 3
        assert (
            log.scan(
                game_time(1), game_time(30) - timedelta.resolution, ["login"]
            ).count()
            == 2
        )

    def test_date_filters_prune_partitions(self, spark, log, capsys):
        events_df = read_events(spark, log.path)
        epoch_days = collect_epoch_days(_rows(spark, ("a", day(30), 0)), "dated")
        for filtered_df in (
            filter_events_by_date_range(events_df, DateRange(day(30), day(30))),
            filter_events_by_epoch_days(events_df, epoch_days),
        ):
            assert values(filtered_df, "event_time") == [game_time(30)]
            filtered_df.explain("formatted")
            plan = capsys.readouterr().out.splitlines()
            assert any(
                line.startswith("PartitionFilters") and "log_day" in line
                for line in plan
            )

    def test_received_since_filter_is_pushed_down(self, spark, log, capsys):
        new_events_df = filter_events_received_since(
            read_events(spark, log.path), game_time(2)
        )
        assert values(new_events_df, "received_time") == [game_time(2), game_time(30)]
        new_events_df.explain("formatted")
        assert "GreaterThanOrEqual(received_day,2023-01-02)" in capsys.readouterr().out

    def test_rejects_files_with_missing_column(self, spark, tmp_path):
        write_parquet(tmp_path / "landing" / "short.parquet", [], EVENTS_SCHEMA[1:])
        with pytest.raises(
            SchemaError, match="account_id should be string but is missing"
        ):
            EventLog(spark, str(tmp_path / "log")).load(str(tmp_path / "landing"))


def test_read_users_rejects_column_type_mismatch(spark, tmp_path):
    path = write_parquet(
        tmp_path / "users.parquet",
        [],
        columns(**{**column_types(USERS_SCHEMA), "account_id": INT}),
    )
    with pytest.raises(SchemaError, match="account_id should be string but is int"):
        read_users(spark, path)


def test_read_users_strips_tracker_column_prefix(spark, tmp_path):
    prefixed_schema = StructType(
        [StructField("#account_id", STRING), *USERS_SCHEMA[1:]]
    )
    users_df = read_users(
        spark,
        write_parquet(
            tmp_path / "users.parquet", [{"#account_id": "1"}], prefixed_schema
        ),
    )
    assert (users_df.columns, values(users_df, "account_id")) == (
        USERS_SCHEMA.names,
        ["1"],
    )


def test_publish_once_is_idempotent_and_rejects_different_source(spark, tmp_path):
    path = str(tmp_path / "output")
    for row_count in (1, 2):
        publish_once(spark, path, "monday", spark.range(row_count).write.parquet)
    assert spark.read.parquet(path).count() == 1
    for existing_path in (path, str(tmp_path)):
        with pytest.raises(FileExistsError, match="not made from tuesday"):
            publish_once(spark, existing_path, "tuesday", spark.range(3).write.parquet)


def test_report_is_single_sorted_csv_with_header(spark, tmp_path):
    reports.write_report(
        spark.range(20, numPartitions=4).selectExpr("-id AS n"),
        str(tmp_path / "r"),
        ["n"],
    )
    (file,) = (tmp_path / "r").glob("*.csv")
    assert file.read_text().split() == ["n", *map(str, range(-19, 1))]


def test_oversized_report_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(reports, "MAX_REPORT_ROWS", 3)
    with pytest.raises(ValueError, match="no report"):
        reports.materialize_report(spark.range(4), ["id"])


def test_scratch_dir_is_under_shared_dir_and_materialize_is_idempotent(spark):
    assert new_scratch_dir(spark, "trial").startswith(get_shared_dir(spark))
    df = materialize(spark.range(3))
    assert materialize(df) is df


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
