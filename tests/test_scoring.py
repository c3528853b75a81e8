"""Tests for the model registry, scoring files, payloads and the end-to-end pipeline."""

import json
import math
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pytest

from playerworth import DateRange
from playerworth.models.linear import LinearModel
from playerworth.operators import scoring
from playerworth.operators.forecasts import encode_for_version
from playerworth.operators.samples import prepare_samples, training_matrix
from playerworth.plans.cohorts import import_cohorts
from playerworth.plans.monthly_run import refresh_train_and_score
from playerworth.plans.restatement import restate_predictions
from playerworth.plans.scoring import export_cohort_table, score_files, validate_files
from playerworth.plans.training import train_revenue_model
from playerworth.queries.scoring import prediction_payloads
from playerworth.queries.settings import RUN_DATE, TRAINING_WINDOW
from playerworth.schemas import (
    CATEGORY_FEATURES,
    COHORT_UPDATES_SCHEMA,
    COHORTS_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    MODEL_WEIGHTS_SCHEMA,
    SCORING_FILE_SCHEMA,
    SCORING_LINES_SCHEMA,
    SchemaError,
)
from playerworth.sources.model_registry import ModelRegistry, ModelNotFoundError
from playerworth.sources.scoring_files import HEADER, read_delivered_lines
from playerworth.sources.tables import DataPaths, open_cohort_table, read_cohorts
from tests.comparing import run_reference_sql
from tests.rows import (
    make_cohort,
    day,
    create_df,
    make_scoring_line,
    values,
    write_parquet,
)


def _read_json_documents(directory: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in sorted(directory.glob("*.json"))]


def _build_prediction_events(
    spark, lines: list[str], time_zone: str = scoring.EVENT_ZONE
):
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 2)
    ]
    accepted_df = scoring.get_accepted_lines(
        scoring.validate_lines(create_df(spark, rows, SCORING_LINES_SCHEMA))
    )
    return scoring.build_prediction_events(
        accepted_df, LinearModel(1.0, {"quest": -2.0}), time_zone
    )


@pytest.mark.parametrize(
    ("zone", "event_id"),
    [("+08:00", "0123_1735999200000"), ("UTC", "0123_1736028000000")],
)
def test_event_timestamp_is_10pm_local_and_prediction_is_not_clipped(
    spark, zone, event_id
):
    events_df = _build_prediction_events(
        spark, [make_scoring_line("0123", "2025-01-04", quest="1.5e1", day="")], zone
    )
    assert values(events_df, "event_id", "pred") == [(event_id, -29)]


def test_max_records_splits_file_into_multiple_payloads(spark):
    events_df = _build_prediction_events(
        spark, [make_scoring_line(str(index)) for index in range(12)]
    )
    payloads_df = scoring.build_payloads(
        events_df, ["file_id"], "line_no", datetime.now(UTC), max_records=5
    )
    results = [
        json.loads(row.payload)["result"]
        for row in payloads_df.orderBy("part").collect()
    ]
    assert [len(result) for result in results] == [5, 5, 2]
    assert [record["#account_id"] for result in results for record in result] == list(
        map(str, range(12))
    )


def test_large_file_produces_single_payload_or_raises_over_size_limit(
    spark, monkeypatch
):
    events_df = spark.range(1_000_001).selectExpr(
        "1L AS file_id",
        "-id AS line_no",
        "'1' AS account_id",
        "'1' AS event_id",
        "id AS ts_replace",
        "1D AS pred",
    )
    payloads_df = scoring.build_payloads(
        events_df, ["file_id"], "line_no", datetime.now(UTC)
    )
    first_timestamp_expr = "regexp_extract(left(payload, 80), 'ts_replace.:([0-9]+)')"
    assert payloads_df.selectExpr(
        "records", "pred_total", first_timestamp_expr
    ).collect() == [(1_000_001, 1_000_001, "1000000")]
    monkeypatch.setattr(scoring, "MAX_PAYLOAD_BYTES", 10**6)
    with pytest.raises(ValueError, match="max_records"):
        scoring.build_payloads(events_df, ["file_id"], "line_no", datetime.now(UTC))


def test_payloads_group_events_by_file_in_line_order(spark, odd_dir):
    events = (
        run_reference_sql("revenue_scoring", odd_dir).sort_by("line_no").to_pylist()
    )
    payloads = prediction_payloads(spark, odd_dir).collect()
    (sent_at_ms,) = {row.ts for row in payloads}

    assert sent_at_ms % 1000 == 0 and sent_at_ms / 1000 == pytest.approx(
        datetime.now(UTC).timestamp(), abs=600
    )
    assert sorted(row.file_id for row in payloads) == sorted(
        {event["file_id"] for event in events}
    )
    for row in payloads:
        records = [
            {
                "#account_id": event["account_id"],
                "ts_replace": event["ts_replace"],
                "pred": pytest.approx(event["pred"]),
                "#event_id": event["event_id"],
            }
            for event in events
            if event["file_id"] == row.file_id
        ]
        expected_payload = {
            "result": records,
            "#event_name": "ai_pred_180revenue",
            "#type": "track_update",
            "ts": sent_at_ms,
        }
        assert (json.loads(row.payload), row.records) == (
            expected_payload,
            len(records),
        )


class TestDeliveredFiles:
    @pytest.fixture
    def delivery(self, tmp_path) -> Path:
        delivery_dir = tmp_path / "delivery"
        delivery_dir.mkdir()
        (delivery_dir / "a.csv").write_text(
            "\n".join([HEADER, *(make_scoring_line(str(n)) for n in range(2, 300))])
        )
        (delivery_dir / "b.csv").write_text(
            f"\ufeff{HEADER}\r\n\r\n{make_scoring_line('玩家')}\r\n", encoding="utf-8"
        )
        return delivery_dir

    def test_preserves_line_numbers_when_file_spans_partitions(
        self, spark, spark_conf, delivery
    ):
        spark_conf("spark.sql.files.maxPartitionBytes", "8k")
        lines_df = read_delivered_lines(spark, str(delivery)).filter(
            "file_id = 1 AND line_no > 1"
        )
        assert values(lines_df, "line_no", "line_text") == [
            (n, make_scoring_line(str(n))) for n in range(2, 300)
        ]

    def test_validation_writes_typed_and_rejected_lines(
        self, spark, delivery, tmp_path
    ):
        validate_files(spark, str(delivery), str(tmp_path))
        accepted_df, rejected_df = (
            spark.read.parquet(str(tmp_path / name))
            for name in ("accepted", "rejected")
        )
        assert (accepted_df.count(), accepted_df.schema[2:]) == (
            299,
            SCORING_FILE_SCHEMA,
        )
        assert values(rejected_df, "file_id", "line_no", "line_text", "status") == [
            (2, 2, "", "field_count")
        ]

    def test_scoring_is_idempotent(self, spark, odd_dir, delivery, tmp_path):
        for _ in range(2):
            score_files(spark, odd_dir, str(delivery), str(tmp_path))
        results = sorted(
            (
                document["result"]
                for document in _read_json_documents(tmp_path / "payloads")
            ),
            key=len,
        )
        assert [len(result) for result in results] == [1, 298]
        assert results[0][0]["#account_id"] == "玩家"
        assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1

    def test_rerun_raises_when_file_is_added_after_scoring(
        self, spark, odd_dir, delivery, tmp_path
    ):
        score_files(spark, odd_dir, str(delivery), str(tmp_path))
        (delivery / "c.csv").write_text("\n".join([HEADER, make_scoring_line("late")]))
        with pytest.raises(FileExistsError, match="3 files"):
            score_files(spark, odd_dir, str(delivery), str(tmp_path))

    def test_rejects_file_with_mismatched_header(self, spark, delivery):
        (delivery / "c.csv").write_text(",".join(reversed(SCORING_FILE_SCHEMA.names)))
        with pytest.raises(SchemaError, match="c.csv"):
            read_delivered_lines(spark, str(delivery))

    def test_scoring_raises_without_model(self, spark, delivery, tmp_path):
        with pytest.raises(ModelNotFoundError):
            score_files(
                spark, str(tmp_path / "no models"), str(delivery), str(tmp_path)
            )


def test_export_raises_when_existing_output_is_stale(spark, odd_dir, tmp_path):
    table = open_cohort_table(spark, str(tmp_path / "cohorts")).create(
        create_df(spark, [make_cohort("1", RUN_DATE)], COHORTS_SCHEMA)
    )
    for _ in range(2):
        export_cohort_table(spark, table.path, odd_dir, str(tmp_path / "files"))
    table.upsert(create_df(spark, [make_cohort("2", RUN_DATE)], COHORTS_SCHEMA))
    with pytest.raises(FileExistsError):
        export_cohort_table(spark, table.path, odd_dir, str(tmp_path / "files"))


def test_restatement_recovers_from_failures_before_and_after_merge(
    spark, tmp_path, stop_once
):
    version = {
        "model_version": 1,
        "pred_month": 202301,
        "stage": "Production",
        "intercept": 1.0,
        "prior_mean": 0.0,
    }
    write_parquet(tmp_path / "model_versions.parquet", [version], MODEL_VERSIONS_SCHEMA)
    weight = {"model_version": 1, "feature": "quest", "coefficient": 2.0}
    write_parquet(tmp_path / "model_weights.parquet", [weight], MODEL_WEIGHTS_SCHEMA)
    changes = {
        "same": (1, 1 + 1e-8),
        "changed": (1, 5.0),
        "moved": (2, 1.0),
        "broken": (2, math.inf),
        "new": (1, 0.0),
    }
    existing_rows = [
        make_cohort(account_id, day(1), quest=1.0)
        for account_id in [*changes.keys() - {"new"}, "untouched"]
    ]
    updates = [
        make_cohort(account_id, day(register_day), quest=quest, update_id=1)
        for account_id, (register_day, quest) in changes.items()
    ]
    table = open_cohort_table(spark, str(tmp_path / "cohorts")).create(
        create_df(spark, existing_rows, COHORTS_SCHEMA)
    )
    paths = (
        write_parquet(tmp_path / "updates.parquet", updates, COHORT_UPDATES_SCHEMA),
        table.path,
        *[str(tmp_path)] * 2,
    )

    for fail_after_commit in (False, True):
        with pytest.raises(stop_once("_commits", fail_after_commit)):
            restate_predictions(spark, *paths)
    assert values(
        restate_predictions(spark, *paths), "account_id", "action", "old_pred", "pred"
    ) == [
        ("changed", "update", 3, 11),
        ("moved", "insert", None, 3),
        ("moved", "stale", 3, None),
        ("new", "insert", None, 1),
    ]
    (payload,) = _read_json_documents(tmp_path / "changes" / "payloads")
    assert [record["#account_id"] for record in payload["result"]] == [
        "changed",
        "moved",
        "new",
    ]
    assert values(
        spark.read.csv(f"{tmp_path}/changes/stale", header=True), "event_id"
    ) == ["moved_1672581600000"]
    assert values(
        spark.read.parquet(f"{tmp_path}/changes/quarantine"), "account_id"
    ) == ["broken"]
    assert table.read().count() == 6


def test_model_is_published_atomically_as_next_version(
    spark, odd_dir, tmp_path, stop_once
):
    for table_path in Path(odd_dir).glob("model_*"):
        shutil.copy(table_path, tmp_path)
    registry = ModelRegistry(spark, str(tmp_path))
    model = LinearModel(0.1, {"country": 1 / 3, "quest": -2e-7})
    cohorts_df = read_cohorts(spark, DataPaths(odd_dir).cohorts).dropna(
        subset="register_date_utc8"
    )
    _, encoders = training_matrix(cohorts_df, TRAINING_WINDOW)

    with pytest.raises(stop_once("_published")):
        registry.publish(model, encoders, 202307, {})
    assert registry.production().number == 5

    assert registry.publish(model, encoders, 202307, {}) == 9
    published_version = registry.production()
    assert (published_version.number, published_version.model) == (9, model)
    assert [version.number for version in registry.monthly_versions()] == [
        1,
        5,
        3,
        4,
        9,
    ]

    expected_df = encoders.matrix(
        prepare_samples(cohorts_df, "202307 AS model_month")
    ).withColumn("pred", model.prediction())
    encoded_df = encode_for_version(
        cohorts_df, published_version, registry.encoders([published_version])
    )
    actual_df = encoded_df.withColumn("pred", published_version.model.prediction())
    assert values(actual_df, "account_id", "pred") == values(
        expected_df, "account_id", "pred"
    )


def test_training_raises_with_fewer_rows_than_folds(spark, odd_dir, tmp_path):
    two_day_window = DateRange(date(2022, 9, 1), date(2022, 9, 2))
    with pytest.raises(ValueError, match="too few for 10 folds"):
        train_revenue_model(
            spark, DataPaths(odd_dir).cohorts, str(tmp_path / "models"), two_day_window
        )
    assert not (tmp_path / "models").exists()
