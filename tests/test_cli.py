"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from playerworth.cli import main
from playerworth.sources.tables import DataPaths


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands {data} to the input table paths and {out} to a temporary directory."""
    return lambda command: main(
        command.format(data=DataPaths(odd_dir), out=tmp_path).split()
    )


def test_revenue_pipeline_writes_payloads_and_reports_from_raw_events(run, tmp_path):
    run("load-events --input {data.events} --table {out}/log")
    run("import-cohorts --cohorts {data.cohorts} --table {out}/cohorts")
    run(
        "refresh-cohorts --events {out}/log --users {data.users} --table {out}/cohorts --run-date 2023-08-01"
    )
    run(
        "train --cohorts {out}/cohorts --registry {out}/models --start 2022-03-01 --end 2022-08-31"
    )
    run(
        "export-scoring-files --cohorts {out}/cohorts --registry {out}/models --output {out}/files"
    )
    run("score --registry {out}/models --input {out}/files --output {out}/scored")
    run(
        "forecast --cohorts {out}/cohorts --registry {out}/models --costs {data.marketing_costs}"
        " --start 2023-03-06 --run-date 2023-12-01 --output {out}/reports"
    )
    assert list(tmp_path.glob("scored/payloads/*.json"))
    reports = {
        file.parent.name
        for file in tmp_path.glob("reports/*/*.csv")
        if file.read_text().count("\n") > 1
    }
    assert reports == {"weekly", "payback", "deciles", "top_players", "contributions"}


def test_churn_pipeline_trains_on_snapshots_and_writes_risk_scores(run, tmp_path):
    input_args = "--events {data.events} --users {data.users}"
    run(
        f"store-snapshots {input_args} --table {{out}}/snapshots --start 2023-02-01 --end 2023-02-20 --run-date 2023-02-21"
    )
    run(
        "train-churn --table {out}/snapshots --start 2023-02-01 --end 2023-02-20 --churn-model {out}/model"
    )
    run(
        f"score-churn {input_args} --churn-model {{out}}/model --table {{out}}/risk --start 2023-02-21 --end 2023-02-25"
    )
    assert list(tmp_path.glob("risk/data/*/period=2023-02-2*"))


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("query --name daily_win_counts --data {data.path}", "*.parquet"),
        (
            "backtest --cohorts {data.cohorts} --start 2023-01-02 --end 2023-01-15 --model ratio",
            "weekly/*.csv",
        ),
        (
            "backtest --cohorts {data.cohorts} --start 2023-01-02 --end 2023-01-15 --model lasso",
            "training/*.csv",
        ),
        (
            "train-trees --cohorts {data.cohorts} --start 2022-09-01 --end 2022-12-31 --max-trees 1",
            "model.json",
        ),
        (
            "tune-trees --cohorts {data.cohorts} --start 2022-09-01 --end 2022-12-31"
            " --trials 3 --folds 3 --max-trees 1",
            "*.csv",
        ),
        (
            "stream-revenue-horizons --input {data.events} --users {data.users} --start 2023-01-01",
            "table/data/*",
        ),
        (
            "assess-change --events {data.events} --users {data.users} --cohorts {data.cohorts}"
            " --start 2023-01-01 --change-date 2023-03-01",
            "*.csv",
        ),
        (
            "break-even --events {data.events} --users {data.users} --costs {data.marketing_costs}"
            " --start 2023-01-02 --end 2023-03-01",
            "*.csv",
        ),
    ],
)
def test_command_writes_expected_output(run, tmp_path, command, written):
    run(command + " --output {out}/result")
    assert list(tmp_path.glob(f"result/{written}"))


def test_incomplete_date_range_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("train --cohorts {data.cohorts} --registry {out} --start 2022-03-01")


def test_reversed_date_range_fails_fast(run, tmp_path):
    with pytest.raises(ValueError, match="after the end"):
        run(
            "store-snapshots --events none --users none --table {out}/table --start 2023-02-02 --end 2023-02-01"
        )
    assert not list(tmp_path.iterdir())
