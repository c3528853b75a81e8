"""Command-line interface with one subcommand per job. Failed jobs raise, so a scheduler sees a non-zero exit code."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from playerworth.dates import REVENUE_DAYS, DateRange
from playerworth.models.trees import KNOWN_SETTINGS
from playerworth.models.tuning import FULL_BUDGET, Budget
from playerworth.operators.break_even import compute_break_even
from playerworth.operators.experiments import compute_holdout_effects
from playerworth.operators.impact import compute_change_impact
from playerworth.plans import (
    backtest,
    churn,
    cohorts,
    daily_metrics,
    monthly_run,
    scoring,
    training,
    tree_studies,
)
from playerworth.plans.horizons import forecast_horizons
from playerworth.plans.restatement import restate_predictions
from playerworth.queries.catalog import QUERIES
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import (
    CHANGE_AUDIENCE_SCHEMA,
    HORIZONS,
    MARKETING_COSTS_SCHEMA,
    OPERATION_CHANGES_SCHEMA,
)
from playerworth.session import build_session
from playerworth.sources.event_log import EventLog
from playerworth.sources.reports import write_csv, write_report
from playerworth.sources.stored_table import StoredTable, list_superseded_dirs
from playerworth.sources.tables import read_cohorts, read_events, read_table, read_users
from playerworth.streaming import activity, revenue, upserts
from playerworth.streaming.base import Feed
from playerworth.streaming.churn import ChurnAlerts

Command = Callable[[SparkSession, Namespace], None]

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "events": {"help": "raw events as Parquet, or a stored event log"},
    "users": {"help": "the account export as Parquet"},
    "cohorts": {"help": "a stored cohort table, or a Parquet export of one"},
    "costs": {"help": "the advertising bills as Parquet"},
    "table": {"help": "the stored table that the job works on"},
    "registry": {"help": "the folder of saved revenue models"},
    "churn-model": {"help": "the folder of the saved churn model"},
    "changes": {"help": "the log of operational changes as Parquet"},
    "audience": {"help": "who got each change and who was held back, as Parquet"},
    "input": {"help": "the delivered files"},
    "output": {"help": "the folder for the results"},
    "start": {**_DATE, "help": "the first day"},
    "end": {**_DATE, "help": "the last day"},
    "run-date": {
        **_DATE,
        "default": date.today(),
        "help": "the day of the run (default: today)",
    },
    "change-date": {**_DATE, "help": "the first game day of the change"},
    "received-before": {
        "type": datetime.fromisoformat,
        "help": "the time up to which the log is complete",
    },
    "horizon": {
        "type": int,
        "choices": HORIZONS,
        "default": REVENUE_DAYS,
        "help": "the days of revenue to forecast",
    },
    "horizons": {"type": int, "choices": HORIZONS, "default": HORIZONS, "nargs": "+"},
    "max-records": {
        "type": int,
        "help": "split payloads into parts of at most this many events",
    },
    "hour-offset": {
        "type": int,
        "default": DEFAULT_RULES.hour_offset,
        "help": "the hour a game day starts",
    },
    "model": {"choices": [backtest.BASELINE, *backtest.standard_forecasters()]},
    "trials": {
        "type": int,
        "default": FULL_BUDGET.trials,
        "help": "tree settings to try per month",
    },
    "folds": {"type": int, "default": FULL_BUDGET.folds, "help": "folds per trial"},
    "max-trees": {"type": int, "help": "the most trees per fit"},
    "every": {
        "help": "keep running and look for files this often, such as '15 minutes'"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "data": {"help": "the folder that holds all input tables"},
}
_COMMANDS: list[tuple[Command, list[str], list[str]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="playerworth", description="Player revenue forecasts and churn analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )

    args = parser.parse_args(argv)
    if "start" in args and "end" in args and (args.start is None) != (args.end is None):
        parser.error("--start and --end go together")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playerworth").setLevel(logging.INFO)
    args.run(build_session(), args)


def _command(required: str, optional: str = "") -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, required.split(), optional.split()))
        return handler

    return register


def _rules(args: Namespace) -> GameRules:
    return GameRules(hour_offset=args.hour_offset)


def _get_date_range(args: Namespace) -> DateRange | None:
    return DateRange(args.start, args.end) if args.start else None


def _last_full_day(args: Namespace) -> date:
    return args.run_date - timedelta(1)


def _get_tuning_budget(args: Namespace) -> Budget:
    return Budget(args.trials, args.folds, args.max_trees)


def _get_stream_source(args: Namespace) -> Feed:
    return Feed(args.input, args.every)


@_command("input table", "hour-offset")
def _load_events(spark: SparkSession, args: Namespace) -> None:
    """Validate newly landed event files and store them partitioned by game day."""
    EventLog(spark, args.table, _rules(args)).load(args.input)


@_command("events table", "received-before hour-offset")
def _refresh_daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Restate the daily metrics of the account-days that new events touch."""
    daily_metrics.refresh_daily_metrics(
        spark, args.events, args.table, args.received_before, _rules(args)
    )


@_command("events users table start end", "run-date hour-offset")
def _store_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Store 21-day behaviour snapshots with a churn label, which is null until it matures."""
    churn.store_snapshots(
        spark,
        args.events,
        args.users,
        args.table,
        args.start,
        args.end,
        args.hour_offset,
        _last_full_day(args),
    )


@_command("table end output")
def _predict_churn(spark: SparkSession, args: Namespace) -> None:
    """Train on the stored snapshots up to --end, and score the later ones."""
    snapshots = StoredTable(spark, args.table, churn.SNAPSHOT_LAYOUT).read()
    churn.predict_churn(snapshots, args.end, f"{args.output}/model").write.parquet(
        f"{args.output}/scores"
    )


@_command("table start end churn-model")
def _train_churn(spark: SparkSession, args: Namespace) -> None:
    """Train the churn model on the stored snapshots in a date range and save it."""
    churn.train_churn_model(
        StoredTable(spark, args.table, churn.SNAPSHOT_LAYOUT).read(
            _get_date_range(args)
        ),
        args.churn_model,
    )


@_command("events users churn-model table", "run-date start end hour-offset")
def _score_churn(spark: SparkSession, args: Namespace) -> None:
    """Store ranked churn risk scores for established players on the run date, or backfill a date range."""
    paths = args.events, args.users, args.churn_model, args.table
    churn.score_churn_risk(
        spark,
        *paths,
        _get_date_range(args) or args.run_date,
        _last_full_day(args),
        _rules(args),
    )


@_command("cohorts table")
def _import_cohorts(spark: SparkSession, args: Namespace) -> None:
    """Initialize a stored cohort table from a Parquet export."""
    cohorts.import_cohorts(spark, args.cohorts, args.table)


@_command("events users table", "run-date start end hour-offset")
def _refresh_cohorts(spark: SparkSession, args: Namespace) -> None:
    """Upsert the cohorts that are still accruing revenue, or backfill a date range."""
    cohorts.refresh_cohorts(
        spark,
        args.events,
        args.users,
        args.table,
        args.run_date,
        _get_date_range(args),
        _rules(args),
    )


@_command("input table output")
def _merge_cohort_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming cohort rows, and write those without an account to --output."""
    cohorts.merge_cohort_updates(spark, args.input, args.table, args.output)


@_command("input table registry output")
def _restate_predictions(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming cohort rows, and write payloads only for the predictions that changed."""
    restate_predictions(spark, args.input, args.table, args.registry, args.output)


@_command("cohorts registry", "run-date start end horizon")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune, validate and publish the Lasso revenue model."""
    window_or_run_date = _get_date_range(args) or args.run_date
    training.train_revenue_model(
        spark, args.cohorts, args.registry, window_or_run_date, horizon=args.horizon
    )


@_command("cohorts registry output", "horizon")
def _export_predictions(spark: SparkSession, args: Namespace) -> None:
    """Score every stored account with the model for its registration month, and export the predictions as CSV."""
    scoring.export_predictions(
        spark, args.cohorts, args.registry, args.output, args.horizon
    )


@_command("cohorts registry output")
def _export_scoring_files(spark: SparkSession, args: Namespace) -> None:
    """Export the cohort table as CSV input for the production model."""
    scoring.export_cohort_table(spark, args.cohorts, args.registry, args.output)


@_command("input output")
def _validate_scoring_files(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming CSV files and split their lines into accepted and rejected records."""
    scoring.validate_files(spark, args.input, args.output).groupBy(
        "status"
    ).count().show()


@_command("registry input output", "max-records")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming CSV files and write payloads for the event tracker."""
    scoring.score_files(spark, args.registry, args.input, args.output, args.max_records)


@_command("events users table registry output", "run-date hour-offset max-records")
def _monthly_run(spark: SparkSession, args: Namespace) -> None:
    """Refresh the cohort table, retrain, and publish predictions for the month's new players."""
    paths = args.events, args.users, args.table, args.registry, args.output
    monthly_run.refresh_train_and_score(
        spark, *paths, args.run_date, _rules(args), args.max_records
    )


@_command("cohorts registry costs start output", "run-date")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Write the weekly forecast, payback, calibration and top-player reports."""
    scoring.write_forecast_reports(
        spark,
        args.cohorts,
        args.registry,
        args.costs,
        args.output,
        args.start,
        args.run_date,
    )


@_command("cohorts registry start end output", "horizons run-date")
def _forecast_horizons(spark: SparkSession, args: Namespace) -> None:
    """Publish monthly models for each horizon, and write their weekly forecasts and errors."""
    forecast_horizons(
        spark,
        args.cohorts,
        args.registry,
        args.output,
        args.horizons,
        _get_date_range(args),
        args.run_date,
    )


@_command("events users costs start end output", "run-date hour-offset")
def _break_even(spark: SparkSession, args: Namespace) -> None:
    """Report the day on which actual revenue covered marketing cost, per weekly cohort and channel."""
    events = read_events(spark, args.events)
    users = read_users(spark, args.users)
    costs = read_table(spark, args.costs, MARKETING_COSTS_SCHEMA)
    report = compute_break_even(
        events, users, costs, _get_date_range(args), args.run_date, _rules(args)
    )
    write_csv(report.sort("week_start", "channel"), args.output)


@_command("cohorts start end output", "model horizon trials folds max-trees")
def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest one --model on historical weeks, or backtest and rank all models."""
    if args.model == backtest.BASELINE:
        backtest.backtest_baseline(
            spark, args.cohorts, args.start, args.end, args.output, args.horizon
        )
        return
    forecasters = backtest.standard_forecasters(_get_tuning_budget(args))
    backtester = backtest.Backtest(
        spark, args.cohorts, args.start, args.end, args.horizon
    )
    if args.model:
        backtester.run(forecasters[args.model], args.output)
    else:
        backtester.compare(forecasters, args.output)


@_command("cohorts start end output", "trials folds max-trees")
def _tune_trees(spark: SparkSession, args: Namespace) -> None:
    """Tune tree hyperparameters on a registration date range, and report each trial's cross-validation error."""
    trials = tree_studies.tune_trees(
        read_cohorts(spark, args.cohorts),
        _get_date_range(args),
        budget=_get_tuning_budget(args),
    )
    write_report(trials, args.output, ["trial"])


@_command("cohorts start end output", "max-trees")
def _train_trees(spark: SparkSession, args: Namespace) -> None:
    """Fit a tree model with preset hyperparameters on a registration date range; save it and its feature importances."""
    hyperparams = KNOWN_SETTINGS.limited_to(args.max_trees)
    model = tree_studies.train_trees(
        read_cohorts(spark, args.cohorts),
        _get_date_range(args),
        hyperparams,
        args.output,
    )
    write_report(model.importances(spark), f"{args.output}/importances", ["position"])


@_command("events users cohorts start change-date output", "run-date hour-offset")
def _assess_change(spark: SparkSession, args: Namespace) -> None:
    """Estimate the spending impact of a change rolled out to all players. The event log begins on --start."""
    tables = (
        read_events(spark, args.events),
        read_users(spark, args.users),
        read_cohorts(spark, args.cohorts),
    )
    impact = compute_change_impact(
        *tables,
        args.change_date,
        DateRange(args.start, _last_full_day(args)),
        rules=_rules(args),
    )
    write_csv(impact.sort("population", "channel"), args.output)


@_command("events changes audience start output", "run-date hour-offset")
def _assess_holdouts(spark: SparkSession, args: Namespace) -> None:
    """Compare spending between each change's treatment and holdout groups. The event log begins on --start."""
    tables = read_table(spark, args.changes, OPERATION_CHANGES_SCHEMA), read_table(
        spark, args.audience, CHANGE_AUDIENCE_SCHEMA
    )
    observation_range = DateRange(args.start, _last_full_day(args))
    effects = compute_holdout_effects(
        read_events(spark, args.events), *tables, observation_range, rules=_rules(args)
    )
    write_csv(effects.sort("change_id"), args.output)


@_command("input output", "every hour-offset")
def _stream_daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Keep daily metrics current as event files land."""
    activity.start_daily_metrics(
        spark, _get_stream_source(args), args.output, _rules(args)
    ).wait()


@_command("input output", "every hour-offset")
def _stream_match_durations(spark: SparkSession, args: Namespace) -> None:
    """Compute match durations by pairing start and end events as event files land."""
    activity.start_match_durations(
        spark, _get_stream_source(args), args.output, _rules(args)
    ).wait()


@_command("input users start output", "every hour-offset")
def _stream_revenue_horizons(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update revenue for players registered on or after --start."""
    revenue.start_revenue_horizons(
        spark,
        _get_stream_source(args),
        args.users,
        args.output,
        args.start,
        _rules(args),
    ).wait()


@_command("input users cohorts start output", "every hour-offset")
def _stream_cohort_forecast(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the ratio forecast for weekly cohorts from --start onward."""
    revenue.start_cohort_forecast(
        spark,
        _get_stream_source(args),
        args.users,
        args.cohorts,
        args.output,
        args.start,
        _rules(args),
    ).wait()


@_command("input users output", "every hour-offset")
def _stream_churn_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit and retract churn alerts as event files land."""
    ChurnAlerts(spark, args.users, args.output, rules=_rules(args)).start(
        _get_stream_source(args)
    ).wait()


@_command("input registry output", "every")
def _stream_scoring(spark: SparkSession, args: Namespace) -> None:
    """Upsert predictions by event id as scoring files land."""
    upserts.start_scoring(
        spark, _get_stream_source(args), args.registry, args.output
    ).wait()


@_command("input output", "every")
def _stream_cohort_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge cohort rows into the table under --output as they land."""
    upserts.start_cohort_updates(spark, _get_stream_source(args), args.output).wait()


@_command("table")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table's superseded directories, which a retention job may delete."""
    for directory in list_superseded_dirs(spark, args.table):
        print(directory)


@_command("name data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or write the result as Parquet."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
