"""Streaming jobs that compute per-player revenue and weekly cohort forecasts from payment events."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerworth.dates import FIRST_WEEK_DAYS, REVENUE_DAYS, DateRange
from playerworth.functions.calendar import life_day, week_start, year_month
from playerworth.functions.columns import to_aliased_columns
from playerworth.functions.events import IS_PAYMENT
from playerworth.operators.accounts import get_registrations
from playerworth.operators.daily import aggregate_days
from playerworth.operators.evaluation import revenue_ratios
from playerworth.operators.merging import add_up
from playerworth.operators.samples import MODEL_MONTH
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import (
    DATE,
    DOUBLE,
    EVENTS_SCHEMA,
    HORIZONS,
    LONG,
    STRING,
    columns,
)
from playerworth.session import materialize
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable
from playerworth.sources.tables import read_cohorts, read_users
from playerworth.streaming.base import (
    Feed,
    TableStream,
    append_batch,
    start_foreach_batch_stream,
    upsert_batch,
)

_MONEY_TYPE = DecimalType(30, 6)
_STREAMING_HORIZONS = (FIRST_WEEK_DAYS, *HORIZONS)

REVENUE_LAYOUT = TableLayout(
    columns(
        account_id=STRING,
        register_date=DATE,
        payments=LONG,
        **{f"revenue_{days}": _MONEY_TYPE for days in _STREAMING_HORIZONS},
    ),
    ("account_id", "register_date"),
    "register_date",
    PartitionPeriod.MONTH,
    fold=partial(add_up, keys=("account_id", "register_date")),
)
FORECAST_LAYOUT = TableLayout(
    columns(
        week_start=DATE,
        payers=LONG,
        pay_amount_7days=DOUBLE,
        ratio=DOUBLE,
        forecast_revenue=DOUBLE,
    ),
    ("week_start",),
    "week_start",
    PartitionPeriod.MONTH,
)
_PAYERS_LAYOUT = TableLayout(
    columns(account_id=STRING, week_start=DATE, paid=_MONEY_TYPE),
    ("account_id", "week_start"),
    "week_start",
    PartitionPeriod.WEEK,
    fold=partial(add_up, keys=("account_id", "week_start")),
)


def start_revenue_horizons(
    spark: SparkSession,
    feed: Feed,
    users_path: str,
    output_dir: str,
    registered_from: date,
    rules: GameRules = DEFAULT_RULES,
) -> TableStream:
    """Start a stream that tracks each payer's revenue at 7- to 180-day horizons. Accounts are loaded once at startup."""
    table = StoredTable(spark, f"{output_dir}/table", REVENUE_LAYOUT)
    accounts_df = _load_accounts(spark, users_path, registered_from, rules)
    agg_exprs = {
        "payments": "sum(payments)",
        **{
            f"revenue_{days}": _sum_money_sql(f"IF(life_day <= {days}, paid, 0)")
            for days in _STREAMING_HORIZONS
        },
    }

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        daily_df = _get_payments_within_horizon(
            payments_df, accounts_df, REVENUE_DAYS, rules
        )
        revenue_df = daily_df.groupBy(*REVENUE_LAYOUT.keys).agg(
            *to_aliased_columns(agg_exprs)
        )
        append_batch(table, batch_id, revenue_df)

    return start_foreach_batch_stream(
        _read_payments(spark, feed), feed, output_dir, table, process_batch
    )


def start_cohort_forecast(
    spark: SparkSession,
    feed: Feed,
    users_path: str,
    cohorts_path: str,
    output_dir: str,
    first_week: date,
    rules: GameRules = DEFAULT_RULES,
) -> TableStream:
    """Start a stream that tracks each weekly cohort's first-week payments and forecasts its 180-day revenue.

    Distinct payer counts are not additive across batches, so a state table stores one row per payer.
    Accounts and the historical monthly revenue ratios are loaded once at startup.
    """
    table = StoredTable(spark, f"{output_dir}/table", FORECAST_LAYOUT)
    payers_table = StoredTable(spark, f"{output_dir}/state", _PAYERS_LAYOUT)
    accounts_df = _load_accounts(spark, users_path, first_week, rules)
    ratios_df = materialize(revenue_ratios(read_cohorts(spark, cohorts_path)))

    def process_batch(payments_df: DataFrame, batch_id: int) -> None:
        payer_totals_df = materialize(
            _get_payments_within_horizon(
                payments_df, accounts_df, FIRST_WEEK_DAYS, rules
            )
            .groupBy("account_id", week_start("register_date").alias("week_start"))
            .agg(*to_aliased_columns({"paid": _sum_money_sql("paid")}))
            .filter(f"week_start >= DATE '{first_week}'")
        )
        append_batch(payers_table, batch_id, payer_totals_df)
        forecast_df = (
            payers_table.read_partitions(payers_table.partitions_of(payer_totals_df))
            .groupBy("week_start")
            .agg(
                *to_aliased_columns(
                    {"payers": "count(*)", "pay_amount_7days": "double(sum(paid))"}
                )
            )
            .withColumn(MODEL_MONTH, year_month("week_start"))
            .join(F.broadcast(ratios_df), MODEL_MONTH, "left")
            .withColumn("forecast_revenue", F.expr("pay_amount_7days * ratio"))
        )
        upsert_batch(table, batch_id, forecast_df)

    return start_foreach_batch_stream(
        _read_payments(spark, feed), feed, output_dir, table, process_batch
    )


def _read_payments(spark: SparkSession, feed: Feed) -> DataFrame:
    return (
        feed.rows(spark, EVENTS_SCHEMA)
        .filter(IS_PAYMENT)
        .select("account_id", "event_time", "event_name", "pay_amount")
    )


def _load_accounts(
    spark: SparkSession, users_path: str, registered_from: date, rules: GameRules
) -> DataFrame:
    registrations_df = get_registrations(
        read_users(spark, users_path), DateRange(registered_from, date.max), rules
    )
    return materialize(registrations_df.select("account_id", "register_date"))


def _get_payments_within_horizon(
    payments_df: DataFrame, accounts_df: DataFrame, horizon: int, rules: GameRules
) -> DataFrame:
    daily_df = aggregate_days(payments_df, ["payments", "paid"], rules).join(
        accounts_df, "account_id"
    )
    return daily_df.withColumn("life_day", life_day()).filter(
        f"life_day BETWEEN 1 AND {horizon}"
    )


def _sum_money_sql(amount_expr: str) -> str:
    return f"CAST(sum({amount_expr}) AS {_MONEY_TYPE.simpleString()})"
