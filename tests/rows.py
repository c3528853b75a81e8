"""Helpers for building small test tables. All IDs and values in the tests are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playerworth.schemas import FEATURES


def day(day_number: int) -> date:
    """Return the date for `day_number`, where day 1 is 2023-01-01."""
    return date(2023, 1, 1) + timedelta(day_number - 1)


def game_time(day_number: int, hours: float = 12, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from the 08:00 start of game day `day(day_number)`."""
    return datetime.combine(day(day_number), time(8)) + timedelta(
        hours=hours, seconds=seconds
    )


def make_event(
    name: str | None,
    timestamp: datetime | None,
    account: str | None = "1",
    **properties
) -> dict:
    return {
        "account_id": account,
        "event_time": timestamp,
        "event_name": name,
        "received_time": timestamp,
        **properties,
    }


def make_session(
    day_number: int, account: str = "1", seconds: float = 600.0, **properties
) -> dict:
    return make_event(
        "logout", game_time(day_number), account, online_time=seconds, **properties
    )


def make_payment(timestamp: datetime, amount: float, account: str = "1") -> dict:
    return make_event("payment", timestamp, account, pay_amount=Decimal(str(amount)))


def make_user(
    account: str | None, registration_day: int, order: int = 0, **attributes
) -> dict:
    return {
        "account_id": account,
        "register_time": game_time(registration_day),
        "row_order": order,
        **attributes,
    }


def make_cohort(account: str | None, registered: date | None, **fields) -> dict:
    return {
        "account_id": account,
        "register_date": registered,
        "register_date_utc8": registered,
        **fields,
    }


def make_scoring_line(
    account: str = "1", registered: str = "2023-07-01", **features: str
) -> str:
    return ",".join(
        [account, registered, *(features.get(name, "0") for name in FEATURES)]
    )


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows
