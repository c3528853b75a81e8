"""Input table readers with schema validation."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playerworth import schemas
from playerworth.dates import DateRange
from playerworth.functions.calendar import in_date_range
from playerworth.functions.columns import strip_column_prefix
from playerworth.operators.merging import keep_last
from playerworth.operators.scans import RECEIVED_DAY
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable

# In addition to the cohort columns, each row stores the ID of the update that produced it, if any.
COHORT_LAYOUT = TableLayout(
    schemas.columns(
        **schemas.column_types(schemas.COHORTS_SCHEMA), update_id=schemas.LONG
    ),
    keys=("account_id",),
    date_column="register_date",
    period=PartitionPeriod.MONTH,
    dates_can_change=True,
    optional=("update_id",),
    fold=partial(keep_last, keys=["account_id"], order=["update_id"]),
)


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet with a declared schema, including any `optional` columns that are present.

    Raises `SchemaError` up front if a column is missing or has the wrong type. Spark would otherwise fill
    missing columns with nulls, and the job would silently produce empty metrics.
    """
    actual = spark.read.parquet(path).schema
    fields = [
        *schemas.resolve_stored_schema(actual, schema, path),
        *(field for field in actual if field.name in optional),
    ]
    return strip_column_prefix(spark.read.schema(StructType(fields)).parquet(path))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read raw events, or only the accepted events if `path` is an `EventLog`."""
    events_df = read_table(spark, path, schemas.EVENTS_SCHEMA, optional=[RECEIVED_DAY])
    return (
        events_df.filter("status = 'ok'").drop("status")
        if "status" in events_df.columns
        else events_df
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the account table export."""
    return read_table(spark, path, schemas.USERS_SCHEMA)


def open_cohort_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the stored cohort table at `path`. The table is empty until the first write."""
    return StoredTable(spark, path, COHORT_LAYOUT)


def read_cohorts(
    spark: SparkSession, path: str, registration_range: DateRange | None = None
) -> DataFrame:
    """Read cohorts from a stored table or Parquet export, optionally filtered by registration date.

    For a stored table, only the monthly partitions covering `registration_range` are scanned.
    """
    if StoredTable.exists(spark, path):
        return open_cohort_table(spark, path).read(registration_range).drop("update_id")
    cohorts_df = read_table(spark, path, schemas.COHORTS_SCHEMA)
    return (
        cohorts_df.filter(in_date_range("register_date", registration_range))
        if registration_range
        else cohorts_df
    )


@dataclass(frozen=True)
class DataPaths:
    """Paths to a game's tables, each stored as `<name>.parquet` under one base directory."""

    path: str

    @property
    def events(self) -> str:
        """Path to the events table, with one row per tracked event."""
        return f"{self.path}/game_events.parquet"

    @property
    def users(self) -> str:
        """Path to the account table export."""
        return f"{self.path}/game_users.parquet"

    @property
    def cohorts(self) -> str:
        """Path to the first-week features and revenue labels, with one row per account."""
        return f"{self.path}/game_info.parquet"

    @property
    def cohort_updates(self) -> str:
        """Path to the incoming cohort updates to be merged."""
        return f"{self.path}/cohort_updates.parquet"

    @property
    def scoring_lines(self) -> str:
        """Path to the scoring input, with one row per line of each source file."""
        return f"{self.path}/scoring_lines.parquet"

    @property
    def marketing_costs(self) -> str:
        """Path to the advertising cost records."""
        return f"{self.path}/marketing_costs.parquet"

    @property
    def operation_changes(self) -> str:
        """Path to the game operations change log."""
        return f"{self.path}/operation_changes.parquet"

    @property
    def change_audience(self) -> str:
        """Path to the treatment and control group assignments for each change."""
        return f"{self.path}/change_audience.parquet"
