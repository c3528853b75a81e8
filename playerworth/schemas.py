"""Input table schemas and model feature names."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, preserving column order."""
    return {field.name: field.dataType for field in schema}


def double_types(names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to `DoubleType`."""
    return dict.fromkeys(names, DOUBLE)


def require_columns(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type in `actual`."""
    types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {types.get(field.name, 'missing')}"
        for field in expected
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def resolve_stored_schema(
    actual: StructType, expected: StructType, table_name: str
) -> StructType:
    """Validate a file's schema and return the expected schema with the file's column names.

    The event tracker exports its built-in columns with a '#' prefix, as in `#account_id`.
    """
    extra_cols = set(actual.names) - set(expected.names)
    stored_schema = StructType(
        [
            (
                StructField(f"#{col.name}", col.dataType)
                if f"#{col.name}" in extra_cols
                else col
            )
            for col in expected
        ]
    )
    require_columns(actual, stored_schema, table_name)
    return stored_schema


LIFE_DAYS = range(1, 8)
HORIZONS = (60, 90, 120, 180)
LABELS = tuple(f"revenue_{days}" for days in HORIZONS)

# Diamond spending categories.
DIAMOND_SINKS = (
    "coin",
    "turntable",
    "buy_player",
    "clothes",
    "limit_shop",
    "daily_pass",
    "player_coin",
    "battle_pass",
    "evolve_shop",
    "skill_slot",
    "player_star",
    "monthly_card",
    "battle_pass_exp",
    "contract_player_shop",
    "fancy",
    "clothes_status",
    "sticker",
)

# Daily time series whose first-week trend is used as a feature.
TREND_SERIES = (
    "online_time",
    "battle",
    "quest",
    "iaa_click",
    "diamond_consume",
    "sapphire_consume",
    "max_level",
    "first_online",
)

# First-week player features, in the column order of the cohort table and the scoring files.
CATEGORY_FEATURES = ("channel", "first_player", "country")
NUMERIC_FEATURES = (
    "day",
    "pay_count_7days",
    "pay_amount_7days",
    "pay_amount_avg",
    "first_pay_amount",
    "first_pay_day",
    "iaa_income_7days",
    "iaa_count_7days",
    "iaa_first_day",
    "iaa_click_avg",
    *(f"login_day{day}" for day in LIFE_DAYS),
    *(f"online_time_day{day}" for day in LIFE_DAYS),
    *(f"{series}_slope" for series in TREND_SERIES),
    *(f"{series}_slope_count" for series in TREND_SERIES),
    "battle",
    "battle_real",
    "battle_real_count",
    "battle_win_ratio",
    "battle_real_win_ratio",
    "battle_power_diff",
    "battle_real_power_diff",
    "battle_ping",
    "battle_rank_class",
    *(f"diamond_{sink}" for sink in DIAMOND_SINKS),
    "diamond_consume",
    "diamond_consume_avg",
    "sapphire_consume",
    "sapphire_consume_avg",
    "quest",
    "level_training",
    "talent_max_count",
    "talent_sum",
)
FEATURES = CATEGORY_FEATURES + NUMERIC_FEATURES
PROFILE_COLUMNS = (
    "account_id",
    "register_date",
    "register_date_utc8",
    *CATEGORY_FEATURES,
)

EVENTS_SCHEMA = columns(
    account_id=STRING,
    event_time=TIMESTAMP,
    event_name=STRING,
    received_time=TIMESTAMP,
    online_time=DOUBLE,
    level=INT,
    level_training=INT,
    game_result=STRING,
    is_real=BOOLEAN,
    power_diff=INT,
    ping=INT,
    rank_class=INT,
    iaa_daily_count=INT,
    iaa_result=STRING,
    iaa_type=STRING,
    iaa_income=DOUBLE,
    iaa_click=INT,
    diamond_consume_amount=LONG,
    sink=STRING,
    sapphire_consume_amount=LONG,
    pay_amount=DecimalType(20, 6),
    detail=STRING,
)

USERS_SCHEMA = columns(
    account_id=STRING,
    register_time=TIMESTAMP,
    create_role_time=TIMESTAMP,
    initial_channel=STRING,
    country=STRING,
    first_player=STRING,
    row_order=LONG,
)

COHORTS_SCHEMA = columns(
    account_id=STRING,
    register_date=DATE,
    register_date_utc8=DATE,
    **dict.fromkeys(CATEGORY_FEATURES, STRING),
    **double_types(NUMERIC_FEATURES + LABELS),
)
COHORT_UPDATES_SCHEMA = columns(
    update_id=LONG, batch_date=DATE, **column_types(COHORTS_SCHEMA)
)

SCORING_LINES_SCHEMA = columns(file_id=LONG, line_no=LONG, line_text=STRING)
SCORING_FILE_SCHEMA = columns(
    account_id=STRING, register_date_utc8=DATE, **double_types(FEATURES)
)

MARKETING_COSTS_SCHEMA = columns(
    cost_id=LONG,
    spend_date=DATE,
    channel=STRING,
    country=STRING,
    campaign=STRING,
    cost_amount=DecimalType(12, 2),
)

MODEL_VERSIONS_SCHEMA = columns(
    model_version=LONG,
    pred_month=INT,
    stage=STRING,
    intercept=DOUBLE,
    prior_mean=DOUBLE,
)
MODEL_WEIGHTS_SCHEMA = columns(model_version=LONG, feature=STRING, coefficient=DOUBLE)
MODEL_ENCODINGS_SCHEMA = columns(
    model_version=LONG, feature=STRING, category=STRING, encoded=DOUBLE
)

OPERATION_CHANGES_SCHEMA = columns(change_id=LONG, change_name=STRING, start_date=DATE)
CHANGE_AUDIENCE_SCHEMA = columns(
    assignment_id=LONG, change_id=LONG, account_id=STRING, reached=BOOLEAN
)


def label_for_horizon(horizon: int) -> str:
    """Return the cohort table's revenue label column for a horizon in days."""
    if horizon not in HORIZONS:
        raise ValueError(
            f"there is no revenue column for {horizon} days; the horizons are {HORIZONS}"
        )
    return LABELS[HORIZONS.index(horizon)]
