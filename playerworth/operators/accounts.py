"""Build current account profiles by deduplicating the user export and filtering out guest accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import game_day, in_date_range
from playerworth.operators.merging import keep_last
from playerworth.rules import DEFAULT_RULES, GameRules

# Valid account IDs contain only digits and dots. `$` would also accept a trailing newline.
VALID_ACCOUNT_ID_PATTERN = r"\A[0-9.]+\z"
# The app store for which the binary channel flag is 1.
FLAGGED_CHANNEL = "apple"


def account_profiles(users: DataFrame, rules: GameRules = DEFAULT_RULES) -> DataFrame:
    """Return the latest record per valid account, dated by first character creation or, if null, registration."""
    valid_df = users.filter(
        F.col("account_id").rlike(VALID_ACCOUNT_ID_PATTERN)
    ).selectExpr(
        "account_id",
        "coalesce(create_role_time, register_time) AS created",
        "initial_channel AS channel",
        "country",
        "first_player",
        "row_order",
    )
    return keep_last(valid_df, ["account_id"], ["row_order"]).select(
        "account_id",
        game_day("created", rules).alias("create_date"),
        F.expr("CAST(created AS DATE) AS register_date_utc8"),
        F.expr(f"IF(channel = '{FLAGGED_CHANNEL}', 1, 0) AS initial_channel"),
        "channel",
        "country",
        "first_player",
    )


def get_registrations(
    users: DataFrame, date_range: DateRange, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Return the profiles created on a game day in `date_range`, with that day as `register_date`."""
    profiles = account_profiles(users, rules).withColumnRenamed(
        "create_date", "register_date"
    )
    return profiles.filter(in_date_range("register_date", date_range))
