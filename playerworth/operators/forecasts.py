"""Score stored cohorts with the applicable model versions and build reports from the predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerworth.dates import REVENUE_DAYS, year_month_to_date
from playerworth.functions.calendar import week_start, year_month
from playerworth.functions.columns import (
    to_aliased_columns,
    fill_missing_category,
    fill_zero,
    percent_error,
)
from playerworth.models.linear import (
    INTERCEPT,
    MODEL_VERSION,
    ModelVersion,
    predict_by,
    nonzero_features,
)
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.ranking import number_rows
from playerworth.operators.samples import prepare_samples
from playerworth.schemas import (
    CATEGORY_FEATURES,
    DOUBLE,
    INT,
    LONG,
    PROFILE_COLUMNS,
    STRING,
    columns,
    label_for_horizon,
)
from playerworth.session import create_local_df, materialize

# Per-account output columns of `score_cohorts`, in addition to the features with nonzero weights.
SCORE_COLUMNS = (
    "account_id",
    "register_date_utc8",
    "week_start",
    "install_channel",
    "pay_amount_7days",
    "label",
    MODEL_VERSION,
    "pred",
)


def encode_for_version(
    cohorts: DataFrame, version: ModelVersion, encoders: CategoryEncoders
) -> DataFrame:
    """Encode `features` for one model version, dropping accounts without a registration date."""
    dated_cohorts = cohorts.filter("register_date_utc8 IS NOT NULL")
    return encoders.matrix(
        prepare_samples(dated_cohorts, f"{version.number}L AS {MODEL_VERSION}")
    )


def score_cohorts(
    cohorts: DataFrame,
    versions: Sequence[ModelVersion],
    encoders: CategoryEncoders,
    horizon: int = REVENUE_DAYS,
) -> DataFrame:
    """Score each account with the latest version whose prediction month is not after its registration month.

    The output includes `pred`, `model_version`, `week_start`, revenue to date as `label`, the channel name as
    `install_channel`, and a column for each feature with a nonzero weight. Only those features are read.
    Accounts with no applicable version are dropped.
    """
    sorted_versions = sorted(
        versions, key=lambda version: version.pred_month, reverse=True
    )
    when_clauses = " ".join(
        f"WHEN register_month >= {version.pred_month} THEN {version.number}L"
        for version in sorted_versions
    )
    if versions:
        # Repeat the lower bound as a plain date so predicate pushdown can skip months with no model version.
        cohorts = cohorts.filter(
            f"register_date_utc8 >= DATE '{year_month_to_date(sorted_versions[-1].pred_month)}'"
        )
    versioned_cohorts = (
        cohorts.withColumn("register_month", year_month("register_date_utc8"))
        .withColumn("week_start", week_start("register_date_utc8"))
        .withColumn(
            MODEL_VERSION,
            F.expr(f"CASE {when_clauses} END" if when_clauses else "bigint(NULL)"),
        )
        .filter(f"{MODEL_VERSION} IS NOT NULL")
    )
    models = {version.number: version.model for version in versions}
    numeric_cols = {"pay_amount_7days", *nonzero_features(models.values())} - set(
        CATEGORY_FEATURES
    )
    model_input = versioned_cohorts.selectExpr(
        MODEL_VERSION,
        "week_start",
        f"{fill_missing_category('channel')} AS install_channel",
        f"{fill_zero(label_for_horizon(horizon))} AS label",
        *PROFILE_COLUMNS,
        *(f"{fill_zero(name)} AS {name}" for name in sorted(numeric_cols)),
    )
    return predict_by(
        encoders.encode(model_input), MODEL_VERSION, models, str
    ).withColumnRenamed("prediction", "pred")


def compute_weekly_forecast(scored: DataFrame, refresh_date: date) -> DataFrame:
    """Compute each weekly cohort's forecast, plus its error if its labels were complete as of `refresh_date`."""
    agg_exprs = {
        "accounts": "count(*)",
        "pred_revenue": "sum(pred)",
        "pred_ltv": "avg(pred)",
        "revenue_so_far": "sum(label)",
        "mature": f"date_add(week_start, {6 + REVENUE_DAYS}) <= DATE '{refresh_date}'",
    }
    error = F.when(F.col("mature"), percent_error("revenue_so_far", "pred_revenue"))
    weekly_forecast = materialize(
        scored.groupBy("week_start")
        .agg(*to_aliased_columns(agg_exprs))
        .withColumn("ape", error)
    )
    return weekly_forecast.withColumn(
        "median_ape", weekly_forecast.select(F.median("ape")).scalar()
    )


def get_weekly_costs(costs: DataFrame, first_week: date) -> DataFrame:
    """Return deduplicated cost records dated on or after `first_week`, with `week_start` and `channel`."""
    dimension_cols = (
        week_start("spend_date").alias("week_start"),
        F.expr(f"{fill_missing_category('channel')} AS channel"),
    )
    return (
        costs.filter(f"spend_date >= DATE '{first_week}'")
        .select("cost_id", *dimension_cols, "cost_amount")
        .distinct()
    )


def compute_marketing_payback(
    scored: DataFrame, costs: DataFrame, first_week: date
) -> DataFrame:
    """Compare forecast revenue with advertising cost by week and channel, starting at `first_week`."""
    accounts = scored.selectExpr("week_start", "install_channel AS channel", "pred")
    agg_exprs = {
        "accounts": "count(pred)",
        "pred_revenue": "coalesce(sum(pred), 0)",
        "cost": "coalesce(sum(cost_amount), 0)",
    }
    return (
        accounts.unionByName(
            get_weekly_costs(costs, first_week), allowMissingColumns=True
        )
        .filter(f"week_start >= DATE '{first_week}'")
        .groupBy("week_start", "channel")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            "try_divide(double(cost), accounts) AS cost_per_account",
            "IF(cost > 0, pred_revenue / double(cost), NULL) AS payback_ratio",
            "payback_ratio >= 1 AS pays_back",
        )
    )


def compute_prediction_deciles(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual revenue by model version and prediction decile, where decile 1 is the highest."""
    # Materialize the scores because ranking reads its input twice, the first time to sample it.
    scores = materialize(scored.select(MODEL_VERSION, "account_id", "pred", "label"))
    ranked = number_rows(scores, [MODEL_VERSION], _ranking_order())
    agg_exprs = {
        "accounts": "count(*)",
        "pred_ltv": "avg(pred)",
        "true_ltv": "avg(label)",
        "revenue": "sum(label)",
    }
    decile = F.expr("int(10 * (position - 1) DIV group_rows + 1) AS decile")
    revenue_share = F.try_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy(MODEL_VERSION))
    )
    deciles = ranked.groupBy(MODEL_VERSION, decile).agg(*to_aliased_columns(agg_exprs))
    return deciles.withColumn("revenue_share", revenue_share).drop("revenue")


def top_players(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's `top_n` accounts by predicted revenue, with their expected remaining spend.

    Spark applies the per-week limit within each task before the shuffle, so no single task receives
    all the rows of a large week.
    """
    position = F.row_number().over(
        Window.partitionBy("week_start").orderBy(*_ranking_order())
    )
    ranked = scored.select(
        "week_start",
        position.alias("position"),
        "account_id",
        "pred",
        "pay_amount_7days",
    )
    return ranked.filter(f"position <= {top_n}").withColumn(
        "expected_further", F.expr("pred - pay_amount_7days")
    )


def compute_forecast_contributions(
    scored: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Compute the contribution of each feature and the intercept to each week's forecast.

    The models are linear, so features are summed per week and version before the weights are applied.
    """
    features = nonzero_features(version.model for version in versions)
    feature_indices = {name: index for index, name in enumerate(features, 1)}
    weight_rows = [
        (version.number, name, feature_indices.get(name, 0), weight)
        for version in versions
        for name, weight in {
            INTERCEPT: version.model.intercept,
            **version.model.coefficients,
        }.items()
    ]
    weights = create_local_df(
        scored.sparkSession,
        weight_rows,
        columns(model_version=LONG, feature=STRING, slot=INT, weight=DOUBLE),
    )
    # Treat the intercept as the weight of a constant feature equal to 1, whose sum is the account count.
    explode_expr = f"posexplode(array({', '.join(['1D', *features])})) AS (slot, value)"
    account_count = F.sum(F.expr("IF(slot = 0, total, 0)")).over(
        Window.partitionBy("week_start")
    )
    return (
        scored.selectExpr("week_start", MODEL_VERSION, explode_expr)
        .groupBy("week_start", MODEL_VERSION, "slot")
        .agg(F.expr("sum(value) AS total"))
        .withColumn("accounts", account_count)
        .join(F.broadcast(weights), [MODEL_VERSION, "slot"])
        .groupBy("week_start", "feature", "accounts")
        .agg(F.expr("sum(total * weight) AS contribution"))
        .selectExpr(
            "week_start",
            "feature",
            "contribution",
            "contribution / accounts AS per_account",
        )
    )


def _ranking_order() -> list[Column]:
    """Return the ranking sort order. Rounding makes accounts with identical features tie regardless of summation order."""
    return [F.round("pred", 6).desc(), F.asc("account_id")]
