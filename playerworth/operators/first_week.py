"""Feature definitions for a player's first seven days, grouped into families.

Each family lists its input daily metrics and defines each feature as a SQL aggregate over an account's daily
rows. Any set of families can be computed together with one scan and one join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from playerworth.functions import series
from playerworth.schemas import DIAMOND_SINKS, LIFE_DAYS


@dataclass(frozen=True)
class FeatureFamily:
    """A group of related features and the `daily.metric_catalog` metrics they depend on."""

    metrics: tuple[str, ...]
    features: Mapping[str, str]


def _sum_sql(metric: str) -> str:
    return f"coalesce(sum({metric}), 0)"


def _daily_mean_sql(metric: str) -> str:
    return f"{_sum_sql(metric)} / {len(LIFE_DAYS)}"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide({_sum_sql(numerator)}, sum({denominator}))"


def _per_day_features(prefix: str, metric: str) -> dict[str, str]:
    return {
        f"{prefix}_day{day}": value
        for day, value in zip(LIFE_DAYS, series.zero_filled(metric))
    }


def _trend_features(metric: str, compared: str | None = None) -> dict[str, str]:
    increase_count = series.count_increases(series.zero_filled(compared or metric))
    return {
        f"{metric}_slope": series.zero_filled_slope_sql(metric),
        f"{metric}_slope_count": increase_count,
    }


ACTIVITY = FeatureFamily(
    ("login_counts", "online_time"),
    {
        **_per_day_features("login", "login_counts"),
        **_per_day_features("online_time", "online_time"),
    },
)

ADS = FeatureFamily(
    ("ads", "iaa_income", "iaa_click"),
    {
        "iaa_count_7days": _sum_sql("ads"),
        "iaa_income_7days": _sum_sql("iaa_income"),
        "iaa_click_avg": _daily_mean_sql("iaa_click"),
        "iaa_first_day": "min(IF(ads > 0, life_day, NULL))",
    },
)

BATTLES = FeatureFamily(
    (
        "battle",
        "wins",
        "power_total",
        "power_readings",
        "real_battle",
        "real_wins",
        "real_power_total",
        "real_power_readings",
        "ping_total",
        "ping_readings",
        "rank_class",
    ),
    {
        "battle": _sum_sql("battle"),
        "battle_real_count": _sum_sql("real_battle"),
        "battle_real": _ratio_sql("real_battle", "battle"),
        "battle_win_ratio": _ratio_sql("wins", "battle"),
        "battle_real_win_ratio": _ratio_sql("real_wins", "real_battle"),
        "battle_power_diff": _ratio_sql("power_total", "power_readings"),
        "battle_real_power_diff": _ratio_sql("real_power_total", "real_power_readings"),
        "battle_ping": _ratio_sql("ping_total", "ping_readings"),
        "battle_rank_class": "max(rank_class)",
    },
)

_SINK_METRICS = tuple(f"diamond_{sink}" for sink in DIAMOND_SINKS)
CURRENCY = FeatureFamily(
    (*_SINK_METRICS, "diamond_consume", "sapphire_consume"),
    {
        **{metric: _sum_sql(metric) for metric in _SINK_METRICS},
        "diamond_consume": _sum_sql("diamond_consume"),
        "diamond_consume_avg": _daily_mean_sql("diamond_consume"),
        "sapphire_consume": _sum_sql("sapphire_consume"),
        "sapphire_consume_avg": _daily_mean_sql("sapphire_consume"),
    },
)

PROGRESS = FeatureFamily(
    ("quest", "talent_upgrades", "level_training"),
    {
        "quest": _sum_sql("quest"),
        "talent_sum": _sum_sql("talent_upgrades"),
        "talent_max_count": "coalesce(max(talent_upgrades), 0)",
        "level_training": "max(level_training)",
    },
)

# Metrics that are zero-filled on inactive days.
_COUNT_METRICS = ("battle", "quest", "iaa_click", "diamond_consume", "sapphire_consume")
TRENDS = FeatureFamily(
    ("online_time", "online_micros", *_COUNT_METRICS),
    {
        **_trend_features("online_time", compared="online_micros"),
        **{
            feature: sql
            for metric in _COUNT_METRICS
            for feature, sql in _trend_features(metric).items()
        },
    },
)

# Zero-filling inactive days would imply a level reset or a login at hour 0, so forward-fill levels and skip null hours.
LEVEL_AND_HOUR_TRENDS = FeatureFamily(
    ("level", "first_hour"),
    {
        "max_level_slope": series.slope_sql(series.running_max("level")),
        "max_level_slope_count": series.count_increases(series.running_max("level")),
        "first_online_slope": "coalesce(regr_slope(first_hour, life_day), 0)",
        "first_online_slope_count": series.count_increases_skip_nulls(
            series.observed("first_hour")
        ),
    },
)


def combine_families(*families: FeatureFamily) -> FeatureFamily:
    """Merge feature families into one, deduplicating their metrics."""
    metrics = dict.fromkeys(metric for family in families for metric in family.metrics)
    return FeatureFamily(
        tuple(metrics),
        {name: sql for family in families for name, sql in family.features.items()},
    )


ALL_GAMEPLAY = combine_families(
    ACTIVITY, ADS, BATTLES, CURRENCY, PROGRESS, TRENDS, LEVEL_AND_HOUR_TRENDS
)
