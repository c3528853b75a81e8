"""SQL aggregate expressions over an account's daily rows, indexed by `life_day`. Inactive days have no row."""

from collections.abc import Sequence

from playerworth.schemas import LIFE_DAYS

_MIDDLE_DAY = sum(LIFE_DAYS) / len(LIFE_DAYS)
_DAY_SUM_OF_SQUARES = sum((day - _MIDDLE_DAY) ** 2 for day in LIFE_DAYS)


def observed(metric: str) -> list[str]:
    """Return SQL for the metric on each day of the first week, null where missing."""
    return [f"max(IF(life_day = {day}, {metric}, NULL))" for day in LIFE_DAYS]


def zero_filled(metric: str) -> list[str]:
    """Return SQL for the metric on each day of the first week, 0 where missing."""
    return [f"coalesce({value}, 0)" for value in observed(metric)]


def running_max(metric: str) -> list[str]:
    """Return SQL for the running maximum on each day of the first week, 0 before the first non-null value."""
    return [
        f"coalesce(max(IF(life_day <= {day}, {metric}, NULL)), 0)" for day in LIFE_DAYS
    ]


def slope_sql(series: Sequence[str]) -> str:
    """Return SQL for the least-squares slope of a complete seven-point series against `life_day`."""
    terms = [
        f"{day - _MIDDLE_DAY}D * {value}"
        for day, value in zip(LIFE_DAYS, series, strict=True)
    ]
    return f"({' + '.join(terms)}) / {_DAY_SUM_OF_SQUARES}D"


def zero_filled_slope_sql(metric: str) -> str:
    """Return the equivalent of `slope_sql(zero_filled(metric))` as a single sum; inactive days contribute 0."""
    return f"coalesce(sum((life_day - {_MIDDLE_DAY}D) * {metric}), 0) / {_DAY_SUM_OF_SQUARES}D"


def count_increases(series: Sequence[str]) -> str:
    """Return SQL that counts strict day-over-day increases in a series without nulls."""
    return " + ".join(
        f"IF({current} > {previous}, 1, 0)"
        for previous, current in zip(series, series[1:])
    )


def count_increases_skip_nulls(series: Sequence[str]) -> str:
    """Return SQL that counts the values in a series strictly greater than the previous non-null value."""
    return " + ".join(
        f"IF({series[day]} > coalesce({', '.join(reversed(series[:day]))}), 1, 0)"
        for day in range(1, len(series))
    )
