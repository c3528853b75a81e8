"""Catalog of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from playerworth.queries import (
    activity,
    backtests,
    churn,
    cohorts,
    forecasts,
    lasso,
    preparation,
    scoring,
    streams,
    trees,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    activity,
    churn,
    cohorts,
    preparation,
    lasso,
    trees,
    backtests,
    scoring,
    forecasts,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
