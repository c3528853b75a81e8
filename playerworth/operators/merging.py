"""Deduplicate, aggregate and upsert rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts last by `order`.

    Uses an aggregate instead of a window, so each task shuffles one candidate per key regardless of
    the number of duplicates.
    """
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    last_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order)})) AS last_row"
    )
    return rows.groupBy(*keys).agg(last_row).select(*keys, "last_row.*")


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, preserving their data types."""
    sum_cols = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*sum_cols)


def upsert_by_key(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `stored`, replacing rows with matching keys."""
    return stored.join(updates, list(keys), "left_anti").unionByName(updates)


def overwrite_older(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert like `upsert_by_key`, but replace a stored row only if the update is newer by `order`.

    Only keys and versions are compared, so a small batch does not trigger a sort of the wide stored rows.
    """
    version = f"struct({', '.join(order)})"
    stored_versions = stored.selectExpr(*keys, f"{version} AS stored_version")
    newer_updates = updates.join(stored_versions, list(keys), "left").filter(
        f"coalesce({version} > stored_version, TRUE)"
    )
    return upsert_by_key(stored, newer_updates.drop("stored_version"), keys)


def union_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
