"""Helpers for the wide projections and aggregations that feature tables need."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder for a null category in groupings and lookups.
MISSING_CATEGORY = "0"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns.

    Feature tables are declared this way because building hundreds of columns through the Column API costs
    seconds of Py4J round trips before any work starts.
    """
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def strip_column_prefix(df: DataFrame) -> DataFrame:
    """Strip the leading '#' from column names that have one."""
    renames = {
        name: name.removeprefix("#") for name in df.columns if name.startswith("#")
    }
    return df.withColumnsRenamed(renames) if renames else df


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from column names or SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def double_literal(value: float) -> str:
    """Return a SQL double literal without loss of precision."""
    return f"double('{float(value)!r}')"


def fill_zero(expression: str) -> str:
    """Return SQL that replaces null and NaN with 0 in a double expression."""
    return f"coalesce(nanvl({expression}, 0D), 0D)"


def fill_missing_category(expression: str) -> str:
    """Return SQL that replaces a null category with `MISSING_CATEGORY`."""
    return f"coalesce({expression}, '{MISSING_CATEGORY}')"


def percent_error(actual: str, predicted: str) -> Column:
    """Return the absolute percentage error, or null if the actual value is zero."""
    return F.expr(f"100 * abs(try_divide({actual} - {predicted}, {actual}))")
