"""Column expressions for text and URLs."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def positions(stop: Column, step: int = 1) -> Column:
    """Return the array `0, step, 2 * step, ...` up to `stop` (exclusive); empty unless `stop` is positive."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return lower_ascii(host)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
