"""Reference implementations of the queries in plain DuckDB SQL, over views named after the input tables.

The statements favour clarity over performance (inequality joins, dense calendars), so that they serve as an
independent check on the Spark plans. In a SQL file, the `{{name}}` placeholder refers to the result of `name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files("playerworth.queries") / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining its dependencies as subqueries."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", sql
    )
