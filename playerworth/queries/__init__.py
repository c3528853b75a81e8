"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries use the dates and tuning budgets in `playerworth.queries.settings`, and write any output to a new scratch
directory under the session's shared directory. For other dates or persistent outputs, call the jobs in
`playerworth.plans` and `playerworth.streaming`.
"""
