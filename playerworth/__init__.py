"""Player revenue forecasts and churn analytics on Apache Spark."""

from playerworth.dates import DateRange
from playerworth.rules import GameRules

__all__ = ["DateRange", "GameRules"]
