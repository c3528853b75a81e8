"""Game-specific business rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class GameRules:
    """Thresholds used to compute metrics and churn labels.

    Attributes:
        hour_offset: Start of the game day, in hours after midnight in event time.
        session_cap_minutes: Maximum session length. Longer sessions are assumed to be idle devices and are capped.
        earliest_login_hour: Logins before this hour of the game day are excluded from the first login metric.
        established_days: Minimum account age, in days, to be evaluated for churn.
        absence_days: Days without a session after which a player is considered churned.
    """

    hour_offset: int = 8
    session_cap_minutes: int = 180
    earliest_login_hour: int = 5
    established_days: int = 14
    absence_days: int = 5

    def __post_init__(self) -> None:
        if self.hour_offset not in range(-23, 24):
            raise ValueError(
                f"hour_offset must be whole hours within a day, not {self.hour_offset}"
            )
        if self.absence_days < 1:
            raise ValueError(
                f"absence_days must be at least 1, not {self.absence_days}"
            )


DEFAULT_RULES = GameRules()
