"""Event name constants and row-level SQL predicates for the event log."""

# Event names, as the game client sends them.
LOGIN = "login"
LOGOUT = "logout"
QUEST = "daily_quest"
TALENT = "development_talent"
AD = "iaa_end"
DIAMOND_SPEND = "diamond_consume"
SAPPHIRE_SPEND = "sapphire_consume"
PAYMENT = "payment"
MODES = ("game_ranked", "game_unranked")
MATCH_STARTS = tuple(f"{mode}_start" for mode in MODES)
MATCH_ENDS = tuple(f"{mode}_end" for mode in MODES)

# Status strings the game client sends for a match win and a completed rewarded ad.
IS_WIN = "game_result = '勝利'"
IS_REWARDED_AD = "iaa_result = '成功' AND iaa_type = 'reward'"

# Spark orders NaN above every number, so the comparison alone would not filter it out.
HAS_DURATION = "online_time >= 0 AND NOT isnan(online_time)"
IS_SESSION = f"event_name = '{LOGOUT}' AND {HAS_DURATION}"
IS_PAYMENT = f"event_name = '{PAYMENT}' AND pay_amount > 0"
IS_ATTRIBUTABLE = "account_id IS NOT NULL AND event_time IS NOT NULL"


def event_name_in(*names: str) -> str:
    """Return a SQL predicate that matches any of the given event names."""
    return f"event_name IN ({', '.join(map(repr, names))})"
