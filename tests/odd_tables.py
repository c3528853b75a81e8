"""Generate a complete directory of synthetic input tables in which nearly every value is an edge case."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path
from random import Random

from playerworth import schemas
from playerworth.functions.events import MATCH_ENDS, MATCH_STARTS
from playerworth.sources.scoring_files import HEADER
from tests.rows import game_time, make_scoring_line, write_parquet

VALID_ACCOUNT_IDS = ["7", "07", "7.0", ".", *map(str, range(90, 106))]
EDGE_CASE_ACCOUNT_IDS = [
    *("", " 7", "7 ", "7\n", "７", "guest_1", "nan", "\U0001f600", "\uffee"),
    *('say "hi"', '"', '""', "a,b", "back\\slash", "#hash", "cr\rlf\r\n", " "),
]
CATEGORIES = [
    "apple",
    "apple",
    "apple",
    "Apple",
    "apple ",
    "android",
    "nanostore",
    "",
    "0",
    None,
]
EVENT_NAMES = [
    *(
        "login",
        "logout",
        "logout",
        "logout",
        "payment",
        "payment",
        "iaa_end",
        "iaa_end",
    ),
    *(MATCH_STARTS + MATCH_ENDS) * 2,
    *("daily_quest", "development_talent", "diamond_consume", "sapphire_consume"),
    *("Login", "logout ", "game_practice_end", "", None),
]
# Boundary offsets within a game day: the start, either side of hour 5 and of midnight, and the end.
TIME_OFFSETS_SECONDS = [
    0,
    0.4,
    17_999.999999,
    18_000,
    18_000.7,
    40_000.2,
    57_599.5,
    57_600,
    57_601.25,
    86_399.999999,
]
ARRIVAL_DELAYS_SECONDS = [0, 0, 0, 0, 60, -60, 72 * 3600, 72 * 3600 + 1, 12 * 86_400]
VALID_NUMBER_STRINGS = ["", "1", "-2.5", "+.5", "3.", "1e-3", "2E+2", "007"]
INVALID_NUMBER_STRINGS = [
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "n/a",
    " 1",
    "1 ",
    "1d",
    "0x1",
    ".",
    "-",
    "1e",
    "１",
    "1\n",
]
INVALID_DATE_STRINGS = [
    "2023-02-30",
    "2023-7-1",
    "2023/07/01",
    "",
    "2023-07-01 ",
    "0000-01-01",
    "20230701",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = {
        "game_events": (_generate_events(rng), schemas.EVENTS_SCHEMA),
        "game_users": (_generate_users(rng), schemas.USERS_SCHEMA),
        "game_info": (_generate_cohorts(rng), schemas.COHORTS_SCHEMA),
        "cohort_updates": (
            _generate_cohort_updates(rng),
            schemas.COHORT_UPDATES_SCHEMA,
        ),
        "scoring_lines": (_generate_scoring_lines(rng), schemas.SCORING_LINES_SCHEMA),
        "marketing_costs": (_generate_costs(rng), schemas.MARKETING_COSTS_SCHEMA),
        "model_versions": (
            _generate_model_versions(rng),
            schemas.MODEL_VERSIONS_SCHEMA,
        ),
        "model_weights": (_weights(rng), schemas.MODEL_WEIGHTS_SCHEMA),
        "model_encodings": (_generate_encodings(rng), schemas.MODEL_ENCODINGS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


def _get_registration_day(account: str | None) -> int:
    """Return the account's registration day of 2023, chosen to cover the boundaries of the registration ranges."""
    days = [-30, 0, 1, 2, 8, 31, 32, 33, 100, 150, 181, 190, 205, 206]
    return (
        days[VALID_ACCOUNT_IDS.index(account) % len(days)]
        if account in VALID_ACCOUNT_IDS
        else 20
    )


def _generate_events(rng: Random) -> list[dict]:
    rows = []
    for account in [*VALID_ACCOUNT_IDS, *EDGE_CASE_ACCOUNT_IDS[:4], "404", None]:
        account_ages = [
            -1,
            *range(8),
            12,
            13,
            14,
            15,
            19,
            20,
            21,
            27,
            35,
            59,
            60,
            179,
            180,
        ]
        days = [_get_registration_day(account) + age for age in account_ages] + [
            181,
            182,
            206,
            207,
            211,
            212,
            213,
        ]
        for day_number in rng.sample(days, 15):
            event_count = rng.choice([1, 2, 8, 20]) * (12 if account == "7" else 1)
            rows += [
                _generate_event(rng, account, day_number) for _ in range(event_count)
            ]
    return rows + rng.sample(rows, 100)


def _generate_event(rng: Random, account: str | None, day_number: int) -> dict:
    choice = rng.choice
    event_time = game_time(day_number, 0, choice(TIME_OFFSETS_SECONDS))
    return {
        "account_id": account,
        "event_time": choice(
            [None, datetime(1970, 1, 1), datetime(2033, 5, 1), *[event_time] * 200]
        ),
        "event_name": choice(EVENT_NAMES),
        "received_time": event_time + timedelta(seconds=choice(ARRIVAL_DELAYS_SECONDS)),
        "online_time": choice(
            [None, nan, -5.0, 0.0, 0.25, 60.0, 600.0, 10_800.0, 1e12]
        ),
        "level": choice([None, -1, 0, 3, 9, 2**31 - 1]),
        "level_training": choice([None, -2, 4]),
        "game_result": choice(["勝利", "勝利", "胜利", "勝利 ", None]),
        "is_real": choice([True, False, None]),
        "power_diff": choice([None, -50, 7, 2**31 - 1]),
        "ping": choice([None, 20, 300]),
        "rank_class": choice([None, -1, 5]),
        "iaa_daily_count": choice([None, -1, 3, 2**31 - 1]),
        "iaa_result": choice(["成功", "成功", "失敗", None]),
        "iaa_type": choice(["reward", "reward", "Reward", None]),
        "iaa_income": choice([None, nan, -0.5, 0.125]),
        "iaa_click": choice([None, -1, 0, 1]),
        "diamond_consume_amount": choice([None, -10, 0, 30, 2**33]),
        "sink": choice(["coin", "sticker", "Coin", "consume", None]),
        "sapphire_consume_amount": choice([None, -1, 25]),
        "pay_amount": choice(
            [None, *map(Decimal, ["-4.99", "0", "0.000001", "4.99", "99999999.5"])]
        ),
        "detail": choice([None, 'made-up "error",\nsecond line']),
    }


def _generate_users(rng: Random) -> list[dict]:
    rows = []
    for account in [*VALID_ACCOUNT_IDS, *EDGE_CASE_ACCOUNT_IDS, "555", None]:
        created_at = (
            None
            if account == "555"
            else game_time(
                _get_registration_day(account), 0, rng.choice(TIME_OFFSETS_SECONDS)
            )
        )
        latest_row_times = rng.choice(
            [(created_at, None), (game_time(-400), created_at), (None, created_at)]
        )
        for register_time, create_role_time in [
            (game_time(50), game_time(60)),
            latest_row_times,
        ]:
            rows.append(
                {
                    "account_id": account,
                    "register_time": register_time,
                    "create_role_time": create_role_time,
                    "row_order": len(rows),
                    **{
                        name: rng.choice(CATEGORIES)
                        for name in ("initial_channel", "country", "first_player")
                    },
                }
            )
    return rows + rng.sample(rows, 10)


def _generate_cohort(
    rng: Random, account: str | None, feature_values: list[float | None]
) -> dict:
    # Registrations start in March 2022, so the earliest backtest months have no training data.
    register_date = date(2022, 3, 1) + timedelta(rng.randrange(510))
    pay_amount = rng.choice([None, nan, 0.0, 0.0, 4.99, 30.0, 500.0])
    return {
        "account_id": account,
        "register_date": rng.choice([None, *[register_date] * 30]),
        "register_date_utc8": rng.choice(
            [None, *[register_date + timedelta(1), register_date] * 15]
        ),
        "channel": rng.choice(CATEGORIES),
        "first_player": rng.choice(CATEGORIES),
        "country": rng.choice([None, *(f"country {i}" for i in range(60))]),
        **{name: rng.choice(feature_values) for name in schemas.NUMERIC_FEATURES},
        "pay_amount_7days": pay_amount,
        "login_day1": 0.1,
        "diamond_sticker": None,
        **{
            name: pay_amount and pay_amount * rng.choice([-0.25, 1, 2, 4])
            for name in schemas.LABELS
        },
    }


def _generate_cohorts(rng: Random) -> list[dict]:
    feature_values = [
        None,
        nan,
        0.0,
        0.0,
        1.0,
        -3.5,
        0.000015,
        0.000025,
        1.2345678,
        4096.0,
    ]
    return [
        _generate_cohort(rng, account, feature_values)
        for account in [
            *VALID_ACCOUNT_IDS,
            *EDGE_CASE_ACCOUNT_IDS,
            *map(str, range(800, 1300)),
        ]
    ]


def _generate_cohort_updates(rng: Random) -> list[dict]:
    accounts = [
        *VALID_ACCOUNT_IDS,
        *EDGE_CASE_ACCOUNT_IDS,
        "5000",
        "5001",
        None,
        *["7"] * 15,
    ]
    rows = [
        {
            "update_id": update_id,
            "batch_date": date(2023, 7, rng.randint(21, 31)),
            **_generate_cohort(
                rng, rng.choice(accounts), [None, nan, inf, -inf, 0.0, 2.5]
            ),
        }
        for update_id in range(-5, 115)
    ]
    # Replace infinite feature values in every second update so that it can be scored.
    for row in rows[::2]:
        row.update(
            {
                name: -1.5
                for name in schemas.NUMERIC_FEATURES
                if row[name] in (inf, -inf)
            }
        )
    return rows + rng.sample(rows, 10)


def _generate_scoring_lines(rng: Random) -> list[dict]:
    def make_line(register_date: str | None = None, **overrides: str) -> str:
        features = {name: rng.choice(VALID_NUMBER_STRINGS) for name in schemas.FEATURES}
        register_date = register_date or rng.choice(
            ["2023-03-12", "2024-02-29", "1969-12-31"]
        )
        return make_scoring_line(
            rng.choice(["7", "07", " 7", '"7"', "７"]),
            register_date,
            **{**features, **overrides},
        )

    texts = [
        *(make_line() for _ in range(40)),
        *(make_line(text) for text in INVALID_DATE_STRINGS),
        *(
            make_line(**dict.fromkeys(rng.sample(schemas.FEATURES, 2), text))
            for text in INVALID_NUMBER_STRINGS
        ),
        *(
            "",
            ",",
            "," * 78,
            HEADER,
            make_line() + ",",
            make_line().rpartition(",")[0],
            make_line(talent_sum="9" * 20_000 + "x"),
        ),
    ]
    rng.shuffle(texts)
    lines_by_file = {
        3: [HEADER, *texts[:25]],
        2**40: [make_line(), *texts[25:]],
        5: [HEADER],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_costs(rng: Random) -> list[dict]:
    rows = [
        {
            "cost_id": cost_id,
            "spend_date": rng.choice(
                [None, *[date(2022, 7, 20) + timedelta(rng.randrange(90))] * 9]
            ),
            "channel": rng.choice([*CATEGORIES, "billboard"]),
            "cost_amount": rng.choice(
                [None, *map(Decimal, ["-20.00", "0.00", "20.00", "9999999999.99"])]
            ),
        }
        for cost_id in range(150)
    ]
    return rows + rng.sample(rows, 30)


def _generate_model_versions(rng: Random) -> list[dict]:
    months_and_stages = [
        (202209, "Production"),
        (202212, "Production"),
        (202212, "Production"),
        (202305, "Production"),
        (202211, "Production"),
        (202301, "production"),
        (202302, None),
        (202307, "Staging"),
    ]
    return [
        {
            "model_version": version,
            "pred_month": month,
            "stage": stage,
            "intercept": rng.uniform(-3, 3),
            "prior_mean": rng.uniform(5, 15),
        }
        for version, (month, stage) in enumerate(months_and_stages, 1)
    ]


def _weights(rng: Random) -> list[dict]:
    """Generate model weights. Version 3 is omitted so that all its predictions tie."""
    return [
        {"model_version": version, "feature": name, "coefficient": rng.uniform(-2, 2)}
        for version in (1, 2, 4, 5, 8, 99)
        for name in (
            *schemas.CATEGORY_FEATURES,
            *rng.sample(schemas.NUMERIC_FEATURES, 30),
        )
    ]


def _generate_encodings(rng: Random) -> list[dict]:
    return [
        {
            "model_version": version,
            "feature": name,
            "category": category,
            "encoded": rng.uniform(0, 20),
        }
        for version in (1, 2, 3, 5, 8)
        for name in schemas.CATEGORY_FEATURES
        for category in rng.sample(
            ["apple", "Apple", "android", "", "0", "country 1"], 4
        )
    ]
