"""Synthetic source tables covering edge cases and data quality issues.

Values are sampled from small pools to produce duplicate keys, ties and collisions. Some IDs differ
only in case, padding or Unicode form. Each snapshot table is missing a random date. Runs cluster
around midnight and around 02:00 on 2022-10-02, a daylight saving time gap in South Australia.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.link_types import LinkType
from tests.support import get_arrival_time

DATES = [
    date(2022, 7, 29),
    *(date(2022, 9, day) for day in (27, 28, 29, 30)),
    *(date(2022, 10, day) for day in (3, 4, 5)),
]
CODES = ["a", "A", "a ", "a*", "*b", "$", "", None, "é", "é", "～", "\U0001f600"]
NAMES = [
    "An Le",
    "an le",
    " An Le ",
    'Le, "An"',
    "back\\slash\\",
    "two\nlines",
    "",
    None,
]
LIFETIMES = [
    *(
        "2020-02-29",
        "2021-02-29",
        "9999-12-31",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
    ),
    *("2020-1-01", "2020-01-01\n", " 2020-01-01", "20200101", "", None),
]
STATUSES = [
    *(
        "STARTING",
        "RUNNING",
        "RUNNING",
        "SUCCEEDED",
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "ERROR",
    ),
    *("TIMEOUT", "STOPPING", "STOPPED", "succeeded", "RUNNING ", None),
]
AMOUNTS = [
    *map(
        Decimal,
        ("0", "0.99", "-2.70", "100", "-150.50", "300.25", "123456789012345.67"),
    ),
    None,
]


def type_id(link_type: LinkType) -> str:
    return hashlib.sha256("|".join(["CL", *link_type.value]).encode()).hexdigest()


def _generate_ids(prefix: str, count: int) -> list[str | None]:
    edge_case_ids = [f"{prefix}0 ", f"{prefix.upper()}0", "～", "\U0001f600", "", None]
    return [f"{prefix}{i}" for i in range(count)] + edge_case_ids


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    units = _generate_ids("u", 8)
    products = _generate_ids("p", 3)
    currencies = _generate_ids("y", 1)
    customers = _generate_ids("c", 14)
    accounts = _generate_ids("a", 10)

    def generate_arrival_time(day: date) -> datetime:
        return get_arrival_time(day) + timedelta(hours=choice([0, 0, 0, 1, 5, 50]))

    def generate_snapshots(keys: list, *value_pools: list) -> list[tuple]:
        rows = []
        missing_date = choice([day for day in DATES if day != date(2022, 9, 30)])
        for key in keys:
            values = [choice(pool) for pool in value_pools]
            for day in DATES:
                for _ in range(
                    0 if day == missing_date else choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])
                ):
                    if rng.random() < 0.25:
                        column_index = rng.randrange(len(value_pools))
                        values[column_index] = choice(value_pools[column_index])
                    rows.append((key, *values, day, generate_arrival_time(day)))
        return rows

    def generate_period() -> tuple[date | None, date | None]:
        start_dates = [date(2020, 1, 1)] * 8
        end_dates = [OPEN_END_DATE] * 8
        return choice([*start_dates, *DATES, None]), choice([*end_dates, *DATES, None])

    def generate_links(
        count: int, source_ids: list, target_ids: list, link_type: LinkType
    ) -> list[tuple]:
        type_ids = [*[type_id(link_type)] * 12, type_id(link_type).upper(), None]
        rows = [
            (
                choice(source_ids),
                choice(target_ids),
                choice(type_ids),
                *generate_period(),
                get_arrival_time(choice(DATES)),
            )
            for _ in range(count)
        ]
        return [
            *rows,
            *rows[:2],
            *((*row[:3], *generate_period(), row[-1]) for row in rows[:6]),
        ]

    def generate_timestamp() -> datetime:
        base = choice(
            [datetime(2022, 10, 2, 2), datetime(2022, 10, 2, 14), datetime(2022, 10, 6)]
        )
        minutes = 5 * rng.randint(-4, 4)
        micros = choice([0, 0, 999_999])
        return base + timedelta(minutes=minutes, microseconds=micros)

    observations = []
    targets = ["bal_fct", "ou_dim", "ccy_dim", "pd_dim", "cst_dim", "x.bal_fct"]
    jobs = [
        *(f"{mart}.{target}" for mart in ("m", "") for target in targets),
        "bal_fct",
    ]
    for run_index in range(90):
        job = choice(jobs)
        base_ts = generate_timestamp()
        batch_id = choice([-1, 1, 2, 3, 4, 70_000, 2**40])
        for observation_type in rng.choices(
            ["LAUNCH", "POLL", "poll"], [3, 7, 1], k=rng.randint(1, 6)
        ):
            seen_ts = base_ts + timedelta(
                minutes=choice([-5, 0, 5, 5, 10, 15, 20, 150])
            )
            start_ts = base_ts - timedelta(minutes=choice([0, 0, 0, 10]))
            observations.append(
                (
                    batch_id,
                    job,
                    f"r{run_index % 40}",
                    seen_ts.date(),
                    observation_type,
                    start_ts,
                    seen_ts,
                    choice(STATUSES),
                )
            )
    rng.shuffle(observations)

    skewed_accounts = [*accounts, *["a0"] * 8]
    balances = generate_snapshots(
        list(range(45)), skewed_accounts, [*currencies, *["y0"] * 6], AMOUNTS, AMOUNTS
    )
    statuses = ["ACTIVE", "ACTIVE", "DORMANT", "active", None]
    return {
        "ou": generate_snapshots(units, CODES, CODES, CODES),
        "ccy": generate_snapshots(currencies, CODES, CODES),
        "pd": generate_snapshots(products, CODES, CODES),
        "ri": generate_snapshots(_generate_ids("r", 8), CODES),
        "ip": generate_snapshots([*customers[2:], " "], NAMES),
        "cst": generate_snapshots(
            customers, CODES, CODES, CODES, statuses, LIFETIMES, LIFETIMES
        ),
        "ar": generate_snapshots(accounts, CODES),
        "ar_tvr_smy": [
            (account, sub_account, *rest) for sub_account, account, *rest in balances
        ],
        "ac_ar_dim": [
            (key, choice(CODES[2:]), *generate_period())
            for key in [*range(-3, 22), 2**63 - 1]
        ],
        "ipx_rltnp": [
            *generate_links(22, customers, units, LinkType.CUSTOMER_UNIT),
            *generate_links(22, customers, units, LinkType.CUSTOMER_LOCATION),
            *generate_links(24, units, units, LinkType.PARENT),
            *generate_links(12, customers, customers, LinkType.PARENT),
            *generate_links(6, customers, [*customers, *units], LinkType.RELATED),
        ],
        "arx_rltnp": [
            *generate_links(40, accounts, products, LinkType.MAIN_PRODUCT),
            *generate_links(40, accounts, customers, LinkType.HOLDER),
            *generate_links(30, accounts, units, LinkType.BOOKING_UNIT),
        ],
        "run_status": [(seq, *row) for seq, row in enumerate(observations)],
    }
