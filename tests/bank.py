"""A synthetic banking dataset small enough to compute expected results by hand.

Account ``joint`` is held by Ann and Bob and moves from unit ``north`` to ``south`` on Monday.
Account ``loan`` is held only by Ann and has no Monday snapshot. Ann's name changes on Monday.
"""

from datetime import date
from decimal import Decimal

from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.link_types import LinkType
from tests.awkward import type_id
from tests.support import get_arrival_time

THURSDAY, FRIDAY, MONDAY = DAYS = (
    date(2022, 9, 29),
    date(2022, 9, 30),
    date(2022, 10, 3),
)


def on(days: tuple[date, ...], *values: object) -> list[tuple]:
    """Return one snapshot row per day with the given values and an on-time load timestamp."""
    return [(*values, day, get_arrival_time(day)) for day in days]


def make_balance_row(day: date, account: str, sub_account: int, amount: str) -> tuple:
    return (
        account,
        sub_account,
        "eur",
        Decimal(amount),
        Decimal(amount),
        day,
        get_arrival_time(day),
    )


def make_relationship_row(
    source_id: str,
    target_id: str,
    link_type: LinkType,
    start: date = THURSDAY,
    end: date = OPEN_END_DATE,
) -> tuple:
    return source_id, target_id, type_id(link_type), start, end, get_arrival_time(start)


def build_bank_tables() -> dict[str, list[tuple]]:
    profile = "RETAIL", "PERSON", "ACTIVE", None, None
    return {
        "ou": on(DAYS, "north", "N", "N", "core") + on(DAYS, "south", "S", "S", "core"),
        "ccy": on(DAYS, "eur", "EUR", "core"),
        "pd": on(DAYS, "savings", "SAV", "core"),
        "ri": on(DAYS[:1], "desk", "old") + on(DAYS[1:], "desk", "new"),
        "ip": on(DAYS[:2], "ann", "Ann")
        + on(DAYS[2:], "ann", "Anna")
        + on(DAYS, "bob", "Bob"),
        "cst": on(DAYS, "ann", "A", *profile) + on(DAYS, "bob", "B", *profile),
        "ar": on(DAYS, "joint", "001") + on(DAYS[:2], "loan", "002"),
        "ar_tvr_smy": [
            make_balance_row(THURSDAY, "joint", 1, "80.00"),
            make_balance_row(FRIDAY, "joint", 1, "100.50"),
            make_balance_row(FRIDAY, "loan", 2, "-30.25"),
            make_balance_row(MONDAY, "joint", 1, "90.00"),
            make_balance_row(MONDAY, "unknown", 3, "7.00"),
        ],
        "ac_ar_dim": [(11, "001", THURSDAY, OPEN_END_DATE)],
        "ipx_rltnp": [
            make_relationship_row(customer_id, "north", LinkType.CUSTOMER_UNIT)
            for customer_id in ("ann", "bob")
        ],
        "arx_rltnp": [
            make_relationship_row("joint", "ann", LinkType.HOLDER),
            make_relationship_row("joint", "bob", LinkType.HOLDER),
            make_relationship_row("joint", "north", LinkType.BOOKING_UNIT, end=MONDAY),
            make_relationship_row(
                "joint", "south", LinkType.BOOKING_UNIT, start=MONDAY
            ),
            make_relationship_row("joint", "savings", LinkType.MAIN_PRODUCT),
            make_relationship_row("loan", "ann", LinkType.HOLDER),
        ],
    }


def exclude_day(tables: dict[str, list[tuple]], day: date) -> dict[str, list[tuple]]:
    """Return the tables without the snapshots for ``day``, as if its extracts had not arrived."""
    snapshot_tables = [
        name for name in tables if "rltnp" not in name and name != "ac_ar_dim"
    ]
    return tables | {
        name: [row for row in tables[name] if row[-2] != day]
        for name in snapshot_tables
    }
