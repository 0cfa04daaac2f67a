"""Synthetic banking test data that stays constant across daily snapshots."""

from datetime import timedelta

from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.link_types import LinkType
from tests.bank import THURSDAY, make_balance_row, make_relationship_row, on

DAYS = tuple(THURSDAY + timedelta(days=n) for n in range(20))
CUSTOMER_IDS = [f"p{n}" for n in range(50)]
NUM_CUSTOMER_DAYS = len(CUSTOMER_IDS) * len(DAYS)


def build_steady_state_tables() -> dict[str, list[tuple]]:
    """Build source tables with one account per customer, linked to a product and booking unit."""
    profile = "RETAIL", "PERSON", "ACTIVE", None, None
    return {
        "ou": on(DAYS, "north", "N", "N", "core"),
        "ccy": on(DAYS, "eur", "EUR", "core"),
        "pd": on(DAYS, "savings", "SAV", "core"),
        "ip": [
            row
            for customer_id in CUSTOMER_IDS
            for row in on(DAYS, customer_id, customer_id.upper())
        ],
        "cst": [
            row
            for customer_id in CUSTOMER_IDS
            for row in on(DAYS, customer_id, customer_id, *profile)
        ],
        "ar": [
            row
            for customer_id in CUSTOMER_IDS
            for row in on(DAYS, customer_id, customer_id)
        ],
        "ar_tvr_smy": [
            make_balance_row(day, customer_id, 1, "5.00")
            for customer_id in CUSTOMER_IDS
            for day in DAYS
        ],
        "ac_ar_dim": [
            (n, customer_id, THURSDAY, OPEN_END_DATE)
            for n, customer_id in enumerate(CUSTOMER_IDS)
        ],
        "ipx_rltnp": [
            make_relationship_row(customer_id, "north", LinkType.CUSTOMER_UNIT)
            for customer_id in CUSTOMER_IDS
        ],
        "arx_rltnp": [
            *(
                make_relationship_row(customer_id, customer_id, LinkType.HOLDER)
                for customer_id in CUSTOMER_IDS
            ),
            *(
                make_relationship_row(customer_id, "north", LinkType.BOOKING_UNIT)
                for customer_id in CUSTOMER_IDS
            ),
            *(
                make_relationship_row(customer_id, "savings", LinkType.MAIN_PRODUCT)
                for customer_id in CUSTOMER_IDS
            ),
        ],
    }
