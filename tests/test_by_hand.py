"""Tests for reports and audits against hand-calculated results, independent of the SQL definitions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.functions.dates import OPEN_END_DATE
from starloom.jobs import JOBS
from tests.bank import FRIDAY, MONDAY, THURSDAY, build_bank_tables
from tests.support import assert_same_rows, collect_sorted_rows, write_sources


def at(offset_minutes: int) -> datetime:
    return datetime(2022, 9, 30, 10) + timedelta(minutes=offset_minutes)


def to_decimals(*amounts: float) -> list[Decimal]:
    return [Decimal(str(amount)) for amount in amounts]


# Job name, run ID, start time, observation time and status. Times are minute offsets for at().
OBSERVED_RUNS = [
    ("m.ou_dim", "a", 0, 10, "FAILED"),
    ("m.ou_dim", "b", 10, 20, "STOPPED"),
    ("m.ou_dim", "c", 20, 30, "TIMEOUT"),
    ("m.ou_dim", "d", 30, 70, "SUCCEEDED"),
    ("m.ccy_dim", "e", 5, 25, "SUCCEEDED"),
    ("m.pd_dim", "f", 22, 40, "SUCCEEDED"),
    ("m.bal_fct", "g", 40, 50, "ERROR"),
]
SEPTEMBER = date(2022, 9, 1)
OCTOBER = date(2022, 10, 1)
ON_FRIDAY, ON_MONDAY = (f"snap_dt = DATE '{day}'" for day in (FRIDAY, MONDAY))

# Maps each job name to a filter predicate and the rows expected after applying it.
EXPECTED = {
    "balance_cube": (
        f"{ON_FRIDAY} AND rolled_up IN (0, 3, 7)",
        [
            (FRIDAY, 0, "north", "savings", "eur", 1, 1, *to_decimals(100.5)),
            (FRIDAY, 0, None, None, "eur", 1, 1, *to_decimals(-30.25)),
            (FRIDAY, 3, "north", None, None, 1, 1, *to_decimals(100.5)),
            (FRIDAY, 3, None, None, None, 1, 1, *to_decimals(-30.25)),
            (FRIDAY, 7, None, None, None, 2, 2, *to_decimals(70.25)),
        ],
    ),
    "balance_month_summary": (
        "sub_ac_id = 1",
        [
            (1, SEPTEMBER, 2, *to_decimals(100.5, 80, 100.5), 90.25),
            (1, OCTOBER, 3, *to_decimals(90, 90, 100.5), 97.0),
        ],
    ),
    "balance_movement": (
        "true",
        [
            (FRIDAY, "eur", *to_decimals(80, 1, -30.25, 0, 0, 20.5, 0, 70.25)),
            (MONDAY, "eur", *to_decimals(70.25, 1, 7, 1, -30.25, 0, 10.5, 97)),
        ],
    ),
    "balance_as_was_as_is": (
        ON_FRIDAY,
        [
            (FRIDAY, "north", *to_decimals(100.5, 0, 100.5, 0)),
            (FRIDAY, "south", *to_decimals(0, 100.5, 0, 100.5)),
            (FRIDAY, None, *to_decimals(-30.25, -30.25, 0, 0)),
        ],
    ),
    "customer_holdings": (
        ON_FRIDAY,
        [(FRIDAY, "ann", 2, 1, 1, 50.25, 30.25), (FRIDAY, "bob", 1, 1, 1, 50.25, 0.0)],
    ),
    "top_customers_per_unit": (
        f"{ON_FRIDAY} OR {ON_MONDAY}",
        [
            (FRIDAY, "north", 1, "bob", *to_decimals(100.5), 2),
            (FRIDAY, "north", 2, "ann", *to_decimals(70.25), 2),
            (MONDAY, "north", 1, "ann", *to_decimals(90), 2),
            (MONDAY, "north", 2, "bob", *to_decimals(90), 2),
        ],
    ),
    "snapshot_churn": (
        ON_MONDAY,
        [
            ("ar", MONDAY, FRIDAY, 0, 0, 1, 0, 1),
            ("cst", MONDAY, FRIDAY, 0, 0, 0, 0, 2),
            ("ip", MONDAY, FRIDAY, 0, 0, 0, 1, 1),
            ("ri", MONDAY, FRIDAY, 0, 0, 0, 0, 1),
        ],
    ),
    "dim_close_vanished": (
        "true",
        [
            ("joint", "001", THURSDAY, OPEN_END_DATE, None),
            ("loan", "002", THURSDAY, MONDAY, "vanished"),
        ],
    ),
    "fact_control_totals": (
        "rpt_dt_dim_id >= 20220930",
        [
            (20220930, *to_decimals(2, 70.25, 0, 0, 0.25, 4, 270, 200), 1, 1, 0, 0),
            (20221003, *to_decimals(2, 97, 1, 7, 0, 3, 270, 180), 0, 0, 0, 0),
        ],
    ),
    "star_balance_mart": (
        "rpt_dt_dim_id = 20220930",
        [
            (
                20220930,
                "customer",
                "RETAIL",
                "ACTIVE",
                "N",
                "SAV",
                "EUR",
                2,
                1,
                2,
                200,
                0,
                200,
            ),
            (
                20220930,
                "customer",
                "RETAIL",
                "ACTIVE",
                "N",
                None,
                "EUR",
                1,
                0,
                1,
                0,
                30,
                -30,
            ),
            (20220930, "unit", None, None, "N", "SAV", "EUR", 1, 1, 0, 100, 0, 100),
        ],
    ),
    "run_peak_concurrency": ("true", [(at(0), 7, 3, at(22)), (at(60), 1, 1, at(60))]),
    "fact_run_order_audit": (
        "true",
        [
            ("m.bal_fct", "g", at(40), "ou_dim", "TIMEOUT", at(30)),
            ("m.bal_fct", "g", at(40), "cst_dim", None, None),
        ],
    ),
    "job_failure_streaks": (
        "true",
        [
            ("m.ou_dim", "a", at(10), 2, "d", at(70)),
            ("m.bal_fct", "g", at(50), 1, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> str:
    observations = [
        (
            seq,
            1,
            job_name,
            run_id,
            FRIDAY,
            "POLL",
            at(start_minute),
            at(observed_minute),
            status,
        )
        for seq, (job_name, run_id, start_minute, observed_minute, status) in enumerate(
            OBSERVED_RUNS
        )
    ]
    tables = build_bank_tables() | {"run_status": observations}
    return write_sources(tmp_path_factory.mktemp("bank"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, bank, name):
    predicate, expected = EXPECTED[name]
    assert_same_rows(
        collect_sorted_rows(JOBS[name](spark, bank).filter(predicate)), expected
    )


def test_fact_has_full_balance_once_per_holder_and_unit(spark, bank):
    fact_df = JOBS["fact_balance_load"](spark, bank).filter("rpt_dt_dim_id = 20220930")
    assert collect_sorted_rows(
        fact_df, "acg_ar_dim_id", "cst_id", "ou_id", "pd_id", "cls_bal_lcy"
    ) == [
        (None, "ann", None, None, -30),
        (11, None, "north", "savings", 100),
        (11, "ann", None, "savings", 100),
        (11, "bob", None, "savings", 100),
    ]
