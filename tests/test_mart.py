"""Test the mart's shuffle volume and its handling of sums that overflow a bigint."""

from starloom.functions.dates import date_key_of
from starloom.plans.facts.balance import FACT_SCHEMA, get_fact_table
from starloom.plans.reports.mart import get_mart_table, refresh_mart
from tests.bank import FRIDAY
from tests.support import create_df, collect_sorted_rows, count_shuffled_rows


def test_refresh_shuffles_each_fact_row_once(spark, warehouse):
    max_bigint = 2**63 - 1
    date_key = date_key_of(FRIDAY)
    rows = [
        (n // 2, n % 7, None, None, None, 1, max_bigint * (-1) ** n, date_key)
        for n in range(400)
    ]
    get_fact_table(warehouse).append(create_df(spark, FACT_SCHEMA, rows))
    assert count_shuffled_rows(
        spark, lambda: refresh_mart(warehouse, [FRIDAY])
    ) < 1.2 * len(rows)
    expected_row = (
        date_key,
        "customer",
        *[None] * 5,
        400,
        200,
        7,
        200 * max_bigint,
        200 * max_bigint,
        400,
    )
    assert collect_sorted_rows(get_mart_table(warehouse).read()) == [expected_row]
