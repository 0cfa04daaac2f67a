"""Test that multi-date loads produce the same rows as single-date loads with less shuffling."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import date_array
from starloom.operators import day_sets
from starloom.operators.joins import join_as_of
from starloom.operators.skew import HotKeys
from starloom.plans.dimensions.specs import CUSTOMER
from starloom.plans.facts.balance import fact_rows, load_star_schema
from tests.steady_bank import DAYS, NUM_CUSTOMER_DAYS, build_steady_state_tables
from tests.support import (
    create_df,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    create_sources,
)


@pytest.mark.parametrize("dates", [DAYS[1:2], DAYS[:9:2]], ids=["one", "several"])
def test_as_of_join_with_day_sets_preserves_duplicates_gaps_and_nulls(strained, dates):
    rng = random.Random(0)
    keys = [*"aaaabcdefgh", None]
    boundary_dates = [*DAYS[:9], None]
    left_rows = [(rng.choice(keys), rng.choice(dates)) for _ in range(60)]
    right_rows = [
        (rng.choice(keys), n, *rng.choices(boundary_dates, k=2)) for n in range(50)
    ]
    periods = [row for row in right_rows if None not in row]
    expected = [
        (key, day, matched_value)
        for key, day in left_rows
        for matched_value in [
            n for k, n, start, end in periods if k == key and start <= day < end
        ]
        or [None]
    ]
    days = day_sets.DaySets(dates)
    snapshots_df = create_df(strained, "k string, snap_dt date", left_rows)
    versions_df = create_df(
        strained, "k string, n int, eff_dt date, end_dt date", right_rows
    )
    merged_df = days.of_snapshots(snapshots_df, HotKeys.find(snapshots_df, ["k"]))
    joined_df = join_as_of(merged_df, versions_df, ["k"], dates, days=days)
    daily_df = joined_df.withColumn("snap_dt", F.explode(date_array(dates)))
    daily_df = daily_df.filter(
        F.col(day_sets.DAYS_COLUMN).bitwiseAND(days.of_date()) != 0
    )
    assert collect_sorted_rows(daily_df, "k", "snap_dt", "n") == sort_rows(expected)


def test_fact_build_does_not_shuffle_links_and_versions_per_date(spark, warehouse):
    sources = create_sources(spark, **build_steady_state_tables())
    rows = []
    load_star_schema(warehouse, sources)
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: rows.extend(collect_sorted_rows(fact_rows(warehouse, sources, DAYS))),
    )
    assert len(rows) == 2 * NUM_CUSTOMER_DAYS
    assert shuffled_row_count < 5 * NUM_CUSTOMER_DAYS


def test_customer_validation_and_change_detection_share_one_shuffle(spark):
    sources = create_sources(spark, **build_steady_state_tables())
    rows = []
    delta_df = CUSTOMER.delta(CUSTOMER.candidates(sources, DAYS), None)
    assert (
        count_shuffled_rows(spark, lambda: rows.extend(collect_sorted_rows(delta_df)))
        < 3.5 * NUM_CUSTOMER_DAYS
    )
    assert len(rows) * len(DAYS) == NUM_CUSTOMER_DAYS
