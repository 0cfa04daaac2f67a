"""Tests for fact tables partitioned by report date: surrogate keys, reloads, merges and repairs."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.errors import DimensionsNotReady
from starloom.functions.dates import OPEN_END_DATE, date_key, date_key_of
from starloom.functions.link_types import LinkType
from starloom.plans.accounts import get_account_links
from starloom.plans.dimensions.loader import get_dimension_table
from starloom.plans.facts.balance import (
    FACT_DIMENSIONS,
    get_fact_table,
    load_fact,
    load_star_schema,
)
from starloom.plans.facts.corrections import (
    KEYED_FACT_SCHEMA,
    merge_balances,
    repair_account_keys,
)
from starloom.sources.catalog import ParquetSources
from starloom.sources.sinks import REPORT_DATE, get_report_dates
from starloom.sources.warehouse import Warehouse
from tests.support import (
    get_arrival_time,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    create_sources,
)

FRIDAY = date(2022, 9, 30)
MONDAY = date(2022, 10, 3)


@pytest.fixture(scope="module")
def star(spark, awkward):
    warehouse = Warehouse(spark)
    load_star_schema(warehouse, ParquetSources(spark, awkward))
    return warehouse


def test_fact_load_raises_when_dimensions_are_not_loaded(spark, warehouse):
    with pytest.raises(DimensionsNotReady, match="cst_dim"):
        load_fact(warehouse, create_sources(spark), FRIDAY)


@pytest.mark.parametrize("dimension", FACT_DIMENSIONS, ids=lambda d: d.name)
def test_surrogate_keys_reference_versions_valid_on_report_date(star, dimension):
    key = dimension.surrogate_key
    report_date_key = F.col(REPORT_DATE)
    keyed_df = get_fact_table(star).read().dropna(subset=[key])
    is_valid = (date_key(F.col("eff_dt")) <= report_date_key) & (
        report_date_key < date_key(F.col("end_dt"))
    )
    matched_df = keyed_df.join(get_dimension_table(star, dimension).read(), key).filter(
        is_valid
    )
    assert matched_df.count() == keyed_df.count() > 0


def test_clearing_and_reloading_date_preserves_other_partitions(spark, awkward, star):
    initial_table = get_fact_table(star)
    other_partitions = {
        folder for folder in initial_table.folders if not folder.endswith("=20220930")
    }
    cleared_table = load_fact(star, create_sources(spark), FRIDAY)
    assert FRIDAY in get_report_dates(initial_table)
    assert set(cleared_table.folders) == other_partitions
    for _ in range(2):
        reloaded_table = load_fact(star, ParquetSources(spark, awkward), FRIDAY)
        assert other_partitions < set(reloaded_table.folders)
        assert collect_sorted_rows(reloaded_table.read()) == collect_sorted_rows(
            initial_table.read()
        )


def test_link_type_and_validity_filters_are_pushed_down(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    links_df = get_account_links(
        ParquetSources(session, awkward), [FRIDAY], LinkType.HOLDER
    )
    pushed_filters, read_schema = (
        get_physical_plan(links_df.select("ar_id"))
        .split("PushedFilters")[1]
        .split("ReadSchema")
    )
    assert "EqualTo(rltnp_tp_id," in pushed_filters
    assert "LessThanOrEqual(eff_dt,2022-09-30)" in pushed_filters
    assert "obj_id" not in read_schema


def test_merge_does_not_overwrite_newer_balance_with_older(spark, warehouse):
    def merge_rows(*rows):
        balances = [
            (
                "a",
                1,
                "y",
                amount,
                amount,
                day,
                get_arrival_time(day) + timedelta(days=delay),
            )
            for amount, day, delay in rows
        ]
        return merge_balances(
            warehouse, create_sources(spark, ar_tvr_smy=balances).table("ar_tvr_smy")
        )

    initial_table = merge_rows((None, FRIDAY, 2), (Decimal(7), MONDAY, 0))
    merged_table = merge_rows((Decimal(5), FRIDAY, 0))
    assert collect_sorted_rows(merged_table.read(), "snap_dt", "cls_bal_lcy") == [
        (FRIDAY, None),
        (MONDAY, 7),
    ]
    assert (
        merged_table.read([MONDAY]).inputFiles()
        == initial_table.read([MONDAY]).inputFiles()
    )


def test_repair_rewrites_only_partitions_with_backfilled_keys(spark, warehouse):
    friday_key = date_key_of(FRIDAY)
    monday_key = date_key_of(MONDAY)
    rows = [
        (friday_key, 1, "early", None, 5, False),
        (monday_key, 2, "unknown", None, 6, False),
    ]
    fact_table = warehouse.table("fact", KEYED_FACT_SCHEMA, REPORT_DATE)
    fact_table = fact_table.append(create_df(spark, KEYED_FACT_SCHEMA, rows))
    versions_df = create_sources(
        spark, ac_ar_dim=[(9, "early", MONDAY, OPEN_END_DATE)]
    ).table("ac_ar_dim")
    repaired_table = repair_account_keys(fact_table, versions_df)
    assert collect_sorted_rows(repaired_table.read()) == [
        (friday_key, 1, "early", 9, 5, True),
        rows[1],
    ]
    assert (
        repaired_table.read([monday_key]).inputFiles()
        == fact_table.read([monday_key]).inputFiles()
    )
    assert repair_account_keys(repaired_table, versions_df) == repaired_table


def test_repair_shuffle_scales_with_missing_keys_not_dimension_size(spark, warehouse):
    date_keys = [date_key_of(FRIDAY - timedelta(days=offset)) for offset in range(500)]
    rows = [
        (day, n, str(n), None if n < 3 else n, 5, False)
        for n, day in enumerate(date_keys)
    ]
    fact_table = warehouse.table("fact", KEYED_FACT_SCHEMA, REPORT_DATE)
    fact_table = fact_table.append(create_df(spark, KEYED_FACT_SCHEMA, rows))
    sources = create_sources(
        spark, ac_ar_dim=[(n, str(n), MONDAY, OPEN_END_DATE) for n in range(5000)]
    )
    versions_df = sources.table("ac_ar_dim")
    assert (
        count_shuffled_rows(spark, lambda: repair_account_keys(fact_table, versions_df))
        < 20
    )
    assert fact_table.latest().read().filter("repaired").count() == 3
