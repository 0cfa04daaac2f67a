"""A stored warehouse over time: outages, late rows, archiving and erasure."""

import pyarrow.dataset as ds
import pytest

from starloom import cli
from starloom.errors import BackdatedLoad, DimensionsNotReady
from starloom.functions import dates
from starloom.functions.dates import OPEN_END_DATE
from starloom.plans import backfill as backfilling
from starloom.plans.backfill import STAR_SOURCES, backfill, restate
from starloom.plans.daily_run import run_day
from starloom.plans.dimensions.comparison import reconcile_histories
from starloom.plans.dimensions.erasure import erase_customers
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.progress import get_last_loaded_date
from starloom.plans.dimensions.recovery import load_skipped_dates, roll_back
from starloom.plans.dimensions.specs import CUSTOMER, DIMENSION_JOBS, PARTY, RESOURCE
from starloom.plans.facts.balance import (
    FACT_DIMENSIONS,
    get_fact_table,
    load_fact,
    load_star_schema,
    with_business_keys,
)
from starloom.plans.facts.reconciliation import find_stale_keys
from starloom.plans.reports.mart import refresh_mart
from starloom.plans.retention import archive_before
from starloom.sources.catalog import OnTimeSources
from starloom.sources.sinks import get_report_dates
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from tests.bank import (
    DAYS,
    FRIDAY,
    MONDAY,
    THURSDAY,
    build_bank_tables,
    on,
    exclude_day,
)
from tests.support import (
    get_arrival_time,
    create_df,
    collect_sorted_rows,
    create_sources,
    write_sources,
)


def read_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    """All tables of the daily run, without their surrogate keys."""
    fact = with_business_keys(warehouse, get_fact_table(warehouse).read())
    tables = [
        fact,
        *(get_dimension_table(warehouse, d).read() for d in DIMENSION_JOBS.values()),
    ]
    keys = [d.surrogate_key for d in DIMENSION_JOBS.values() if d.surrogate_key]
    return [collect_sorted_rows(table.drop(*keys)) for table in tables]


def get_warehouse_tables(warehouse: Warehouse) -> list[Table]:
    return [
        get_fact_table(warehouse),
        *(get_dimension_table(warehouse, d) for d in FACT_DIMENSIONS),
    ]


def stop(*arguments, **options):
    raise InterruptedError


@pytest.fixture(scope="module")
def tables():
    renamed_on_friday = on(DAYS[:1], "bob", "Bob") + on(DAYS[1:], "bob", "Rob")
    return build_bank_tables() | {"ip": on(DAYS, "ann", "Ann") + renamed_on_friday}


@pytest.fixture(scope="module")
def sources(spark, tables):
    return create_sources(spark, **tables)


@pytest.fixture(scope="module")
def uninterrupted(spark, sources):
    warehouse = Warehouse(spark)
    backfill(warehouse, sources)
    return read_warehouse_rows(warehouse)


def test_catching_up_before_the_extracts_are_there_loses_no_date(
    spark, warehouse, sources
):
    load_pending_snapshots(
        warehouse,
        RESOURCE,
        create_sources(spark, ri=on(DAYS[:1], "desk", "old")),
        MONDAY,
    )
    stored = load_pending_snapshots(warehouse, RESOURCE, sources, MONDAY).read()
    assert collect_sorted_rows(stored, "eff_dt", "rsc_code") == [
        (THURSDAY, "old"),
        (FRIDAY, "new"),
    ]


def test_a_day_that_ran_too_early_can_be_run_again(
    spark, warehouse, tables, uninterrupted
):
    early = create_sources(spark, **exclude_day(tables, MONDAY))
    complete = create_sources(spark, **tables)
    backfill(warehouse, early)
    assert run_day(warehouse, early, MONDAY).succeeded
    with pytest.raises(DimensionsNotReady):
        load_fact(warehouse, complete, MONDAY)
    assert not run_day(warehouse, complete, MONDAY, stop_before_fact=True).finished
    assert run_day(warehouse, complete, MONDAY).succeeded
    assert read_warehouse_rows(warehouse) == uninterrupted


def test_a_backfill_fills_a_missing_middle_date_once(
    spark, warehouse, tables, sources, uninterrupted, monkeypatch
):
    monkeypatch.setattr(dates, "DATES_PER_STEP", 1)
    backfill(warehouse, create_sources(spark, **exclude_day(tables, FRIDAY)))
    thursday = get_fact_table(warehouse).read([20220929]).inputFiles()
    backfill(warehouse, sources)
    filled = get_warehouse_tables(warehouse)
    backfill(warehouse, sources)
    assert get_warehouse_tables(warehouse) == filled
    assert read_warehouse_rows(warehouse) == uninterrupted
    assert find_stale_keys(warehouse).filter("stale_rows > 0").isEmpty()
    assert get_fact_table(warehouse).read([20220929]).inputFiles() == thursday


@pytest.mark.parametrize(
    ("name", "day"), [("cst", MONDAY), ("ip", FRIDAY), ("ou", MONDAY)]
)
def test_a_backfill_takes_in_one_extract_that_came_after_the_others(
    spark, warehouse, tables, sources, uninterrupted, name, day
):
    backfill(
        warehouse,
        create_sources(spark, **tables | {name: exclude_day(tables, day)[name]}),
    )
    backfill(warehouse, sources)
    filled = get_warehouse_tables(warehouse)
    backfill(warehouse, sources)
    assert get_warehouse_tables(warehouse) == filled
    assert read_warehouse_rows(warehouse) == uninterrupted


def test_a_day_that_ran_before_its_names_came_runs_again(
    spark, warehouse, tables, sources
):
    nameless = create_sources(
        spark, **tables | {"ip": exclude_day(tables, MONDAY)["ip"]}
    )
    load_pending_snapshots(warehouse, CUSTOMER, sources, FRIDAY)
    for state in (nameless, sources):
        assert run_day(warehouse, state, MONDAY, ["dim_customer_load"]).succeeded
    assert collect_sorted_rows(
        warehouse.read("cst_dim"), "cst_nm", "eff_dt", "end_dt"
    ) == [
        ("Ann", THURSDAY, OPEN_END_DATE),
        ("Bob", THURSDAY, FRIDAY),
        ("Rob", FRIDAY, OPEN_END_DATE),
    ]


def test_a_dimension_stored_without_its_list_of_dates_gets_what_it_lost(
    spark, warehouse, sources
):
    rows = create_df(
        spark, RESOURCE.schema, [(1, "desk", "old", THURSDAY, OPEN_END_DATE)]
    )
    get_dimension_table(warehouse, RESOURCE).append(
        rows, loaded_through=str(MONDAY), last_key=1
    )
    assert get_last_loaded_date(roll_back(warehouse, RESOURCE.name, FRIDAY)) == FRIDAY
    load_skipped_dates(warehouse, RESOURCE, sources)
    stored = load_pending_snapshots(warehouse, RESOURCE, sources).read()
    assert collect_sorted_rows(stored, "eff_dt", "rsc_code") == [
        (THURSDAY, "old"),
        (FRIDAY, "new"),
    ]


def test_a_cleared_date_stays_empty_until_it_is_asked_for(warehouse, tables, tmp_path):
    place = ["--warehouse", warehouse.root]
    origin = ["--sources", write_sources(tmp_path, tables)]
    assert cli.main(["clear-fact", *place, "--date", str(FRIDAY)]) == cli.EXIT_OK
    assert cli.main(["backfill", *place, *origin]) == cli.EXIT_OK
    assert get_report_dates(get_fact_table(warehouse)) == [THURSDAY, MONDAY]
    assert (
        cli.main(["reload-fact", *place, *origin, "--date", str(FRIDAY)]) == cli.EXIT_OK
    )
    assert get_report_dates(get_fact_table(warehouse)) == list(DAYS)


def test_a_stopped_restatement_is_completed_and_rewrites_only_what_changes(
    spark, warehouse, monkeypatch
):
    late = [
        ("ann", "Anna", FRIDAY, get_arrival_time(MONDAY)),
        ("bob", "Bob", THURSDAY, get_arrival_time(MONDAY)),
    ]
    names = (
        on((THURSDAY,), "ann", "Ann")
        + on((MONDAY,), "ann", "Anna")
        + on(DAYS, "bob", "Bob")
    )
    sources = create_sources(spark, **build_bank_tables() | {"ip": names + late})
    before = load_star_schema(warehouse, OnTimeSources(sources, STAR_SOURCES))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfilling, "fact_rows", stop)
        restate(warehouse, sources)
    assert not find_stale_keys(warehouse).filter("stale_rows > 0").isEmpty()
    # Friday's version gets its name and keeps its key; Monday's is no change any more and goes.
    assert restate(warehouse, sources) == [20221003]
    assert restate(warehouse, sources) == []
    assert (
        before.latest().read([20220929]).inputFiles()
        == before.read([20220929]).inputFiles()
    )


def test_a_stopped_archiving_loses_and_doubles_nothing(
    spark, warehouse, sources, monkeypatch
):
    load_star_schema(warehouse, sources)
    archive = Warehouse(spark)
    everything = [
        collect_sorted_rows(table.read()) for table in get_warehouse_tables(warehouse)
    ]
    replace = Table.replace_partitions

    def stop_at_live_dimensions(table, *arguments, **properties):
        return (stop if "archived_through" in properties else replace)(
            table, *arguments, **properties
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", stop_at_live_dimensions)
        archive_before(warehouse, archive, MONDAY)
    archive_before(warehouse, archive, MONDAY)
    moved = get_warehouse_tables(warehouse), get_warehouse_tables(archive)
    archive_before(warehouse, archive, MONDAY)
    backfill(warehouse, sources, dimensions=FACT_DIMENSIONS)
    assert (get_warehouse_tables(warehouse), get_warehouse_tables(archive)) == moved
    assert [
        collect_sorted_rows(live.read().union(old.read())) for live, old in zip(*moved)
    ] == everything
    assert get_report_dates(get_fact_table(archive)) == [THURSDAY]
    assert collect_sorted_rows(archive.read("cst_dim"), "cst_nm") == [("Bob",)]
    with pytest.raises(BackdatedLoad, match="archive"):
        load_fact(warehouse, sources, THURSDAY)


@pytest.fixture(scope="module")
def archived(spark, tables):
    """A warehouse whose fact lacks Thursday, and its archive of all before Monday."""
    warehouse = Warehouse(spark)
    archive = Warehouse(spark)
    balances = exclude_day(tables, THURSDAY)["ar_tvr_smy"]
    load_star_schema(
        warehouse, create_sources(spark, **tables | {"ar_tvr_smy": balances})
    )
    archive_before(warehouse, archive, MONDAY)
    return warehouse, archive


def test_no_date_is_loaded_once_its_versions_may_be_in_the_archive(archived, sources):
    warehouse, _ = archived
    backfill(warehouse, sources, dimensions=FACT_DIMENSIONS)
    assert get_report_dates(get_fact_table(warehouse)) == [FRIDAY, MONDAY]
    for day in (THURSDAY, FRIDAY):
        with pytest.raises(BackdatedLoad, match="archive"):
            load_fact(warehouse, sources, day)


def test_an_erasure_reaches_the_archive(spark, archived):
    warehouse, archive = archived
    replaced = erase_customers(warehouse, create_df(spark, "cst_id string", [("bob",)]))
    assert collect_sorted_rows(archive.read("cst_dim"), "cst_id", "cst_nm") == [
        ("bob", None)
    ]
    assert set(archive.open("cst_dim").unused_folders()) < set(replaced)


def test_erased_names_stay_only_in_the_folders_listed_for_deletion(
    spark, warehouse, sources, tmp_path
):
    before = load_pending_snapshots(warehouse, CUSTOMER, sources, FRIDAY)
    load_pending_snapshots(warehouse, PARTY, sources, FRIDAY)
    replaced = erase_customers(
        warehouse, create_df(spark, "cst_id string", [("bob",), (None,)])
    )
    after = load_pending_snapshots(warehouse, CUSTOMER, sources)
    assert collect_sorted_rows(after.read().drop("cst_nm")) == collect_sorted_rows(
        before.read().drop("cst_nm")
    )
    assert collect_sorted_rows(after.read(), "cst_nm") == [(None,), (None,), ("Ann",)]
    with pytest.raises(FileNotFoundError, match="withdrawn"):
        after.at(before.version)
    files = map(str, tmp_path.rglob("*.parquet"))
    naming = [
        file for file in files if "Rob" in str(ds.dataset(file).to_table().to_pydict())
    ]
    assert naming and all(file.startswith(tuple(replaced)) for file in naming)


def test_a_refresh_of_the_mart_leaves_other_dates_alone(warehouse, sources):
    load_star_schema(warehouse, sources)
    before = refresh_mart(warehouse, DAYS)
    after = refresh_mart(warehouse, [FRIDAY])
    assert collect_sorted_rows(after.read()) == collect_sorted_rows(before.read())
    assert len(set(after.folders) - set(before.folders)) == 1


def test_histories_are_compared_by_day_and_not_by_version(spark):
    schema = "k int, v int, eff_dt date, end_dt date"
    left = [
        (1, 5, THURSDAY, FRIDAY),
        (1, 9, FRIDAY, FRIDAY),
        (1, 5, FRIDAY, OPEN_END_DATE),
    ]
    right = [(1, None, THURSDAY, MONDAY)]
    found = reconcile_histories(
        create_df(spark, schema, left), create_df(spark, schema, right), "k", ["v"]
    )
    assert collect_sorted_rows(found) == [
        (1, "only_left", None, None, MONDAY, OPEN_END_DATE),
        (1, "v", "5", None, THURSDAY, MONDAY),
    ]
