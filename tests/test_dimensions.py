"""Tests for SCD Type 2 dimension loads, covering incremental loading and failure recovery."""

from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starloom.concurrency import run_concurrently
from starloom.errors import BackdatedLoad, ConcurrentChange, SchemaMismatch
from starloom.functions.dates import DEFAULT_LOAD_DATE, OPEN_END_DATE
from starloom.functions.link_types import LinkType
from starloom.plans.dimensions.account_versions import (
    account_dim_key_assignment,
    close_departed_accounts,
)
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    get_dimension_table,
    load_date,
    get_rejects_table,
    stage_load,
    get_staging_table,
)
from starloom.plans.dimensions.maintenance import evolve_dimension_schema
from starloom.plans.dimensions.progress import get_last_loaded_date
from starloom.plans.dimensions.recovery import repair_late_rows, roll_back
from starloom.plans.dimensions.specs import (
    CURRENCY,
    CUSTOMER,
    DIMENSION_JOBS,
    RESOURCE,
    define_simple_dimension,
)
from starloom.sources.catalog import OnTimeSources, ParquetSources
from starloom.sources.current_state import CurrentStateSources
from starloom.sources.warehouse import Warehouse
from tests.awkward import type_id
from tests.support import (
    assert_matches_sql_definition,
    get_arrival_time,
    create_df,
    sort_rows,
    collect_sorted_rows,
    create_sources,
)

D1, D2, D3, D4 = DAYS = [DEFAULT_LOAD_DATE + timedelta(days=n) for n in range(4)]
VERSION_COLUMNS = ("rsc_id", "rsc_code", "eff_dt", "end_dt")
DATED_RESOURCE_DIMENSION = define_simple_dimension(
    "rsc_dim_dated", "ri", "rsc_id", {"rsc_code": "unq_id_in_src_stm"}, dated=True
)


def create_resource_sources(spark, *rows):
    """Create sources from (resource ID, code, snapshot date) tuples."""
    return create_sources(spark, ri=[(*row, get_arrival_time(row[-1])) for row in rows])


def read_versions(table):
    return collect_sorted_rows(table.read(), *VERSION_COLUMNS)


def keys(table):
    rows = collect_sorted_rows(table.read(), "rsc_id", "eff_dt", "rsc_dim_id")
    return {
        (resource_id, effective_date): key for resource_id, effective_date, key in rows
    }


def test_daily_load_writes_staging_rejects_and_versions(spark, warehouse):
    day1_rows = [("same", None), ("changed", None), ("gone", "g"), ("torn", "t")]
    day2_rows = [("same", None), ("changed", "$"), ("new", "n"), ("new", "n")]
    invalid_rows = [("torn", "x"), ("torn", "y"), (None, "z")]
    sources = create_resource_sources(
        spark,
        *((*row, D1) for row in day1_rows),
        *((*row, D2) for row in day2_rows + invalid_rows)
    )
    load_date(warehouse, RESOURCE, sources)
    assert read_versions(load_date(warehouse, RESOURCE, sources, D2)) == [
        ("changed", None, D1, D2),
        ("changed", "$", D2, OPEN_END_DATE),
        ("gone", "g", D1, OPEN_END_DATE),
        ("new", "n", D2, OPEN_END_DATE),
        ("same", None, D1, OPEN_END_DATE),
        ("torn", "t", D1, OPEN_END_DATE),
    ]
    staged_df = get_staging_table(warehouse, RESOURCE).read()
    assert collect_sorted_rows(staged_df, "rsc_id", "rec_ind") == [
        ("changed", "U"),
        ("new", "I"),
    ]
    assert collect_sorted_rows(
        get_rejects_table(warehouse, RESOURCE).read().drop("ld_ts")
    ) == [
        (None, "z", D2, "null_key"),
        ("torn", "x", D2, "conflicting_rows"),
        ("torn", "y", D2, "conflicting_rows"),
    ]


@pytest.mark.parametrize(
    "dimension", [RESOURCE, DATED_RESOURCE_DIMENSION], ids=lambda d: d.name
)
def test_rerun_is_idempotent_and_backdated_load_raises(spark, warehouse, dimension):
    sources = create_resource_sources(
        spark, ("r", "a", D1), ("r", "b", D2), (None, "c", D2)
    )
    loaded_table = load_pending_snapshots(warehouse, dimension, sources)
    assert load_date(warehouse, dimension, sources, D2) == loaded_table
    assert get_staging_table(warehouse, dimension).read().count() == 0
    assert get_rejects_table(warehouse, dimension).read().count() == 1
    with pytest.raises(BackdatedLoad):
        load_date(warehouse, dimension, sources, D1)


def test_load_without_changes_advances_last_loaded_date(spark, warehouse):
    sources = create_resource_sources(
        spark, ("r", "a", D1), ("r", "b", D2), ("r", "a", D3)
    )
    initial_table = load_date(warehouse, RESOURCE, sources, D1)
    assert load_date(warehouse, RESOURCE, sources, D3).folders == initial_table.folders
    with pytest.raises(BackdatedLoad):
        load_date(warehouse, RESOURCE, sources, D2)


def test_second_change_on_same_day_leaves_zero_length_version(spark, warehouse):
    load_pending_snapshots(
        warehouse,
        RESOURCE,
        create_resource_sources(spark, ("r", "a", D1), ("r", "b", D2)),
    )
    table = load_date(
        warehouse, RESOURCE, create_resource_sources(spark, ("r", "c", D2)), D2
    )
    assert read_versions(table) == [
        ("r", "a", D1, D2),
        ("r", "b", D2, D2),
        ("r", "c", D2, OPEN_END_DATE),
    ]
    assert len(set(collect_sorted_rows(table.read(), "rsc_dim_id"))) == 3


def build_expected_history(rows):
    history = []
    for day in DAYS:
        for resource_id in "xyz":
            codes = {
                code
                for key, code, snapshot_date in rows
                if (key, snapshot_date) == (resource_id, day)
            }
            current = next(
                (v for v in history if v[0] == resource_id and v[3] == OPEN_END_DATE),
                None,
            )
            if len(codes) == 1 and (current is None or {current[1]} != codes):
                if current:
                    current[3] = day
                history.append([resource_id, *codes, day, OPEN_END_DATE])
    return sort_rows(history)


@given(
    st.lists(
        st.tuples(
            *map(st.sampled_from, (["x", "y", "z", None], ["a", "$", None], DAYS))
        ),
        min_size=12,
        max_size=20,
    )
)
@example(
    [("x", "a", D1), ("x", None, D2), ("x", "$", D2), ("x", None, D3), ("x", "a", D4)]
)
def test_incremental_load_matches_backfill_and_preserves_surrogate_keys(spark, rows):
    sources = create_resource_sources(spark, *rows)
    daily_warehouse = Warehouse(spark)
    known_keys = {}
    for day in DAYS:
        table = load_date(daily_warehouse, RESOURCE, sources, day)
        current_keys = keys(table)
        assert known_keys.items() <= current_keys.items()
        known_keys = current_keys
    assert len(set(known_keys.values())) == len(known_keys)
    assert read_versions(table) == build_expected_history(rows)
    assert read_versions(
        load_pending_snapshots(Warehouse(spark), RESOURCE, sources)
    ) == build_expected_history(rows)


def test_interrupted_load_never_publishes_staged_changes(spark, warehouse):
    initial_table = load_date(
        warehouse, RESOURCE, create_resource_sources(spark, ("r", "a", D1)), D1
    )
    interrupted_load = stage_load(
        warehouse,
        RESOURCE,
        create_resource_sources(spark, ("r", "abandoned", D2)),
        [D2],
    )
    assert get_dimension_table(warehouse, RESOURCE) == initial_table
    load_date(warehouse, RESOURCE, create_resource_sources(spark, ("r", "b", D2)), D2)
    with pytest.raises(ConcurrentChange):
        interrupted_load.publish()
    assert read_versions(initial_table.latest()) == [
        ("r", "a", D1, D2),
        ("r", "b", D2, OPEN_END_DATE),
    ]


def test_concurrent_loads_publish_once(spark, warehouse):
    sources = create_resource_sources(spark, ("r", "a", D1), ("r", "b", D2))
    initial_table = load_date(warehouse, RESOURCE, sources, D1)
    run_concurrently(
        spark, lambda _: load_date(warehouse, RESOURCE, sources, D2), range(3)
    )
    assert initial_table.latest().version == initial_table.version + 1
    assert read_versions(initial_table.latest()) == [
        ("r", "a", D1, D2),
        ("r", "b", D2, OPEN_END_DATE),
    ]


def test_reload_after_rollback_assigns_new_surrogate_keys(spark, warehouse):
    bad_sources = create_resource_sources(
        spark, ("r", "a", D1), ("r", "b", D2), ("r", "bad", D3), ("s", "bad", D4)
    )
    used_keys = keys(load_pending_snapshots(warehouse, RESOURCE, bad_sources))
    table = roll_back(warehouse, RESOURCE.name, D2)
    assert get_last_loaded_date(table) == D2
    assert read_versions(table) == [("r", "a", D1, D2), ("r", "b", D2, OPEN_END_DATE)]
    assert read_versions(roll_back(warehouse, RESOURCE.name, D2)) == read_versions(
        table
    )
    assert collect_sorted_rows(warehouse.read("rsc_dim_removed"), "rsc_code") == [
        ("bad",),
        ("bad",),
    ]
    reloaded_table = load_date(
        warehouse, RESOURCE, create_resource_sources(spark, ("r", "good", D3)), D3
    )
    assert keys(reloaded_table)["r", D3] not in used_keys.values()


def test_late_row_repair_preserves_existing_surrogate_keys(spark, warehouse):
    on_time_rows = [
        ("r", "a", D1),
        ("r", "b", D3),
        ("s", "a", D1),
        ("s", "a", D3),
        ("t", "a", D1),
    ]
    late_rows = [("r", "b", D2), ("s", "x", D2), ("t", "not loaded yet", D4)]
    initial_table = load_pending_snapshots(
        warehouse, RESOURCE, create_resource_sources(spark, *on_time_rows)
    )
    all_rows = [(*row, get_arrival_time(row[-1])) for row in on_time_rows]
    all_rows += [(*row, get_arrival_time(D4 + timedelta(days=1))) for row in late_rows]
    sources = create_sources(spark, ri=all_rows)
    assert (
        repair_late_rows(warehouse, RESOURCE, sources, D4 + timedelta(days=2))
        == initial_table
    )
    repaired_table = repair_late_rows(warehouse, RESOURCE, sources)
    assert read_versions(repaired_table) == read_versions(
        load_pending_snapshots(Warehouse(spark), RESOURCE, sources, through=D3)
    )
    old_keys = keys(initial_table)
    new_keys = keys(load_date(warehouse, RESOURCE, sources, D4))
    assert all(
        new_keys[version] == old_keys[version]
        for version in old_keys.keys() & new_keys.keys()
    )
    assert len({*old_keys.values(), *new_keys.values()}) == len(
        old_keys.keys() | new_keys.keys()
    )


@pytest.mark.parametrize("job", ["dim_customer_load", "dim_customer_dated_load"])
def test_late_parties_and_units_propagate_to_customer_dimension(
    spark, awkward, warehouse, job
):
    sources = ParquetSources(spark, awkward)
    load_pending_snapshots(warehouse, DIMENSION_JOBS[job], OnTimeSources(sources))
    repaired_table = repair_late_rows(warehouse, DIMENSION_JOBS[job], sources)
    assert_matches_sql_definition(repaired_table.read().toArrow(), job, awkward)


def test_current_state_tables_load_as_daily_snapshots(spark, warehouse):
    for day, code in ((D1, "a"), (D2, "b")):
        current_df = create_df(
            spark, "RI_ID string, UNQ_ID_IN_SRC_STM string", [("r", code)]
        )
        table = load_date(
            warehouse, RESOURCE, CurrentStateSources({"ri": current_df}, day), day
        )
    assert read_versions(table) == [("r", "a", D1, D2), ("r", "b", D2, OPEN_END_DATE)]


def test_customer_unit_is_resolved_through_party(spark, warehouse):
    def make_customer_row(key, day, since="2020-01-01"):
        return (
            key,
            "code",
            "RETAIL",
            "PERSON",
            "ACTIVE",
            since,
            None,
            day,
            get_arrival_time(day),
        )

    def make_link_row(key, unit):
        return (
            key,
            unit,
            type_id(LinkType.CUSTOMER_UNIT),
            D1,
            OPEN_END_DATE,
            get_arrival_time(D1),
        )

    sources = create_sources(
        spark,
        cst=[
            *(make_customer_row(key, D1) for key in ("whole", "no party", "two units")),
            make_customer_row("whole", D2, since="2021-01-01"),
        ],
        ip=[
            (key, "name", day, get_arrival_time(day))
            for key in ("whole", "two units")
            for day in (D1, D2)
        ],
        ou=[("u", "U1", "O1", "CORE", day, get_arrival_time(day)) for day in (D1, D2)],
        ipx_rltnp=[
            *(
                make_link_row(key, "u")
                for key in ("whole", "whole", "no party", "two units")
            ),
            make_link_row("two units", "unknown"),
        ],
    )
    customers_df = load_pending_snapshots(warehouse, CUSTOMER, sources).read()
    assert collect_sorted_rows(
        customers_df, "cst_id", "cst_nm", "prim_ou_code", "eff_cst_date", "end_dt"
    ) == [
        ("no party", None, None, date(2020, 1, 1), OPEN_END_DATE),
        ("whole", "name", "U1", date(2020, 1, 1), OPEN_END_DATE),
    ]
    rejects_df = get_rejects_table(warehouse, CUSTOMER).read()
    assert collect_sorted_rows(rejects_df, "cst_id", "reason") == [
        ("two units", "conflicting_units")
    ]


def test_new_column_requires_schema_evolution_and_preserves_old_versions(
    spark, warehouse
):
    sources = create_sources(
        spark,
        ccy=[("y", "EUR", "CORE", day, get_arrival_time(day)) for day in (D1, D2)],
    )
    old_dimension = define_simple_dimension(
        "ccy_dim", "ccy", "ccy_id", {"ccy_code": "ccy_code"}, "ccy_dim_id"
    )
    initial_table = load_date(warehouse, old_dimension, sources, D1)
    with pytest.raises(SchemaMismatch):
        load_date(warehouse, CURRENCY, sources, D2)
    assert evolve_dimension_schema(warehouse, CURRENCY).folders == initial_table.folders
    currencies_df = load_date(warehouse, CURRENCY, sources, D2).read()
    assert collect_sorted_rows(currencies_df, "eff_dt", "src_stm_id") == [
        (D1, None),
        (D2, "CORE"),
    ]


def test_load_does_not_rewrite_closed_version_files(spark, warehouse):
    sources = create_resource_sources(
        spark, ("r", "a", D1), ("r", "b", D2), ("r", "c", D3)
    )
    initial_table = load_pending_snapshots(warehouse, RESOURCE, sources, through=D2)
    updated_table = load_date(warehouse, RESOURCE, sources, D3)
    assert (
        updated_table.read([D2]).inputFiles()
        == initial_table.read([D2]).inputFiles()
        != []
    )


def test_account_key_assignment_is_idempotent(spark, awkward, warehouse):
    first_run_df = account_dim_key_assignment(spark, awkward, warehouse.root)
    rerun_df = account_dim_key_assignment(spark, awkward, warehouse.root)
    assert not first_run_df.filter("old_id IS NULL").isEmpty()
    assert rerun_df.filter("old_id IS NULL").isEmpty()
    assert collect_sorted_rows(rerun_df.drop("old_id")) == collect_sorted_rows(
        first_run_df.drop("old_id")
    )


def test_close_departed_accounts_is_idempotent(spark):
    sources = create_sources(
        spark,
        ar=[
            ("a", "left", D1, get_arrival_time(D1)),
            ("b", "stays", D2, get_arrival_time(D2)),
        ],
        ac_ar_dim=[
            (1, "left", D1, OPEN_END_DATE),
            (2, "left", D3, D4),
            (3, "stays", D1, OPEN_END_DATE),
        ],
    )
    expected = [(1, D2, True), (2, D4, False), (3, OPEN_END_DATE, False)]
    versions_df = sources.table("ac_ar_dim")
    for _ in range(2):
        versions_df = close_departed_accounts(
            versions_df.drop("hit"), sources.table("ar"), D2
        )
        assert (
            collect_sorted_rows(versions_df, "ac_ar_dim_id", "end_dt", "hit")
            == expected
        )
