"""Test that restatements shuffle only late-arriving keys' sources and diff facts in one shuffle."""

from starloom.operators.differences import find_changed_groups
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.recovery import repair_late_rows
from starloom.plans.dimensions.specs import CUSTOMER
from starloom.sources.catalog import OnTimeSources
from starloom.sources.warehouse import Warehouse
from tests.steady_bank import (
    DAYS,
    CUSTOMER_IDS,
    NUM_CUSTOMER_DAYS,
    build_steady_state_tables,
)
from tests.support import (
    get_arrival_time,
    create_df,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    create_sources,
)


def test_late_row_repair_does_not_shuffle_snapshots_of_unaffected_keys(spark, tmp_path):
    session = spark.newSession()
    tables = build_steady_state_tables()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables["ip"][0] = (*tables["ip"][0][:-1], get_arrival_time(DAYS[-1]))
    sources = create_sources(session, **tables)
    warehouse = Warehouse(session, str(tmp_path))
    assert (
        load_pending_snapshots(warehouse, CUSTOMER, OnTimeSources(sources))
        .read()
        .count()
        == len(CUSTOMER_IDS) + 1
    )
    shuffled_row_count = count_shuffled_rows(
        session, lambda: repair_late_rows(warehouse, CUSTOMER, sources)
    )
    names = collect_sorted_rows(
        get_dimension_table(warehouse, CUSTOMER).read(), "cst_nm"
    )
    assert names == sort_rows([customer_id.upper()] for customer_id in CUSTOMER_IDS)
    assert shuffled_row_count < NUM_CUSTOMER_DAYS


def test_find_changed_groups_detects_count_or_sum_changes(strained):
    schema = "account int, unit int, amount bigint"
    hot_key_rows = [(9, 1, 2**62)] * 20
    old_rows = [
        (1, 1, 4),
        (1, 1, 6),
        (2, 1, 5),
        (None, None, None),
        (3, 1, 7),
        *hot_key_rows,
    ]
    new_rows = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 2, 5),
        (None, None, 0),
        (3, 1, 8),
        *hot_key_rows,
        (9, 1, None),
    ]
    dfs = create_df(strained, schema, old_rows), create_df(strained, schema, new_rows)
    assert collect_sorted_rows(find_changed_groups(*dfs, "amount", ["account"])) == [
        (2, 1, 1, 0, 5, 0),
        (2, 2, 0, 1, 0, 5),
        (3, 1, 1, 1, 7, 8),
        (9, 1, 20, 21, 20 * 2**62, 20 * 2**62),
    ]
