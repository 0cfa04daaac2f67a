"""Test that single-date loads match multi-date loads with less shuffling and blocking."""

import threading

import pytest

from starloom.plans import daily_run
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    load_date,
    get_rejects_table,
)
from starloom.plans.dimensions.progress import get_pending_sources, get_loaded_dates
from starloom.plans.dimensions.specs import CUSTOMER, DATED_CUSTOMER, RESOURCE
from starloom.plans.facts.balance import FACT_JOB, get_fact_table
from starloom.sources.catalog import FrameSources, ParquetSources
from starloom.sources.warehouse import Warehouse
from tests.steady_bank import DAYS, CUSTOMER_IDS, build_steady_state_tables
from tests.support import collect_sorted_rows, count_shuffled_rows, create_sources


@pytest.mark.parametrize("dimension", [CUSTOMER, DATED_CUSTOMER], ids=lambda d: d.name)
def test_each_source_row_and_open_version_is_shuffled_once(spark, warehouse, dimension):
    sources = create_sources(spark, **build_steady_state_tables())
    table = load_date(warehouse, dimension, sources, DAYS[0])
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: load_date(warehouse, dimension, sources, DAYS[1])
    )
    assert shuffled_row_count < 4.5 * len(CUSTOMER_IDS)
    assert table.latest().read().count() == len(CUSTOMER_IDS) * (
        2 if dimension.dated else 1
    )
    assert get_loaded_dates(table.latest()) == set(DAYS[:2])
    assert not get_pending_sources(table.latest())


@pytest.mark.parametrize("dimension", [CUSTOMER, DATED_CUSTOMER], ids=lambda d: d.name)
def test_single_and_multi_date_loads_produce_same_versions_and_rejects(
    strained, awkward, tmp_path, dimension
):
    sources = ParquetSources(strained, awkward)
    daily_warehouse, bulk_warehouse = (
        Warehouse(strained, str(tmp_path / name)) for name in ("one", "many")
    )
    first_date, second_date = sources.dates("cst")[:2]
    expected_table = load_pending_snapshots(
        bulk_warehouse, dimension, sources, second_date
    )
    for day in (first_date, second_date, second_date):
        table = load_date(daily_warehouse, dimension, sources, day)
    columns = [name for name in table.schema.names if name != dimension.surrogate_key]
    assert (
        collect_sorted_rows(table.read(), *columns)
        == collect_sorted_rows(expected_table.read(), *columns)
        != []
    )
    actual_rejects, expected_rejects = (
        collect_sorted_rows(get_rejects_table(warehouse, dimension).read())
        for warehouse in (daily_warehouse, bulk_warehouse)
    )
    assert actual_rejects == expected_rejects != []


def test_fact_load_is_not_blocked_by_unrelated_dimension(spark, warehouse, monkeypatch):
    fact_launched = threading.Event()
    original_log = daily_run._JobBatch.log

    def log_and_signal_fact_launch(batch, kind, statuses):
        original_log(batch, kind, statuses)
        if FACT_JOB in statuses:
            fact_launched.set()

    def load_date_with_resource_delay(warehouse, dimension, sources, day):
        assert dimension is not RESOURCE or fact_launched.wait(timeout=300)
        return load_date(warehouse, dimension, sources, day)

    monkeypatch.setattr(daily_run._JobBatch, "log", log_and_signal_fact_launch)
    monkeypatch.setattr(daily_run, "load_date", load_date_with_resource_delay)
    report = daily_run.run_day(
        warehouse, create_sources(spark, **build_steady_state_tables()), DAYS[0]
    )
    assert report.succeeded and report == daily_run.get_run_report(warehouse, DAYS[0])
    assert get_fact_table(warehouse).read().count() == 2 * len(CUSTOMER_IDS)


def test_missing_source_is_logged_as_fact_job_failure(warehouse):
    report = daily_run.run_day(warehouse, FrameSources({}), DAYS[0], [FACT_JOB])
    assert report.failed and report == daily_run.get_run_report(
        warehouse, DAYS[0], [FACT_JOB]
    )
