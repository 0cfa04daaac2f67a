"""Tests for the daily run, the run log and the CLI."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom import cli
from starloom.errors import UnknownJob
from starloom.jobs import JOBS
from starloom.plans.daily_run import DAILY_JOBS, FACT_JOB, run_day, get_run_report
from starloom.plans.dimensions.loader import load_pending_snapshots
from starloom.plans.dimensions.specs import RESOURCE
from starloom.plans.runlog.log import (
    LOG_SCHEMA,
    PROVENANCE_COLUMNS,
    append_launches,
    apply_observations,
    get_log_table,
)
from starloom.sources.catalog import FrameSources, OnTimeSources, ParquetSources
from starloom.sources.schemas import SOURCE_SCHEMAS
from tests.support import (
    assert_matches_sql_definition,
    get_arrival_time,
    create_df,
    collect_sorted_rows,
)

DAY = date(2022, 9, 30)


@pytest.fixture
def sources(spark, awkward):
    return ParquetSources(spark, awkward)


def test_unknown_job_raises_before_any_write(warehouse, sources, tmp_path):
    with pytest.raises(UnknownJob, match="dim_nothing"):
        run_day(warehouse, sources, DAY, ["dim_currency_load", "dim_nothing"])
    assert not list(tmp_path.iterdir())


def test_dimension_failure_blocks_only_fact_load_and_run_resumes(warehouse, sources):
    sources_without_products = FrameSources(
        {n: sources.table(n) for n in SOURCE_SCHEMAS if n != "pd"}
    )
    report = run_day(warehouse, sources_without_products, DAY)
    unsuccessful_statuses = {"dim_product_load": "FAILED", FACT_JOB: None}
    assert (
        report.statuses
        == dict.fromkeys(DAILY_JOBS, "SUCCEEDED") | unsuccessful_statuses
    )
    assert report == get_run_report(warehouse, DAY)
    assert report.failed and not report.finished
    succeeded_rows = set(
        collect_sorted_rows(get_log_table(warehouse).read().filter("status_code = 1"))
    )

    resumed_report = run_day(warehouse, sources, DAY)
    assert resumed_report.finished and resumed_report.succeeded
    log_rows = collect_sorted_rows(get_log_table(warehouse).read())
    assert len(log_rows) == len(DAILY_JOBS)
    assert succeeded_rows < set(log_rows)


@pytest.mark.parametrize(
    "part",
    [
        "int(seen_ts >= TIMESTAMP_NTZ '2022-10-02 14:05:00')",
        "seq % 3",
        "int(obs_tp < 'M')",
    ],
)
def test_log_upsert_is_independent_of_batching_order_and_replays(
    warehouse, sources, awkward, part
):
    for batch_id in (0, 1, 2, 1, 0):
        observations_df = sources.table("run_status").filter(F.expr(part) == batch_id)
        log_table = apply_observations(warehouse, observations_df)
    assert_matches_sql_definition(
        log_table.read().drop(*PROVENANCE_COLUMNS).toArrow(),
        "runlog_status_upsert",
        awkward,
    )


def test_log_without_provenance_columns_is_readable(spark, warehouse):
    row = (
        FACT_JOB,
        DAY,
        "run",
        1,
        DAY,
        get_arrival_time(DAY),
        get_arrival_time(DAY),
        "SUCCEEDED",
    )
    warehouse.table("etl_log", LOG_SCHEMA, "etl_dt").append(
        create_df(spark, LOG_SCHEMA, [row])
    )
    assert get_run_report(warehouse, DAY, [FACT_JOB]).succeeded


def test_launches_are_appended_to_log_and_launched_runs(warehouse, sources, awkward):
    observations_df = sources.table("run_status")
    initial_table = append_launches(warehouse, observations_df.filter("seq < 100"))
    log_table = append_launches(warehouse, observations_df.filter("seq >= 100"))
    assert set(initial_table.folders) < set(log_table.folders)
    assert_matches_sql_definition(
        log_table.read().drop(*PROVENANCE_COLUMNS).toArrow(),
        "runlog_launch_append",
        awkward,
    )
    launched_df = warehouse.read("launched_runs")
    assert collect_sorted_rows(launched_df) == collect_sorted_rows(
        observations_df.filter("obs_tp = 'LAUNCH'"), *launched_df.columns
    )


def test_cli_commands_return_expected_exit_codes(warehouse, awkward, capsys):
    def run_command(name, *extra_args, day=DAY):
        return cli.main(
            [name, "--warehouse", warehouse.root, "--date", str(day), *extra_args]
        )

    load_args = ["--sources", awkward, "dim_resource_load"]
    assert run_command("daily", *load_args) == cli.EXIT_OK
    assert run_command("status", "dim_resource_load") == cli.EXIT_OK
    assert run_command("status") == cli.EXIT_UNFINISHED
    assert (
        run_command("daily", *load_args, day=DAY - timedelta(days=1)) == cli.EXIT_FAILED
    )
    assert run_command("reload-fact", "--sources", awkward) == cli.EXIT_REFUSED
    assert "not loaded through 2022-09-30" in capsys.readouterr().err

    assert (
        run_command("roll-back", "rsc_dim", day=DAY - timedelta(days=1)) == cli.EXIT_OK
    )
    assert warehouse.read("rsc_dim").isEmpty()
    assert run_command("daily", "--again", *load_args) == cli.EXIT_OK
    assert not warehouse.read("rsc_dim").isEmpty()


def test_cli_repairs_late_rows_and_compacts_table(warehouse, sources, awkward, capsys):
    initial_table = load_pending_snapshots(warehouse, RESOURCE, OnTimeSources(sources))
    table_args = ["rsc_dim", "--warehouse", warehouse.root]
    assert (
        cli.main(
            ["repair-late", *table_args, "--sources", awkward, "--date", "2022-01-01"]
        )
        == 0
    )
    assert cli.main(["compact", *table_args]) == cli.EXIT_OK
    assert collect_sorted_rows(warehouse.read("rsc_dim")) != collect_sorted_rows(
        initial_table.read()
    )
    assert_matches_sql_definition(
        warehouse.read("rsc_dim").toArrow(), "dim_resource_load", awkward
    )
    assert (
        capsys.readouterr().out.splitlines()
        == initial_table.latest().unused_folders()
        != []
    )


def test_cli_lists_jobs_and_runs_job_by_name(spark, awkward, tmp_path, capsys):
    assert cli.main(["list"]) == cli.EXIT_OK
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    job_args = ["job", "runlog_batch_done", "--sources", awkward]
    output_path = str(tmp_path / "out")
    assert cli.main([*job_args, "--date", str(DAY)]) == cli.EXIT_REFUSED
    assert cli.main([*job_args, "--output", output_path]) == cli.EXIT_OK
    assert_matches_sql_definition(
        spark.read.parquet(output_path).toArrow(), "runlog_batch_done", awkward
    )
