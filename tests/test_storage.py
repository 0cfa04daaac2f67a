"""Test warehouse tables, their write operations, and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.concurrency import run_as_completed, run_concurrently
from starloom.errors import ConcurrentChange, ConfigurationError, SchemaMismatch
from starloom.scratch import Scratch, materialize, releasing_results, get_shared_folder
from starloom.sources.sinks import (
    append_columns,
    replace_report_date,
    get_report_dates,
    overwrite_staging,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "name string, rpt_dt_dim_id int"
FRIDAY, MONDAY = 20220930, 20221003


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(warehouse, rows):
    empty_table = warehouse.table("t", SCHEMA, partition_by="rpt_dt_dim_id")
    return empty_table.append(rows(("a", FRIDAY), ("b", MONDAY)))


def test_unwritten_table_reads_as_empty_but_cannot_be_opened(warehouse):
    assert collect_sorted_rows(warehouse.table("t", SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse.open("t")


def test_table_supports_self_overwrite_and_time_travel(warehouse, table):
    table.overwrite(table.read().withColumn("name", F.upper("name")))
    assert collect_sorted_rows(warehouse.read("t")) == [("A", FRIDAY), ("B", MONDAY)]
    assert collect_sorted_rows(warehouse.open("t").at(1).read()) == [
        ("a", FRIDAY),
        ("b", MONDAY),
    ]


def test_replace_report_date_does_not_rewrite_other_partitions(table, rows):
    replaced = replace_report_date(table, rows(("c", FRIDAY)), date(2022, 9, 30))
    assert collect_sorted_rows(replaced.read()) == [("b", MONDAY), ("c", FRIDAY)]
    assert replaced.read([MONDAY]).inputFiles() == table.read([MONDAY]).inputFiles()
    assert replaced.unused_folders() == [f"{table.path}/data/{table.folders[0]}"]


def test_empty_reload_clears_partition(table, rows):
    cleared = replace_report_date(table, rows(), date(2022, 9, 30))
    assert get_report_dates(cleared) == [date(2022, 10, 3)]


def test_reload_with_row_outside_report_date_fails_atomically(table):
    with pytest.raises(PySparkException, match="outside the report dates"):
        replace_report_date(table, table.read(), date(2022, 9, 30))
    assert table.latest() == table


def test_empty_delta_truncates_staging_table(table, rows):
    assert collect_sorted_rows(overwrite_staging(table, rows()).read()) == []


def test_columns_are_appended_by_name(spark, table):
    new_df = create_df(
        spark, "flag string, rpt_dt_dim_id int, name string", [("I", FRIDAY, "unnamed")]
    )
    appended = append_columns(table, new_df, ["rpt_dt_dim_id"])
    assert collect_sorted_rows(appended.read([FRIDAY])) == [
        (None, FRIDAY),
        ("a", FRIDAY),
    ]


def test_stale_write_conflicts_only_on_replaced_partitions(table, rows):
    table.replace_partitions(rows(("first", FRIDAY)), [FRIDAY])
    with pytest.raises(ConcurrentChange):
        table.replace_partitions(rows(("stale", FRIDAY)), [FRIDAY])
    merged = table.replace_partitions(rows(("elsewhere", MONDAY)), [MONDAY])
    assert collect_sorted_rows(merged.read()) == [
        ("elsewhere", MONDAY),
        ("first", FRIDAY),
    ]


def test_staging_overwrite_is_last_write_wins_with_snapshot_reads(table, rows):
    first_version, last_version = (
        overwrite_staging(table, rows((name, FRIDAY))) for name in ("first", "last")
    )
    assert collect_sorted_rows(first_version.read()) == [("first", FRIDAY)]
    assert (
        collect_sorted_rows(table.latest().read())
        == collect_sorted_rows(last_version.read())
        == [("last", FRIDAY)]
    )


def test_exactly_one_conflicting_writer_commits(spark, table):
    outcomes = {}
    for completed in run_as_completed(
        spark, lambda writer: table.annotate(winner=writer), range(12)
    ):
        outcomes |= completed
    successful_writers = [writer for writer, error in outcomes.items() if error is None]
    assert successful_writers == [table.latest().properties["winner"]]
    assert {type(error) for error in outcomes.values() if error} == {ConcurrentChange}


def test_concurrent_appends_all_commit(spark, table, rows):
    run_concurrently(spark, lambda name: table.append(rows((name, FRIDAY))), "uvwxyz")
    assert collect_sorted_rows(table.latest().read([FRIDAY]), "name") == [
        (name,) for name in "auvwxyz"
    ]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    fragmented = table.append(rows(("c", FRIDAY), ("c", FRIDAY)))
    compacted = fragmented.compact()
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        fragmented.read()
    )
    assert len(compacted.read([FRIDAY]).inputFiles()) == 1
    assert compacted.read([MONDAY]).inputFiles() == table.read([MONDAY]).inputFiles()
    assert compacted.compact() == compacted


def test_compaction_rewrites_entire_unpartitioned_table(warehouse, rows):
    fragmented = (
        warehouse.table("whole", SCHEMA).append(rows(("a", 1))).append(rows(("b", 2)))
    )
    compacted = fragmented.compact()
    assert collect_sorted_rows(compacted.read()) == [("a", 1), ("b", 2)]
    assert len(compacted.folders) == 1


def test_schema_is_enforced_until_explicitly_widened(warehouse, table):
    extended_schema = f"{SCHEMA}, note string"
    with pytest.raises(SchemaMismatch):
        warehouse.table("t", extended_schema, "rpt_dt_dim_id")
    with pytest.raises(SchemaMismatch, match="name is missing"):
        table.widen("rpt_dt_dim_id int")
    table.widen(extended_schema)
    widened = warehouse.table("t", extended_schema, "rpt_dt_dim_id")
    assert widened.folders == table.folders
    assert collect_sorted_rows(widened.read()) == [
        ("a", FRIDAY, None),
        ("b", MONDAY, None),
    ]


def get_input_path(rows):
    return Path(rows.inputFiles()[0].removeprefix("file:"))


def test_releasing_results_cleans_up_own_scope_including_worker_threads(spark):
    outer_df = materialize(spark.range(3))
    temp_paths = []

    def materialize_range(size):
        temp_paths.append(get_input_path(materialize(spark.range(size))))

    with pytest.raises(ZeroDivisionError), releasing_results():
        run_concurrently(spark, materialize_range, [1, 2])
        with releasing_results():
            materialize_range(3)
        materialize_range(4)
        assert [path.exists() for path in temp_paths] == [True, True, False, True]
        raise ZeroDivisionError
    assert not any(path.exists() for path in temp_paths)
    assert (
        get_input_path(outer_df).exists()
        and get_input_path(materialize(spark.range(3))).exists()
    )


def test_scratch_uses_shared_folder_and_deletes_only_own_files(spark):
    retained_path = get_input_path(Scratch(spark).keep(spark.range(3)))
    with Scratch(spark) as scratch:
        temp_path = get_input_path(scratch.keep(spark.range(3)))
        assert temp_path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert retained_path.exists()
    assert not temp_path.exists()


def test_cluster_without_checkpoint_dir_raises_configuration_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
