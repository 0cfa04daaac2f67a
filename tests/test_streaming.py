"""Test that streams match batch results regardless of arrival order, micro-batching or restarts."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.sources.catalog import ParquetSources
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import balances, customers, runner, runs
from tests.support import (
    create_arrow_table,
    assert_matches_sql_definition,
    get_data_folder,
    collect_sorted_rows,
    count_shuffled_rows,
)

STREAMS = {
    "stream_balance_fact": balances.balance_fact_job,
    "stream_corrected_totals": lambda _: balances.CORRECTED_TOTALS_JOB,
    "stream_customer_history": lambda _: customers.CUSTOMER_HISTORY,
    "stream_runlog_upsert": lambda _: runs.POLLED_LOG,
    "stream_batch_completion": lambda _: runs.BATCH_COMPLETION,
    "stream_run_deadlines": lambda _: runs.RUN_DEADLINES,
    "stream_status_windows": lambda _: runs.STATUS_WINDOWS,
}
METADATA_COLUMNS = ("seen_ts", "seq", "shelf", "start_dt")


def write_micro_batch(input_dir: Path, source: str, arrow_table) -> None:
    folder = input_dir / f"{source}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, input_dir / "incoming")
    (input_dir / "incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, awkward, warehouse, tmp_path, name
):
    job = STREAMS[name](ParquetSources(spark, awkward))
    rows = pq.read_table(f"{awkward}/{job.source}.parquet")
    rows = rows.sort_by("seen_ts" if job.source == "run_status" else "snap_dt")
    rng = random.Random(0)
    middle_indices = range(len(rows) // 2, len(rows) * 2 // 3)
    # Assign rows to micro-batches at random; some rows from the middle dates arrive last.
    batch_assignments = [
        rng.choice([0, 1, 2] if n in middle_indices else [0, 1])
        for n in range(len(rows))
    ]

    def ingest_batches(stream_job, *batch_ids):
        for batch_id in batch_ids:
            write_micro_batch(
                tmp_path,
                job.source,
                rows.filter(
                    [assigned_id == batch_id for assigned_id in batch_assignments]
                ),
            )
        stream_df = ParquetSources(spark, str(tmp_path)).stream(
            job.source, files_per_delivery=1
        )
        stream_job.start(warehouse, stream_df).awaitTermination()

    def apply_then_fail(*args):
        job.apply(*args)
        raise RuntimeError("stopped before the delivery was recorded")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        ingest_batches(replace(job, apply=apply_then_fail), 0)
    ingest_batches(job, 1)
    ingest_batches(job, 2)
    result_df = job.table(warehouse).read().drop(*METADATA_COLUMNS)
    assert_matches_sql_definition(result_df.toArrow(), name, awkward)


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_micro_batch_shuffles_only_affected_keys(
    spark, warehouse, tmp_path, name
):
    job = STREAMS[name](ParquetSources(spark, get_data_folder("sf0.1")))
    rows = pq.read_table(f"{get_data_folder('sf0.1')}/{job.source}.parquet")
    rows = rows.drop_null().sort_by(
        "obs_tp" if job.source == "run_status" else "snap_dt"
    )

    def ingest_batch(batch) -> None:
        write_micro_batch(tmp_path, job.source, batch)
        job.run(spark, str(tmp_path), warehouse.root)

    assert count_shuffled_rows(spark, lambda: ingest_batch(rows[1:])) > 5000
    assert count_shuffled_rows(spark, lambda: ingest_batch(rows[:1])) < 300


@pytest.mark.parametrize("name", ["stream_corrected_totals", "stream_status_windows"])
def test_failure_between_totals_and_state_writes_does_not_double_count(
    spark, awkward, warehouse, monkeypatch, name
):
    def fail_append(*args, **kwargs):
        raise InterruptedError

    job = STREAMS[name](None)
    batch = runner.MicroBatch(
        job.prepare(ParquetSources(spark, awkward).table(job.source)), 0
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_append)
        job.apply(warehouse, job.table(warehouse), batch)
    for batch_id in (0, 1):
        job.apply(warehouse, job.table(warehouse), replace(batch, number=batch_id))
    result_df = job.table(warehouse).read().drop(*METADATA_COLUMNS)
    assert_matches_sql_definition(result_df.toArrow(), name, awkward)


@pytest.mark.parametrize("name", ["stream_customer_history", "stream_run_deadlines"])
def test_micro_batches_with_too_many_keys_to_broadcast(strained, awkward, name):
    job = STREAMS[name](None)
    warehouse = Warehouse(strained)
    source_df = ParquetSources(strained, awkward).table(job.source)
    for batch_id in range(3):
        batch_df = job.prepare(source_df.filter(f"pmod(hash(*), 3) = {batch_id}"))
        job.apply(
            warehouse, job.table(warehouse), runner.MicroBatch(batch_df, batch_id)
        )
    result_df = job.table(warehouse).read().drop(*METADATA_COLUMNS)
    assert_matches_sql_definition(result_df.toArrow(), name, awkward)


def test_micro_batch_appends_keep_folder_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "MOST_APPENDS", 2)
    table = warehouse.table("appended", "id bigint, day int", "day")
    df = spark.range(1)
    for batch_id in range(8):
        runner.MicroBatch(df, batch_id).append(
            table.latest(), df.selectExpr("id", "1 AS day")
        )
    assert len(table.latest().folders) <= 2
    assert table.latest().read().count() == 8


def test_unpolled_run_becomes_overdue_until_late_poll_arrives(
    spark, warehouse, tmp_path
):
    start = datetime(2022, 9, 30, 23, 55)

    def ingest_and_get_state(run_id, event_type, minutes, status):
        event_time = start + timedelta(minutes=minutes)
        row = (
            minutes,
            1,
            "m.ou_dim",
            run_id,
            event_time.date(),
            event_type,
            start,
            event_time,
            status,
        )
        write_micro_batch(
            tmp_path,
            "run_status",
            create_arrow_table(SOURCE_SCHEMAS["run_status"], [row]),
        )
        return collect_sorted_rows(
            runs.stream_run_deadlines(spark, str(tmp_path), warehouse.root), "state"
        )

    assert ingest_and_get_state("silent", "LAUNCH", 0, "STARTING") == [("pending",)]
    assert ingest_and_get_state("other", "POLL", 15, "RUNNING") == [("pending",)]
    assert ingest_and_get_state("other", "POLL", 16, "RUNNING") == [("overdue",)]
    assert ingest_and_get_state("silent", "POLL", 14, "FAILED") == [("on_time",)]


def test_running_stream_rewrites_only_affected_date_partitions(
    spark, warehouse, tmp_path
):
    def write_poll_event(seq, day):
        event_time = datetime(2022, 9, day, 21)
        row = (
            seq,
            1,
            "m.ou_dim",
            "run",
            event_time.date(),
            "POLL",
            event_time,
            event_time,
            "RUNNING",
        )
        write_micro_batch(
            tmp_path,
            "run_status",
            create_arrow_table(SOURCE_SCHEMAS["run_status"], [row]),
        )

    write_poll_event(1, 29)
    stream_df = ParquetSources(spark, str(tmp_path)).stream("run_status")
    query = runs.POLLED_LOG.start(warehouse, stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        first_version = runs.POLLED_LOG.table(warehouse)
        write_poll_event(2, 30)
        # Wait twice: a file listing already in progress can make the first call return early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert set(first_version.folders) < set(first_version.latest().folders)
    assert collect_sorted_rows(first_version.latest().read(), "seq") == [(1,), (2,)]
