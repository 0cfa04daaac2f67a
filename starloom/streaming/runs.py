"""Streaming jobs that maintain monitoring tables from ETL run status observations."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import MICROS_PER_MINUTE, floor_to, from_micros, to_micros
from starloom.functions.run_status import (
    LAUNCH,
    POLL,
    RUNNING,
    has_failed,
    has_finished,
)
from starloom.operators.joins import join_inner
from starloom.operators.skew import BroadcastKeyFilter
from starloom.operators.snapshots import union_all
from starloom.plans.runlog.log import (
    JOB_DATE_KEY,
    LOG_SCHEMA,
    OBSERVATION_ORDER,
    logged_polls,
)
from starloom.plans.runlog.reports import RUN_KEY, build_completion_event
from starloom.scratch import Scratch, compute_aggregate
from starloom.sources.catalog import collect_distinct_dates
from starloom.sources.sinks import (
    merge_into,
    merge_latest,
    replace_keys,
    get_affected_partitions,
)
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import MicroBatch, StreamJob

# Ranges of batch IDs are assigned to buckets round-robin. Concurrent batches have nearby IDs,
# so a micro-batch touches few buckets.
BATCHES_PER_BUCKET = 65_536
NUM_BATCH_BUCKETS = 256
# The launch date index is hash-partitioned by run key into this many buckets.
NUM_RUN_BUCKETS = 64

DEADLINE_MICROS = 15 * MICROS_PER_MINUTE
WINDOW_DURATION_MICROS = 60 * MICROS_PER_MINUTE
WINDOW_SLIDE_MICROS = 15 * MICROS_PER_MINUTE

# Deadline states of a run.
ON_TIME = "on_time"
OVERDUE = "overdue"
PENDING = "pending"

_FINISHES_SCHEMA = "job_nm string, run_id string, seen_ts timestamp_ntz, seen_dt date"
_WINDOW_COUNT_COLUMNS = ("observations", "running_runs", "failed_runs")


def _expand_dates(dates: Iterable[date], *offsets: int) -> list[date]:
    return sorted(
        {day + timedelta(days=offset) for day in dates for offset in (0, *offsets)}
    )


def _upsert_log(warehouse: Warehouse, log: Table, delivery: MicroBatch) -> None:
    merge_latest(log, delivery.rows, JOB_DATE_KEY, OBSERVATION_ORDER)


POLLED_LOG = StreamJob(
    name="streamed_etl_log",
    schema=f"{LOG_SCHEMA}, seen_ts timestamp_ntz, seq bigint",
    partition_by="etl_dt",
    source="run_status",
    prepare=logged_polls,
    apply=_upsert_log,
)


def _prepare_batch_observations(observations: DataFrame) -> DataFrame:
    bucket = F.pmod(
        F.expr(f"batch_id DIV {BATCHES_PER_BUCKET}"), F.lit(NUM_BATCH_BUCKETS)
    ).cast("int")
    return observations.select(
        "batch_id",
        *RUN_KEY,
        "start_ts",
        build_completion_event().alias("finish"),
        bucket.alias("shelf"),
    )


def _update_batches(warehouse: Warehouse, batches: Table, delivery: MicroBatch) -> None:
    schema = (
        "batch_id bigint, job_nm string, run_id string, start_ts timestamp_ntz, "
        "finish struct<seen_ts: timestamp_ntz, seq: bigint, status: string>, shelf int"
    )
    min_aggregates = [F.min(name).alias(name) for name in ("start_ts", "finish")]
    merge_result = merge_into(
        warehouse.table("batch_runs", schema, partition_by="shelf"),
        delivery.rows,
        ["batch_id", *RUN_KEY],
        lambda df: df.groupBy("shelf", "batch_id", *RUN_KEY).agg(*min_aggregates),
    )
    all_finished = F.count("finish") == F.count("*")
    batch_filter = BroadcastKeyFilter.of(delivery.rows, ["batch_id"])
    runs_by_batch = batch_filter.may_match(
        merge_result.table.read(merge_result.partitions)
    ).groupBy("shelf", "batch_id")
    updated_batches = runs_by_batch.agg(
        F.count("*").alias("runs"),
        F.count("finish").alias("finished_runs"),
        F.count_if(has_failed(F.col("finish.status"))).alias("failed_runs"),
        F.min("start_ts").alias("started_ts"),
        F.when(all_finished, F.max("finish.seen_ts")).alias("completed_ts"),
    )
    replace_keys(batches, merge_result.partitions, batch_filter, updated_batches)


BATCH_COMPLETION = StreamJob(
    name="batch_completion",
    schema=(
        "batch_id bigint, runs bigint, finished_runs bigint, failed_runs bigint, "
        "started_ts timestamp_ntz, completed_ts timestamp_ntz, shelf int"
    ),
    partition_by="shelf",
    source="run_status",
    prepare=_prepare_batch_observations,
    apply=_update_batches,
)


def _prepare_deadline_observations(observations: DataFrame) -> DataFrame:
    is_completion = (F.col("obs_tp") == POLL) & has_finished(F.col("status"))
    return observations.select(
        *RUN_KEY,
        F.when(F.col("obs_tp") == LAUNCH, F.col("start_ts")).alias("start_ts"),
        is_completion.alias("finishes"),
        "seen_ts",
        F.col("seen_ts").cast("date").alias("seen_dt"),
    )


def _deadline_micros() -> Column:
    return to_micros(F.col("start_ts")) + DEADLINE_MICROS


def _update_deadlines(
    warehouse: Warehouse, deadlines: Table, delivery: MicroBatch
) -> None:
    """Reclassify runs with a new launch or completion, and pending runs past their deadline.

    Deadlines are checked against the maximum event time of all observations, so a run can become
    overdue without being polled. All completion polls are stored because the matching launch may
    arrive later.
    """
    batch_max_event_time = compute_aggregate(
        delivery.rows, F.max(to_micros(F.col("seen_ts")))
    )
    if batch_max_event_time is None:
        return
    prev_max_event_time = deadlines.properties.get("clock", batch_max_event_time)
    max_event_time = max(batch_max_event_time, prev_max_event_time)
    launches = delivery.rows.select(*RUN_KEY, "start_ts").dropna()
    new_completions = delivery.rows.filter("finishes").select(
        *RUN_KEY, "seen_ts", "seen_dt"
    )
    completions_table = warehouse.table(
        "run_finishes", _FINISHES_SCHEMA, partition_by="seen_dt"
    )
    delivery.append(completions_table, new_completions.distinct())

    # A run can only be pending if its deadline is at or after the previous maximum event time.
    pending_from = date(1970, 1, 1) + timedelta(
        microseconds=prev_max_event_time - DEADLINE_MICROS
    )
    pending_partitions = deadlines.partitions_from(pending_from)
    pending_runs = deadlines.read(pending_partitions).filter(F.col("state") == PENDING)
    affected_dates = {
        *map(date.fromisoformat, pending_partitions),
        *_expand_dates(collect_distinct_dates(new_completions, "seen_dt"), -1),
        *_index_launch_dates(warehouse, delivery, launches),
    }
    with Scratch(warehouse.spark) as scratch:
        affected_dfs = [
            launches,
            new_completions,
            pending_runs.filter(_deadline_micros() < max_event_time),
        ]
        run_filter = BroadcastKeyFilter.of(
            scratch.keep(union_all(df.select(*RUN_KEY) for df in affected_dfs)), RUN_KEY
        )
        runs, start_dates = scratch.keep_measured(
            launches.unionByName(
                run_filter.may_match(deadlines.read(affected_dates)).select(
                    launches.columns
                )
            )
            .groupBy(*RUN_KEY)
            .agg(F.min("start_ts").alias("start_ts"))
            .withColumn("start_dt", F.col("start_ts").cast("date")),
            F.collect_set("start_dt"),
        )
        completions = run_filter.may_match(
            completions_table.latest().read(_expand_dates(start_dates, 1))
        )
        replace_keys(
            deadlines,
            sorted(affected_dates),
            run_filter,
            _classify_runs(runs, completions, max_event_time),
            clock=max_event_time,
        )


def _index_launch_dates(
    warehouse: Warehouse, delivery: MicroBatch, launches: DataFrame
) -> list[date]:
    """Add ``launches`` to the index and return all recorded launch dates of their runs."""
    schema = "job_nm string, run_id string, start_dt date, drawer int"
    index = warehouse.table("run_launch_days", schema, partition_by="drawer")
    new_entries = launches.select(
        *RUN_KEY,
        F.col("start_ts").cast("date").alias("start_dt"),
        F.pmod(F.hash(*RUN_KEY), F.lit(NUM_RUN_BUCKETS)).alias("drawer"),
    )
    delivery.append(index, new_entries.distinct().hint("rebalance", "drawer"))
    bucket_entries = index.latest().read(get_affected_partitions(index, new_entries))
    return collect_distinct_dates(
        BroadcastKeyFilter.of(new_entries, RUN_KEY).may_match(bucket_entries),
        "start_dt",
    )


def _classify_runs(
    runs: DataFrame, completions: DataFrame, max_event_time: int
) -> DataFrame:
    on_time_runs = (
        join_inner(completions, runs, RUN_KEY)
        .filter(F.col("seen_ts") >= F.col("start_ts"))
        .filter(to_micros(F.col("seen_ts")) <= _deadline_micros())
        .groupBy(*RUN_KEY)
        .agg(F.min("seen_ts").alias("finished_ts"))
    )
    state = (
        F.when(F.col("finished_ts").isNotNull(), ON_TIME)
        .when(_deadline_micros() < max_event_time, OVERDUE)
        .otherwise(PENDING)
    )
    return runs.join(on_time_runs, RUN_KEY, "left").withColumn("state", state)


RUN_DEADLINES = StreamJob(
    name="run_deadlines",
    schema=(
        "job_nm string, run_id string, start_ts timestamp_ntz, finished_ts timestamp_ntz, "
        "state string, start_dt date"
    ),
    partition_by="start_dt",
    source="run_status",
    prepare=_prepare_deadline_observations,
    apply=_update_deadlines,
)


def _prepare_window_observations(observations: DataFrame) -> DataFrame:
    seen_date = F.col("seen_ts").cast("date").alias("seen_dt")
    return observations.select(*RUN_KEY, "seen_ts", "status", seen_date)


def _update_windows(warehouse: Warehouse, windows: Table, delivery: MicroBatch) -> None:
    """Deduplicate the micro-batch against stored observations and increment the window counts.

    The windows are committed first, so a retry after a failure between the two writes finds the
    same new observations.
    """
    schema = "job_nm string, run_id string, seen_ts timestamp_ntz, status string, seen_dt date"
    observations_table = warehouse.table(
        "distinct_observations", schema, partition_by="seen_dt"
    )
    dates = collect_distinct_dates(delivery.rows, "seen_dt")
    existing = BroadcastKeyFilter.of(delivery.rows, RUN_KEY).may_match(
        observations_table.read(_expand_dates(dates, -1, 1))
    )
    combined = existing.withColumn("known", F.lit(True)).unionByName(
        delivery.rows.withColumn("known", F.lit(False))
    )
    with Scratch(warehouse.spark) as scratch:
        deduplicated = scratch.keep(
            combined.groupBy(existing.columns).agg(F.max("known").alias("known"))
        )
        delivery.add(
            windows,
            _expand_dates(dates, -1),
            _compute_window_deltas(deduplicated),
            _WINDOW_COUNT_COLUMNS,
        )
        delivery.append(observations_table, deduplicated.filter(~F.col("known")))


def _compute_window_deltas(observations: DataFrame) -> DataFrame:
    """Return new observation counts and 0/1 flags for newly running or failed, per window and run.

    Observations are pre-aggregated per run and 15-minute slide interval, then exploded into the
    four overlapping windows.
    """

    def build_first_seen_flag(condition: Column) -> Column:
        return F.min(F.when(condition, (~F.col("known")).cast("int")))

    slide_start = floor_to(to_micros(F.col("seen_ts")), WINDOW_SLIDE_MICROS).alias(
        "quarter"
    )
    slide_aggregates = observations.groupBy(slide_start, *RUN_KEY).agg(
        F.count_if(~F.col("known")).alias("observations"),
        build_first_seen_flag(F.col("status") == RUNNING).alias("running_runs"),
        build_first_seen_flag(has_failed(F.col("status"))).alias("failed_runs"),
    )
    window_starts = F.array(
        *(
            F.col("quarter") - offset
            for offset in range(0, WINDOW_DURATION_MICROS, WINDOW_SLIDE_MICROS)
        )
    )
    grouped = slide_aggregates.withColumn("start", F.explode(window_starts)).groupBy(
        "start", *RUN_KEY
    )
    deltas = grouped.agg(
        F.sum("observations").alias("observations"),
        *(
            F.coalesce(F.min(name), F.lit(0)).alias(name)
            for name in _WINDOW_COUNT_COLUMNS[1:]
        ),
    )
    return deltas.filter(F.col("observations") > 0).select(
        from_micros(F.col("start")).alias("window_start"),
        from_micros(F.col("start") + WINDOW_DURATION_MICROS).alias("window_end"),
        *_WINDOW_COUNT_COLUMNS,
        from_micros(F.col("start")).cast("date").alias("start_dt"),
    )


STATUS_WINDOWS = StreamJob(
    name="status_windows",
    schema=(
        "window_start timestamp_ntz, window_end timestamp_ntz, observations bigint, "
        "running_runs bigint, failed_runs bigint, start_dt date"
    ),
    partition_by="start_dt",
    source="run_status",
    prepare=_prepare_window_observations,
    apply=_update_windows,
)


def stream_runlog_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest polled status for each job and day, regardless of arrival order."""
    return POLLED_LOG.run(spark, source_dir, warehouse_dir).drop(*OBSERVATION_ORDER)


def stream_batch_completion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track the number of finished runs and the completion time of each batch."""
    return BATCH_COMPLETION.run(spark, source_dir, warehouse_dir).drop("shelf")


def stream_run_deadlines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track whether each launched run is on time, overdue or pending for its 15-minute deadline."""
    return RUN_DEADLINES.run(spark, source_dir, warehouse_dir).drop("start_dt")


def stream_status_windows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count observations and running and failed runs in 1-hour windows sliding every 15 minutes."""
    return STATUS_WINDOWS.run(spark, source_dir, warehouse_dir).drop("start_dt")
