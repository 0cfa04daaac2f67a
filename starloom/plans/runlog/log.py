"""The run log: a launch appends a row, and a status poll replaces all rows for its job and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import SchemaMismatch
from starloom.functions.dates import format_timestamp
from starloom.functions.run_status import (
    CODE_IN_PROGRESS,
    LAUNCH,
    POLL,
    has_failed,
    has_finished,
    status_code,
)
from starloom.operators.joins import join_lookup
from starloom.operators.snapshots import get_latest_per_key
from starloom.sources.catalog import ParquetSources
from starloom.sources.sinks import get_affected_partitions
from starloom.sources.table import Table, retry_on_conflict
from starloom.sources.warehouse import Warehouse

LOG_SCHEMA = (
    "job_nm string, etl_dt date, run_id string, status_code int, log_dt date, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, status string"
)
LAUNCHED_RUNS_SCHEMA = (
    "batch_id bigint, job_nm string, run_id string, start_ts timestamp_ntz"
)

JOB_DATE_KEY = ["job_nm", "etl_dt"]
# Sort key that orders observations chronologically.
OBSERVATION_ORDER = ["seen_ts", "seq"]
# Observation metadata stored with each log row, so incoming observations can be ordered against it.
PROVENANCE_COLUMNS = [*OBSERVATION_ORDER, "obs_tp"]


def get_log_table(warehouse: Warehouse) -> Table:
    """Return the run log table, adding ``PROVENANCE_COLUMNS`` to its schema if they are missing."""
    schema = f"{LOG_SCHEMA}, seen_ts timestamp_ntz, seq bigint, obs_tp string"
    try:
        return warehouse.table("etl_log", schema, partition_by="etl_dt")
    except SchemaMismatch:
        return warehouse.table("etl_log", LOG_SCHEMA, partition_by="etl_dt").widen(
            schema
        )


def classify_run_status(observations: DataFrame) -> DataFrame:
    """Add ``status_code`` and the ``logged`` and ``finished`` flags, derived from ``status``."""
    code = status_code(F.col("status"))
    return observations.withColumns(
        {
            "status_code": code,
            "logged": code.isNotNull(),
            "finished": has_finished(F.col("status")),
        }
    )


def build_launch_log_rows(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a log row for each launch, coded as in progress regardless of its reported status."""
    launches = observations.filter(F.col("obs_tp") == LAUNCH)
    return launches.select(
        *_build_log_columns(F.lit(CODE_IN_PROGRESS), F.col("start_ts")), *extra_cols
    )


def logged_polls(observations: DataFrame) -> DataFrame:
    """Build a log row for each poll with a logged status, followed by its ordering columns."""
    polls = classify_run_status(observations.filter(F.col("obs_tp") == POLL)).filter(
        "logged"
    )
    return polls.select(
        *_build_log_columns(F.col("status_code"), F.col("seen_ts")), *OBSERVATION_ORDER
    )


def _build_log_columns(code: Column, end_ts: Column) -> list[Column | str]:
    return [
        *JOB_DATE_KEY,
        "run_id",
        code.alias("status_code"),
        F.col("etl_dt").alias("log_dt"),
        "start_ts",
        end_ts.alias("end_ts"),
        "status",
    ]


def upsert_run_log(log_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into the log as if applied in order, without iterating over them.

    For each job and date, keep the latest logged poll and any launches after it. Existing rows are
    ordered by their original observation, so late-arriving and duplicate observations are safe.
    """
    launches = build_launch_log_rows(observations, *PROVENANCE_COLUMNS)
    polls = logged_polls(observations).withColumn("obs_tp", F.lit(POLL))
    is_poll = F.col("obs_tp").eqNullSafe(POLL)
    sort_key = F.struct(*OBSERVATION_ORDER)
    latest_polls = get_latest_per_key(
        log_df.filter(is_poll).unionByName(polls), JOB_DATE_KEY, OBSERVATION_ORDER
    )
    joined_df = join_lookup(
        log_df.filter(~is_poll).unionByName(launches),
        latest_polls.select(*JOB_DATE_KEY, sort_key.alias("last_poll")),
        JOB_DATE_KEY,
    )
    retained_df = joined_df.filter(
        F.col("last_poll").isNull() | (sort_key > F.col("last_poll"))
    )
    return retained_df.select(log_df.columns).distinct().unionByName(latest_polls)


def compute_batch_progress(observations: DataFrame) -> DataFrame:
    """Count each batch's runs by their latest status, and set ``done`` once all have finished.

    Failed runs also count as finished, so check ``failed_runs`` to see whether a batch succeeded.
    """
    run_key = ["batch_id", "job_nm", "run_id"]
    latest_df = get_latest_per_key(
        observations.select(*run_key, *OBSERVATION_ORDER, "status"),
        run_key,
        OBSERVATION_ORDER,
    )
    batches = latest_df.groupBy("batch_id").agg(
        F.count("*").alias("runs"),
        F.count_if(has_finished(F.col("status"))).alias("finished_runs"),
        F.count_if(has_failed(F.col("status"))).alias("failed_runs"),
    )
    return batches.withColumn(
        "done", (F.col("finished_runs") == F.col("runs")).cast("int")
    )


def append_launches(warehouse: Warehouse, observations: DataFrame) -> Table:
    """Append launches to the run log table and, with their batch IDs, to ``launched_runs``."""
    log = get_log_table(warehouse).append(
        build_launch_log_rows(observations, *PROVENANCE_COLUMNS)
    )
    launched_runs = warehouse.table("launched_runs", LAUNCHED_RUNS_SCHEMA)
    launched_runs.append(build_launch_log_rows(observations, "batch_id"))
    return log


def apply_observations(
    warehouse: Warehouse, observations: DataFrame, dates: Sequence[date] = ()
) -> Table:
    """Upsert launches and polls into the run log in one commit, rewriting only affected partitions.

    Pass all affected ``dates``, if known, to skip the scan that finds them.
    """

    def upsert() -> Table:
        log = get_log_table(warehouse)
        if not log.partitions():
            return log.overwrite(upsert_run_log(log.read(), observations))
        partitions = dates or get_affected_partitions(log, observations)
        return log.replace_partitions(
            upsert_run_log(log.read(partitions), observations), partitions
        )

    return retry_on_conflict(upsert)


def runlog_launch_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a start row to the run log table for every launch, including repeated launches."""
    observations = ParquetSources(spark, source_dir).table("run_status")
    return (
        append_launches(Warehouse(spark, warehouse_dir), observations)
        .read()
        .drop(*PROVENANCE_COLUMNS)
    )


def runlog_status_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all launches and polls into the run log table."""
    observations = ParquetSources(spark, source_dir).table("run_status")
    log = apply_observations(Warehouse(spark, warehouse_dir), observations)
    return log.read().drop(*PROVENANCE_COLUMNS)


def runlog_batch_done(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether all runs in each batch have finished."""
    return compute_batch_progress(ParquetSources(spark, source_dir).table("run_status"))


def runlog_status_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each observation's status code, flags and formatted timestamps."""
    return classify_run_status(
        ParquetSources(spark, source_dir).table("run_status")
    ).select(
        *("seq", "status", "status_code", "logged", "finished"),
        format_timestamp(F.col("start_ts")).alias("start_text"),
        format_timestamp(F.col("seen_ts")).alias("seen_text"),
    )
