"""Orchestrate the daily load: dimensions run concurrently, and the fact after its dependencies.

A restarted run reads the run log and skips jobs that already succeeded, unless their extract
arrived afterwards. Any other job is safe to rerun, regardless of where it stopped.
"""

import logging
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_as_completed, in_advance, meanwhile
from starloom.errors import UnknownJob
from starloom.functions.dates import date_key_of
from starloom.functions.run_status import (
    FAILED,
    FAILED_STATUSES,
    FINISHED_STATUSES,
    LAUNCH,
    POLL,
    STARTING,
    SUCCEEDED,
)
from starloom.operators.snapshots import union_all
from starloom.plans.backfill import backfill, invalidate_loaded_dates
from starloom.plans.dimensions.loader import get_dimension_table, load_date
from starloom.plans.dimensions.progress import get_last_loaded_date
from starloom.plans.dimensions.recovery import (
    find_late_extract_dates,
    load_skipped_dates,
)
from starloom.plans.dimensions.specs import DIMENSION_JOBS, Dimension
from starloom.plans.facts.balance import (
    FACT_DIMENSIONS,
    FACT_JOB,
    FactSources,
    get_fact_table,
    load_prepared_fact,
    get_excluded_dates,
)
from starloom.plans.runlog.log import apply_observations, get_log_table
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.sinks import REPORT_DATE, get_report_dates
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAILY_JOBS = (*DIMENSION_JOBS, FACT_JOB)

# The fact and any running dimensions share a log partition; serialise writes to avoid retries.
_LOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunReport:
    """The logged status of each requested job, or None if it has not started."""

    statuses: Mapping[str, str | None]

    @property
    def finished(self) -> bool:
        """Whether every job has reached a terminal status."""
        return all(status in FINISHED_STATUSES for status in self.statuses.values())

    @property
    def failed(self) -> bool:
        """Whether any job has failed."""
        return any(status in FAILED_STATUSES for status in self.statuses.values())

    @property
    def succeeded(self) -> bool:
        """Whether every job has succeeded."""
        return all(status == SUCCEEDED for status in self.statuses.values())


def run_day(
    warehouse: Warehouse,
    sources: Sources,
    day: date,
    job_names: Sequence[str] = DAILY_JOBS,
    *,
    again: bool = False,
    stop_before_fact: bool = False,
) -> RunReport:
    """Run the named jobs for ``day``, skipping those logged as succeeded unless ``again`` is set.

    A job that succeeded before an extract arrived is rerun once it is available, as is the fact.
    A failed job is logged and blocks only the fact load, and only if the fact depends on its table.
    """
    unknown = [name for name in job_names if name not in DAILY_JOBS]
    if unknown:
        raise UnknownJob(
            f"unknown jobs {unknown}; the daily jobs are {list(DAILY_JOBS)}"
        )

    statuses = dict(get_run_report(warehouse, day, job_names).statuses)
    fact_dependencies = [
        name for name in statuses if DIMENSION_JOBS.get(name) in FACT_DIMENSIONS
    ]
    pending_jobs = [
        name
        for name, status in statuses.items()
        if again
        or status != SUCCEEDED
        or _has_late_extract(warehouse, sources, day, name)
    ]
    if statuses.get(FACT_JOB) == SUCCEEDED and set(fact_dependencies) & set(
        pending_jobs
    ):
        # Log first, so an interruption after the dimensions does not leave the fact as succeeded.
        statuses[FACT_JOB] = STARTING
        _JobBatch(warehouse, day).log(LAUNCH, {FACT_JOB: STARTING})
        pending_jobs.append(FACT_JOB)
    if set(fact_dependencies) & set(pending_jobs):
        invalidate_loaded_dates(
            warehouse, day + timedelta(days=1) if FACT_JOB in pending_jobs else day
        )
    if stop_before_fact:
        pending_jobs = [name for name in pending_jobs if name != FACT_JOB]
    report = RunReport(
        statuses | _run_pending_jobs(warehouse, sources, day, pending_jobs)
    )
    logger.info(
        "the run for %s has %s", day, "finished" if report.finished else "jobs left"
    )
    return report


def get_run_report(
    warehouse: Warehouse, day: date, job_names: Sequence[str] = DAILY_JOBS
) -> RunReport:
    """Return the latest logged status of each named job for ``day``."""
    log_df = (
        get_log_table(warehouse)
        .read([day])
        .filter(F.col("job_nm").isin(list(job_names)))
    )
    latest_status = F.max_by("status", F.coalesce("seen_ts", "end_ts"))
    statuses = dict(log_df.groupBy("job_nm").agg(latest_status).collect())
    return RunReport({name: statuses.get(name) for name in job_names})


def _has_late_extract(
    warehouse: Warehouse, sources: Sources, day: date, job_name: str
) -> bool:
    """Return whether an extract for ``day`` that was missing when the job ran is now available."""
    if job_name == FACT_JOB:
        fact = get_fact_table(warehouse)
        source = "ar_tvr_smy"
        is_missing = day not in {*get_report_dates(fact), *get_excluded_dates(fact)}
    elif _has_late_lookup_extract(warehouse, sources, day, DIMENSION_JOBS[job_name]):
        return True
    else:
        dimension = DIMENSION_JOBS[job_name]
        last_loaded = get_last_loaded_date(get_dimension_table(warehouse, dimension))
        source = dimension.source
        is_missing = last_loaded is None or last_loaded < day
    return is_missing and not sources.snapshots(source, [day]).isEmpty()


def _has_late_lookup_extract(
    warehouse: Warehouse, sources: Sources, day: date, dimension: Dimension
) -> bool:
    """Return whether ``day`` is the last loaded date and has a late-arriving lookup extract.

    Earlier dates are handled by a backfill.
    """
    table = get_dimension_table(warehouse, dimension)
    return day == get_last_loaded_date(table) and day in find_late_extract_dates(
        table, sources
    )


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


@dataclass(frozen=True)
class _JobBatch:
    """Jobs that are launched together and share a run ID in the run log."""

    warehouse: Warehouse
    day: date
    run_id: str = field(default_factory=lambda: f"run_{uuid.uuid4().hex}")
    started: str = field(default_factory=_utc_now_iso)

    def log(self, kind: str, statuses: Mapping[str, str]) -> None:
        observations_df = self.warehouse.spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(list(statuses))).alias("seq", "job_nm"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(self.day).alias("etl_dt"),
            F.lit(kind).alias("obs_tp"),
            F.lit(self.started).cast("timestamp_ntz").alias("start_ts"),
            F.lit(_utc_now_iso()).cast("timestamp_ntz").alias("seen_ts"),
        )
        status = F.get(F.lit(list(statuses.values())), "seq")
        observations_df = observations_df.withColumn("status", status)
        with _LOG_LOCK:
            apply_observations(self.warehouse, observations_df, [self.day])


def _run_pending_jobs(
    warehouse: Warehouse, sources: Sources, day: date, pending_jobs: Collection[str]
) -> dict[str, str]:
    """Run the dimension jobs, and start the fact job as soon as its dependencies have succeeded."""

    def load_dimension(name: str) -> None:
        if _has_late_lookup_extract(warehouse, sources, day, DIMENSION_JOBS[name]):
            load_skipped_dates(warehouse, DIMENSION_JOBS[name], sources, since=day)
        else:
            load_date(warehouse, DIMENSION_JOBS[name], sources, day)

    def run_fact() -> dict[str, str]:
        (fact_status,) = _run_with_logging(
            warehouse,
            day,
            [FACT_JOB],
            lambda _: load_prepared_fact(warehouse, sources_future.result()),
        )
        return fact_status

    dimension_jobs = [name for name in pending_jobs if name != FACT_JOB]
    fact_dependencies = [
        name for name in dimension_jobs if DIMENSION_JOBS[name] in FACT_DIMENSIONS
    ]
    statuses, fact_future = {}, None
    with ExitStack() as stack:
        if FACT_JOB in pending_jobs:
            prepare_sources = partial(FactSources.of, sources, [day])
            sources_future = stack.enter_context(
                in_advance(warehouse.spark, prepare_sources)
            )
        for completed in chain(
            [{}], _run_with_logging(warehouse, day, dimension_jobs, load_dimension)
        ):
            statuses |= completed
            dependencies_met = all(
                statuses.get(name) == SUCCEEDED for name in fact_dependencies
            )
            if FACT_JOB in pending_jobs and dependencies_met and fact_future is None:
                fact_future = stack.enter_context(meanwhile(warehouse.spark, run_fact))
    return statuses | (fact_future.result() if fact_future else {})


def _run_with_logging(
    warehouse: Warehouse,
    day: date,
    job_names: Collection[str],
    run_job: Callable[[str], object],
) -> Iterator[dict[str, str]]:
    """Log the jobs as started, run them concurrently, and log and yield statuses as they finish."""
    if not job_names:
        return
    batch = _JobBatch(warehouse, day)
    batch.log(LAUNCH, dict.fromkeys(job_names, STARTING))
    for errors in run_as_completed(warehouse.spark, run_job, job_names):
        for name, error in errors.items():
            if error:
                logger.error("%s failed for %s", name, day, exc_info=error)
        statuses = {
            name: FAILED if error else SUCCEEDED for name, error in errors.items()
        }
        batch.log(POLL, statuses)
        yield statuses


def summarize_daily_run(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the status and added, closed and total row counts of each job logged for ``day``."""

    def flag_rows(job: str, df: DataFrame, added: Column, closed: Column) -> DataFrame:
        return df.select(
            F.lit(job).alias("job_nm"), added.alias("added"), closed.alias("closed")
        )

    is_added = F.col("eff_dt") == day
    is_closed = F.col("end_dt") == day
    flagged_dfs = [
        flag_rows(
            job, get_dimension_table(warehouse, dimension).read(), is_added, is_closed
        )
        for job, dimension in DIMENSION_JOBS.items()
    ]
    is_run_date = F.col(REPORT_DATE) == date_key_of(day)
    flagged_dfs.append(
        flag_rows(FACT_JOB, get_fact_table(warehouse).read(), is_run_date, F.lit(False))
    )
    counts_df = (
        union_all(flagged_dfs)
        .groupBy("job_nm")
        .agg(
            F.count_if("added").alias("rows_added"),
            F.count_if("closed").alias("rows_closed"),
            F.count("*").alias("rows_total"),
        )
    )
    log_df = (
        get_log_table(warehouse)
        .read([day])
        .select("job_nm", "etl_dt", "status_code", "status")
    )
    return (
        log_df.filter(F.col("job_nm").isin(*DAILY_JOBS))
        .join(counts_df, "job_nm", "left")
        .fillna(0)
    )


def warehouse_daily_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the whole warehouse through the latest balance date and summarise that day's run.

    Earlier dates are backfilled. The daily run is stopped before the fact load and restarted, so
    the result also demonstrates that runs are resumable.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    day = sources.latest_date("ar_tvr_smy")
    backfill(warehouse, sources, day - timedelta(days=1))
    run_day(warehouse, sources, day, stop_before_fact=True)
    run_day(warehouse, sources, day)
    return summarize_daily_run(warehouse, day)
