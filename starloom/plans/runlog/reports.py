"""Load run reports. A run is keyed by job name and run ID and ends at its first terminal status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import (
    MICROS_PER_HOUR,
    floor_to,
    from_micros,
    seconds_between,
    to_micros,
)
from starloom.functions.run_status import (
    STOPPED_STATUSES,
    SUCCEEDED,
    has_failed,
    has_finished,
)
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.running import OrderedGroups, after, before
from starloom.plans.facts.balance import FACT_TABLE_NAME, FACT_DIMENSIONS
from starloom.plans.runlog.log import OBSERVATION_ORDER
from starloom.sources.catalog import ParquetSources

RUN_KEY = ["job_nm", "run_id"]
# A dimension load is fresh if it succeeded at most this many hours before the fact run started.
FRESHNESS_THRESHOLD_HOURS = 12


def build_completion_event() -> Column:
    """Build a struct of timestamp, sequence number and status for a terminal status, else null."""
    return F.when(has_finished(F.col("status")), F.struct(*OBSERVATION_ORDER, "status"))


def summarise_runs(observations: DataFrame) -> DataFrame:
    """Return each run's ``start_ts``, ``last_seen_ts`` and, if over, ``end_ts`` and ``outcome``."""
    return observations.groupBy(*RUN_KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("seen_ts").alias("last_seen_ts"),
        F.min(build_completion_event())["seen_ts"].alias("end_ts"),
        F.min(build_completion_event())["status"].alias("outcome"),
    )


def split_job_name() -> dict[str, Column]:
    """Split ``job_nm`` on its first dot into ``mart`` and ``target`` (null if there is no dot)."""
    parts = F.split("job_nm", r"\.", 2)
    return {"mart": F.get(parts, 0), "target": F.get(parts, 1)}


def _read_run_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarise_runs(ParquetSources(spark, source_dir).table("run_status"))


def run_duration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each job's runs by outcome, with exact quantiles of successful durations in seconds."""
    runs = _read_run_summaries(spark, source_dir)
    outcome = F.col("outcome")
    duration = F.when(
        outcome == SUCCEEDED, seconds_between(F.col("start_ts"), F.col("end_ts"))
    )
    runs = runs.withColumn("seconds", duration)
    counts = runs.groupBy("job_nm").agg(
        F.count("*").alias("runs"),
        F.count_if(outcome == SUCCEEDED).alias("succeeded"),
        F.count_if(has_failed(outcome)).alias("failed"),
        F.count_if(outcome.isin(*STOPPED_STATUSES)).alias("stopped"),
        F.count_if(outcome.isNull()).alias("unfinished"),
    )
    quantiles = {"median_s": 0.5, "p95_s": 0.95, "max_s": 1.0}
    return counts.join(
        exact_quantiles(runs, ["job_nm"], "seconds", quantiles), "job_nm", "left"
    )


def job_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each job's streaks of consecutive failures and the successful run that ended each one.

    Stopped and unfinished runs are ignored. Failures that share the same next successful run form
    one streak.
    """
    is_success = F.col("outcome") == SUCCEEDED
    completed_df = _read_run_summaries(spark, source_dir).filter(
        is_success | has_failed(F.col("outcome"))
    )
    run = F.struct("start_ts", "run_id", "end_ts")
    groups = OrderedGroups.of(
        completed_df.drop("last_seen_ts"), ["job_nm"], ["start_ts", "run_id"]
    )
    runs = groups.running(recovery=after(F.min, F.when(is_success, run))).rows()
    streaks = runs.filter(~is_success).groupBy("job_nm", "recovery")
    return streaks.agg(
        F.min(run).alias("first"), F.count("*").alias("failures")
    ).select(
        "job_nm",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.end_ts").alias("failed_ts"),
        "failures",
        F.col("recovery.run_id").alias("recovery_run_id"),
        F.col("recovery.end_ts").alias("recovered_ts"),
    )


def run_peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the number of active runs and the peak concurrency for each clock hour.

    An unfinished run is active until its last observation. Runs are split at hour boundaries, so
    each hour's concurrency is an independent running sum of its start and end events.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    intervals = _read_run_summaries(spark, source_dir).select(
        to_micros(F.col("start_ts")).alias("start"),
        to_micros(F.coalesce("end_ts", "last_seen_ts")).alias("end"),
    )
    hours = F.sequence(
        floor_to(start, MICROS_PER_HOUR), end - 1, F.lit(MICROS_PER_HOUR)
    )
    start_event = F.struct(
        F.greatest(start, hour).alias("instant"), F.lit(1).alias("change")
    )
    end_event = F.struct(end.alias("instant"), F.lit(-1).alias("change"))
    deltas = (
        intervals.filter(start < end)
        .withColumn("hour", F.explode(hours))
        .select("hour", F.inline(F.array(start_event, end_event)))
        .filter(F.col("instant") < hour + MICROS_PER_HOUR)
        .groupBy("hour", "instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("joined"),
            F.sum("change").alias("net"),
        )
    )
    running_totals = OrderedGroups.of(deltas, ["hour"], ["instant"]).running(
        earlier=before(F.sum, F.col("net"))
    )
    active_count = (F.col("earlier") + F.col("net")).alias("active")
    peak = F.max(F.struct(active_count, (-F.col("instant")).alias("earliness")))
    return (
        running_totals.rows()
        .groupBy(from_micros(hour).alias("hour_start"))
        .agg(
            F.sum("joined").alias("active_runs"),
            peak["active"].alias("peak_runs"),
            from_micros(-peak["earliness"]).alias("peak_ts"),
        )
    )


def fact_run_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find fact runs that started without a fresh, successful load of one of their dimensions.

    Each fact run is unioned into the timeline of every dimension job in its mart, where running
    aggregates give the latest observation and success. This avoids joining each run to every
    observation.
    """
    observations = (
        ParquetSources(spark, source_dir)
        .table("run_status")
        .withColumns(split_job_name())
    )
    required_dimensions = [dimension.name for dimension in FACT_DIMENSIONS]
    dimension_observations = observations.filter(
        F.col("target").isin(required_dimensions)
    ).select(
        "mart", "target", F.col("seen_ts").alias("at"), *OBSERVATION_ORDER, "status"
    )
    fact_starts = (
        observations.filter(F.col("target") == FACT_TABLE_NAME)
        .groupBy("mart", *RUN_KEY)
        .agg(F.min("start_ts").alias("at"))
        .withColumn("target", F.explode(F.lit(required_dimensions)))
    )
    # Observations have a null run_id here, so they sort before a run that starts at the same time.
    timeline = OrderedGroups.of(
        dimension_observations.unionByName(fact_starts, allowMissingColumns=True),
        ["mart", "target"],
        ["at", "run_id", "seq"],
    ).running(
        latest=before(F.max, F.struct(*OBSERVATION_ORDER, "status")),
        success_ts=before(
            F.max, F.when(F.col("status") == SUCCEEDED, F.col("seen_ts"))
        ),
    )
    freshness_cutoff = F.col("at") - F.make_dt_interval(
        hours=F.lit(FRESHNESS_THRESHOLD_HOURS)
    )
    is_stale = F.col("success_ts").isNull() | (F.col("success_ts") < freshness_cutoff)
    recent_observation = F.when(
        F.col("latest.seen_ts") >= freshness_cutoff, F.col("latest")
    )
    return (
        timeline.rows()
        .filter(F.col("run_id").isNotNull() & is_stale)
        .select(
            *RUN_KEY,
            F.col("at").alias("start_ts"),
            F.col("target").alias("needs"),
            recent_observation["status"].alias("last_status"),
            recent_observation["seen_ts"].alias("last_seen_ts"),
        )
    )
