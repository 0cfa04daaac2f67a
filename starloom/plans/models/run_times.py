"""Predict load durations from earlier successful runs.

Log duration is modelled as a sum of effects: a global baseline, the target table, the mart size
and the job itself. Each effect is the median of the residuals from the previous levels, which
makes it robust to slow outliers. An unseen job falls back to the effects available at the
coarser levels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import seconds_between
from starloom.functions.run_status import SUCCEEDED
from starloom.operators.joins import join_lookup
from starloom.operators.skew import join_skewed
from starloom.operators.snapshots import union_all
from starloom.plans.runlog.reports import RUN_KEY, split_job_name, summarise_runs
from starloom.scratch import Scratch, materialize
from starloom.sources.catalog import ParquetSources
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

MODEL_TABLE_NAME = "run_time_model"
MODEL_SCHEMA = "level string, member string, effect double"
# Default cutoff: earlier runs are used for training, and runs from this date on are predicted.
DEFAULT_PREDICTION_START_DATE = date(2022, 10, 6)


def get_successful_runs(observations: DataFrame) -> DataFrame:
    """Return successful runs with their start time and duration in seconds (``actual_s``)."""
    runs = summarise_runs(observations).filter(F.col("outcome") == SUCCEEDED)
    duration = seconds_between(F.col("start_ts"), F.col("end_ts")).alias("actual_s")
    return runs.select(*RUN_KEY, "start_ts", duration).filter(F.col("actual_s") >= 0)


def _build_hierarchy_levels() -> dict[str, Column]:
    """Return the grouping expression for each job hierarchy level, from coarsest to finest."""
    name_parts = split_job_name()
    return {
        "target": F.coalesce(name_parts["target"], F.lit("")),
        "mart": name_parts["mart"],
        "job": F.col("job_nm"),
    }


def _approx_median(value: Column) -> Column:
    """Approximate the median by averaging the two middle values of a fixed-size sketch."""
    middle_values = F.percentile_approx(value, [0.499, 0.501])
    return (middle_values[0] + middle_values[1]) / 2


def train_run_times(warehouse: Warehouse, runs: DataFrame) -> Table:
    """Fit and store an ``effect`` per level and member, with the baseline as a table property."""
    residual = F.col("unexplained")
    with Scratch(warehouse.spark) as scratch:
        jobs, baseline = scratch.keep_measured(
            runs.groupBy("job_nm").agg(
                _approx_median(F.log1p("actual_s")).alias("unexplained")
            ),
            F.coalesce(_approx_median(residual), F.lit(0.0)),
        )
        jobs, effects = jobs.withColumn("unexplained", residual - baseline), []
        for level, member in _build_hierarchy_levels().items():
            jobs = jobs.withColumn("member", member)
            level_effects = scratch.keep(
                jobs.groupBy("member").agg(_approx_median(residual).alias("effect"))
            )
            effects.append(level_effects.withColumn("level", F.lit(level)))
            jobs = join_lookup(jobs, level_effects, ["member"]).select(
                "job_nm", (residual - F.col("effect")).alias("unexplained")
            )
        return warehouse.table(MODEL_TABLE_NAME, MODEL_SCHEMA).overwrite(
            union_all(effects), overall=baseline
        )


def predict_run_times(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Add ``predicted_s`` from the stored model, using only the job name."""
    model = warehouse.open(MODEL_TABLE_NAME)
    job_levels = runs.select("job_nm").withColumns(_build_hierarchy_levels())
    jobs = job_levels.distinct()
    log_duration = F.lit(model.properties["overall"])
    for level in _build_hierarchy_levels():
        effects = (
            model.read().filter(F.col("level") == level).select("member", "effect")
        )
        jobs = join_skewed(
            jobs, effects.toDF(level, f"{level}_effect"), [level], "left", job_levels
        )
        log_duration += F.coalesce(f"{level}_effect", F.lit(0.0))
    duration = F.greatest(F.expm1(log_duration), F.lit(0.0)).alias("predicted_s")
    predictions = join_lookup(runs, jobs.select("job_nm", duration), ["job_nm"])
    return predictions.select(*runs.columns, "predicted_s")


def run_duration_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_PREDICTION_START_DATE,
) -> DataFrame:
    """Train on successful runs that started before ``day`` and predict durations for the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    runs = materialize(
        get_successful_runs(ParquetSources(spark, source_dir).table("run_status"))
    )
    is_train = F.col("start_ts").cast("date") < day
    train_run_times(warehouse, runs.filter(is_train))
    return predict_run_times(warehouse, runs.filter(~is_train))
