"""Operators on date periods from ``eff_dt`` (inclusive) to ``end_dt`` (exclusive).

Rows are first aggregated per key and day, so the number of days bounds the rows in every window
partition and join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.scd2 import has_changed, with_previous


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's periods into maximal contiguous ranges, counting inputs in ``source_rows``.

    Duplicate, overlapping and adjacent periods are merged. Periods must not be empty or inverted.
    """
    starts = df.groupBy(*keys, "eff_dt").agg(
        F.max("end_dt").alias("end_dt"), F.count("*").alias("source_rows")
    )
    window = Window.partitionBy(*keys).orderBy("eff_dt")
    previous_max_end = F.max("end_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        starts.withColumn("after_gap", F.col("eff_dt") > previous_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy(*keys, "stretch")
        .agg(*_period_bounds(), F.sum("source_rows").alias("source_rows"))
        .drop("stretch")
    )


def merge_adjacent_equal_periods(
    periods: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's adjacent periods with equal ``value_cols``, counting them in ``merged``.

    The periods of a key must not overlap.
    """
    order_by = ["eff_dt", "end_dt"]
    starts_new_period = has_changed(value_cols) | (
        F.col("previous.end_dt") != F.col("eff_dt")
    )
    return (
        with_previous(periods, key, [*value_cols, "end_dt"], order_by)
        .withColumn(
            "stretch",
            F.count_if(starts_new_period).over(
                Window.partitionBy(key).orderBy(*order_by)
            ),
        )
        .groupBy(key, "stretch", *value_cols)
        .agg(*_period_bounds(), F.count("*").alias("merged"))
        .drop("stretch")
    )


def min_over_time(periods: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Flatten overlapping periods into a timeline of the daily minimum of each of ``value_cols``.

    A key's start and end dates split its timeline into elementary intervals (steps). Exploding each
    period into steps would be quadratic for a key with many periods. Instead, as in a segment tree,
    each period is covered by a few aligned blocks of 1, 2, 4, ... steps, which are aggregated
    before being exploded. Periods must not be empty or inverted. Uncovered days produce no rows.
    """
    window = Window.partitionBy(key).orderBy("eff_dt")
    boundaries = periods.select(
        key, F.explode(F.array("eff_dt", "end_dt")).alias("eff_dt")
    ).distinct()
    numbered = boundaries.withColumn("step", F.row_number().over(window) - 1)
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    blocks = _covering_blocks(
        periods.groupBy(key, "eff_dt", "end_dt")
        .agg(*min_exprs)
        .join(numbered.toDF(key, "eff_dt", "start"), [key, "eff_dt"])
        .join(numbered.toDF(key, "end_dt", "stop"), [key, "end_dt"])
    )
    block_mins = blocks.groupBy(key, "first_step", "width").agg(*min_exprs)
    block_steps = F.sequence("first_step", F.col("first_step") + F.col("width") - 1)
    step_mins = (
        block_mins.withColumn("step", F.explode(block_steps))
        .groupBy(key, "step")
        .agg(*min_exprs)
    )
    step_dates = numbered.withColumn("end_dt", F.lead("eff_dt").over(window))
    step_periods = step_mins.join(step_dates, [key, "step"]).drop("step")
    return merge_adjacent_equal_periods(step_periods, key, value_cols).drop("merged")


def _covering_blocks(periods: DataFrame) -> DataFrame:
    """Return the first and last aligned block of each width within ``[start, stop)``."""
    start = F.col("start")
    stop = F.col("stop")
    width = F.col("width")
    levels = F.sequence(F.lit(0), F.length(F.bin(stop - start)) - 1)
    first = start + F.pmod(-start, width)
    last = stop - F.pmod(stop, width) - width
    return (
        periods.withColumn("level", F.explode(levels))
        .withColumn("width", F.expr("shiftleft(1, level)"))
        .filter(first <= last)
        .withColumn("first_step", F.explode(F.array_distinct(F.array(first, last))))
    )


def _period_bounds() -> list[Column]:
    return [F.min("eff_dt").alias("eff_dt"), F.max("end_dt").alias("end_dt")]
