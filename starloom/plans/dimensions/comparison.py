"""Reconcile two histories of the same dimension, regardless of their version boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.periods import merge_adjacent_equal_periods
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.specs import CUSTOMER, DATED_CUSTOMER
from starloom.sources.catalog import ParquetSources
from starloom.sources.warehouse import Warehouse

# Columns with the same meaning in both customer dimensions.
COMPARISON_COLUMNS = ("cst_code", "cst_nm", "cst_lc_st_tp")


def reconcile_histories(
    left_df: DataFrame, right_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's maximal periods with the same ``finding`` and value pair, cast to strings.

    A finding is ``only_left``, ``only_right`` or the name of a column that differs. The versions of
    a key must not overlap within a history. Both sides are merged into one timeline per key, with a
    row for each date on which either changes, which avoids a pairwise comparison of versions.
    """
    events_df = _build_version_events(left_df, key, columns, "left").unionByName(
        _build_version_events(right_df, key, columns, "right"), allowMissingColumns=True
    )
    sides = ("left", "right")
    window = Window.partitionBy(key).orderBy("eff_dt")
    states_df = (
        events_df.groupBy(key, "eff_dt")
        .agg(*(F.max(side).alias(side) for side in sides))
        .withColumns(
            {side: F.last(side, ignorenulls=True).over(window) for side in sides}
        )
        .withColumn("end_dt", F.lead("eff_dt").over(window))
    )
    findings_df = states_df.select(
        key, "eff_dt", "end_dt", F.inline(_build_findings(columns))
    ).filter("holds")
    value_columns = ["left_value", "right_value"]
    periods_df = findings_df.select(
        F.struct(key, "finding").alias("about"), *value_columns, "eff_dt", "end_dt"
    )
    merged_df = merge_adjacent_equal_periods(periods_df, "about", value_columns)
    return merged_df.select("about.*", *value_columns, "eff_dt", "end_dt")


def _build_version_events(
    versions_df: DataFrame, key: str, columns: Sequence[str], side: str
) -> DataFrame:
    """Explode versions into start and end events. On the same date, a start sorts after an end."""
    non_empty_df = versions_df.filter(F.col("eff_dt") < F.col("end_dt"))
    return non_empty_df.withColumn("_valid", F.explode(F.lit([True, False]))).select(
        key,
        F.when(F.col("_valid"), F.col("eff_dt"))
        .otherwise(F.col("end_dt"))
        .alias("eff_dt"),
        F.struct("_valid", *columns).alias(side),
    )


def _build_findings(columns: Sequence[str]) -> Column:
    left = F.col("left")
    right = F.col("right")
    null_value = F.lit(None)
    in_left, in_right = (side["_valid"].eqNullSafe(True) for side in (left, right))

    def build_finding(
        name: str, condition: Column, left_value: Column, right_value: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("finding"),
            condition.alias("holds"),
            left_value.cast("string").alias("left_value"),
            right_value.cast("string").alias("right_value"),
        )

    def compare_column(name: str) -> Column:
        is_mismatch = in_left & in_right & ~left[name].eqNullSafe(right[name])
        return build_finding(name, is_mismatch, left[name], right[name])

    return F.array(
        build_finding("only_left", in_left & ~in_right, null_value, null_value),
        build_finding("only_right", in_right & ~in_left, null_value, null_value),
        *map(compare_column, columns),
    )


def dim_history_reconcile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the periods in which the customer and dated customer dimensions differ."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions = CUSTOMER, DATED_CUSTOMER
    run_concurrently(
        spark,
        lambda dimension: load_pending_snapshots(warehouse, dimension, sources),
        dimensions,
    )
    left_df, right_df = (
        get_dimension_table(warehouse, dimension).read() for dimension in dimensions
    )
    return reconcile_histories(left_df, right_df, CUSTOMER.key, COMPARISON_COLUMNS)
