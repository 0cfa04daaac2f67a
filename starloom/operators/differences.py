"""Compare two snapshots of a large table by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys


def find_changed_groups(
    old: DataFrame, new: DataFrame, amount_col: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the groups whose row count or sum of the integer column ``amount_col`` has changed.

    Rows are grouped by all other columns. The result includes ``rows_before``, ``rows_after``,
    ``sum_before`` and ``sum_after``. Null amounts count as 0.

    Rows are shuffled once, by ``partition_cols``. Most groups have a single row, which is narrower
    than its aggregates, so only hot keys are pre-aggregated before the shuffle.
    """
    group_cols = [name for name in old.columns if name != amount_col]
    snapshot_filters = {"before": ~F.col("_is_new"), "after": F.col("_is_new")}
    amount = F.col(amount_col).cast("decimal(28,0)")
    counts = [
        F.count_if(condition).alias(f"rows_{name}")
        for name, condition in snapshot_filters.items()
    ]
    sums = [
        F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).alias(f"sum_{name}")
        for name, condition in snapshot_filters.items()
    ]
    old, new = old.withColumn("_is_new", F.lit(False)), new.withColumn(
        "_is_new", F.lit(True)
    )
    combined = old.unionByName(new)
    regular_df, hot_df = HotKeys.find(combined, partition_cols).split(combined)
    groups = (
        regular_df.repartition(*partition_cols).groupBy(group_cols).agg(*counts, *sums)
    )
    groups = groups.unionByName(hot_df.groupBy(group_cols).agg(*counts, *sums))
    return groups.filter("rows_before != rows_after OR sum_before != sum_after")
