"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all of a group's values in a single task's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.running import OrderedGroups, after, before
from starloom.operators.skew import join_small
from starloom.scratch import materialize

# The bracket extends ten times the sketch's maximum rank error on either side of the median.
_SKETCH_ACCURACY = 2_000
_MEDIAN_BRACKET = (0.495, 0.505)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of ``column`` for each group with a non-null value.

    Quantile p of n sorted values is linearly interpolated at zero-based position p * (n - 1).
    """
    value_counts = (
        df.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    ranked = (
        OrderedGroups.of(value_counts, keys, [column])
        .running(below=before(F.sum, frequency), above=after(F.sum, frequency))
        .rows()
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("below") + frequency + F.col("above") - 1) * probability
        lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(column)))
        upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(column)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a few very large groups with non-null keys.

    A quantile sketch finds bounds around the median, so only the middle values need sorting.
    Clamping to those bounds preserves the median and lets partial aggregation collapse about 99%
    of the rows before the shuffle.
    """
    bounds_expr = F.percentile_approx(
        column, list(_MEDIAN_BRACKET), _SKETCH_ACCURACY
    ).alias("bracket")
    values = df.select(*keys, column).dropna()
    bounds = materialize(values.groupBy(*keys).agg(bounds_expr))
    clamped = F.least(F.greatest(column, F.col("bracket")[0]), F.col("bracket")[1])
    clamped_df = join_small(values, bounds, keys, "inner").withColumn(column, clamped)
    return exact_quantiles(clamped_df, keys, column, {output_col: 0.5})
