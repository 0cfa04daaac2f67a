"""Running sums, minima and maxima over ordered groups of any size.

A plain window processes a whole group in one task. Here rows are range-partitioned into slices of
similar size, regardless of group boundaries. Each slice evaluates its own window, and results for
a group that spans slices are combined with one partial aggregate from each of its other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.scratch import materialize

Aggregate = Callable[[Column], Column]

_SLICE_COLUMN = "_slice"
_COMBINE: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda local_sum, offset: F.coalesce(local_sum, F.lit(0))
    + F.coalesce(offset, F.lit(0)),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's rows either before or after the current row."""

    aggregate: Aggregate
    value: Column
    direction: Callable[[str], Column]

    def over(
        self, value: Column, partition_cols: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Aggregate following rows by reversing the sort order, because Spark evaluates an
        # unbounded following frame in quadratic time.
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def before(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Define a running ``F.sum``, ``F.min`` or ``F.max`` over the preceding rows.

    With no preceding rows, the sum is 0 and the minimum and maximum are null.
    """
    return RunningAggregate(aggregate, value, F.asc)


def after(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Like ``before``, but aggregate over the following rows."""
    return RunningAggregate(aggregate, value, F.desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and range-partitioned along ``order``, which must have no ties."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Range-partition ``df`` and materialize it, because Spark samples the range boundaries."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())),
            keys,
            order_by,
        )

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def narrowed(self, condition: Column) -> Self:
        """Filter by ``condition`` and materialize the result for further running aggregates."""
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add the named running aggregates."""
        partition_cols = [*self.keys, _SLICE_COLUMN]
        # At most two groups per slice span other slices, which bounds the broadcast size.
        other_slices = F.broadcast(self._from_other_slices(aggregates))
        joined = self.sliced.join(
            other_slices, F.struct(*partition_cols) == F.col("_place"), "left"
        )
        combined = {
            name: _COMBINE[spec.aggregate](
                spec.over(spec.value, partition_cols, self.order), F.col("_far")[name]
            )
            for name, spec in aggregates.items()
        }
        return replace(self, sliced=joined.withColumns(combined).drop("_place", "_far"))

    def _from_other_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        partial_aggs = self.sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        cross_slice_exprs = [
            spec.over(F.col(name), self.keys, [_SLICE_COLUMN]).alias(name)
            for name, spec in aggregates.items()
        ]
        return (
            partial_aggs.select(
                F.struct(*self.keys, _SLICE_COLUMN).alias("_place"),
                F.struct(*cross_slice_exprs).alias("_far"),
                F.count("*").over(Window.partitionBy(*self.keys)).alias("slices"),
            )
            .filter(F.col("slices") > 1)
            .drop("slices")
        )
