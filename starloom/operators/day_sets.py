"""Represent multiple load dates in one row, as a bitmask stored in ``DAYS_COLUMN``.

Most snapshot rows, links and versions do not change from one day to the next. Joining them in this
form shuffles them once per load instead of once per date.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_position
from starloom.operators.skew import HotKeys

DAYS_COLUMN = "_days"
MAX_DATES = 63


@dataclass(frozen=True)
class DaySets:
    """Bitmask encoding for sets of distinct load ``dates``. A bigint fits up to ``MAX_DATES``."""

    dates: Sequence[date]

    def __post_init__(self) -> None:
        if len(self.dates) > MAX_DATES:
            raise ValueError(
                f"load {len(self.dates)} dates in steps of at most {MAX_DATES}"
            )

    def of_date(self) -> Column:
        """Return the single-bit mask for a row's ``snap_dt``, which must be one of ``dates``."""
        bit_index = date_position(F.col("snap_dt"), self.dates) - 1
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    def of_periods(self, df: DataFrame) -> DataFrame:
        """Replace validity periods with date bitmasks, dropping rows not valid on any load date."""
        conditions = [
            f"eff_dt <= DATE '{day}' AND end_dt > DATE '{day}'" for day in self.dates
        ]
        encoded = df.withColumn(DAYS_COLUMN, _to_bitmask(conditions)).drop(
            "eff_dt", "end_dt"
        )
        return encoded.filter(F.col(DAYS_COLUMN) != 0)

    def of_snapshots(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Merge rows that differ only in ``snap_dt``, preserving duplicates within a date.

        Rows are repartitioned by ``hot_keys.key`` so a join on that key can reuse the partitioning.
        """
        value_cols = [name for name in df.columns if name != "snap_dt"]
        if len(self.dates) < 2:
            return df.select(*value_cols, F.lit(1).cast("bigint").alias(DAYS_COLUMN))
        count_cols = {f"_rows_{i}": day for i, day in enumerate(self.dates)}
        salt_cols = ["_slice"] if hot_keys.slices else []
        df = hot_keys.spread(df, *salt_cols) if salt_cols else df
        counts = (
            df.repartition(*hot_keys.key.names, *salt_cols)
            .groupBy(*value_cols, *salt_cols)
            .agg(
                *(
                    F.count_if(F.col("snap_dt") == day).alias(c)
                    for c, day in count_cols.items()
                )
            )
        )
        copies = counts.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.greatest(*count_cols)))
        )
        return copies.select(
            *value_cols,
            _to_bitmask([f"{c} >= _copy" for c in count_cols]).alias(DAYS_COLUMN),
        )

    def join(
        self,
        left: DataFrame,
        right_dfs: Sequence[DataFrame],
        on: Sequence[str],
        join_fn: Callable[..., DataFrame],
        coverage_df: DataFrame | None = None,
    ) -> DataFrame:
        """Left join on key and date via ``join_fn(left, *right_dfs)``, which joins only on ``on``.

        Each right-side key is padded with a null row for its missing dates. If ``right_dfs`` are
        expensive to compute, pass a cheaper ``coverage_df`` with the same keys on the same dates.
        """
        right_by_mask_col = {}
        for i, right in enumerate(right_dfs):
            if len(self.dates) > 1:
                missing_mask = F.lit(2 ** len(self.dates) - 1) - F.bit_or(DAYS_COLUMN)
                gaps = (
                    (right if coverage_df is None else coverage_df)
                    .groupBy(*on)
                    .agg(missing_mask.alias(DAYS_COLUMN))
                )
                right = right.unionByName(
                    gaps.filter(F.col(DAYS_COLUMN) != 0), allowMissingColumns=True
                )
            mask_col = f"{DAYS_COLUMN}_{i}"
            right_by_mask_col[mask_col] = right.withColumnRenamed(DAYS_COLUMN, mask_col)
        common_mask = reduce(
            Column.bitwiseAND,
            (F.coalesce(mask_col, DAYS_COLUMN) for mask_col in right_by_mask_col),
            F.col(DAYS_COLUMN),
        )
        joined = join_fn(left, *right_by_mask_col.values()).withColumn(
            DAYS_COLUMN, common_mask
        )
        return joined.filter(F.col(DAYS_COLUMN) != 0).drop(*right_by_mask_col)


def _to_bitmask(conditions: Sequence[str]) -> Column:
    bits = (f"IF({condition}, {1 << i}L, 0L)" for i, condition in enumerate(conditions))
    return F.expr(" | ".join(["0L", *bits]))
