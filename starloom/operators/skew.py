"""Skew-resistant joins for data in which a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
shuffle. The right side of a lookup is usually an aggregate, so these joins salt hot keys instead.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.scratch import Scratch, compute_aggregate

# Keys with at most this many rows are never salted.
ROWS_PER_SALT_BUCKET_SETTING = "spark.starloom.skew.rowsPerSlice"
DEFAULT_ROWS_PER_SALT_BUCKET = 20_000
# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES_SETTING = "spark.starloom.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

_SAMPLED_ROWS_PER_SALT_BUCKET = 100
# A salt bucket need not be smaller than an average task's row count divided by this value.
_SALT_BUCKETS_PER_TASK = 8
_BYTES_PER_BROADCAST_HASH = 32
# A Bloom filter has at most 2**19 64-bit words, so it can always be broadcast.
_BLOOM_WORD_INDEX_BITS = 19
_SALT = "_salt"
_RIGHT_SALT = "_right_salt"
_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """Join keys too frequent for one task. ``slices`` maps each key hash to its salt bucket count.

    Hot keys are estimated from a sample. The estimate affects only partitioning, never results.
    """

    key: StructType
    slices: Mapping[int, int] = field(default_factory=dict)
    texts: Sequence[str] = ()

    @classmethod
    def find(cls, df: DataFrame, on: Sequence[str]) -> Self:
        """Detect hot keys in ``df``. Null counts as a key, since nulls also go to a single task."""
        return cls.find_each(df.select(*on))[0]

    @classmethod
    def find_each(cls, *sides: DataFrame) -> list[Self]:
        """Detect hot keys for several join sides in one pass. Each side holds only its key columns.

        The salt bucket size is derived from the total row count and the parallelism. This bounds
        the number of hot keys, so all of them can be collected regardless of input size.
        """
        min_bucket_rows = _get_int_setting(
            sides[0], ROWS_PER_SALT_BUCKET_SETTING, DEFAULT_ROWS_PER_SALT_BUCKET
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / min_bucket_rows)
        max_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(sides[0].sparkSession)
        group_cols = ["side", "digest", "text"]
        samples = []
        for side, keys_df in enumerate(sides):
            key_exprs = (
                F.lit(side),
                F.xxhash64(*keys_df.columns),
                _serialize_key(keys_df.columns),
            )
            samples.append(keys_df.sample(fraction, seed=0).select(*key_exprs))
        # The first row has a null side and holds the grand total across all keys.
        key_counts = (
            reduce(DataFrame.union, samples)
            .toDF(*group_cols)
            .groupingSets([group_cols, []], *group_cols)
            .agg(F.count("*").alias("rows"))
            .filter(F.col("rows") > min_bucket_rows * fraction)
            .orderBy(F.desc("rows"), F.asc_nulls_first("side"))
            .take(1 + max_buckets)
        )
        bucket_size = max(
            min_bucket_rows * fraction,
            key_counts[0].rows / max_buckets if key_counts else 0,
        )

        def build_hot_keys(key_schema: StructType, hot_rows: list[Row]) -> Self:
            bucket_counts = {
                row.digest: math.ceil(row.rows / bucket_size) for row in hot_rows
            }
            return cls(key_schema, bucket_counts, [row.text for row in hot_rows])

        return [
            build_hot_keys(
                keys_df.schema,
                [
                    row
                    for row in key_counts
                    if row.side == side and row.rows > bucket_size
                ],
            )
            for side, keys_df in enumerate(sides)
        ]

    def __or__(self, other: Self) -> Self:
        """Return the union of two sets of hot keys, summing their salt bucket counts."""
        bucket_counts = Counter(self.slices) + Counter(other.slices)
        return type(self)(self.key, bucket_counts, sorted({*self.texts, *other.texts}))

    def spread(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, stored in ``salt_col``."""
        # Avoid a random salt: a retried task must assign each row to the same bucket.
        # Adding the partition ID keeps exact duplicates from all landing in one bucket.
        num_buckets = self._slice_count()
        hashable_cols = [
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        ]
        salt = F.pmod(
            F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id(), num_buckets
        )
        return df.withColumn(salt_col, F.when(num_buckets > 1, salt).otherwise(0))

    def repeat(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts = F.sequence(F.lit(0).cast("bigint"), self._slice_count() - 1)
        return df.withColumn(salt_col, F.explode(salts))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        is_hot = self._digest().isin(list(self.slices))
        return df.filter(~is_hot), df.filter(is_hot)

    def condense(
        self, df: DataFrame, pre_aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Reduce the hot-key rows with ``pre_aggregate``, leaving all other rows unchanged."""
        if not self.slices:
            return df
        non_hot_df, hot_df = self.split(df)
        return non_hot_df.unionByName(pre_aggregate(hot_df), allowMissingColumns=True)

    def join(
        self,
        left: DataFrame,
        right_dfs: Sequence[DataFrame],
        how: str,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``left`` to each of ``right_dfs``, salting hot keys and shuffling ``left`` once."""
        if how not in _LEFT_DRIVEN_JOINS:
            raise ValueError(
                f"a {how} join would repeat unmatched rows of the right side"
            )
        join_keys = [*self.key.names, *also_on]
        if self.slices:
            left, right_dfs = self.spread(left, _SALT), [
                self.repeat(df, _SALT) for df in right_dfs
            ]
            join_keys.append(_SALT)
        for right in right_dfs:
            left = left.join(right, join_keys, how)
        return left.drop(_SALT)

    def join_crowded(
        self,
        left: DataFrame,
        right: DataFrame,
        right_hot_keys: Self,
        how: Literal["inner", "left"],
    ) -> DataFrame:
        """Run a salted ``join`` in which the right side is also skewed, on ``right_hot_keys``.

        For a left join, those keys must exist in ``right`` and contain no nulls.
        """
        if not right_hot_keys.slices:
            return self.join(left, [right], how)
        right = right_hot_keys.spread(right, _RIGHT_SALT).withColumn(
            "_matched", F.lit(True)
        )
        joined_df = self.join(
            right_hot_keys.repeat(left, _RIGHT_SALT),
            [right],
            how,
            also_on=[_RIGHT_SALT],
        )
        # A right-side hot key always has matches, so drop left replicas that hit an empty bucket.
        is_right_hot = _serialize_key(self.key.names).isin(list(right_hot_keys.texts))
        result_df = joined_df.filter(F.col("_matched").isNotNull() | ~is_right_hot)
        return result_df.drop(_RIGHT_SALT, "_matched")

    def _digest(self) -> Column:
        return F.xxhash64(
            *(
                F.col(key_field.name).try_cast(key_field.dataType)
                for key_field in self.key
            )
        )

    def _slice_count(self) -> Column:
        key_hash = self._digest()
        entries = ", ".join(f"{key}L, {count}L" for key, count in self.slices.items())
        # Map lookups are linear scans, so use a hash set check to skip them for non-hot keys.
        is_hot = key_hash.isin(list(self.slices))
        return F.when(
            is_hot, F.element_at(F.expr(f"map({entries})"), key_hash)
        ).otherwise(1)


def find_hot_keys(**joins: Sequence[DataFrame]) -> dict[str, list[HotKeys]]:
    """Run ``HotKeys.find_each`` on the sides of several joins and group the results by join name."""
    hot_keys = iter(
        HotKeys.find_each(*(keys_df for sides in joins.values() for keys_df in sides))
    )
    return {name: [next(hot_keys) for _ in sides] for name, sides in joins.items()}


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Run an equi-join that salts hot keys on the left and replicates the matching right rows.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with the same keys as
    ``measured_on`` for hot key detection.
    """
    hot_keys = HotKeys.find(left if measured_on is None else measured_on, on)
    return hot_keys.join(left, [right], how)


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    measured_on: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Run a broadcast equi-join against a small ``right`` table to avoid shuffling ``left``.

    The table is measured first, unless its ``size`` is already known from writing it. Falls back
    to ``join_skewed`` if it is too large to broadcast.
    """
    if is_broadcastable(right, size):
        return left.join(F.broadcast(right), list(on), how)
    return join_skewed(left, right, on, how, measured_on)


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``df`` fits within the broadcast threshold.

    ``size`` is the sum of ``estimate_row_bytes`` and is computed if not provided.
    """
    if size is None:
        (size,) = estimate_broadcast_sizes(df)
    return size <= _get_broadcast_threshold(df)


def estimate_broadcast_sizes(*tables: DataFrame) -> list[int]:
    """Return the sum of ``estimate_row_bytes`` for each table, computed in a single job."""
    size_dfs = (
        df.select(F.lit(i), estimate_row_bytes(*df.columns))
        for i, df in enumerate(tables)
    )
    sum_exprs = (
        F.sum(F.when(F.col("table") == i, F.col("bytes"))) for i in range(len(tables))
    )
    sizes = compute_aggregate(
        reduce(DataFrame.union, size_dfs).toDF("table", "bytes"), F.struct(*sum_exprs)
    )
    return [size or 0 for size in sizes]


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the per-row broadcast size of ``columns`` in bytes."""
    return sum(
        F.nvl(F.octet_length(F.col(name).cast("string")), F.lit(0)) + 8
        for name in columns
    )


@dataclass(frozen=True)
class BroadcastKeyFilter:
    """Pre-filters a large table without a shuffle by broadcasting a small batch's key hashes.

    If there are too many keys to broadcast, every row is treated as a possible match.
    """

    on: Sequence[str]
    hashes: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> Self:
        hashes_df = df.select(F.xxhash64(*on).alias("_wanted"))
        can_broadcast = is_broadcastable(
            hashes_df,
            compute_aggregate(df.select(), F.count("*")) * _BYTES_PER_BROADCAST_HASH,
        )
        return cls(on, F.broadcast(hashes_df) if can_broadcast else None)

    def may_match(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, possibly including false positives."""
        return df if self.hashes is None else self._join(df, "left_semi")

    def cannot_match(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``may_match`` excludes."""
        return df.limit(0) if self.hashes is None else self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.hashes, F.xxhash64(*self.on) == F.col("_wanted"), how)


def build_bloom_filter(
    keys_df: DataFrame, scratch: Scratch
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps all rows matching ``keys_df``, plus false positives.

    Unlike ``BroadcastKeyFilter``, it supports any number of keys because it broadcasts one bit for
    each of a fixed number of hash buckets. The false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = scratch.keep(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_marks")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_marks").bitwiseAND(bit_mask) != 0
    )
    return lambda df: df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so the next join shuffles ``df`` regardless of its estimated size.

    Spark estimates size from the input files and does not account for rows exploded per date.
    """
    return df.hint("merge")


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _serialize_key(on: Sequence[str]) -> Column:
    return F.to_json(F.struct(*on))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return _get_int_setting(df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES)


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
