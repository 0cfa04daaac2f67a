"""Surrogate key generation without a central sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.errors import DuplicateKey

NUM_HASH_BUCKETS = 65_536

_BLOCK_BITS = 48
_NUM_BLOCKS = 2 ** (63 - _BLOCK_BITS)


def assign_surrogate_keys(
    df: DataFrame, key_col: str, identity_cols: Sequence[str], above: int = 0
) -> DataFrame:
    """Populate ``key_col`` with unique surrogate keys greater than ``above``.

    Rows are bucketed by a hash of ``identity_cols``, which uniquely identify a row. Each bucket is
    numbered independently with a stride of ``NUM_HASH_BUCKETS``, so keys have gaps but cannot
    collide, as hash keys would at billions of versions. Keys depend only on the data and not on
    its partitioning, so a retried task assigns the same values.
    """
    bucket = F.pmod(F.xxhash64(*identity_cols), F.lit(NUM_HASH_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*identity_cols))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        key_col, row_index * NUM_HASH_BUCKETS + bucket + 1 + F.lit(above)
    )


def find_free_range_start(df: DataFrame, key_col: str) -> int:
    """Return a value for ``above`` that avoids collisions with keys assigned by another system.

    This is the maximum existing key or, if that leaves no headroom, the start of an unused block.
    """
    block_max_df = df.groupBy(F.shiftright(key_col, _BLOCK_BITS)).agg(F.max(key_col))
    max_key_by_block = dict(block_max_df.collect())
    if _NUM_BLOCKS - 1 not in max_key_by_block:
        return max([0, *max_key_by_block.values()])
    return min(set(range(_NUM_BLOCKS)) - set(max_key_by_block)) << _BLOCK_BITS


def require_unique(df: DataFrame, key_col: str) -> None:
    """Raise ``DuplicateKey`` if ``key_col`` contains null or duplicate values."""
    key_counts_df = df.groupBy(key_col).count()
    violation = key_counts_df.filter(
        F.col(key_col).isNull() | (F.col("count") > 1)
    ).first()
    if violation is not None:
        raise DuplicateKey(f"{key_col} is {violation[0]} in {violation[1]} rows")
