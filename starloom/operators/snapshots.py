"""Deduplicate source data containing duplicate and conflicting rows to one row per key.

These operators use aggregations rather than window functions: each task partially aggregates its
rows before the shuffle, so a key with a billion duplicates costs no more than a billion keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys


def project_rename(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Select ``columns``, a mapping of output names to source columns or expressions."""
    return df.select(
        [
            (F.col(source) if isinstance(source, str) else source).alias(name)
            for name, source in columns.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate_and_flag_conflicts(
    df: DataFrame, keys: Sequence[str], flag_col: str = "conflicting"
) -> DataFrame:
    """Return one row per key, with ``flag_col`` true if the key's rows differ in any other column.

    Comparison is exact and null-safe. For a conflicting key, the minimum row is returned.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    min_max_df = df.groupBy(*keys).agg(
        F.min(values).alias("least"), F.max(values).alias("most")
    )
    return min_max_df.select(
        *keys, "least.*", (F.col("least") != F.col("most")).alias(flag_col)
    )


def deduplicate_snapshot_tables(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Deduplicate several daily snapshot tables in one shuffle, co-locating all dates of a key.

    Per ``key`` and ``snap_dt``, the structs ``least`` and ``most`` hold each table's minimum and
    maximum row under its name, or null if it has no row. Only hot keys are pre-aggregated before
    the shuffle.
    """
    snapshot_key = [key, "snap_dt"]

    def aggregate_min_max(df: DataFrame) -> DataFrame:
        min_struct = F.struct(*(F.min(name).alias(name) for name in tables))
        max_struct = F.struct(*(F.max(name).alias(name) for name in tables))
        return df.groupBy(snapshot_key).agg(
            min_struct.alias("least"), max_struct.alias("most")
        )

    def get_min_max_rows(df: DataFrame) -> DataFrame:
        return aggregate_min_max(df).select(
            *snapshot_key, F.inline(F.array("least", "most"))
        )

    struct_dfs = (
        df.select(*snapshot_key, F.struct(*df.drop(*snapshot_key).columns).alias(name))
        for name, df in tables.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return aggregate_min_max(
        HotKeys.find(combined_df, [key])
        .condense(combined_df, get_min_max_rows)
        .repartition(key)
    )


def get_valid_snapshots(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` and ``snap_dt``, excluding null keys and conflicting rows."""
    deduplicated_df = deduplicate_and_flag_conflicts(
        df.filter(F.col(key).isNotNull()), [key, "snap_dt"]
    )
    return deduplicated_df.filter(~F.col("conflicting")).drop("conflicting")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(df.columns)
