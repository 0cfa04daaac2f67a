"""Append, overwrite and merge operations for loading tables. Each is a single atomic commit."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_of
from starloom.operators.skew import BroadcastKeyFilter
from starloom.operators.snapshots import get_latest_per_key
from starloom.scratch import Scratch, compute_aggregate
from starloom.sources.table import Table

REPORT_DATE = "rpt_dt_dim_id"


def overwrite_staging(staging: Table, delta_df: DataFrame) -> Table:
    """Overwrite a staging table with a delta, which may be empty."""
    return staging.unguarded().overwrite(delta_df)


def append_columns(table: Table, df: DataFrame, columns: Sequence[str]) -> Table:
    """Append the given columns of ``df``, filling the table's other columns with nulls."""
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in table.schema
        if field.name not in columns
    }
    return table.append(df.select(*columns).withColumns(null_columns))


def get_report_dates(fact: Table) -> list[date]:
    """Return the report dates present in a fact table, in ascending order."""
    return sorted(date.fromisoformat(key.zfill(8)) for key in fact.partitions())


def replace_report_dates(
    fact: Table, df: DataFrame, dates: Iterable[date], **properties: Any
) -> Table:
    """Overwrite the given report date partitions with ``df``, leaving all others untouched.

    A date without rows is cleared. A row for any other date fails the write, since a rerun would
    duplicate it.
    """
    date_keys = [date_key_of(report_date) for report_date in dates]
    date_error = F.raise_error(
        "a fact row lies outside the report dates that are being replaced"
    )
    validated_key = F.when(
        F.col(REPORT_DATE).isin(date_keys), F.col(REPORT_DATE)
    ).otherwise(date_error)
    return fact.replace_partitions(
        df.withColumn(REPORT_DATE, validated_key), date_keys, **properties
    )


def replace_report_date(fact: Table, df: DataFrame, report_date: date) -> Table:
    """Overwrite a single report date partition. See ``replace_report_dates``."""
    return replace_report_dates(fact, df, [report_date])


def get_affected_partitions(table: Table, df: DataFrame) -> list[Any]:
    """Return the sorted distinct values of the table's partition column in ``df``."""
    return sorted(
        compute_aggregate(
            df.select(table.partition_by), F.collect_set(table.partition_by)
        )
    )


def find_changed_partitions(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> list[Any]:
    """Return the partitions in which ``old_df`` and ``new_df`` differ, in ascending order.

    Partitions are compared by their sums of row hashes to avoid shuffling the rows.
    """
    columns = table.schema.names
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    signed_hashes_df = new_df.select(table.partition_by, row_hash).union(
        old_df.select(table.partition_by, -row_hash)
    )
    hash_sums_df = (
        signed_hashes_df.toDF("partition", "digest")
        .groupBy("partition")
        .agg(F.sum("digest"))
    )
    return sorted(
        partition for partition, difference in hash_sums_df.collect() if difference
    )


def replace_keys(
    table: Table,
    partitions: Sequence[Any],
    key_filter: BroadcastKeyFilter,
    updates_df: DataFrame,
    **properties: Any
) -> Table:
    """Replace the rows in ``key_filter.may_match(table.read(partitions))`` with ``updates_df``.

    Only changed partitions are rewritten, and their other rows are copied without a shuffle.
    """
    existing_partitions = set(map(str, partitions)) & set(table.partitions())
    if not existing_partitions:
        return table.replace_partitions(updates_df, partitions, **properties)
    with Scratch(table.spark) as scratch:
        updates_df = scratch.keep(
            updates_df.select(table.schema.names).to(table.schema)
        )
        changed_partitions = find_changed_partitions(
            table, key_filter.may_match(table.read(existing_partitions)), updates_df
        )
        if not changed_partitions:
            return table.annotate(**properties) if properties else table
        partitions_to_rewrite = set(map(str, changed_partitions)) & set(
            map(str, partitions)
        )
        unmatched_df = key_filter.cannot_match(table.read(partitions_to_rewrite))
        merged_df = unmatched_df.unionByName(
            updates_df.filter(F.col(table.partition_by).isin(changed_partitions))
        )
        return table.replace_partitions(merged_df, partitions_to_rewrite, **properties)


class MergeResult(NamedTuple):
    """The table after a merge and the partitions present in the merged batch."""

    table: Table
    partitions: list[Any]


def merge_into(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> MergeResult:
    """Merge a batch into the affected partitions. ``deduplicate`` must return one row per key.

    If ``deduplicate`` selects a minimum, a maximum or the distinct rows, the merge is idempotent
    and independent of batch order, so a batch can be replayed after an interruption.
    For a small batch, only existing rows with matching keys are shuffled; the rest are copied,
    and unchanged partitions are not rewritten.
    """
    batch_df = batch_df.select(table.schema.names).to(table.schema)
    partitions = get_affected_partitions(table, batch_df)
    if partitions:
        existing_df = table.read(partitions)
        key_filter = BroadcastKeyFilter.of(batch_df, keys)
        deduplicated_df = deduplicate(
            key_filter.may_match(existing_df).unionByName(batch_df)
        )
        table = replace_keys(table, partitions, key_filter, deduplicated_df)
    return MergeResult(table, partitions)


def merge_latest(
    table: Table, batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> MergeResult:
    """Upsert a batch, keeping the latest existing or incoming row per key by ``order_by``."""
    return merge_into(
        table, batch_df, keys, lambda df: get_latest_per_key(df, keys, order_by)
    )


def merge_distinct(table: Table, batch_df: DataFrame) -> MergeResult:
    """Merge a batch, inserting only the distinct rows that are not already in the table."""
    return merge_into(table, batch_df, table.schema.names, lambda df: df.distinct())
