"""Load snapshots into a dimension table: quarantine rejects, stage the delta and publish it.

A dimension is partitioned by ``end_dt``. A load reads and rewrites only the open versions and
appends the ones it closes, so its cost does not grow with the length of the history.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.concurrency import meanwhile
from starloom.errors import BackdatedLoad
from starloom.functions.dates import DEFAULT_LOAD_DATE, OPEN_END_DATE, batch_dates
from starloom.operators.scd2 import UPDATE, scd2_apply
from starloom.operators.skew import join_small, estimate_row_bytes
from starloom.operators.surrogate_keys import assign_surrogate_keys
from starloom.plans.dimensions.progress import (
    get_last_checked_date,
    get_last_loaded_date,
    progress,
)
from starloom.plans.dimensions.specs import NULL_KEY, Dimension, filter_valid_candidates
from starloom.scratch import Scratch
from starloom.sources.catalog import Sources
from starloom.sources.erased import apply_erasure
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.sinks import overwrite_staging
from starloom.sources.table import Table, retry_on_conflict
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_dimension_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the dimension's warehouse table."""
    return warehouse.table(dimension.name, dimension.schema, partition_by="end_dt")


def get_staging_schema(dimension: Dimension) -> str:
    """Return the dimension's schema plus the insert/update indicator ``rec_ind``."""
    return f"{dimension.schema}, rec_ind string"


def get_staging_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the staging table, which holds the delta of the latest load."""
    return warehouse.table(f"{dimension.name}_staging", get_staging_schema(dimension))


def get_rejects_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the table of raw rejected source rows and their reasons, partitioned by date."""
    schema = f"{SOURCE_SCHEMAS[dimension.source]}, reason string"
    return warehouse.table(f"{dimension.name}_rejects", schema, partition_by="snap_dt")


def get_last_surrogate_key(table: Table) -> int:
    """Return the highest surrogate key ever assigned. Keys of deleted versions are not reused."""
    return table.properties.get("last_key", 0)


def get_partitions_ending_from(table: Table, day: date) -> list[str] | None:
    """Return the dimension partitions that a change on or after ``day`` can affect."""
    return table.partitions_from(day) if table.partition_by == "end_dt" else None


@dataclass(frozen=True)
class StagedLoad:
    """A staged but unpublished delta. Discarding it leaves the dimension unchanged."""

    dimension: Dimension
    base: Table
    staging: Table
    progress: Mapping[str, Any]
    only_date: date | None
    rows: int
    last_key: int
    updated_bytes: int

    def publish(self) -> Table:
        """Close and insert versions atomically; fails if the dimension changed after staging."""
        properties = {**self.progress, "last_key": self.last_key}
        logger.info("%s: %d new versions", self.dimension.name, self.rows)
        if self.rows:
            open_versions_df = self.base.read([OPEN_END_DATE])
            delta_df = self.staging.read()
            versions_df = scd2_apply(
                open_versions_df,
                delta_df,
                self.dimension.key,
                self.only_date,
                self.updated_bytes,
            )
            return self.base.replace_partitions(
                versions_df, [OPEN_END_DATE], **properties
            )
        if properties.items() <= self.base.properties.items():
            return self.base
        return self.base.annotate(**properties)


def stage_load(
    warehouse: Warehouse, dimension: Dimension, sources: Sources, dates: Sequence[date]
) -> StagedLoad:
    """Overwrite the staging table and the rejects for ``dates`` without modifying the dimension."""
    return _stage_delta(
        warehouse, dimension, get_dimension_table(warehouse, dimension), sources, dates
    )


def load_date(
    warehouse: Warehouse,
    dimension: Dimension,
    sources: Sources,
    day: date = DEFAULT_LOAD_DATE,
) -> Table:
    """Load one date, raising ``BackdatedLoad`` if it precedes the last loaded date.

    Reloading the last loaded date is a no-op unless its snapshot has changed. In that case, a
    version superseded on its effective date is retained as a zero-length period.
    """
    return retry_on_conflict(
        lambda: stage_load(warehouse, dimension, sources, [day]).publish()
    )


def load_pending_snapshots(
    warehouse: Warehouse,
    dimension: Dimension,
    sources: Sources,
    through: date | None = None,
) -> Table:
    """Load all snapshots after the last loaded date, up to ``through``, in batches.

    Produces the same versions as loading the dates one at a time.
    """
    dates = sources.dates(dimension.source)
    if through is not None:
        dates = [*(day for day in dates if day < through), through]

    def get_pending_dates(table: Table, candidate_dates: Sequence[date]) -> list[date]:
        last_loaded = get_last_loaded_date(table)
        return [
            day for day in candidate_dates if last_loaded is None or day > last_loaded
        ]

    def load_batch(batch: Sequence[date]) -> Table:
        base = get_dimension_table(warehouse, dimension)
        pending_dates = get_pending_dates(base, batch)
        return (
            _stage_delta(warehouse, dimension, base, sources, pending_dates).publish()
            if pending_dates
            else base
        )

    table = get_dimension_table(warehouse, dimension)
    for batch in batch_dates(get_pending_dates(table, dates)):
        table = retry_on_conflict(partial(load_batch, batch))
    return table


def _stage_delta(
    warehouse: Warehouse,
    dimension: Dimension,
    base: Table,
    sources: Sources,
    dates: Sequence[date],
) -> StagedLoad:
    last_loaded = get_last_loaded_date(base)
    if last_loaded is not None and min(dates) < last_loaded:
        raise BackdatedLoad(
            f"{dimension.name} is loaded through {last_loaded}; {min(dates)} is earlier"
        )

    def write_rejects() -> None:
        rejects_table = get_rejects_table(warehouse, dimension).unguarded()
        if rejected_bytes or set(rejects_table.partitions()) & set(
            map(date.isoformat, dates)
        ):
            source_df = sources.snapshots(dimension.source, dates)
            rejected_df = get_rejected_rows(
                dimension, source_df, candidates_df, rejected_bytes or 0
            )
            rejects_table.replace_partitions(rejected_df, dates)

    sources, staging_metrics = apply_erasure(warehouse, sources), Observation()
    rejected_row_bytes = F.when(
        F.col("reason").isNotNull(),
        estimate_row_bytes(dimension.key, "snap_dt", "reason"),
    )
    # One row with all lookup values populated proves their extracts arrived, without an extra scan.
    has_all_lookups = reduce(
        and_, map(F.isnotnull, dimension.lookups.values()), F.lit(True)
    )
    date_aggs = F.collect_set("snap_dt"), F.collect_set(
        F.when(has_all_lookups, F.col("snap_dt"))
    )
    updated_row_bytes = F.when(
        F.col("rec_ind") == UPDATE, estimate_row_bytes(dimension.key)
    )
    single_date = min(dates) if len(dates) == 1 else None
    candidates_df, baseline_df = dimension.candidates(sources, dates), base.read(
        [OPEN_END_DATE]
    )
    if single_date:
        # Diff in the partitions used for validation, so unchanged rows aren't written or reshuffled.
        candidates_df = dimension.delta_and_refused(
            candidates_df, baseline_df, single_date
        )
    with Scratch(warehouse.spark) as scratch:
        candidates_df, (arrived_dates, complete_dates, rejected_bytes) = (
            scratch.keep_measured(
                candidates_df, F.struct(*date_aggs, F.sum(rejected_row_bytes))
            )
        )
        if (
            single_date
            and not arrived_dates
            and not sources.snapshots(dimension.source, dates).isEmpty()
        ):
            arrived_dates = [single_date]
        missing_lookups = dimension.missing_lookups(
            sources, set(arrived_dates) - set(complete_dates)
        )
        if not arrived_dates:
            logger.warning(
                "%s has no rows from %s to %s", dimension.source, min(dates), max(dates)
            )
        with meanwhile(warehouse.spark, write_rejects):
            delta_df = (
                filter_valid_candidates(candidates_df)
                if single_date
                else dimension.delta(candidates_df, baseline_df)
            )
            delta_df, last_key = assign_delta_keys(dimension, delta_df, base)
            delta_df = delta_df.observe(
                staging_metrics,
                F.count("*").alias("rows"),
                last_key.alias("last_key"),
                F.coalesce(F.sum(updated_row_bytes), F.lit(0)).alias("updated_bytes"),
            )
            staging = overwrite_staging(
                get_staging_table(warehouse, dimension), delta_df
            )
    missing_lookups_by_date = {
        day: missing_lookups.get(day, []) for day in arrived_dates
    }
    load_progress = progress(
        base,
        missing_lookups_by_date,
        max(*dates, get_last_checked_date(base) or date.min),
    )
    return StagedLoad(
        dimension, base, staging, load_progress, single_date, **staging_metrics.get
    )


def assign_delta_keys(
    dimension: Dimension, delta_df: DataFrame, base: Table
) -> tuple[DataFrame, Column]:
    """Return the delta with surrogate keys never used in ``base``, and the last-key aggregate."""
    key_column = dimension.surrogate_key
    last_key = get_last_surrogate_key(base)
    if key_column is None:
        return delta_df, F.lit(last_key)
    keyed_df = assign_surrogate_keys(
        delta_df, key_column, [dimension.key, "eff_dt"], above=last_key
    )
    return keyed_df, F.greatest(F.max(key_column), F.lit(last_key))


def get_rejected_rows(
    dimension: Dimension,
    source_df: DataFrame,
    candidates_df: DataFrame,
    rejected_bytes: int | None = None,
) -> DataFrame:
    """Return the source rows with a null key or a rejected candidate, with the rejection reason.

    ``rejected_bytes`` is the estimated size of the rejected keys, if known.
    """
    key = dimension.source_key
    is_rejected = F.col("reason").isNotNull()
    rejected_keys_df = candidates_df.filter(is_rejected).select(
        dimension.key, "snap_dt", "reason"
    )
    rejected_keys_df = rejected_keys_df.toDF(key, "snap_dt", "reason")
    joined_df = join_small(
        source_df, rejected_keys_df, [key, "snap_dt"], "left", size=rejected_bytes
    )
    reason = F.when(F.col(key).isNull(), NULL_KEY).otherwise(F.col("reason"))
    return joined_df.withColumn("reason", reason).filter(is_rejected)
