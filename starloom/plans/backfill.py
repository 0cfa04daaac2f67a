"""Resynchronise the warehouse with its sources after an outage or late-arriving data.

A retroactive dimension change can leave stored fact rows with stale surrogate keys. The earliest
affected date is therefore recorded in the fact table's properties before any dimension is modified,
and cleared only once the fact has been reconciled from that date on. An interrupted job is
completed by the next run.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.errors import StaleKeys
from starloom.functions.dates import is_late_arriving, date_key_of, batch_dates
from starloom.operators.snapshots import union_all
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.progress import (
    get_last_checked_date,
    get_last_loaded_date,
)
from starloom.plans.dimensions.recovery import (
    load_skipped_dates,
    repair_late_rows,
    find_unprocessed_dates,
)
from starloom.plans.dimensions.specs import DIMENSION_JOBS, Dimension
from starloom.plans.facts.balance import (
    FACT_DIMENSIONS,
    get_archive_cutoff,
    fact_rows,
    get_fact_table,
    get_active_dates,
    load_fact_dates,
    find_missing_dates,
)
from starloom.plans.facts.reconciliation import find_stale_keys
from starloom.scratch import Scratch, compute_aggregate
from starloom.sources.catalog import Sources
from starloom.sources.sinks import (
    REPORT_DATE,
    find_changed_partitions,
    get_report_dates,
)
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Daily source tables that feed the fact table and its dimensions.
STAR_SOURCES = ("ou", "ccy", "pd", "cst", "ip", "ar", "ar_tvr_smy")


def backfill(
    warehouse: Warehouse,
    sources: Sources,
    through: date | None = None,
    dimensions: Collection[Dimension] = DIMENSION_JOBS.values(),
) -> None:
    """Load all source dates missing from the warehouse, optionally only up to ``through``.

    This includes gaps and dates that were loaded before one of their extracts arrived. Cleared or
    archived fact dates stay empty. A loaded fact date is rewritten only if a dimension was missing
    an extract for that date or an earlier one, and the extract changes the resulting rows.
    """
    if through is None:
        main_sources = {"ar_tvr_smy", *(dimension.source for dimension in dimensions)}
        through = max(
            (day for name in main_sources for day in sources.dates(name)), default=None
        )
    if through is None:
        return

    def backfill_dimension(dimension: Dimension) -> None:
        load_skipped_dates(warehouse, dimension, sources)
        load_pending_snapshots(warehouse, dimension, sources, through)

    def get_pending_dates(dimension: Dimension) -> list[date]:
        table = get_dimension_table(warehouse, dimension)
        end_date = max(through, get_last_loaded_date(table) or through)
        return find_unprocessed_dates(table, dimension, sources, end_date)

    if pending_dates := [
        day for d in dimensions if d in FACT_DIMENSIONS for day in get_pending_dates(d)
    ]:
        invalidate_loaded_dates(warehouse, min(pending_dates))
    run_concurrently(warehouse.spark, backfill_dimension, dimensions)
    _recompute_invalidated_dates(warehouse, sources)
    missing_dates = [
        day for day in find_missing_dates(warehouse, sources) if day <= through
    ]
    archive_cutoff = get_archive_cutoff(get_fact_table(warehouse))
    if skipped_dates := [
        day.isoformat() for day in missing_dates if day < archive_cutoff
    ]:
        logger.warning(
            "not loaded, being before the archive's cut-off: %s",
            ", ".join(skipped_dates),
        )
    load_fact_dates(
        warehouse, sources, [day for day in missing_dates if day >= archive_cutoff]
    )


def restate(
    warehouse: Warehouse, sources: Sources, arrived_since: date | None = None
) -> list[int]:
    """Apply late-arriving rows to the fact and its dimensions, optionally from ``arrived_since``.

    Returns the report dates that changed; other partitions are not rewritten. Finally validates
    that every dimension key in the fact references a version that is valid on the row's date.
    """
    late_dates_df = union_all(
        sources.table(name).filter(is_late_arriving(arrived_since)).select("snap_dt")
        for name in STAR_SOURCES
    )
    _invalidate_fact(warehouse, compute_aggregate(late_dates_df, F.min("snap_dt")))
    run_concurrently(
        warehouse.spark,
        lambda dimension: repair_late_rows(
            warehouse, dimension, sources, arrived_since
        ),
        FACT_DIMENSIONS,
    )
    changed_partitions = _recompute_invalidated_dates(warehouse, sources)
    for stale in find_stale_keys(warehouse).filter("stale_rows > 0").take(1):
        raise StaleKeys(
            f"{stale[REPORT_DATE]} has stale keys of {stale.table_nm}; reload it"
        )
    return changed_partitions


def invalidate_loaded_dates(warehouse: Warehouse, since: date) -> None:
    """Mark any fact dates from ``since`` on for the next backfill or restatement to recompute."""
    if any(day >= since for day in get_report_dates(get_fact_table(warehouse))):
        _invalidate_fact(warehouse, since)


def _invalidate_fact(warehouse: Warehouse, since: date | None) -> None:
    fact = get_fact_table(warehouse)
    if since and since.isoformat() < (
        fact.properties.get("in_doubt_from") or date.max.isoformat()
    ):
        fact.annotate(in_doubt_from=since.isoformat())


def _recompute_invalidated_dates(warehouse: Warehouse, sources: Sources) -> list[int]:
    """Recompute the invalidated fact dates and overwrite the partitions whose rows changed."""
    fact = get_fact_table(warehouse)
    replaced_partitions = []
    if not fact.properties.get("in_doubt_from"):
        return replaced_partitions
    start_date = date.fromisoformat(fact.properties["in_doubt_from"])
    end_date = min(
        get_last_checked_date(get_dimension_table(warehouse, d)) or date.min
        for d in FACT_DIMENSIONS
    )
    for batch in batch_dates(
        get_active_dates(warehouse, sources, start_date, end_date)
    ):
        with Scratch(warehouse.spark) as scratch:
            rebuilt_df = scratch.keep(fact_rows(warehouse, sources, batch))
            changed = find_changed_partitions(
                fact, fact.read(map(date_key_of, batch)), rebuilt_df
            )
            if changed:
                fact = fact.replace_partitions(
                    rebuilt_df.filter(rebuilt_df[REPORT_DATE].isin(changed)), changed
                )
        replaced_partitions += changed
    fact.annotate(in_doubt_from=None)
    return replaced_partitions
