"""Recover dimensions from interrupted, concurrent or bad loads and late-arriving data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import (
    DEFAULT_LOAD_DATE,
    OPEN_END_DATE,
    is_late_arriving,
    is_on_dates,
)
from starloom.operators.scd2 import scd2_apply
from starloom.operators.skew import build_bloom_filter
from starloom.operators.snapshots import union_all
from starloom.plans.dimensions.account_versions import (
    ACCOUNT_DIMENSION,
    get_or_create_account_dimension,
)
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    get_dimension_table,
    get_partitions_ending_from,
    load_date,
    assign_delta_keys,
    stage_load,
)
from starloom.plans.dimensions.progress import (
    get_pending_sources,
    get_last_checked_date,
    get_loaded_dates,
    get_last_loaded_date,
    progress,
)
from starloom.plans.dimensions.specs import ACCOUNT_NUMBER, CUSTOMER, PARTY, Dimension
from starloom.scratch import Scratch
from starloom.sources.catalog import (
    OnTimeSources,
    ParquetSources,
    Sources,
    collect_distinct_dates,
)
from starloom.sources.erased import apply_erasure
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse


def roll_back(warehouse: Warehouse, name: str, day: date) -> Table:
    """Roll back all loads of a stored dimension after ``day`` so they can be rerun.

    Versions that start after ``day`` move to ``<name>_removed``; others closed after it are reopened.
    """
    table = warehouse.open(name)
    partitions = get_partitions_ending_from(table, day)
    versions = table.read(partitions)
    started_later = F.coalesce(F.col("eff_dt") > day, F.lit(False))
    closed_later = (
        (F.col("eff_dt") <= day)
        & (F.col("end_dt") > day)
        & (F.col("end_dt") < OPEN_END_DATE)
    )

    removed_versions = versions.filter(started_later).withColumn(
        "table_version", F.lit(table.version)
    )
    schema = f"{table.schema.toDDL()}, table_version bigint"
    removed_table = warehouse.table(
        f"{name}_removed", schema, partition_by="table_version"
    )
    removed_table.replace_partitions(removed_versions, [table.version])

    retained_versions = versions.filter(~started_later).withColumn(
        "end_dt", F.when(closed_later, OPEN_END_DATE).otherwise(F.col("end_dt"))
    )
    properties = progress(table, {}, min(day, get_last_checked_date(table) or day))
    return table.replace_partitions(retained_versions, partitions, **properties)


def repair_late_rows(
    warehouse: Warehouse,
    dimension: Dimension,
    sources: Sources,
    arrived_since: date | None = None,
) -> Table:
    """Apply late-arriving source rows in one commit, optionally only from ``arrived_since`` onward.

    Affected keys are rolled back to the earliest affected date and replayed from the sources.
    Versions with an unchanged effective date keep their surrogate keys, so fact references stay
    valid. Other keys and previously recorded rejects are unchanged. If an extract is unprocessed
    although later loads have run, all of its rows count as late.
    """
    table = get_dimension_table(warehouse, dimension)
    last_checked_date = get_last_checked_date(table)
    if last_checked_date is None:
        return table
    unprocessed_dates = find_unprocessed_dates(
        table, dimension, sources, last_checked_date
    )
    if unprocessed_dates and arrived_since:
        rows = sources.snapshots(dimension.source, unprocessed_dates)
        unprocessed_dates = collect_distinct_dates(
            rows.filter(F.col("ld_ts").cast("date") >= arrived_since)
        )
    return _replay_history(
        warehouse,
        dimension,
        table,
        sources,
        is_late_arriving(arrived_since),
        unprocessed_dates,
    )


def load_skipped_dates(
    warehouse: Warehouse, dimension: Dimension, sources: Sources, since: date = date.min
) -> Table:
    """Backfill unprocessed dates from ``since`` to the last loaded date, ignoring other late rows."""
    table = get_dimension_table(warehouse, dimension)
    unprocessed_dates = find_unprocessed_dates(
        table, dimension, sources, get_last_loaded_date(table) or date.min
    )
    if skipped_dates := [day for day in unprocessed_dates if day >= since]:
        return _replay_history(
            warehouse, dimension, table, sources, F.lit(False), skipped_dates
        )
    return table


def find_unprocessed_dates(
    table: Table, dimension: Dimension, sources: Sources, end_date: date
) -> list[date]:
    """Return the unarchived dates through ``end_date`` that have an unprocessed extract."""
    unprocessed_dates = set(sources.dates(dimension.source)) - get_loaded_dates(table)
    unprocessed_dates |= find_late_extract_dates(table, sources)
    archived_through = table.properties.get("archived_through", "")
    return sorted(
        day
        for day in unprocessed_dates
        if day <= end_date and day.isoformat() > archived_through
    )


def find_late_extract_dates(table: Table, sources: Sources) -> set[date]:
    """Return the loaded dates for which a pending source's extract has since arrived."""
    pending_sources = get_pending_sources(table)
    available_dates = {
        name: set(sources.dates(name))
        for name in set().union(*pending_sources.values())
    }
    return {
        day
        for day, names in pending_sources.items()
        if any(day in available_dates[name] for name in names)
    }


def _replay_history(
    warehouse: Warehouse,
    dimension: Dimension,
    table: Table,
    sources: Sources,
    is_late: Column,
    unprocessed_dates: Sequence[date],
) -> Table:
    """Rebuild the history of keys with a row matching ``is_late`` or on an unprocessed date."""
    key, sources = dimension.key, apply_erasure(warehouse, sources)
    end_date = max(
        filter(None, [get_last_loaded_date(table), *unprocessed_dates]), default=None
    )
    needs_replay = is_late & (F.col("snap_dt") <= end_date) | is_on_dates(
        unprocessed_dates
    )
    affected_keys = dimension.keys_touched(sources, needs_replay).dropna()
    if archived_through := table.properties.get("archived_through"):
        # Archived history is final, and replaying it would reinsert it into the table.
        affected_keys = affected_keys.filter(
            F.col("snap_dt") > date.fromisoformat(archived_through)
        )
    with Scratch(warehouse.spark) as scratch:
        late_keys, since = scratch.keep_measured(
            affected_keys.groupBy(key).agg(F.min("snap_dt").alias("since")),
            F.min("since"),
        )
        if since is None:
            return table
        partitions = get_partitions_ending_from(table, since)
        stored_versions = table.read(partitions)
        affected_versions = stored_versions.join(late_keys, key, "left_semi")
        baseline = affected_versions.filter(F.col("eff_dt") < since).withColumn(
            "end_dt", F.lit(OPEN_END_DATE)
        )

        dates = [
            day for day in sources.dates(dimension.source) if since <= day <= end_date
        ]
        candidates = dimension.candidates(
            sources, dates, build_bloom_filter(late_keys.select(key), scratch)
        )
        candidates = candidates.join(late_keys, key, "left_semi")
        delta, last_key = assign_delta_keys(
            dimension, dimension.delta(candidates, baseline), table
        )
        delta, last_key = scratch.keep_measured(
            _reuse_surrogate_keys(dimension, delta, affected_versions), last_key
        )

        unaffected_versions = stored_versions.join(late_keys, key, "left_anti")
        versions = unaffected_versions.unionByName(scd2_apply(baseline, delta, key))
        new_loads = dimension.missing_lookups(sources, unprocessed_dates)
        properties = progress(table, new_loads, get_last_checked_date(table))
        return table.replace_partitions(
            versions, partitions, last_key=last_key, **properties
        )


def _reuse_surrogate_keys(
    dimension: Dimension, delta: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    join_keys = [dimension.key, "eff_dt"]
    surrogate_key = dimension.surrogate_key
    if surrogate_key is None:
        return delta
    nonempty_versions = existing_versions.filter(F.col("eff_dt") < F.col("end_dt"))
    joined = delta.join(
        nonempty_versions.select(*join_keys, F.col(surrogate_key).alias("in_use")),
        join_keys,
        "left",
    )
    return joined.withColumn(surrogate_key, F.coalesce("in_use", surrogate_key)).drop(
        "in_use"
    )


def dim_late_rows_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the party name history before and after applying late-arriving rows.

    Every version from before or after the repair is labelled as added, removed, changed or kept.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark)
    before = load_pending_snapshots(warehouse, PARTY, OnTimeSources(sources))
    after = repair_late_rows(warehouse, PARTY, sources)

    def read_versions(table: Table, alias: str) -> DataFrame:
        attributes = F.struct("ip_dim_id", "ip_nm", "end_dt").alias(alias)
        return table.read().select("ip_id", "eff_dt", attributes)

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
        .otherwise("kept")
    )
    return (
        read_versions(before, "old")
        .join(read_versions(after, "new"), ["ip_id", "eff_dt"], "full")
        .withColumns({"shown": F.coalesce(new, old), "action": action})
        .select(
            "shown.ip_dim_id",
            "ip_id",
            "shown.ip_nm",
            "eff_dt",
            "shown.end_dt",
            "action",
        )
    )


def dim_load_rollback(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Roll the stored account dimension back to the end of ``day`` and flag reopened versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    before = get_or_create_account_dimension(
        warehouse, ParquetSources(spark, source_dir)
    )
    after = roll_back(warehouse, ACCOUNT_DIMENSION, day)
    closed_later = before.read().filter(
        (F.col("end_dt") > day) & (F.col("end_dt") < OPEN_END_DATE)
    )
    previous_end_dates = closed_later.select(
        "ac_ar_dim_id", F.col("end_dt").alias("former_end")
    )
    is_reopened = F.coalesce(F.col("former_end") != F.col("end_dt"), F.lit(False))
    joined = after.read().join(previous_end_dates, "ac_ar_dim_id", "left")
    return joined.select(*after.schema.names, is_reopened.alias("reopened"))


def dim_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate an account number load that stops after staging, is restarted and is then rerun.

    Return one row per phase with the version counts visible to readers of the stored dimension.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark)
    day = sources.latest_date("ar")

    def count_visible_versions(phase: str) -> DataFrame:
        return (
            get_dimension_table(warehouse, ACCOUNT_NUMBER)
            .read()
            .select(
                F.lit(phase).alias("phase"),
                F.count("*").alias("versions"),
                F.count_if(F.col("end_dt") == OPEN_END_DATE).alias("open_versions"),
            )
        )

    load_pending_snapshots(
        warehouse, ACCOUNT_NUMBER, sources, through=day - timedelta(days=1)
    )
    phase_counts = [count_visible_versions("before")]
    stage_load(warehouse, ACCOUNT_NUMBER, sources, [day])
    phase_counts.append(count_visible_versions("stopped"))
    for phase in ("restarted", "repeated"):
        load_date(warehouse, ACCOUNT_NUMBER, sources, day)
        phase_counts.append(count_visible_versions(phase))
    return union_all(phase_counts)


def dim_concurrent_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a retry of the latest customer load while the first attempt is still running.

    Both start from the same table version. One commits; the other hits a write conflict, retries
    against the new version and becomes a no-op. The result is the same as for a single load.
    """
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark)
    day = sources.latest_date("cst")
    load_pending_snapshots(
        warehouse, CUSTOMER, sources, through=day - timedelta(days=1)
    )
    run_concurrently(
        spark, lambda _: load_date(warehouse, CUSTOMER, sources, day), ["load", "retry"]
    )
    return get_dimension_table(warehouse, CUSTOMER).read()
