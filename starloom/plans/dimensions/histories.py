"""Histories rebuilt from all snapshots, using different versioning rules from the daily load."""

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_DATE, next_load_date
from starloom.operators.running import OrderedGroups, after, before
from starloom.operators.scd2 import (
    derive_end_dates,
    filter_changed,
    has_changed,
    scd2_delta,
    with_previous,
)
from starloom.operators.snapshots import (
    get_valid_snapshots,
    get_latest_per_key,
    project_rename,
)
from starloom.operators.surrogate_keys import assign_surrogate_keys
from starloom.plans.dimensions.specs import (
    ACCOUNT_NUMBER,
    CUSTOMER_PROFILE_COLUMNS,
    Dimension,
)
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.schemas import SNAPSHOT_COLUMNS
from starloom.sources.warehouse import Warehouse


def build_history_with_deletes(
    dimension: Dimension, sources: Sources, dates: Sequence[date]
) -> DataFrame:
    """Build versions that also close when their key is missing from a snapshot; see ``end_reason``.

    A key with conflicting rows on a date counts as present but unchanged. A source delete is
    modelled as a tombstone row, which is versioned like any other change and dropped at the end.
    """
    key = dimension.key
    tracked_columns = dimension.tracked
    window = Window.partitionBy(key).orderBy("eff_dt")
    candidates_df = dimension.candidates(sources, dates).dropna(subset=key)
    snapshots_df = candidates_df.withColumnRenamed("snap_dt", "eff_dt")
    next_date = next_load_date(F.col("eff_dt"), dates)
    is_deleted_next = ~F.lead("eff_dt").over(window).eqNullSafe(next_date)
    is_present = F.col("present")
    states_df = (
        snapshots_df.withColumn("leaves", is_deleted_next)
        .withColumn("present", F.explode(F.lit([True, False])))
        .filter(F.when(is_present, F.col("reason").isNull()).otherwise(F.col("leaves")))
        .withColumn("eff_dt", F.when(is_present, F.col("eff_dt")).otherwise(next_date))
    )
    state_columns = ["present", *tracked_columns]
    changes_df = filter_changed(
        with_previous(states_df, key, state_columns, ["eff_dt"]), state_columns
    )
    is_next_present = F.lead("present").over(window)
    return (
        derive_end_dates(changes_df, key)
        .withColumn(
            "end_reason",
            F.when(is_next_present, "changed").when(~is_next_present, "vanished"),
        )
        .filter(is_present)
        .select(key, *tracked_columns, "eff_dt", "end_dt", "end_reason")
    )


def build_intraday_versions(
    df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a numbered version for every change in arrival order, including intraday changes.

    The row count per key is unbounded, so rows are sorted in slices rather than in a single window.
    """
    order_by = ["snap_dt", "ld_ts", *tracked_columns]
    deduplicated_df = (
        df.filter(F.col(key).isNotNull()).select(key, *order_by).distinct()
    )
    versions = (
        OrderedGroups.of(deduplicated_df, [key], order_by)
        .running(previous=before(F.max, F.struct(*order_by)))
        .narrowed(has_changed(tracked_columns))
        .running(
            earlier=before(F.sum, F.lit(1)), next_dt=after(F.min, F.col("snap_dt"))
        )
    )
    return versions.rows().select(
        key,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *tracked_columns,
        F.col("snap_dt").alias("eff_dt"),
        F.coalesce("next_dt", F.lit(OPEN_END_DATE)).alias("end_dt"),
    )


def build_change_log(
    df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, date and string column changed since the key's previous snapshot."""
    snapshots_df = get_valid_snapshots(df.select(key, "snap_dt", *tracked_columns), key)
    with_previous_df = with_previous(
        snapshots_df, key, ["snap_dt", *tracked_columns], ["snap_dt"]
    )
    changes_df = filter_changed(
        with_previous_df.filter(F.col("previous").isNotNull()), tracked_columns
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_nm"),
            F.col("previous.snap_dt").alias("prev_dt"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in tracked_columns
    ]
    old, new = F.col("old_value"), F.col("new_value")
    return (
        changes_df.select(key, "snap_dt", F.inline(F.array(*comparisons)))
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "cosmetic",
            F.coalesce(_normalize_text(old) == _normalize_text(new), F.lit(False)),
        )
    )


def _normalize_text(text: Column) -> Column:
    """Remove spaces and lowercase ASCII letters; non-ASCII letters keep their case."""
    return F.translate(text, string.ascii_uppercase + " ", string.ascii_lowercase)


def dim_close_vanished(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an account history that closes deleted accounts and reopens them if they reappear."""
    sources = ParquetSources(spark, source_dir)
    history_df = build_history_with_deletes(
        ACCOUNT_NUMBER, sources, sources.dates("ar")
    )
    return Warehouse(spark, warehouse_dir).store("ar_presence_dim", history_df)


def dim_intraday_versions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each party's name history; a name superseded the same day has a zero-length period."""
    versions_df = build_intraday_versions(
        ParquetSources(spark, source_dir).table("ip"), "ip_id", ["ip_nm"]
    )
    keyed_df = assign_surrogate_keys(versions_df, "ip_dim_id", ["ip_id", "version_no"])
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.store(
        "ip_intraday_dim", keyed_df.select("ip_dim_id", *versions_df.columns)
    )


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customer attribute changes, flagging those that differ only in case or spaces."""
    key, *tracked_columns = SNAPSHOT_COLUMNS["cst"]
    return build_change_log(
        ParquetSources(spark, source_dir).table("cst"), key, tracked_columns
    )


def customer_delta_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stage the customers that are new or changed on ``day``, by default the latest snapshot date.

    Each customer is compared with its own previous snapshot, so no stored dimension is needed.
    """
    sources = ParquetSources(spark, source_dir)
    day = day or sources.latest_date("cst")
    column_mapping = {
        "cst_id": "cst_id",
        "snap_dt": "snap_dt",
        **CUSTOMER_PROFILE_COLUMNS,
    }
    snapshots_df = get_valid_snapshots(
        project_rename(sources.table("cst"), column_mapping), "cst_id"
    )
    baseline_df = get_latest_per_key(
        snapshots_df.filter(F.col("snap_dt") < day), ["cst_id"], ["snap_dt"]
    )
    delta_df = scd2_delta(
        snapshots_df.filter(F.col("snap_dt") == day),
        baseline_df.withColumnRenamed("snap_dt", "eff_dt"),
        "cst_id",
        list(CUSTOMER_PROFILE_COLUMNS),
    )
    return Warehouse(spark, warehouse_dir).store("cst_delta_staging", delta_df)
