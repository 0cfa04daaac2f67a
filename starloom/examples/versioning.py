"""Example jobs for each step of an SCD2 dimension load, using resource item codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd2 import (
    filter_changed,
    flag_insert_update,
    filter_updated_keys,
    scd2_apply,
    scd2_close,
    scd2_delta,
    scd2_history,
    scd2_track_validity,
    with_previous,
)
from starloom.operators.snapshots import get_valid_snapshots, project_rename
from starloom.operators.surrogate_keys import assign_surrogate_keys
from starloom.operators.validity import filter_open, add_validity_period
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources
from starloom.sources.sinks import append_columns, overwrite_staging
from starloom.sources.warehouse import Warehouse

KEY = "rsc_id"
TRACKED_COLUMNS = ["rsc_code"]
VERSION_SCHEMA = "rsc_id string, rsc_code string, eff_dt date, end_dt date"


def resource_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the resource source table, renaming columns to match the dimension."""
    columns = {KEY: "ri_id", "snap_dt": "snap_dt", "rsc_code": "unq_id_in_src_stm"}
    return project_rename(ParquetSources(spark, source_dir).table("ri"), columns)


def _read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_valid_snapshots(resource_rows(spark, source_dir), KEY)


def _prepare_latest_load(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension before the latest snapshot date, and the delta for that date."""
    day = ParquetSources(spark, source_dir).latest_date("ri")
    snapshots = _read_snapshots(spark, source_dir)
    is_latest = F.col("snap_dt") == day
    dimension = materialize(
        scd2_history(snapshots.filter(~is_latest), KEY, TRACKED_COLUMNS)
    )
    return dimension, scd2_delta(
        snapshots.filter(is_latest), filter_open(dimension, day), KEY, TRACKED_COLUMNS
    )


def resources_as_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each source row to an open version effective from its snapshot date."""
    return add_validity_period(resource_rows(spark, source_dir), F.col("snap_dt")).drop(
        "snap_dt"
    )


def flagged_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each snapshot row as an insert (new key) or an update (existing key)."""
    lagged = with_previous(
        _read_snapshots(spark, source_dir), KEY, TRACKED_COLUMNS, ["snap_dt"]
    )
    return lagged.withColumn("rec_ind", flag_insert_update(F.col("previous"))).drop(
        "previous"
    )


def changed_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return snapshot rows with a new key or a changed code, along with the previous code."""
    lagged = with_previous(
        _read_snapshots(spark, source_dir), KEY, TRACKED_COLUMNS, ["snap_dt"]
    )
    previous_code = F.col("previous.rsc_code").alias("former_code")
    return filter_changed(lagged, TRACKED_COLUMNS).select(
        KEY, "snap_dt", *TRACKED_COLUMNS, previous_code
    )


def resource_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the deltas for all dates, starting from an empty dimension."""
    return scd2_delta(_read_snapshots(spark, source_dir), None, KEY, TRACKED_COLUMNS)


def dated_resource_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the deltas for all dates with validity tracked, so each delta includes every key."""
    return scd2_track_validity(
        _read_snapshots(spark, source_dir), None, KEY, TRACKED_COLUMNS
    )


def updated_resource_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all existing versions of the keys updated by the latest load."""
    return filter_updated_keys(*_prepare_latest_load(spark, source_dir), KEY)


def closed_resource_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dimension after the latest load closes old versions, before it adds new ones."""
    return scd2_close(*_prepare_latest_load(spark, source_dir), KEY)


def applied_resource_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dimension after applying the latest delta."""
    return scd2_apply(*_prepare_latest_load(spark, source_dir), KEY)


def numbered_resource_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full SCD2 history and assign a surrogate key to each version."""
    history = scd2_history(_read_snapshots(spark, source_dir), KEY, TRACKED_COLUMNS)
    return assign_surrogate_keys(history, "rsc_dim_id", [KEY, "eff_dt"])


def staged_resource_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a staging table with the latest delta and return its contents."""
    _, delta = _prepare_latest_load(spark, source_dir)
    staging = Warehouse(spark).table("rsc_staging", f"{VERSION_SCHEMA}, rec_ind string")
    return overwrite_staging(staging, delta).read()


def appended_resource_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all deltas to a table by column name, omitting the change flag, and read it back."""
    table = Warehouse(spark).table("rsc_inserts", VERSION_SCHEMA)
    return append_columns(
        table, resource_deltas(spark, source_dir), table.schema.names
    ).read()
