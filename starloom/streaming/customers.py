"""Streaming job that maintains an SCD Type 2 customer dimension from snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd2 import scd2_history
from starloom.operators.skew import BroadcastKeyFilter
from starloom.operators.snapshots import project_rename
from starloom.plans.dimensions.loader import get_partitions_ending_from
from starloom.plans.dimensions.specs import CUSTOMER_PROFILE_COLUMNS
from starloom.sources.sinks import merge_latest, replace_keys
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import MicroBatch, StreamJob

_TRACKED_COLUMNS = list(CUSTOMER_PROFILE_COLUMNS)
_CUSTOMER_SCHEMA = "cst_id string, cst_code string, cst_tp string, cst_lc_st_tp string"


def _select_profiles(customers: DataFrame) -> DataFrame:
    columns = {
        "cst_id": "cst_id",
        **CUSTOMER_PROFILE_COLUMNS,
        "snap_dt": "snap_dt",
        "ld_ts": "ld_ts",
    }
    return project_rename(customers.filter(F.col("cst_id").isNotNull()), columns)


def _update_customer_history(
    warehouse: Warehouse, dimension: Table, delivery: MicroBatch
) -> None:
    """Rebuild the history of the micro-batch's customers from its earliest snapshot date.

    The latest row is stored for every customer and day, even if unchanged: after a late-arriving
    change, it shows when the values reverted. An on-time micro-batch reprocesses only one day.
    """
    schema = f"{_CUSTOMER_SCHEMA}, snap_dt date, ld_ts timestamp_ntz"
    merge_result = merge_latest(
        warehouse.table("streamed_cst_days", schema, partition_by="snap_dt"),
        delivery.rows,
        ["cst_id", "snap_dt"],
        ["ld_ts", *_TRACKED_COLUMNS],
    )
    if not merge_result.partitions:
        return
    start_date = merge_result.partitions[0]
    customer_filter = BroadcastKeyFilter.of(delivery.rows, ["cst_id"])
    affected_partitions = get_partitions_ending_from(dimension, start_date)
    prior_versions = dimension.read(affected_partitions).filter(
        F.col("eff_dt") < start_date
    )
    daily_snapshots = merge_result.table.read(
        merge_result.table.partitions_from(start_date)
    ).drop("ld_ts")
    snapshots = (
        prior_versions.drop("end_dt")
        .withColumnRenamed("eff_dt", "snap_dt")
        .unionByName(daily_snapshots)
    )
    versions = scd2_history(
        customer_filter.may_match(snapshots), "cst_id", _TRACKED_COLUMNS
    )
    replace_keys(dimension, affected_partitions, customer_filter, versions)


CUSTOMER_HISTORY = StreamJob(
    name="streamed_cst_dim",
    schema=f"{_CUSTOMER_SCHEMA}, eff_dt date, end_dt date",
    partition_by="end_dt",
    source="cst",
    prepare=_select_profiles,
    apply=_update_customer_history,
)


def stream_customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain SCD2 customer history. Late or corrected rows can split, move or remove versions."""
    return CUSTOMER_HISTORY.run(spark, source_dir, warehouse_dir)
