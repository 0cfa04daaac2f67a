"""Erase customer names across the warehouse while preserving the keys that facts reference."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.operators.skew import join_small
from starloom.operators.snapshots import union_all
from starloom.plans.dimensions.loader import load_pending_snapshots, get_dimension_table
from starloom.plans.dimensions.specs import (
    CUSTOMER,
    DATED_CUSTOMER,
    DIMENSION_JOBS,
    PARTY,
)
from starloom.plans.retention import list_archives
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.erased import get_erased_customers_table, redact_names
from starloom.sources.table import Table, retry_on_conflict
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_NAME_COLUMNS = {CUSTOMER: "cst_nm", DATED_CUSTOMER: "cst_nm", PARTY: "ip_nm"}
# Name suffixes of the tables that hold a dimension's rows or copies of them.
_TABLE_SUFFIXES = ("", "_staging", "_rejects", "_removed", "_compacted")


def erase_customers(warehouse: Warehouse, customers_df: DataFrame) -> list[str]:
    """Set the names of the given ``cst_id``s to null in every table and in all future loads.

    Each table is rewritten atomically, and its earlier versions become unreadable. Their files
    still contain the names, so the caller must delete the returned folders. The warehouse's
    archives are also redacted, but an archive that has been moved needs a separate call. An
    interrupted call is safe to retry.
    """
    erased_table = get_erased_customers_table(warehouse)
    erased_df = erased_table.append(
        customers_df.select("cst_id").dropna().subtract(erased_table.read())
    ).read()
    targets = [warehouse, *list_archives(warehouse)]
    return [folder for target in targets for folder in _erase_names(target, erased_df)]


def _erase_names(warehouse: Warehouse, erased_df: DataFrame) -> list[str]:
    columns_by_table = {
        dimension.name + suffix: (dimension.key, name_column)
        for dimension, name_column in _NAME_COLUMNS.items()
        for suffix in _TABLE_SUFFIXES
    }
    table_names = [
        table_name
        for table_name, (_, name_column) in columns_by_table.items()
        if warehouse.has(table_name)
        and name_column in warehouse.open(table_name).schema.names
    ]

    def redact_table(name: str) -> Table:
        table = warehouse.open(name)
        redacted_df = redact_names(table.read(), *columns_by_table[name], erased_df)
        return table.overwrite(redacted_df, readable_from=table.version + 1)

    run_concurrently(
        warehouse.spark,
        lambda name: retry_on_conflict(lambda: redact_table(name)),
        table_names,
    )
    return [
        folder
        for name in table_names
        for folder in warehouse.open(name).unused_folders()
    ]


def find_closed_customers(sources: Sources, day: date) -> DataFrame:
    """Return customers whose rows are all ``CLOSED`` in their own latest snapshot as of ``day``."""
    customers_df = (
        sources.table("cst").filter(F.col("snap_dt") <= day).dropna(subset="cst_id")
    )
    is_not_closed = ~F.col("cst_lcs_tp_id").eqNullSafe("CLOSED")
    latest_status = F.max(F.struct("snap_dt", is_not_closed.alias("stays"))).alias(
        "latest"
    )
    return (
        customers_df.groupBy("cst_id")
        .agg(latest_status)
        .filter(~F.col("latest.stays"))
        .select("cst_id")
    )


def customer_erasure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Erase customers closed as of ``day``, load later dates and return both customer dimensions."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    jobs = {job: d for job, d in DIMENSION_JOBS.items() if d in _NAME_COLUMNS}
    run_concurrently(
        spark,
        lambda d: load_pending_snapshots(warehouse, d, sources, through=day),
        jobs.values(),
    )
    folders = erase_customers(warehouse, find_closed_customers(sources, day))
    logger.warning("to complete the erasure, delete: %s", ", ".join(folders))
    run_concurrently(
        spark, lambda d: load_pending_snapshots(warehouse, d, sources), jobs.values()
    )

    output_columns = ["cst_id", *CUSTOMER.tracked, "eff_dt", "end_dt"]
    versions_df = union_all(
        get_dimension_table(warehouse, dimension)
        .read()
        .select(F.lit(job).alias("job_nm"), *output_columns)
        for job, dimension in jobs.items()
    )
    erased_df = (
        get_erased_customers_table(warehouse).read().withColumn("erased", F.lit(True))
    )
    flagged_df = join_small(versions_df, erased_df, ["cst_id"], "left").fillna(
        False, ["erased"]
    )
    return flagged_df.select(*versions_df.columns, "erased")
