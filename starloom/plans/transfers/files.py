"""Bulk loading from delimited files, and SQL jobs over source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE, OPEN_END_DATE
from starloom.scratch import Scratch, generate_scratch_path
from starloom.sources.catalog import ParquetSources
from starloom.sources.delimited import (
    MALFORMED_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from starloom.sources.schemas import SNAPSHOT_COLUMNS, SOURCE_SCHEMAS
from starloom.sources.sinks import overwrite_staging
from starloom.sources.table import Table
from starloom.sources.views import sql_over_views
from starloom.sources.warehouse import Warehouse

ACCOUNTS_WITH_MAIN_PRODUCT = """
    WITH main_links AS (
        SELECT ar_id, obj_id
        FROM arx_rltnp
        WHERE rltnp_tp_id = sha2(:link_type, 256) AND eff_dt <= :load_date AND end_dt > :load_date
    ),
    accounts AS (SELECT ar_id, unq_id_in_src_stm AS ac_nbr FROM ar WHERE snap_dt = :load_date),
    products AS (SELECT pd_id, unq_id_in_src_stm AS pd_code FROM pd WHERE snap_dt = :load_date)
    SELECT ar_id, ac_nbr, pd_id, pd_code, :load_date AS eff_dt, :open_end AS end_dt
    FROM accounts
    LEFT JOIN main_links USING (ar_id)
    LEFT JOIN products ON pd_id = obj_id
"""


def bulk_load(warehouse: Warehouse, name: str, input_dir: str) -> tuple[Table, Table]:
    """Overwrite a snapshot source's staging and reject tables from delimited files.

    A record is rejected if it does not match the declared schema, or if its key is null or blank.
    The files are fully parsed once, so a bad header fails the load before either table is modified.
    """
    schema = SOURCE_SCHEMAS[name]
    key = F.col(SNAPSHOT_COLUMNS[name][0])
    staging = warehouse.table(f"{name}_staging", schema)
    rejects = warehouse.table(
        f"{name}_rejects", f"{schema}, {MALFORMED_RECORD_COLUMN} string, reason string"
    )
    reject_reason = F.when(
        F.col(MALFORMED_RECORD_COLUMN).isNotNull(), "malformed"
    ).when(key.isNull() | (F.trim(key) == ""), "blank_key")
    with Scratch(warehouse.spark) as scratch:
        records = read_delimited(warehouse.spark, input_dir, schema)
        records = scratch.keep(records.withColumn("reason", reject_reason))
        is_rejected = F.col("reason").isNotNull()
        rejects = rejects.overwrite(records.filter(is_rejected))
        return overwrite_staging(staging, records.filter(~is_rejected)), rejects


def staging_file_bulk_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the parties to CSV, bulk-load the files, and return the staged and rejected rows."""
    parties = ParquetSources(spark, source_dir).table("ip")
    export_dir = generate_scratch_path(spark, "unload")
    write_delimited(parties, export_dir, split_by="snap_dt")
    staging, rejects = bulk_load(Warehouse(spark, warehouse_dir), "ip", export_dir)
    staged_df = staging.read().withColumn("rejected", F.lit(False))
    rejected_df = rejects.read().select(*parties.columns, F.lit(True).alias("rejected"))
    return staged_df.unionByName(rejected_df)


def sql_job_over_views(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the accounts as of ``day`` with their main product, using parameterised SQL."""
    sources = ParquetSources(spark, source_dir)
    return sql_over_views(
        spark,
        {name: sources.table(name) for name in ("ar", "arx_rltnp", "pd")},
        ACCOUNTS_WITH_MAIN_PRODUCT,
        {
            "load_date": day,
            "open_end": OPEN_END_DATE,
            "link_type": "CL|AR_X_PD_TP|MASTER_PRODUCT",
        },
    )
