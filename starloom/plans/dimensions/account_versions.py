"""Jobs for the account dimension, delivered by an upstream system with history and data defects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE
from starloom.operators.joins import join_lookup
from starloom.operators.scd2 import close_versions_at
from starloom.operators.skew import join_skewed, disable_broadcast
from starloom.operators.surrogate_keys import (
    find_free_range_start,
    require_unique,
    assign_surrogate_keys,
)
from starloom.operators.validity import add_validity_period, explode_valid_dates
from starloom.scratch import Scratch
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.sinks import append_columns
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

ACCOUNT_DIMENSION = "ac_ar_dim"
ACCOUNT_KEY = "ac_ar_dim_id"


def rename_account_number(accounts_df: DataFrame) -> DataFrame:
    """Select the account ID, snapshot date and account number, renamed to match the dimension."""
    return accounts_df.select(
        "ar_id", F.col("unq_id_in_src_stm").alias("ac_nbr"), "snap_dt"
    )


def with_account_key(
    accounts_df: DataFrame,
    versions_df: DataFrame,
    dates: Sequence[date],
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``acg_ar_dim_id``, the highest key among ``ac_nbr``'s versions valid on ``snap_dt``."""
    join_keys = ["ac_nbr", "snap_dt"]
    valid_df = explode_valid_dates(versions_df, dates)
    keys_df = valid_df.groupBy(*join_keys).agg(
        F.max(ACCOUNT_KEY).alias("acg_ar_dim_id")
    )
    return join_skewed(
        accounts_df, disable_broadcast(keys_df), join_keys, "left", measured_on
    )


def get_or_create_account_dimension(warehouse: Warehouse, sources: Sources) -> Table:
    """Return the warehouse's account dimension, copying it from the source on first use."""
    table = warehouse.table(ACCOUNT_DIMENSION, SOURCE_SCHEMAS[ACCOUNT_DIMENSION])
    return table if table.version else table.overwrite(sources.table(ACCOUNT_DIMENSION))


def close_departed_accounts(
    versions_df: DataFrame, accounts_df: DataFrame, day: date
) -> DataFrame:
    """Close versions at ``day`` for accounts last seen before it, flagging them in ``hit``."""
    last_seen_df = (
        rename_account_number(accounts_df)
        .groupBy("ac_nbr")
        .agg(F.max("snap_dt").alias("seen_dt"))
    )
    departed_df = last_seen_df.filter(F.col("seen_dt") < day)
    joined_df = join_lookup(versions_df, departed_df, ["ac_nbr"])
    closed_df = close_versions_at(joined_df, F.when(F.col("seen_dt").isNotNull(), day))
    return closed_df.select(*versions_df.columns, "hit")


def add_missing_accounts(table: Table, accounts_df: DataFrame) -> Table:
    """Append an open version for each missing account number, effective from its first snapshot."""
    existing_df = table.read()
    first_seen_df = (
        rename_account_number(accounts_df)
        .groupBy("ac_nbr")
        .agg(F.min("snap_dt").alias("eff_dt"))
    )
    missing_df = first_seen_df.dropna().join(
        existing_df.select("ac_nbr").distinct(), "ac_nbr", "left_anti"
    )
    key_offset = find_free_range_start(existing_df, ACCOUNT_KEY)
    new_df = assign_surrogate_keys(
        add_validity_period(missing_df, F.col("eff_dt")),
        ACCOUNT_KEY,
        ["ac_nbr"],
        key_offset,
    )
    with Scratch(table.spark) as scratch:
        new_df, last_key = scratch.keep_measured(new_df, F.max(ACCOUNT_KEY))
        require_unique(existing_df.unionByName(new_df), ACCOUNT_KEY)
        if last_key is None:
            return table
        # Reserve the keys first so a concurrent job based on the same table version is rejected.
        return append_columns(
            table.annotate(last_key=last_key), new_df, existing_df.columns
        )


def account_dim_close_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Write the account dimension, closing accounts last seen in the source before ``day``."""
    sources = ParquetSources(spark, source_dir)
    closed_df = close_departed_accounts(
        sources.table(ACCOUNT_DIMENSION), sources.table("ar"), day
    )
    return Warehouse(spark, warehouse_dir).store(
        f"{ACCOUNT_DIMENSION}_closed", closed_df
    )


def account_dim_key_assignment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add missing accounts to the stored dimension; ``old_id`` is null for the new versions."""
    sources = ParquetSources(spark, source_dir)
    original_table = get_or_create_account_dimension(
        Warehouse(spark, warehouse_dir), sources
    )
    updated_table = add_missing_accounts(original_table, sources.table("ar"))
    old_ids_df = original_table.read().select(
        ACCOUNT_KEY, F.col(ACCOUNT_KEY).alias("old_id")
    )
    joined_df = updated_table.read().join(old_ids_df, ACCOUNT_KEY, "left")
    return joined_df.select(ACCOUNT_KEY, "old_id", "ac_nbr", "eff_dt", "end_dt")


def account_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each account number's version as of each snapshot date and report the match outcome.

    If several versions are valid, pick the latest effective date, then the highest surrogate key.
    """
    sources = ParquetSources(spark, source_dir)
    versions_df = sources.table(ACCOUNT_DIMENSION)
    join_keys = ["ac_nbr", "snap_dt"]
    account_dates_df = (
        rename_account_number(sources.table("ar"))
        .select(*join_keys)
        .dropna()
        .distinct()
    )
    matches_df = (
        explode_valid_dates(
            versions_df.withColumn("since", F.col("eff_dt")), sources.dates("ar")
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.struct("since", ACCOUNT_KEY)).alias("best"),
            F.count("*").alias("matches"),
        )
    )
    version_counts_df = versions_df.groupBy("ac_nbr").agg(
        F.count("*").alias("versions")
    )
    outcome = (
        F.when(F.col("matches") == 1, "found")
        .when(F.col("matches") > 1, "ambiguous")
        .when(F.col("versions") > 0, "not_valid")
        .otherwise("unknown")
    )
    return (
        account_dates_df.join(disable_broadcast(matches_df), join_keys, "left")
        .join(version_counts_df, "ac_nbr", "left")
        .select(
            *join_keys,
            f"best.{ACCOUNT_KEY}",
            F.coalesce("matches", F.lit(0)).alias("matches"),
            outcome.alias("outcome"),
        )
    )
