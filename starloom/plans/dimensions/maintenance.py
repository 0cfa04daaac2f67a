"""Dimension maintenance: schema evolution, SCD1 overwrites and version compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOAD_DATE, parse_date
from starloom.operators.periods import merge_adjacent_equal_periods
from starloom.operators.snapshots import get_latest_per_key
from starloom.plans.dimensions.loader import load_pending_snapshots, get_staging_schema
from starloom.plans.dimensions.specs import (
    CUSTOMER,
    CUSTOMER_ATTRIBUTES,
    DATED_CUSTOMER,
    Dimension,
    define_simple_dimension,
)
from starloom.sources.catalog import ParquetSources
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

# Maps each untracked customer dimension column to the source string column it is parsed from.
LIFETIME_COLUMNS = {"eff_cst_date": "eff_cst_dt", "end_cst_date": "end_cst_dt"}


def evolve_dimension_schema(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Add new columns from the spec to the stored dimension without rewriting data.

    Existing versions read null for them, so the next load versions each key that has a value.
    """
    warehouse.open(f"{dimension.name}_staging").widen(get_staging_schema(dimension))
    return warehouse.open(dimension.name).widen(dimension.schema)


def overwrite_lifetimes(table: Table, customers: DataFrame) -> Table:
    """Overwrite the lifetime dates on all of a customer's versions from its latest source row.

    Unparseable dates leave the stored value unchanged. No version is added, closed or renumbered.
    """
    order_by = ["snap_dt", "ld_ts", *LIFETIME_COLUMNS.values()]
    latest = get_latest_per_key(
        customers.select("cst_id", *order_by), ["cst_id"], order_by
    )
    updates = {
        name: F.coalesce(parse_date(F.col(source)), name)
        for name, source in LIFETIME_COLUMNS.items()
    }
    return table.overwrite(
        table.read().join(latest, "cst_id", "left").withColumns(updates)
    )


def dim_untracked_overwrite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the customer dimension's lifetime dates and flag the versions that changed."""
    sources = ParquetSources(spark, source_dir)
    before = load_pending_snapshots(Warehouse(spark, warehouse_dir), CUSTOMER, sources)
    after = overwrite_lifetimes(before, sources.table("cst"))
    previous_values = before.read().select(
        "cst_dim_id", F.struct(*LIFETIME_COLUMNS).alias("former")
    )
    is_overwritten = (F.struct(*LIFETIME_COLUMNS) != F.col("former")).alias(
        "overwritten"
    )
    joined = after.read().join(previous_values, "cst_dim_id")
    return joined.select(
        "cst_id", "eff_dt", "end_dt", *LIFETIME_COLUMNS, is_overwritten
    )


def dim_dated_compaction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the dated customer dimension with consecutive identical versions merged."""
    warehouse = Warehouse(spark, warehouse_dir)
    dated_table = load_pending_snapshots(
        warehouse, DATED_CUSTOMER, ParquetSources(spark, source_dir)
    )
    compacted = merge_adjacent_equal_periods(
        dated_table.read(), "cst_id", CUSTOMER_ATTRIBUTES
    ).select(
        "cst_id",
        *CUSTOMER_ATTRIBUTES,
        "eff_dt",
        "end_dt",
        F.col("merged").alias("versions_merged"),
    )
    return warehouse.store(f"{DATED_CUSTOMER.name}_compacted", compacted)


def dim_tracked_column_added(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Simulate schema evolution: track customer type through ``day``, then also track status."""

    def build_dimension(*columns: str) -> Dimension:
        return define_simple_dimension(
            "cst_tp_dim", "cst", "cst_id", {name: name for name in columns}
        )

    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark)
    load_pending_snapshots(
        warehouse, build_dimension("cst_tp_id"), sources, through=day
    )
    evolved_dimension = build_dimension("cst_tp_id", "cst_lcs_tp_id")
    evolve_dimension_schema(warehouse, evolved_dimension)
    return load_pending_snapshots(warehouse, evolved_dimension, sources).read()
