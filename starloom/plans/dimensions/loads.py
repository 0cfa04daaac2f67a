"""Load each dimension from a directory of source snapshots and return the stored table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.dimensions import specs
from starloom.plans.dimensions.loader import (
    load_pending_snapshots,
    get_dimension_table,
    load_date,
)
from starloom.sources.catalog import ParquetSources
from starloom.sources.warehouse import Warehouse


def load_all_snapshots(
    spark: SparkSession,
    dimension: specs.Dimension,
    source_dir: str,
    warehouse_dir: str | None,
) -> DataFrame:
    """Load earlier pending snapshots in one batch, then run the daily load for the latest date."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dates = sources.dates(dimension.source)
    if len(dates) > 1:
        load_pending_snapshots(warehouse, dimension, sources, through=dates[-2])
    if dates:
        load_date(warehouse, dimension, sources, dates[-1])
    return get_dimension_table(warehouse, dimension).read()


def dim_org_unit_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 organisation unit dimension, tracking code and source system."""
    return load_all_snapshots(spark, specs.ORG_UNIT, source_dir, warehouse_dir)


def dim_currency_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 currency dimension, tracking code and source system."""
    return load_all_snapshots(spark, specs.CURRENCY, source_dir, warehouse_dir)


def dim_product_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 product dimension, tracking code and source system."""
    return load_all_snapshots(spark, specs.PRODUCT, source_dir, warehouse_dir)


def dim_resource_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 resource dimension, tracking the resource item's code."""
    return load_all_snapshots(spark, specs.RESOURCE, source_dir, warehouse_dir)


def dim_customer_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 customer dimension, tracking code, name, type, status and primary unit.

    Lifetime dates are stored with each version, but changes to them do not create a new version.
    """
    return load_all_snapshots(spark, specs.CUSTOMER, source_dir, warehouse_dir)


def dim_currency_dated_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one version per currency and load date, even if nothing changed."""
    return load_all_snapshots(spark, specs.DATED_CURRENCY, source_dir, warehouse_dir)


def dim_org_unit_dated_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one version per unit and load date, using the organisation code as the unit code."""
    return load_all_snapshots(spark, specs.DATED_ORG_UNIT, source_dir, warehouse_dir)


def dim_customer_dated_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one version per customer and load date, including legal form and location."""
    return load_all_snapshots(spark, specs.DATED_CUSTOMER, source_dir, warehouse_dir)
