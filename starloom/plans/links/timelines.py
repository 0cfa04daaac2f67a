"""Consolidate account links into deduplicated, non-overlapping validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.periods import min_over_time, merge_periods
from starloom.plans.accounts import LINK_TYPE_BY_ROLE, add_role_columns
from starloom.sources.catalog import ParquetSources
from starloom.sources.warehouse import Warehouse

LINK_KEY = ["ar_id", "obj_id", "rltnp_tp_id"]


def _with_invalid_reason(links: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a link is invalid; null for valid links."""
    is_incomplete = F.greatest(
        *(F.col(name).isNull() for name in (*LINK_KEY, "eff_dt", "end_dt"))
    )
    reason = (
        F.when(is_incomplete, "incomplete")
        .when(F.col("end_dt") < F.col("eff_dt"), "inverted")
        .when(F.col("end_dt") == F.col("eff_dt"), "empty")
    )
    return links.withColumn("reason", reason)


def link_period_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one row per account link and contiguous period, so that joins match it only once.

    Invalid rows are quarantined with their reason in ``arx_rltnp_unusable``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    links = _with_invalid_reason(ParquetSources(spark, source_dir).table("arx_rltnp"))
    is_valid = F.col("reason").isNull()
    warehouse.store("arx_rltnp_unusable", links.filter(~is_valid))
    return warehouse.store(
        "arx_rltnp_merged", merge_periods(links.filter(is_valid), LINK_KEY)
    )


def account_link_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's product, holder and unit for each period in which none changes.

    If an account has overlapping links in the same role, the minimum id is used.
    """
    links = _with_invalid_reason(ParquetSources(spark, source_dir).table("arx_rltnp"))
    valid_links = links.filter(F.col("reason").isNull())
    return min_over_time(
        add_role_columns(valid_links, *LINK_TYPE_BY_ROLE),
        "ar_id",
        list(LINK_TYPE_BY_ROLE),
    )
