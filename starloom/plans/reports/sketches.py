"""Approximate reports using fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import join_small
from starloom.operators.snapshots import union_all
from starloom.plans.accounts import (
    ACCOUNT_DATE_KEY,
    get_links_for_role,
    join_account_holders,
)
from starloom.scratch import materialize
from starloom.sources.catalog import ParquetSources, Sources
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

SKETCH_SCHEMA = "pd_id string, snap_dt date, sketch binary"
# 2 ** 14 HyperLogLog registers take 16 kB at most and have a standard error of 0.8%.
REGISTER_BITS = 14

PERCENTILES = (1, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a normalised rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# Potentially skewed join keys used by the loads, as (table, column) pairs.
JOIN_COLUMNS = (
    ("ar_tvr_smy", "ar_id"),
    ("ar_tvr_smy", "ccy_id"),
    ("arx_rltnp", "obj_id"),
    ("ipx_rltnp", "obj_ip_id"),
)
HOT_KEY_PERCENT = 1


def build_holder_sketches(sources: Sources, dates: Sequence[date]) -> DataFrame:
    """Build an HLL sketch per product and date of the holders of accounts that have a balance.

    Holders are added directly to the sketch for their account's lowest product ID. For additional
    products, a per-account sketch is merged in, which avoids a holder-by-product join fan-out.
    """
    balance_keys = (
        sources.snapshots("ar_tvr_smy", dates).select(*ACCOUNT_DATE_KEY).distinct()
    )
    products = get_links_for_role(sources, dates, "pd_id")
    primary_products = products.groupBy(*ACCOUNT_DATE_KEY).agg(
        F.min("pd_id").alias("pd_id"),
        (F.min("pd_id") != F.max("pd_id")).alias("has_more"),
    )
    holdings = join_account_holders(
        sources,
        dates,
        primary_products.join(balance_keys, ACCOUNT_DATE_KEY, "left_semi"),
    )
    multi_product_account = F.when(F.col("has_more"), F.col("ar_id")).alias("ar_id")
    # Hash the IDs first because the sketch ignores empty strings.
    holder_sketch = F.hll_sketch_agg(F.xxhash64("cst_id"), REGISTER_BITS).alias(
        "sketch"
    )
    partial_sketches = materialize(
        holdings.groupBy("pd_id", "snap_dt", multi_product_account).agg(holder_sketch)
    )
    account_sketches = partial_sketches.drop("pd_id").dropna(subset=["ar_id"])
    additional_sketches = join_small(
        products.distinct(), account_sketches, ACCOUNT_DATE_KEY, "inner", products
    )
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    return (
        partial_sketches.unionByName(additional_sketches)
        .groupBy("pd_id", "snap_dt")
        .agg(merged_sketch)
    )


def store_holder_sketches(warehouse: Warehouse, sources: Sources) -> Table:
    """Overwrite the sketch partitions for the dates on which ``sources`` has balances."""
    dates = sources.dates("ar_tvr_smy")
    table = warehouse.table(
        "product_holder_sketches", SKETCH_SCHEMA, partition_by="snap_dt"
    )
    return table.replace_partitions(build_holder_sketches(sources, dates), dates)


def estimate_holders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders over a product and date cube. Rolled-up dimensions are null."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    return sketches.cube("pd_id", "snap_dt").agg(estimate)


def approx_customers_per_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each product's daily and overall customer counts using only stored daily sketches."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return estimate_holders(store_holder_sketches(warehouse, sources).read())


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate balance percentiles per currency and date. Each estimate is an observed amount.

    The sketch stores integer cents. ``percentile_approx`` uses doubles, which would lose precision
    on the largest amounts.
    """
    cents = (F.col("cls_bal_lcy") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in PERCENTILES])
    return (
        ParquetSources(spark, source_dir)
        .table("ar_tvr_smy")
        .dropna(subset=["ccy_id", "cls_bal_lcy"])
        .groupBy("snap_dt", "ccy_id")
        .agg(F.count("*").alias("balance_rows"), sketch.alias("sketch"))
        .select("*", F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)))
        .select(
            "snap_dt",
            "ccy_id",
            F.get(F.lit(list(PERCENTILES)), "pos").alias("pct"),
            "balance_rows",
            (F.col("col").cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias("balance_lcy"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_percent: int) -> DataFrame:
    """Return values that make up at least ``min_percent`` of a column's non-null rows, with counts.

    The first pass finds candidates using a fixed number of counters, with no false negatives. The
    second counts those few candidates exactly. Neither pass shuffles the other values.
    """
    value = F.col("key_value")
    values = df.select(F.col(column).alias("key_value")).filter(value.isNotNull())
    candidates = values.freqItems(["key_value"], support=min_percent / 200).first()[0]
    counts = values.groupBy(
        F.when(value.isin(candidates), value).alias("key_value")
    ).count()
    collected_counts = F.collect_list(
        F.struct(value, F.col("count").alias("est_rows"))
    ).alias("counted")
    return (
        counts.agg(collected_counts, F.sum("count").alias("total_rows"))
        .select(F.inline("counted"), "total_rows")
        .filter(
            value.isNotNull()
            & (F.col("est_rows") * 100 >= F.col("total_rows") * min_percent)
        )
    )


def approx_hot_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the non-null rows in each join column."""
    sources = ParquetSources(spark, source_dir)
    return union_all(
        find_frequent_values(sources.table(table), column, HOT_KEY_PERCENT).select(
            F.lit(f"{table}.{column}").alias("column_nm"), "*"
        )
        for table, column in JOIN_COLUMNS
    )
