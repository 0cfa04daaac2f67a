"""Reconcile the balance fact with its source and check the referential integrity of its keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.amounts import cast_measure, coalesce_amount, sum_amounts
from starloom.functions.dates import date_key
from starloom.operators.snapshots import union_all
from starloom.plans.accounts import ACCOUNT_DATE_KEY
from starloom.plans.dimensions.loader import get_dimension_table
from starloom.plans.dimensions.recovery import repair_late_rows
from starloom.plans.dimensions.specs import Dimension
from starloom.plans.facts.balance import (
    FACT_DIMENSIONS,
    get_fact_table,
    load_star_schema,
)
from starloom.sources.catalog import OnTimeSources, ParquetSources, Sources
from starloom.sources.sinks import REPORT_DATE
from starloom.sources.warehouse import Warehouse

# Maps each failed-lookup metric to the keys that must all be null for a row to be counted.
FAILED_LOOKUP_COLUMNS = {
    "no_account_rows": ["acg_ar_dim_id"],
    "no_product_rows": ["pd_dim_id"],
    "no_currency_rows": ["ccy_dim_id"],
    "no_party_rows": ["cst_dim_id", "ou_dim_id"],
}


def compute_control_totals(sources: Sources, fact: DataFrame) -> DataFrame:
    """Reconcile each balance date: source = fact + orphans + dropped fractions - double counting."""
    fact_totals = fact.groupBy(REPORT_DATE).agg(
        F.count("*").alias("fact_rows"),
        sum_amounts(F.col("cls_bal_lcy").cast("decimal(20,0)")).alias("fact_lcy"),
        *(
            F.count_if(F.coalesce(*keys).isNull()).alias(name)
            for name, keys in FAILED_LOOKUP_COLUMNS.items()
        ),
    )
    source_totals = _compute_source_totals(sources)
    adjusted_total = (
        coalesce_amount(F.col("fact_lcy")) + F.col("orphan_lcy") + F.col("fraction_lcy")
    )
    return (
        source_totals.join(fact_totals, REPORT_DATE, "left")
        .fillna(0, ["fact_rows", *FAILED_LOOKUP_COLUMNS])
        .select(
            *source_totals.columns,
            "fact_rows",
            coalesce_amount(F.col("fact_lcy")).alias("fact_lcy"),
            coalesce_amount(adjusted_total - F.col("source_lcy")).alias(
                "overcount_lcy"
            ),
            *FAILED_LOOKUP_COLUMNS,
        )
    )


def _compute_source_totals(sources: Sources) -> DataFrame:
    amount = F.col("cls_bal_lcy")
    balances = sources.table("ar_tvr_smy").groupBy(*ACCOUNT_DATE_KEY)
    account_totals = balances.agg(
        F.count("*").alias("rows"),
        F.sum(amount).alias("amount"),
        F.sum(amount - cast_measure(amount)).alias("fraction"),
    )
    accounts = (
        sources.table("ar")
        .select(*ACCOUNT_DATE_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    is_orphan = F.col("known").isNull()
    return (
        account_totals.join(accounts, ACCOUNT_DATE_KEY, "left")
        .groupBy(date_key(F.col("snap_dt")).alias(REPORT_DATE))
        .agg(
            F.sum("rows").alias("source_rows"),
            sum_amounts("amount").alias("source_lcy"),
            F.sum(F.when(is_orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
            sum_amounts(F.when(is_orphan, F.col("amount"))).alias("orphan_lcy"),
            sum_amounts(F.when(~is_orphan, F.col("fraction"))).alias("fraction_lcy"),
        )
    )


def find_stale_keys(warehouse: Warehouse) -> DataFrame:
    """Count fact rows whose key has no version valid on the report date, per date and dimension.

    A dimension rollback or repair leaves such stale keys behind. The affected dates need reloading.
    """
    fact = get_fact_table(warehouse).read()

    def flag_stale_keys(dimension: Dimension) -> DataFrame:
        key = dimension.surrogate_key
        report_date = F.col(REPORT_DATE)
        key_counts = fact.dropna(subset=[key]).groupBy(REPORT_DATE, key).count()
        is_valid = (date_key(F.col("eff_dt")) <= report_date) & (
            report_date < date_key(F.col("end_dt"))
        )
        return key_counts.join(
            get_dimension_table(warehouse, dimension).read(), key, "left"
        ).select(
            REPORT_DATE,
            F.lit(dimension.name).alias("table_nm"),
            "count",
            F.coalesce(~is_valid, F.lit(True)).alias("stale"),
        )

    return (
        union_all(map(flag_stale_keys, FACT_DIMENSIONS))
        .groupBy(REPORT_DATE, "table_nm")
        .agg(
            F.sum("count").alias("keyed_rows"),
            F.sum(F.when(F.col("stale"), F.col("count")).otherwise(0)).alias(
                "stale_rows"
            ),
            F.count_if("stale").alias("stale_keys"),
        )
    )


def fact_stale_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows with stale keys after applying late snapshot rows to the dimensions."""
    sources = ParquetSources(spark, source_dir)
    warehouse = Warehouse(spark)
    load_star_schema(warehouse, OnTimeSources(sources))
    run_concurrently(
        spark, lambda d: repair_late_rows(warehouse, d, sources), FACT_DIMENSIONS
    )
    return find_stale_keys(warehouse)


def fact_control_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the balance fact and reconcile each of its report dates with the source."""
    sources = ParquetSources(spark, source_dir)
    return compute_control_totals(
        sources, load_star_schema(Warehouse(spark, warehouse_dir), sources).read()
    )
