"""Data mart of daily deposits and debts, built only from the stored star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_of
from starloom.operators.skew import HotKeys
from starloom.plans.dimensions.specs import CURRENCY, CUSTOMER, ORG_UNIT, PRODUCT
from starloom.plans.facts.balance import (
    AMOUNT_COLUMNS,
    get_fact_table,
    load_star_schema,
    with_dimension_attributes,
)
from starloom.sources.catalog import ParquetSources
from starloom.sources.sinks import REPORT_DATE, replace_report_dates, get_report_dates
from starloom.sources.table import Table
from starloom.sources.warehouse import Warehouse

MART_SCHEMA = (
    "rpt_dt_dim_id int, side string, cst_tp string, cst_lc_st_tp string, ou_code string, "
    "pd_code string, ccy_code string, fact_rows bigint, accounts bigint, customers bigint, "
    "deposit_lcy decimal(38,0), debt_lcy decimal(38,0), balance_fcy decimal(38,0)"
)

_DIMENSION_ATTRIBUTES = {
    CUSTOMER: ["cst_tp", "cst_lc_st_tp", "prim_ou_code"],
    CURRENCY: ["ccy_code"],
    PRODUCT: ["pd_code"],
    ORG_UNIT: ["ou_code"],
}
_MART_GRAIN = (
    REPORT_DATE,
    "side",
    "cst_tp",
    "cst_lc_st_tp",
    "ou_code",
    "pd_code",
    "ccy_code",
)
_MEASURE_COLUMNS = ("fact_rows", "deposit_lcy", "debt_lcy", "balance_fcy")
_MEASURES_TYPE = (
    "struct<fact_rows: bigint, deposit_lcy: decimal(38,0), debt_lcy: decimal(38,0), "
    "balance_fcy: decimal(38,0)>"
)


def get_mart_table(warehouse: Warehouse) -> Table:
    """Return the balance mart table, partitioned by report date."""
    return warehouse.table("balance_mart", MART_SCHEMA, partition_by=REPORT_DATE)


def refresh_mart(warehouse: Warehouse, dates: Sequence[date]) -> Table:
    """Overwrite the mart partitions for ``dates``, using point-in-time dimension attributes.

    The fact table repeats a balance for each link, so ``side`` separates holder rows from unit rows.
    Pooled accounts (hot keys) are pre-aggregated by key combination before any join to remove skew.
    """
    fact = get_fact_table(warehouse).read(map(date_key_of, dates))
    keys = fact.drop(*AMOUNT_COLUMNS).columns
    positions = HotKeys.find(fact, ["acg_ar_dim_id"]).condense(
        fact.withColumn("sums", F.lit(None).cast(_MEASURES_TYPE)),
        lambda hot_rows: hot_rows.groupBy(keys).agg(
            _sum_measures(_build_row_measures())
        ),
    )
    has_customer = F.col("cst_dim_id").isNotNull()
    has_unit = F.col("ou_dim_id").isNotNull()
    side_cols = {
        "side": F.when(has_customer, "customer")
        .when(has_unit, "unit")
        .otherwise("none"),
        "ou_code": F.when(has_customer, F.col("prim_ou_code")).otherwise(
            F.col("ou_code")
        ),
    }
    enriched = with_dimension_attributes(
        warehouse, positions, _DIMENSION_ATTRIBUTES
    ).withColumns(side_cols)
    return replace_report_dates(
        get_mart_table(warehouse), _aggregate_positions(enriched), dates
    )


def _aggregate_positions(positions: DataFrame) -> DataFrame:
    """Compute sums and distinct counts at the mart grain with a single shuffle.

    Two distinct counts in one aggregation would shuffle three copies of every position.
    """

    def build_entry(account: Column, customer: Column, measures: Column) -> Column:
        return F.struct(
            account.alias("account"), customer.alias("customer"), measures.alias("sums")
        )

    null, customer = F.lit(None), F.col("cst_dim_id")
    account_entry = build_entry(
        F.col("acg_ar_dim_id"), null, F.coalesce("sums", _build_row_measures())
    )
    both_entries = F.array(account_entry, build_entry(null, customer, null))
    exploded_entries = F.inline(
        F.when(customer.isNull(), F.array(account_entry)).otherwise(both_entries)
    )
    return (
        positions.repartition(*_MART_GRAIN)
        .select(*_MART_GRAIN, exploded_entries)
        .groupBy(*_MART_GRAIN, "account", "customer")
        .agg(_sum_measures(F.col("sums")))
        .groupBy(*_MART_GRAIN)
        .agg(
            _sum_measures(F.col("sums")),
            F.count("account").alias("accounts"),
            F.count("customer").alias("customers"),
        )
        .select(*_MART_GRAIN, "sums.*", "accounts", "customers")
    )


def _build_row_measures() -> Column:
    """Build the struct of additive measures for a single fact row."""
    balance_lcy = F.col("cls_bal_lcy")
    debt = F.when(balance_lcy < 0, -balance_lcy.cast("decimal(20,0)"))
    return F.struct(
        F.lit(1), F.when(balance_lcy > 0, balance_lcy), debt, "cls_bal_fcy"
    ).cast(_MEASURES_TYPE)


def _sum_measures(measures: Column) -> Column:
    totals = (
        F.coalesce(F.sum(measures[name]), F.lit(0)).alias(name)
        for name in _MEASURE_COLUMNS
    )
    return F.struct(*totals).alias("sums")


def star_balance_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish deposits and debts by customer type, status, unit, product and currency."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = load_star_schema(warehouse, ParquetSources(spark, source_dir))
    dates = {*get_report_dates(fact), *get_report_dates(get_mart_table(warehouse))}
    return refresh_mart(warehouse, sorted(dates)).read()
